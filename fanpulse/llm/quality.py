"""Quality classifier: boosted trees over statistics of whole documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.llm.texts import crc_fold, sample_rows, slices
from fanpulse.llm.trees import fit_trees

# Labelled documents the trees are fitted on, about; the same ones in every run.
TRAINING_ROWS = 30_000

# Character kinds counted per document.
LOWER, UPPER, DIGIT, BLANK, STOP, SYMBOL, OTHER = range(7)
_KINDS = np.full(1 << 16, OTHER, np.uint8)
for _code in range(0x250):
    _char = chr(_code)
    _KINDS[_code] = (LOWER if _char.islower() else UPPER if _char.isupper() else DIGIT if _char.isdigit()
                     else BLANK if _char.isspace() else STOP if _char in ".,;:?'\"()-" else SYMBOL)


def document_statistics(texts: list[str]) -> np.ndarray:
    """One row of numbers per text; an empty text gives zeros."""
    lengths = np.array([len(t) for t in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KINDS[np.minimum(codes, len(_KINDS) - 1)]
    owner = np.repeat(np.arange(len(texts)) * 7, lengths)
    shares = (np.bincount(owner + kinds, minlength=7 * len(texts)).reshape(-1, 7)
              / np.maximum(lengths, 1)[:, None])
    rows = []
    for text in texts:
        words, lines = text.split(), [line for line in text.split("\n") if line]
        count = max(len(words), 1)
        seen = Counter(words)
        common = seen.most_common(2)
        shouted = [line for line in lines if line.isupper()]
        rows.append((np.log1p(len(words)), len(text) / count, len(seen) / count,
                     common[0][1] / count if common else 0, common[-1][1] / count if common else 0,
                     sum(a == b for a, b in zip(words, words[1:])) / count,
                     1 - len(set(lines)) / max(len(lines), 1), len(lines) / count,
                     sum(map(len, shouted)) / max(len(text), 1)))
    return np.hstack([shares, np.array(rows, float).reshape(len(texts), 9)]).astype(np.float32)


def score_quality(docs: DataFrame, labels: DataFrame, key_folds: int = 3, held_out_fold: int = 1,
                  training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document for quality with trees fitted on labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1).  Labels
    are learned only outside the held-out fold of doc_id, from about
    ``training_rows`` documents chosen by the hash of their id.  Returns doc_id,
    held_out, score (0 to 1, higher: label 1 likelier) and predicted.  A NULL text
    counts as empty.  Without usable labels every score is 0.5.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    held_out = crc_fold(F.col("doc_id"), key_folds) == held_out_fold
    chosen = (sample_rows(labels.where(~held_out & F.col("quality").isin(0, 1)), training_rows)
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))

    def statistics(batches):
        for batch in batches:
            for first, part in slices(batch["text"]):
                yield pd.DataFrame({"quality": batch["quality"].to_numpy()[first:first + len(part)],
                                    "row": list(document_statistics(part))})

    known = (docs.select("doc_id", text.alias("text")).join(chosen, "doc_id").select("quality", "text")
             .mapInPandas(statistics, "quality int, row array<float>").toPandas())
    rows = np.stack(known["row"].to_list()) if len(known) else np.zeros((0, 16), np.float32)
    # Rows arrive in any order; sorting them makes reruns fit the same trees.
    order = np.lexsort([*rows.T, known["quality"]])
    model = fit_trees(rows[order], known["quality"].to_numpy()[order])

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.zeros(0)] + [
            model.score(document_statistics(part)) for _, part in slices(text)]))

    return (docs.select("doc_id", held_out.alias("held_out"), score(text).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
