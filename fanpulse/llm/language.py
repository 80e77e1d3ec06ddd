"""Language identification with a blended-spectrum string kernel.

Two texts are compared by the character n-grams of one to three letters present
in both.  Nystroem landmarks, documents drawn evenly from all languages, turn the
kernel into a short vector per text, and one ridge regression per language reads
that vector.  Scoring a batch is two matrix products: presence of n-grams times
landmark n-grams, and kernel values times regression weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanpulse.llm.texts import crc_fold, hash_share, slices

UNKNOWN = "und"
# Documents per language fitted on at most, of which the first become landmarks.
TRAINING_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 32
# Landmarks and documents fitted on in all: with very many languages each gets fewer.
LANDMARKS = 6_400
TRAINING_DOCUMENTS = 80_000
NGRAM_BITS = 13
NGRAM_SLOTS = 1 << NGRAM_BITS
RIDGE = 1e-2
SLICE_CHARS = 2_000_000


def _letter_codes() -> np.ndarray:
    """For each character the code of its lower-case letter, or 0 for what is no letter."""
    codes = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            codes[code] = ord(char.lower()[0])
    return codes


class LetterPresence:
    """Which hashed n-grams of letters each text holds; the letter table is built on first use."""
    _codes: np.ndarray | None = None

    @classmethod
    def rows(cls, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Presence of n-grams (texts x slots, rows of length one) and whether a text has letters."""
        if cls._codes is None:
            cls._codes = _letter_codes()
        lengths = np.array([len(t) + 1 for t in texts])
        codes = cls._codes[np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
        owner = np.repeat(np.arange(len(texts)), lengths)
        present = np.zeros((len(texts), NGRAM_SLOTS), np.float32)
        letter = codes > 0
        gram = np.zeros(len(codes), np.uint32)
        for n in range(3):
            # Non-letters count as word borders, so prefixes and suffixes are n-grams of their own.
            gram = gram[:len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(n + 1)
            used = letter[n:] | letter[:len(codes) - n] if n else letter
            slot = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - NGRAM_BITS)
            at = owner[:len(slot)]
            used = used & (at == owner[n:])
            present[at[used], slot[used]] = 1
        has_letters = present.any(axis=1)
        present /= np.maximum(np.sqrt(present.sum(axis=1, keepdims=True)), 1)
        return present, has_letters


def _batches(texts):
    """Slices of at most about 500 texts, so that presence matrices stay small."""
    for first, part in slices(texts, SLICE_CHARS):
        for start in range(0, len(part), 500):
            yield first + start, part[start:start + 500]


class KernelClassifier:
    """One-versus-rest kernel ridge regression on Nystroem landmarks."""

    def __init__(self, texts: list[str], languages: list[str], landmarks: int = LANDMARKS_PER_LANGUAGE):
        self.names = sorted(set(languages))
        rank = pd.Series(languages).groupby(languages).cumcount().to_numpy()
        self.landmarks, _ = LetterPresence.rows([t for t, r in zip(texts, rank) if r < landmarks])
        values, vectors = np.linalg.eigh((self.landmarks @ self.landmarks.T).astype(float))
        keep = values > 1e-6 * values.max()
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        kernel = np.vstack([LetterPresence.rows(part)[0] @ self.landmarks.T for _, part in _batches(texts)])
        mapped = np.hstack([kernel @ whiten, np.ones((len(texts), 1))])
        goal = (np.array(languages)[:, None] == np.array(self.names)) * 1.0
        # Rows are weighted so that every language counts alike.
        weight = (1 / goal.sum(axis=0))[goal.argmax(axis=1)][:, None] * len(texts) / len(self.names)
        solved = np.linalg.solve(mapped.T @ (weight * mapped) + RIDGE * len(texts) / 100 * np.eye(mapped.shape[1]),
                                 mapped.T @ (weight * goal))
        self.weights = (whiten @ solved[:-1]).astype(np.float32)
        self.offset = solved[-1].astype(np.float32)

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text and its regression value, kept within 0 to 1."""
        present, has_letters = LetterPresence.rows(texts)
        values = (present @ self.landmarks.T) @ self.weights + self.offset
        best = values.argmax(axis=1)
        names = np.where(has_letters, np.array(self.names, object)[best], UNKNOWN)
        return names, np.where(has_letters, np.clip(values[np.arange(len(texts)), best], 0, 1), 0.0)


def with_language(docs: DataFrame, key_folds: int = 5, held_out_fold: int = 0,
                  per_language: int = TRAINING_PER_LANGUAGE) -> DataFrame:
    """Add held_out, lang_pred and score (0 to 1) to every document, by its whole text.

    ``docs`` has doc_id, text and lang; of the added columns, ones that it has
    already are replaced.  The classifier learns from text and known lang of
    documents outside the held-out fold of doc_id, at most ``per_language`` of
    each language, those with the lowest hash of their id.  A NULL text or one
    without letters is ``und`` with score 0, as is every text when no language is known.
    """
    held_out = crc_fold(F.col("doc_id"), key_folds) == held_out_fold
    usable = docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count()
             .orderBy(F.desc("count"), "lang").collect()}
    names = list(sizes)
    per_language = min(per_language, max(2, TRAINING_DOCUMENTS // max(len(names), 1)))
    landmarks = min(LANDMARKS_PER_LANGUAGE, max(1, LANDMARKS // max(len(names), 1)))
    # Each language is thinned to about twice what is needed where it is read, so that a
    # dominant language sends no more rows than others.
    share = F.element_at(F.create_map(*[F.lit(x) for name, size in sizes.items() for x in (
        name, min(1.0, 2 * per_language / size))]), F.col("lang")) if names else F.lit(0.0)
    order = Window.partitionBy("lang").orderBy(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)), "doc_id")
    thinned = usable.where(F.col("lang").isin(names) & hash_share(F.col("doc_id"), share))
    chosen = (thinned.select("doc_id", "lang")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language))
    sample = (thinned.select("doc_id", "text").join(chosen.select("doc_id", "lang", "rank"), "doc_id")
              .toPandas().sort_values(["lang", "rank", "text"]))
    model = KernelClassifier(sample["text"].to_list(), sample["lang"].to_list(), landmarks) if names else None

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        found = [model.predict(part) for _, part in _batches(text)] if model else [
            (np.full(len(text), UNKNOWN, object), np.zeros(len(text)))]
        return pd.DataFrame({"lang_pred": np.concatenate([np.zeros(0, object), *[names for names, _ in found]]),
                             "score": np.concatenate([np.zeros(0), *[scores for _, scores in found]])})

    # Spark would run a deterministic function again for each filter on its result.
    return (docs.withColumn("found", predict.asNondeterministic()(F.coalesce("text", F.lit(""))))
            .withColumns({"held_out": held_out, "lang_pred": F.col("found.lang_pred"), "score": F.col("found.score")})
            .drop("found"))


def identify_language(docs: DataFrame, **settings) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document; see ``with_language``."""
    return with_language(docs.select("doc_id", "text", "lang"), **settings).select(
        "doc_id", "held_out", "lang_pred", "score")
