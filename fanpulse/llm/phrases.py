"""Phrase collocations, mined with stripes.

A stripe holds, for one prefix, how often each word follows it.  Tasks count stripes of
their own texts; stripes of one prefix are then merged word by word.  The empty prefix
gives the counts of words, a word as prefix those of pairs, and so on: extensions of a
phrase, what they take from it and the counts of its parts all come from this structure.

A phrase is no more frequent than the phrases inside it.  So each length counts only
phrases whose parts reached the least count.  A bit table of fixed size tells tasks which
ones did.  It may take a rare part for a frequent one, which costs time, not exactness.
Stripes of very common prefixes are cut by the hash of the next word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanpulse.llm.texts import slices
from fanpulse.session import materialize

LONGEST = 3
# Words that a task counts at once, about.
COUNTED_WORDS = 3_000_000
TABLE_BITS = 1 << 26
# A word with at least this share of all words is a common prefix; so there are at most 1 / COMMON.
COMMON = 0.001
STRIPE_PARTS = 1024
STRIPES_PER_BATCH = 50_000
# Parts in which the phrases of a language are ranked first.
RANKED_PARTS = 64

# Stands between pieces of text; no UTF-8 text holds this byte.
BREAK = b"\xff"
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)
_STRIPE = pa.schema([("lang", pa.string()), ("prefix", pa.binary()), ("part", pa.int32()),
                     ("next", pa.list_(pa.struct([("word", pa.binary()), ("count", pa.int64())])))])


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def split_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text with A-Z lower-cased, and BREAK wherever a piece of text ends."""
    return text.lower().translate(_PIECES).replace(BREAK, b" \xff ").split()


def _table_places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The place of each phrase in a table of so many bits, from its words' hashes (word by phrase)."""
    mixed = np.zeros(hashes.shape[1], np.uint64)
    for row in hashes:
        mixed = (mixed << np.uint64(7) | mixed >> np.uint64(57)) ^ row
    return (mixed % np.uint64(bits)).astype(np.int64)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _stripes(lang: str, flat: np.ndarray, words: list[bytes], hashes: np.ndarray, length: int,
             frequent: np.ndarray | None, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stripes of the phrases of ``length`` words in a run of word numbers, where 0 is a break."""
    size = max(len(flat) - length + 1, 0)
    at = np.flatnonzero(np.logical_and.reduce([flat[k:k + size] != 0 for k in range(length)]))
    if frequent is not None:
        bits = _table_places(np.stack([hashes[flat[k:size + 1 + k]] for k in range(length - 1)]), 8 * len(frequent))
        known = frequent[bits >> 3] >> (bits & 7).astype(np.uint8) & 1
        at = at[(known[at] & known[at + 1]) > 0]
    if length == 1:
        # The empty word counts all words.
        prefix, names, cut, after = np.zeros(2 * len(at), np.int64), [b""], np.array([True]), np.r_[flat[at], 0 * at]
    else:
        prefix, names, cut, after = flat[at], words, common, flat[at + length - 1]
        for k in range(1, length - 1):
            found, prefix = np.unique(prefix << 32 | flat[at + k], return_inverse=True)
            first, last = found >> 32, found & 0xFFFFFFFF
            names, cut = [names[a] + b" " + words[b] for a, b in zip(first.tolist(), last.tolist())], cut[first]
    code, counts = np.unique(prefix << 32 | after, return_counts=True)
    prefix, after = code >> 32, code & 0xFFFFFFFF
    part = np.where(cut[prefix], (hashes[after] % np.uint64(STRIPE_PARTS)).astype(np.int32), np.int32(0))
    order = np.lexsort((part, prefix))
    prefix, after, part, counts = prefix[order], after[order], part[order], counts[order]
    begins = np.flatnonzero(np.r_[True, (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])][:len(prefix)])
    ends = np.r_[begins, len(prefix)]
    texts = pa.array(words, pa.binary())
    for i in range(0, len(begins), STRIPES_PER_BATCH):
        chosen = begins[i:i + STRIPES_PER_BATCH]
        bounds = ends[i:i + len(chosen) + 1]
        here = slice(bounds[0], bounds[-1])
        entries = pa.StructArray.from_arrays([texts.take(pa.array(after[here])), pa.array(counts[here], pa.int64())],
                                             fields=list(_STRIPE.field("next").type.value_type))
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(chosen), pa.string()), pa.array([names[p] for p in prefix[chosen].tolist()], pa.binary()),
            pa.array(part[chosen]), pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), entries)],
            schema=_STRIPE)


def count_phrases(texts: DataFrame, length: int, least: int, frequent: np.ndarray | None = None,
                  common: frozenset[bytes] = frozenset()) -> DataFrame:
    """Phrases of ``length`` words with at least ``least`` occurrences in a language: lang, phrase, count.

    ``texts`` has lang and text (binary).  ``frequent`` is the bit table of the phrases
    one word shorter that may be part of others.  Of length 1, an empty phrase counts all words.
    """
    shared, at_once = texts.sparkSession.sparkContext.broadcast((frequent, common)), COUNTED_WORDS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, common_words = shared.value
        numbers, held, size = Numbers({BREAK: 0}), {}, 0

        def flush() -> Iterator[pa.RecordBatch]:
            words = [b"", *list(numbers)[1:]]
            hashes, is_common = _hashes(words), np.array([w in common_words for w in words])
            for lang, runs in held.items():
                yield from _stripes(lang, np.concatenate(runs), words, hashes, length, table, is_common)

        for batch in batches:
            langs = batch["lang"].to_pylist()
            for start, part in slices(batch["text"].to_pylist(), 1_000_000):
                for lang, text in zip(langs[start:], part):
                    words = split_words(text)
                    words.append(BREAK)
                    held.setdefault(lang, []).append(np.array(list(map(numbers.__getitem__, words)), np.int64))
                    size += len(words)
                if size > at_once:
                    yield from flush()
                    numbers, held, size = Numbers({BREAK: 0}), {}, 0
        yield from flush()

    schema = "lang string, prefix binary, part int, next array<struct<word:binary,count:long>>"
    stripes = texts.select("lang", "text").mapInArrow(count, schema).repartition("lang", "prefix", "part")
    merged = (stripes.select("lang", "prefix", "part", F.inline("next")).groupBy("lang", "prefix", "part", "word")
              .agg(F.sum("count").alias("count")))
    phrase = F.col("word") if length == 1 else F.concat("prefix", F.lit(b" "), "word")
    return merged.where(F.col("count") >= least).select("lang", phrase.cast("string").alias("phrase"), "count")


def bit_table(phrases: DataFrame) -> np.ndarray:
    """The bits of all ``phrases``, gathered by Spark; never more than TABLE_BITS."""
    size = TABLE_BITS

    @F.pandas_udf("long")
    def place(phrase: pd.Series) -> pd.Series:
        words = [text.encode().split(b" ") for text in phrase]
        return pd.Series(_table_places(_hashes([w for row in words for w in row]).reshape(len(words), -1).T, size))

    bits = phrases.select(place("phrase").alias("place")).groupBy(F.floor(F.col("place") / 64).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))).alias("bits")
    ).toPandas()
    table = np.zeros(size // 64, np.int64)
    table[bits["at"]] = bits["bits"]
    return table.view(np.uint8)


def frequent_phrases(docs: DataFrame, least: int = 10) -> DataFrame:
    """Words and phrases of up to LONGEST words with at least ``least`` occurrences in a language.

    ``docs`` has text and lang; a missing language reads ``und``.  Returns lang, phrase,
    size (words) and count; the phrase of size 0 is empty and counts all words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = materialize(count_phrases(texts, 1, least))
    total = found.where("phrase = ''").agg(F.sum("count")).first()[0] or 0
    often = found.where("phrase != ''").groupBy("phrase").agg(F.sum("count").alias("count"))
    common = frozenset(row["phrase"].encode() for row in often.where(F.col("count") >= COMMON * total).collect())
    every = found.withColumn("size", F.when(F.col("phrase") == "", 0).otherwise(1))
    for length in range(2, LONGEST + 1):
        table = bit_table(found.where("phrase != ''"))
        found = materialize(count_phrases(texts, length, least, table, common))
        every = every.union(found.withColumn("size", F.lit(length)))
    return every


def top_phrases(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language.

    A phrase of two or more words is cut into two parts after each of its words; with a,
    l and r the counts of phrase and parts, a cut scores 1000000 a a / (l r), rounded down, and the
    lowest cut counts, the first of equal ones.  Phrases inside a longer frequent phrase that
    takes half of their occurrences or more are left out.  Returns lang, rank, phrase, a,
    l, r, n (words of the language) and score, by score, then a, highest first, then phrase.
    NULL texts count as empty and repeated rows each count; without phrases there are no rows.
    """
    every = frequent_phrases(docs, least)
    counts = every.where("size > 0").select("lang", "phrase", "count")
    phrases = every.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"))
    words = F.split("phrase", " ")
    inside = phrases.where("size > 2").select("lang", "a", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.col("size") - size + 1),
            lambda start: F.array_join(F.slice(words, start, size), " "))))).alias("phrase"))
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR 2 * longer < a")

    cuts = kept.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"]))
    whole = lambda name, digits: F.col(name).cast(f"decimal({digits},0)")
    score = F.call_function("div", whole("a", 15) * whole("a", 15) * F.lit(1_000_000).cast("decimal(7,0)"),
                            whole("l", 18) * whole("r", 18))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = F.desc("cut.score"), F.desc("a"), F.asc("phrase")
    # Only the first phrases of each part of a language can be among its first ones.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))).orderBy(*order)
    first = best.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = every.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
