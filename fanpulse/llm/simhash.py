"""SimHash near-duplicates found through Golay-code fuzzy hashing.

Fingerprints of 64 bits are cut into three segments.  Two fingerprints that
differ in at most two bits agree in at least one segment, and then differ in at
most two bits in the segment after it.  That second segment is hashed fuzzily:
the perfect binary Golay code decodes every 23-bit word to its nearest codeword,
and a segment gets the codewords of all words within one bit.  Two segments at
most two bits apart have such a word in common, so they share a key.  Candidates
meet by (agreeing segment, codeword) and are verified by their bit distance.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.llm.components import connected_components
from fanpulse.llm.texts import lower_words, slices
from fanpulse.session import materialize

# (first bit, bits) of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_BITS = 2
# Generator polynomial of the (23, 12) Golay code.
GOLAY_POLYNOMIAL = 0b101011100011


def fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """64-bit SimHash of each text's word shingles, as unsigned integers."""
    hashes, counts = [], []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        words = lower_words(text)
        line = b" ".join(words)
        if len(words) <= shingle:
            found = [digest(line, 42)] if words else []
        else:
            ends = np.cumsum([len(w) + 1 for w in words])
            starts = np.concatenate(([0], ends[:-shingle])).tolist()
            found = [digest(line[a:b], 42) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())]
        hashes += found
        counts.append(len(found))
    counts = np.array(counts)
    out = np.zeros(len(texts), np.uint64)
    full = counts > 0
    if full.any():
        values = np.array(hashes, np.uint64)
        starts = (np.cumsum(counts) - counts)[full]
        for bit in range(64):
            ones = np.add.reduceat((values >> np.uint64(bit)) & np.uint64(1), starts)
            out[full] |= (2 * ones > counts[full]).astype(np.uint64) << np.uint64(bit)
    return out


@lru_cache(1)
def golay_table() -> np.ndarray:
    """The number of the nearest codeword for every 23-bit word."""
    messages = np.arange(1 << 12, dtype=np.int64)
    codewords = np.zeros_like(messages)
    for bit in range(12):
        codewords ^= np.where(messages >> bit & 1, GOLAY_POLYNOMIAL << bit, 0)
    bits = 1 << np.arange(23)
    errors = [0, *bits]
    errors += [a | b for i, a in enumerate(bits) for b in bits[:i]]
    errors += [a | b | c for i, a in enumerate(bits) for j, b in enumerate(bits[:i]) for c in bits[:j]]
    table = np.empty(1 << 23, np.int16)
    for error in errors:
        table[codewords ^ error] = messages
    return table


def fuzzy_keys(words: np.ndarray) -> list[np.ndarray]:
    """Distinct codeword numbers of all 23-bit words within one bit of each word."""
    near = words[:, None] ^ np.array([0, *(1 << np.arange(23))])
    found = np.sort(golay_table()[near], axis=1)
    first = np.ones(found.shape, bool)
    first[:, 1:] = found[:, 1:] != found[:, :-1]
    return [row[keep] for row, keep in zip(found, first)]


def fingerprint_table(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (a signed long with the 64 bits) of every document."""
    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.zeros(0, np.uint64)] + [
            fingerprints(part, shingle) for _, part in slices(text)]).view(np.int64))

    return docs.select("doc_id", simhash(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("fingerprint"))


def fingerprint_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between ids whose distinct fingerprints differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")

    @F.pandas_udf("array<array<short>>")
    def keys(fingerprint: pd.Series) -> pd.Series:
        values = fingerprint.to_numpy().view(np.uint64)
        by_segment = [fuzzy_keys(((values >> np.uint64(first)) & np.uint64((1 << size) - 1)).astype(np.int64))
                      for first, size in SEGMENTS]
        return pd.Series([list(row) for row in zip(*by_segment)])

    mask = lambda k: ((1 << SEGMENTS[k][1]) - 1) << SEGMENTS[k][0]
    signed = lambda value: F.lit(value - (1 << 64) if value >> 63 else value).cast("long")
    keyed = classes.withColumn("keys", keys("fingerprint"))
    agreeing = F.explode(F.array(*[
        F.struct(F.lit(k).alias("segment"), F.col("fingerprint").bitwiseAND(signed(mask(k))).alias("exact"),
                 F.col("keys")[(k + 1) % 3].alias("near")) for k in range(3)]))
    entries = (keyed.select("id", "fingerprint", agreeing.alias("e"))
               .select("id", "fingerprint", "e.*").withColumn("key", F.explode("near")))
    a, b = entries.alias("a"), entries.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    # A pair is reported where it first agrees and by the lowest key it shares there.
    earlier = ((F.col("a.segment") < 1) | (differing.bitwiseAND(signed(mask(0))) != 0)) \
        & ((F.col("a.segment") < 2) | (differing.bitwiseAND(signed(mask(1))) != 0))
    return a.join(b, (F.col("a.segment") == F.col("b.segment")) & (F.col("a.exact") == F.col("b.exact"))
                  & (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id"))
                  & (F.bit_count(differing) <= max_bits) & earlier
                  & (F.array_min(F.array_intersect("a.near", "b.near")) == F.col("a.key"))
                  ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_duplicate_texts(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked.

    ``docs`` has doc_id and text.  Returns one row per row of ``docs``: doc_id,
    fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id
    reachable by links of at most ``max_bits`` differing bits, itself included.
    Texts of fewer words than a shingle are hashed whole; texts without words
    and NULL texts have fingerprint zero and link like any other.
    """
    prints = materialize(fingerprint_table(docs, shingle))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    components = connected_components(fingerprint_links(classes, max_bits))
    named = classes.join(components, classes["id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
