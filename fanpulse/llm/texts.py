"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def crc_fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key written as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def hash_share(key: Column, share: Column | float) -> Column:
    """True for about ``share`` of all keys, the same ones in every run."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.lit(float(1 << 30)) * share


def sample_key() -> Column:
    """What documents are sampled by: doc_id, or the text of documents without one."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))


def sample_rows(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows chosen by the hash of doc_id (without one, of the text), or all if there are no more.

    Tables are thinned where they are read, so what leaves a task does not grow
    with the number of tasks as it does for an ordered limit.
    """
    key = sample_key() if "text" in rows.columns else F.col("doc_id")
    return rows.where(hash_share(key, size / max(rows.count(), 1)))


def lower_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text with A-Z lower-cased (other letters keep their case)."""
    return text.lower().split()


def slices(texts: Iterable, max_size: int = 4_000_000) -> Iterator[tuple[int, list]]:
    """Cut a batch into runs of whole texts of about ``max_size`` characters or bytes.

    Yields the position of the first text and the texts, with None as an empty
    text of the batch's kind, so that working arrays stay small.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text)
        size += len(text)
        if size >= max_size:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held
