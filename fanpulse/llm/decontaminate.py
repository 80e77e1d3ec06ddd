"""Benchmark decontamination by pigeonhole edit matching.

A benchmark item counts as found in a document when some stretch of the document
is within the item's error budget in edit distance.  An item with a budget of k
edits is split into k + 1 pieces: every match leaves at least one piece untouched,
so exact hits of pieces, found for all items in one pass over a text, give all
candidate places.  Myers' bit-parallel algorithm then measures the distance there.
Letter case, punctuation and white space are evened out on both sides first.
Short items have to stand in a document as they are, between word borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.session import materialize

# Edits allowed per character of an item.
ERROR_RATE = 0.05
# Characters of benchmark items that one finder searches for, and finders that a task holds at a time.
BLOCK_CHARS = 2_000_000
BLOCKS_AT_ONCE = 4
# Normalised items shorter than this are found without edits only.
SHORT_ITEM = 25
# Short items of fewer words may stand in ordinary prose by chance.
TELLING_WORDS = 4
FOUND_ITEMS = "array<struct<item_id:long,distance:int,may_be_chance:boolean>>"

_EVEN = bytes.maketrans(b"".join(bytes([c]) for c in range(128) if not chr(c).isalnum()),
                        b" " * sum(not chr(c).isalnum() for c in range(128)))


def normalise(text: str) -> str:
    """Lower case, with every run of ASCII punctuation and white space as one space."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_EVEN).split()).decode()


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """Split an item into budget + 1 pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_distance(item: str, text: str, masks: dict[str, int] | None = None) -> tuple[int, int]:
    """The lowest edit distance of ``item`` to any stretch of ``text``, and where that stretch ends.

    One machine word per text character holds a whole column of the distance
    table as vertical differences (Myers); the item's last row is followed.
    """
    masks = masks or char_masks(item)
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = full, 0, len(item)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        rises, falls = minus | ~(diagonal | plus) & full, plus & diagonal
        distance += bool(rises & top) - bool(falls & top)
        # A stretch may begin anywhere, so the first row of the table stays zero.
        rises, falls = rises << 1 & full, falls << 1 & full
        plus, minus = falls | ~(diagonal | rises) & full, rises & diagonal
        best = min(best, (distance, end))
    return best


def char_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    return masks


def _runs(starts: list[int], width: int) -> Iterator[tuple[int, int]]:
    """First and last of each run of sorted numbers that spans at most ``width``."""
    first = last = starts[0]
    for start in starts[1:]:
        if start > first + width:
            yield first, last
            first = start
        last = start
    yield first, last


class ItemFinder:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        # A short item's word borders are part of it.
        self.items = [(item_id, text, int(len(text) * error_rate), char_masks(text)) if len(text) >= SHORT_ITEM
                      else (item_id, f" {text} ", 0, {}) for item_id, text in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget, _) in enumerate(self.items):
            for offset, piece in pieces(text, budget):
                found.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, bool]]:
        """(item_id, edit distance, may be chance) of every item within its budget somewhere in the text."""
        text = f" {normalise(text)} "
        begins: dict[int, set[int]] = {}
        for end, (size, places) in self.automaton.iter(text):
            for number, offset in places:
                begins.setdefault(number, set()).add(end + 1 - size - offset)
        out = []
        for number, starts in begins.items():
            item_id, item, budget, masks = self.items[number]
            distance = budget + 1
            for first, last in _runs(sorted(starts), 2 * budget):
                if any(text.startswith(item, start) for start in {max(first, 0), max(last, 0)}):
                    distance = 0
                if distance:
                    window = text[max(0, first - budget):last + len(item) + budget]
                    distance = min(distance, best_distance(item, window, masks)[0])
            if distance <= budget:
                out.append((item_id, distance, len(item) < SHORT_ITEM + 2 and len(item.split()) < TELLING_WORDS))
        return out


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Normalised items with their ids, in blocks of bounded size, read one after the other."""
    block, size = [], 0
    rows = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        item = normalise(row["text"])
        if block and size + len(item) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        if item:
            block.append((row["item_id"], item))
            size += len(item)
    if block:
        yield block


def _search(items: Broadcast, error_rate: float):
    """The function that finds one block of items in a column of texts."""
    @F.pandas_udf(FOUND_ITEMS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(items.value, error_rate)
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "distance", "may_be_chance"), found)) for found in finder.find(text)]
                             for text in texts], dtype=object)
    return search


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Add ``benchmark_items`` to every document: the items that its whole text holds.

    ``docs`` has a text column, ``benchmark`` item_id and text.  Each entry is
    (item_id, distance, may_be_chance), an edit distance within the item's budget.  Items of
    under 25 normalised characters count where they stand unchanged between word borders;
    ``may_be_chance`` marks those of one to three words, which clean prose may hold too.
    Items are searched for in blocks of bounded size.  With more than a few blocks, documents are
    written with what was found so far, and tasks never hold more than those few.
    NULL texts hold nothing; items without letters or digits are not searched for.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    docs = docs.withColumn("benchmark_items", F.array().cast(FOUND_ITEMS))
    blocks, text = _item_blocks(benchmark), F.coalesce("text", F.lit(""))
    held = list(islice(blocks, BLOCKS_AT_ONCE))
    while held:
        docs = docs.withColumn("benchmark_items", F.concat(
            "benchmark_items", *[_search(broadcast(block), error_rate)(text) for block in held]))
        held = list(islice(blocks, BLOCKS_AT_ONCE))
        if held:
            docs = materialize(docs)
    return docs


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Every document that holds a benchmark item: doc_id, item_id, distance and may_be_chance.

    See ``with_benchmark_items``.  Equal rows are reported once.
    """
    return (with_benchmark_items(docs.select("doc_id", "text"), benchmark, error_rate)
            .select("doc_id", F.inline("benchmark_items")).distinct())
