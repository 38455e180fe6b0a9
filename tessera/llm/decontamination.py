"""Finds benchmark items in documents, whole or slightly edited.

An item may differ from its copy in a document by a budget of k edits, a share
of its length.  Cut into k + 1 pieces, at least one piece survives k edits
untouched (pigeonhole), so exact hits of pieces give every possible place.
One pass of an Aho-Corasick automaton finds the pieces of all items at once,
and Myers' bit-parallel edit distance, which handles a whole column of the
alignment in a few integer operations, verifies the places.

Texts are compared in lower case with every run of spaces as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.08
#: Characters of test items that are sent to every task at a time.
BLOCK_CHARS = 8_000_000

MATCHES_TYPE = "array<struct<item_id: long, distance: int>>"


def normalized(text: str | None) -> str:
    return " ".join(text.lower().split()) if text else ""


@dataclass
class Item:
    """A test item with its edit budget and the bit masks that Myers' algorithm needs."""

    item_id: int | None
    text: str
    budget: int
    masks: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for i, char in enumerate(self.text):
            self.masks[char] = self.masks.get(char, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """``budget`` + 1 pieces of equal length (within one character) that cover the item."""
        cuts = [i * len(self.text) // (self.budget + 1) for i in range(self.budget + 2)]
        for start, end in zip(cuts, cuts[1:]):
            yield start, self.text[start:end]

    def distance(self, text: str) -> int:
        """Fewest edits between the whole item and any part of ``text``.

        Bit i of ``up`` (``down``) says that the distance grows (falls) from
        row i to row i + 1 of the current column of the alignment table.
        """
        full, last = (1 << len(self.text)) - 1, 1 << len(self.text) - 1
        up, down, now = full, 0, len(self.text)
        best = now
        for char in text:
            same = self.masks.get(char, 0)
            diagonal = (((same & up) + up) ^ up) | same | down
            right_up = down | (full & ~(diagonal | up))
            right_down = up & diagonal
            now += bool(right_up & last) - bool(right_down & last)
            best = min(best, now)
            right_up, right_down = right_up << 1 & full, right_down << 1 & full
            up = right_down | (full & ~(diagonal | right_up))
            down = right_up & diagonal
        return best


def build_items(rows: list[tuple[int | None, str | None]], error_rate: float = ERROR_RATE) -> list[Item]:
    """Items with text, each with the budget for its length."""
    texts = [(i, normalized(t)) for i, t in rows]
    return [Item(i, t, math.floor(len(t) * error_rate)) for i, t in texts if t]


class Matcher:
    """Searches texts for all items of a block."""

    def __init__(self, items: list[Item]) -> None:
        places: dict[str, list[tuple[Item, int]]] = {}
        for item in items:
            for start, piece in item.pieces():
                places.setdefault(piece, []).append((item, start + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in places.items():
            self.automaton.add_word(piece, uses)
        if places:
            self.automaton.make_automaton()
        self.empty = not places

    def matches(self, text: str | None) -> list[tuple[int | None, int]]:
        """(item_id, distance) of every item that the text holds within the item's budget."""
        text = normalized(text)
        if self.empty or not text:
            return []
        windows: dict[int, tuple[Item, list[list[int]]]] = {}
        for last, uses in self.automaton.iter(text):
            for item, offset in uses:
                start = last + 1 - offset - item.budget
                end = start + len(item.text) + 2 * item.budget
                merged = windows.setdefault(id(item), (item, []))[1]
                if merged and merged[-1][0] <= start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
        found = []
        for item, merged in windows.values():
            best = min(item.distance(text[max(0, s):e]) for s, e in merged)
            if best <= item.budget:
                found.append((item.item_id, best))
        return sorted(found, key=lambda m: (m[0] is None, m[0] or 0, m[1]))


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[int | None, str | None]]]:
    """The test items in blocks of bounded size, so that a large benchmark only takes more passes."""
    rows = benchmark.select(F.col(item).cast("long").alias("i"), F.col(text).alias("t"))
    chars = rows.agg(F.sum(F.length("t"))).first()[0] or 0
    n = -(-chars // BLOCK_CHARS)
    for block in range(n):
        yield [tuple(r) for r in rows.filter(F.pmod(F.xxhash64("i", "t"), F.lit(n)) == block).collect()]


def _matches(text: str | Column, rows: list[tuple[int | None, str | None]], error_rate: float) -> Column:

    @F.pandas_udf(MATCHES_TYPE)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(build_items(rows, error_rate))
        for texts in batches:
            yield pd.Series([[{"item_id": i, "distance": d} for i, d in matcher.matches(t)]
                             for t in texts], dtype=object)

    return search(text)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text",
                      error_rate: float = ERROR_RATE) -> DataFrame:
    """(``key``, item_id, distance) for every document row and test item that it holds.

    Items without text match nothing, and neither do missing texts.  Items
    without an id are searched like all others and reported with a missing one.
    Repeated items and repeated documents are reported as often as they occur.
    """
    found = None
    for rows in _blocks(benchmark, item, item_text):
        part = (docs.select(key, _matches(text, rows, error_rate).alias("m"))
                .select(key, F.explode("m").alias("m")).select(key, "m.*"))
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.select(key, F.lit(0).cast("long").alias("item_id"),
                            F.lit(0).alias("distance")).filter(F.lit(False))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      item: str = "item_id", item_text: str = "text",
                      error_rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` without those that hold a test item; documents without text stay."""
    for rows in _blocks(benchmark, item, item_text):
        docs = docs.filter(F.size(_matches(text, rows, error_rate)) == 0)
    return docs
