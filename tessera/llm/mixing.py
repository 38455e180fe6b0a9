"""Interleaves sources so that every stretch of the corpus follows target weights.

Rows are dealt out in blocks.  In the ideal mix all sources advance at once and
split every slot by their shares; what a source no longer needs once it is used
up goes to the others by theirs.  A block is due in the slots that the ideal
mix works on it, the windows of proportionate-fair (Pfair) scheduling.  Filling
each slot with the released block of the earliest deadline meets all deadlines,
so at no point is a source a whole block ahead of its share or behind it.

Shares are whole numbers of blocks per period.  As long as no source runs out,
the windows repeat with the period, so one period is laid out and repeated.
What has to be laid out depends on the sources and never on the rows.

With very many sources the heaviest keep a schedule of their own.  The others
are scheduled in groups that run out at about the same time, and the blocks of
a group are dealt out in the order in which the ideal mix comes to them.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Callable, Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.rank import exact_rank, hash_bucket, seeded_hash, with_slices

BLOCK_ROWS = 16
PERIOD_BLOCKS = 1000
#: More sources than this are scheduled in groups, all but the heaviest.
MAX_SOURCES = 1000
HEAVIEST = 64

STARTS_TYPE = "_group string, _starts array<long>"
PHASES_TYPE = ("_group string, _phase int, _first_block long, _per_period long, _first_slot long, "
               "_period_slots long, _slots array<int>")


def quanta(weights: Mapping[str, float], period: int = PERIOD_BLOCKS) -> dict[str, int]:
    """Blocks per period for each weight: its share rounded, one at least."""
    total = sum(weights.values())
    return {k: max(1, round(period * w / total)) for k, w in weights.items()}


class Turn(NamedTuple):
    """A time of the ideal mix in which no source runs out, and the source that runs out at its end."""

    blocks: int
    share: int
    used_up: int  # blocks of the sources that ran out before
    period: int   # shares of the sources that are left


def ideal_turns(blocks: Mapping[str, int], shares: Mapping[str, int]) -> list[Turn]:
    """The turns of the ideal mix, in order."""
    turns, used_up, period = [], 0, sum(shares[k] for k in blocks)
    for k in sorted(blocks, key=lambda k: Fraction(blocks[k], shares[k])):
        turns.append(Turn(blocks[k], shares[k], used_up, period))
        used_up += blocks[k]
        period -= shares[k]
    return turns


def due_slots(turns: list[Turn], share: int, block: int) -> tuple[int, int]:
    """The slot in which the ideal mix starts a block of a source, and the one before which it ends it."""

    def reached(i: int) -> int:
        turn = turns[bisect_left(turns, True, key=lambda t: i * t.share <= share * t.blocks)]
        return turn.used_up * share + turn.period * i

    return reached(block) // share, -(-reached(block + 1) // share)


def deal(due: Callable[[str, int], tuple[int, int]], blocks: Mapping[str, int], given: Mapping[str, int],
         first_slot: int, length: int) -> dict[str, list[int]]:
    """The slots of each source in a stretch, by earliest deadline among released blocks.

    ``given`` is how many blocks of each source lie before the stretch.
    """
    waiting = [(*due(k, i), k, i) for k, i in given.items() if i < blocks[k]]
    heapq.heapify(waiting)
    ready: list[tuple[int, str]] = []
    slots: dict[str, list[int]] = {k: [] for k in given}
    for slot in range(length):
        while waiting and waiting[0][0] <= first_slot + slot:
            _, deadline, key, i = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, key))
            if i + 1 < blocks[key]:
                heapq.heappush(waiting, (*due(key, i + 1), key, i + 1))
        slots[heapq.heappop(ready)[1]].append(slot)
    return slots


def lay_out(blocks: Mapping[str, int], shares: Mapping[str, int]) -> dict[str, list[tuple]]:
    """The phases of each source: from which block on which slots of which period are its own.

    ``blocks`` is how many blocks each source has.  A period that gives every
    source its share ends as it began, so it is repeated until a block is due
    after the next source has run out.
    """
    blocks = {k: n for k, n in blocks.items() if n > 0}
    turns, total = ideal_turns(blocks, shares), sum(blocks.values())
    due = lambda k, i: due_slots(turns, shares[k], i)
    given = dict.fromkeys(blocks, 0)
    phases: dict[str, list[tuple]] = {k: [] for k in blocks}
    first_slot = 0
    while first_slot < total:
        turn = next(t for t in turns if (first_slot - t.used_up) * t.share < t.period * t.blocks)
        length, times = min(turn.period, total - first_slot), 1
        slots = {k: s for k, s in deal(due, blocks, given, first_slot, length).items() if s}
        if length == turn.period and all(len(s) == shares[k] for k, s in slots.items()):
            steady = turn.used_up + turn.period * (turn.blocks - turn.share) // turn.share
            times = max(1, (steady - first_slot) // length)
        for k, s in slots.items():
            phases[k].append((given[k], len(s), first_slot, length, s))
            given[k] += times * len(s)
        first_slot += times * length
    return phases


def with_groups(sources: DataFrame) -> DataFrame:
    """``sources`` with ``_group``: the heaviest alone, the others with those that run out at about the same time."""
    heaviest = [r[0] for r in sources.orderBy(F.desc("_weight"), "_source").limit(HEAVIEST).collect()]
    ends = with_slices(sources.withColumn("_end", F.col("_blocks") / F.col("_weight")), "_end", "_slice")
    return ends.withColumn("_group", F.when(F.col("_source").isin(heaviest), F.col("_source")).otherwise(
        F.concat(F.lit("#"), F.col("_slice").cast("string")))).drop("_end", "_slice")


def with_turns(ranked: DataFrame, sources: DataFrame, block_rows: int, seed: int) -> DataFrame:
    """``ranked`` with the group of each row's source and ``_turn``, the place of its block in the group.

    Sources start at a random part of their first block, so that those of equal
    weight do not all come at once.
    """
    offset = F.pmod(seeded_hash(seed, "_source"), F.lit(1 << 20)) / (1 << 20)
    blocks = (ranked.filter(F.pmod("_rank", F.lit(block_rows)) == 0).select("_source", "_block")
              .join(sources.select("_source", "_group", "_weight"), "_source")
              .withColumn("_due", (F.col("_block") + offset) / F.col("_weight")))
    blocks = with_slices(blocks, "_due", "_slice")
    turns = exact_rank(blocks, ["_due", "_source", "_block"], F.col("_slice"), ["_group"], out="_turn")
    return ranked.join(turns.select("_source", "_block", "_group", "_turn"), ["_source", "_block"])


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, key: str = "doc_id",
                source: str = "source", block_rows: int = BLOCK_ROWS, seed: int = 0) -> DataFrame:
    """``docs`` with ``slot``, the block of the corpus a row belongs to, and ``position``.

    Every row is kept and used once.  Sorted by ``position``, the rows of each
    source come in seeded random order, and their share of the blocks follows
    ``weights`` as long as the source lasts.  Without weights a source counts
    by the square root of its rows, which lifts small sources; a source that
    ``weights`` does not name gets the smallest weight given.  A missing
    source is a source of its own, named None.  Existing columns of the names
    ``slot`` and ``position`` are replaced.
    """
    spark = docs.sparkSession
    name = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    docs = docs.drop("slot", "position").withColumn("_source", name).withColumn(
        "_order", seeded_hash(seed, key))
    counts, weight = docs.groupBy("_source").count(), F.sqrt("count")
    if weights is not None:
        given = [("" if k is None else f"={k}", float(w)) for k, w in weights.items()]
        least = min((w for _, w in given), default=0)
        if least <= 0:
            raise ValueError("weights must be positive")
        counts = counts.join(F.broadcast(spark.createDataFrame(given, "_source string, _given double")),
                             "_source", "left")
        weight = F.coalesce("_given", F.lit(least))
    sources = counts.select("_source", F.ceil(F.col("count") / block_rows).alias("_blocks"), weight.alias("_weight"))
    rows = sources.limit(MAX_SOURCES + 1).collect()
    many = len(rows) > MAX_SOURCES
    if many:
        sources = with_groups(sources)
        rows = sources.groupBy("_group").agg(F.sum("_blocks"), F.sum("_weight")).collect()
    plan = lay_out({k: n for k, n, _ in rows}, quanta({k: w for k, _, w in rows}) if rows else {})
    starts = spark.createDataFrame([(k, [p[0] for p in phases]) for k, phases in plan.items()], STARTS_TYPE)
    phases = spark.createDataFrame([(k, i, *p) for k, phases in plan.items() for i, p in enumerate(phases, 1)],
                                   PHASES_TYPE)

    ranked = exact_rank(docs, ["_order", key], hash_bucket("_order"), ["_source"], out="_rank").withColumn(
        "_block", F.floor(F.col("_rank") / block_rows))
    ranked = (with_turns(ranked, sources, block_rows, seed) if many
              else ranked.withColumns({"_group": F.col("_source"), "_turn": F.col("_block")}))
    since: Column = F.col("_turn") - F.col("_first_block")
    slot = (F.col("_first_slot") + F.floor(since / F.col("_per_period")) * F.col("_period_slots")
            + F.get("_slots", F.pmod(since, F.col("_per_period")).cast("int")))
    return (ranked.join(F.broadcast(starts), "_group")
            .withColumn("_phase", F.size(F.filter("_starts", lambda first: first <= F.col("_turn"))))
            .join(F.broadcast(phases), ["_group", "_phase"])
            .withColumn("slot", slot.cast("long"))
            .withColumn("position", F.col("slot") * block_rows + F.pmod(F.col("_rank"), F.lit(block_rows)))
            .select(*docs.drop("_source", "_order").columns, "slot", "position"))
