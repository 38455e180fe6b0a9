"""The tree of shared openings of conversations.

Conversations that start with the same turns share a path from the root; every
distinct opening is a node.  The tree shows what a corpus repeats and how much
a prefix cache would save.

Conversations are cut into shards of neighbouring ids.  In a shard, each pair
of a position and a turn has a bitmap of the conversations that hold it there.
Depth first, the bitmap of a node is intersected with those of the next
position, which yields its children, how many conversations each has, and which
end there.  Nodes of the same opening are then matched across shards by a hash
of their path.  What is summed over subtrees is counted only in the shard of a
node's smallest conversation, so the sums of all shards add up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.rows import batches_of, rows_of
from tessera.session import checkpoint_root

#: Conversations of a shard, and so the bits of a bitmap.
SHARD_CHATS = 4096

SHARD_TYPE = ("shard long, place long, depth long, node binary, members long, first_id long, last_bytes long, "
              "children long, ends string, first_end long")
PART_TYPE = ("node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
             "n_leaves long, saved_tokens long, ends string, first_end long")
NODE_TYPE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
             "saved_tokens long, ends_sha256 string")


def set_bits(bits: int) -> Iterator[int]:
    """Which bits of ``bits`` are set, the lowest first."""
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(chats: list[tuple[int, list[bytes], list[int]]]) -> Iterator[tuple]:
    """The nodes of some conversations, each before its children.

    A conversation is its id with a digest and the size in bytes of every turn;
    they come in order of their ids.
    """
    having: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for i, (_, turns, _) in enumerate(chats):
        ending[len(turns)] |= 1 << i
        for position, turn in enumerate(turns):
            having[position, turn] |= 1 << i
    stack = [(0, b"", (1 << len(chats)) - 1)]
    while stack:
        depth, path, members = stack.pop()
        first = (members & -members).bit_length() - 1
        ends = members & ending[depth]
        rest, children = members ^ ends, []
        while rest:
            turn = chats[(rest & -rest).bit_length() - 1][1][depth]
            child = rest & having[depth, turn]
            rest ^= child
            children.append((depth + 1, blake2b(path + turn, digest_size=16).digest(), child))
        ids = [chats[i][0] for i in set_bits(ends)]
        yield (depth, path, members.bit_count(), chats[first][0], chats[first][2][depth - 1] if depth else 0,
               len(children), ",".join(map(str, ids)), ids[0] if ids else None)
        stack += reversed(children)


def with_ancestors(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Adds to the nodes of a shard, each before its children, their parent's id and the sums over their subtree.

    Nodes that belong to another shard count nothing here.
    """
    path: list[list] = []  # of the node in hand and those above it

    def closed(depth: int) -> Iterator[tuple]:
        while len(path) > depth:
            done = path.pop()
            if path:
                path[-1][6] += done[6]
                path[-1][7] += done[7]
            yield tuple(done)

    for depth, node, conv_id, n_convs, last_bytes, own, leaf, ends, first_end in rows:
        yield from closed(depth)
        if path:
            path[-1][5] += own
        path.append([node, conv_id, depth, path[-1][1] if path else None, n_convs, 0, own * leaf,
                     own * (n_convs - 1) * last_bytes, ends, first_end])
    yield from closed(0)


def merged(parts: Iterable[tuple]) -> tuple:
    """One node from its ``parts`` in all shards, in order of the conversations that end there."""
    digest, sums, comma = sha256(), [0, 0, 0], b""
    for part in parts:
        sums = [a + b for a, b in zip(sums, part[5:8])]
        if part[8]:
            digest.update(comma + part[8].encode())
            comma = b","
    return (*part[1:5], *sums, digest.hexdigest())


def prefix_trie(chats: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per node of the tree of openings.

    ``chats`` has one row per conversation, with ``turns`` an array of (role,
    text).  A node is the first ``depth`` turns of its members; the root, of
    depth 0, has all conversations, those without turns included.  ``conv_id``
    is the smallest member and ``parent_conv_id`` that of the parent.
    ``saved_tokens`` adds up, over the node and all below it, the bytes of the
    last text for every member but one.  ``ends_sha256`` is the digest of the
    ids of the members that end at the node, ascending and joined by commas.

    Missing roles and texts count as empty.  Conversations without an id take
    no part, and those that repeat an id count as often as they come.  No
    conversations give no nodes.
    """
    checkpoint_root(chats.sparkSession)
    said = F.coalesce(F.col(turns), F.array())
    role, text = (lambda t, n=name: F.coalesce(t[n], F.lit("")) for name in ("role", "text"))
    digest = lambda t: F.unhex(F.sha2(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256))
    listed = chats.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.transform(said, digest).alias("turns"),
        F.transform(said, lambda t: F.octet_length(text(t)).cast("long")).alias("sizes"))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        return batches_of(((first + n, place, *node) for n, some in enumerate(batched(rows_of(batches), SHARD_CHATS))
                           for place, node in enumerate(shard_nodes(list(some)))), SHARD_TYPE)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of((part for _, rows in groupby(rows_of(batches), lambda r: r[0])
                           for part in with_ancestors(r[2:] for r in rows)), PART_TYPE)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of((merged(parts) for _, parts in groupby(rows_of(batches), lambda r: r[0])), NODE_TYPE)

    found = listed.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(nodes, SHARD_TYPE).checkpoint()
    # A node has a row in each shard at most.
    same = Window.partitionBy("node")
    owner = F.min(F.struct("first_id", "shard")).over(same)
    known = found.select(
        "shard", "place", "depth", "node", owner["first_id"].alias("conv_id"), F.sum("members").over(same).alias("n_convs"),
        "last_bytes", (owner["shard"] == F.col("shard")).cast("long").alias("own"),
        (F.max("children").over(same) == 0).cast("long").alias("leaf"), "ends", "first_end")
    parts = known.repartition("shard").sortWithinPartitions("shard", "place").mapInArrow(summed, PART_TYPE)
    return parts.repartition("node").sortWithinPartitions("node", "first_end").mapInArrow(joined, NODE_TYPE)
