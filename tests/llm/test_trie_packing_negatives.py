"""Shared openings, packed sequences and hard negatives against plain Python.

All chats, texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import hard_negatives, packing, prefix_trie

CHAT = "conv_id long, turns array<struct<role:string,text:string>>, node string, members int"


def plain_trie(chats):
    """(conv_id, depth, parent, n_convs, n_children, n_leaves, saved, digest) of every node."""
    nodes = defaultdict(list)
    for i, turns in chats:
        said = tuple((r or "", t or "") for r, t in turns or ())
        for d in range(len(said) + 1):
            nodes[said[:d]].append((i, d == len(said)))
    out = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in nodes)]
        ends = ",".join(str(i) for i, last in sorted(members) if last)
        out.add((min(members)[0], len(path), min(nodes[path[:-1]])[0] if path else None, len(members),
                 sum(len(p) == len(path) + 1 for p in below), len(leaves),
                 sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [3, 4096])
def test_trie_equals_plain_python(spark, monkeypatch, shard):
    rng = random.Random(1)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a", "bé", "", None]))
    chats = [(i * 7, [turn() for _ in range(rng.randrange(5))]) for i in range(60)]
    common = [("user", "hello"), ("assistant", "hi")]
    chats += [(10 ** 15 + i, common) for i in range(40)] + [(5000, None), (5001, common * 60), (-4, [("user", "x" * 9000)])]
    monkeypatch.setattr(prefix_trie, "SHARD_CHATS", shard)
    table = spark.createDataFrame([(*c, "x", 1) for c in [*chats, (None, common)]], CHAT).repartition(5)
    got = [tuple(r) for r in prefix_trie.prefix_trie(table).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(chats)
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_words_have_the_ids_of_whole_texts(tokenizer_path):
    words, whole = packing.Words(packing.read_tokenizer(tokenizer_path)), Tokenizer.from_file(tokenizer_path)
    rng = random.Random(2)
    bits = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u3000", "\0", "a", "B", "é", "中", "1", "²", "'s", "'ll",
            ".", "!?", "<|endoftext|>", "\u200b", "😀", "don't", "word"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(14))) for _ in range(5000)]
    numbers, length = words.numbers([t.encode() for t in texts], [words.is_whole(t) for t in texts])
    for text, own in zip(texts, np.split(numbers, np.cumsum(length)[:-1])):
        assert words.token_ids(own)[0].tolist() == [*whole.encode(text, add_special_tokens=False).ids, packing.END_ID]


def test_a_search_finds_documents_by_all_their_words():
    # The first text says twelve words twice, which tell most about it, and twenty others once; word 0 ends a text.
    often, once = list(range(1, 13)), list(range(13, 33))
    docs = [[*often, *often, *once, 0], [*often, 0], [*once, 0], [90, 91, 0]]
    index = packing.LexicalIndex(np.concatenate(docs), np.array([len(d) for d in docs]))
    assert packing.packing_order(np.array([900, 800, 70, 54]), index) == [0, 2, 1, 3]


def test_packing_uses_every_id_once(spark, tokenizer_path, monkeypatch):
    rng = random.Random(3)
    topics = [[f"{a}{b}" for b in ("ra", "mi", "so", "tel")] for a in ("bor", "kin", "vas", "lum", "zed")]
    texts = [" ".join(rng.choices(topics[i % 5] + ["the", "of"], k=rng.randrange(20, 300))) for i in range(300)]
    texts += [None, "", "", "x y " * 9000, "é" * 5000, *texts[:40]]
    docs = spark.createDataFrame([(i % 330, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, start string, offset int").coalesce(2)
    monkeypatch.setattr(packing, "SHARD_BYTES", 200_000)
    pieces = packing.pack_documents(docs, packing.read_tokenizer(tokenizer_path)).collect()
    whole = Tokenizer.from_file(tokenizer_path)
    want = sorted((i % 330, [*whole.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in enumerate(texts))
    have, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        have[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, len(ids), p.doc_id))
    assert sorted(x for own in have.values() for _, ids, _ in own for x in ids) == sorted(x for _, ids in want for x in ids)
    for i in range(len(texts) - 330, 330):  # ids that are not repeated
        at, all_ids = 0, []
        for start, ids, total in sorted(have[i]):
            assert start == at
            at, all_ids = at + len(ids), all_ids + ids
        assert at == total and all_ids == want[[k for k, _ in want].index(i)][1]
    short = 0
    for parts in sequences.values():
        at = 0
        for offset, n, _ in sorted(parts):
            assert offset == at and n > 0
            at += n
        assert at <= packing.SEQUENCE and at.bit_count() == 1
        short += at < packing.SEQUENCE
    assert short < len(sequences) / 4
    # Texts of one topic end up together far more often than one time in five.
    mates = [(a[2], b[2]) for parts in sequences.values() for a, b in zip(sorted(parts), sorted(parts)[1:])
             if a[2] < 300 and b[2] < 300]
    assert sum(a % 5 == b % 5 for a, b in mates) > 0.7 * len(mates)


def test_packing_report_has_checksums(spark, tokenizer_path):
    tokenizer = packing.read_tokenizer(tokenizer_path)
    docs = spark.createDataFrame([(1, None), (2, "one two"), (None, "one two")], "doc_id long, text string").coalesce(1)
    rows = packing.packing_report(docs, tokenizer).collect()
    assert {r.doc_id: (r.length, r.ids_crc32) for r in rows}[1] == (1, zlib.crc32(bytes(4)))
    assert sum(r.length for r in rows) == 7 and len(rows) >= 3
    assert packing.packing_report(docs.limit(0), tokenizer).count() == 0


def plain_negatives(rows, is_anchor):
    kept = [(i, c, [int(np.floor(x * 256)) for x in v]) for i, c, v in rows if i is not None and c is not None
            and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, of, q in kept:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, c) for i, c, v in kept if i != a and len(v) == len(q))
        for s, p, _ in [r for r in scored if r[2] == of][:5]:
            window = [r for r in scored if r[2] != of and 50 * -s <= 100 * -r[0] <= 95 * -s]
            out |= {(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(window[:3], 1)}
    return out


@pytest.mark.parametrize("tile, least", [(4, 40), (256, 1 << 13)])
def test_negatives_equal_all_pairs(spark, monkeypatch, tile, least):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.2, (4, 6))
    rows = [(i, i % 4, (centres[i % 4] + rng.normal(0, 0.3, 6)).tolist()) for i in range(300)]
    rows += [(1000 + i, i % 2, [0.25] * 6) for i in range(80)]  # equal scores
    rows += [(2000, None, [0.1] * 6), (2001, 1, None), (2002, 1, [0.1, None] * 3), (2003, 2, [float("nan")] * 6),
             (2004, 2, [float("inf")] * 6), (2005, 3, [0.5, 0.5]), (2010, 2, [0.5, 0.4]), (None, 1, [0.1] * 6), (2020, 1, [])]
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
    monkeypatch.setattr(hard_negatives, "FANOUT", 3)
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", least)
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("shard", F.lit("x"))
    anchor = F.pmod("vec_id", F.lit(10)) == 0
    got = [tuple(r) for r in hard_negatives.hard_negatives(table.union(table.limit(50)), anchor).collect()]
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    assert want and len(got) == len(want) and set(got) == want
    assert hard_negatives.hard_negatives(table.limit(0), anchor).count() == 0
