"""Packs whole corpora into training sequences of related documents.

Documents are turned into token ids and laid end to end; every ``SEQUENCE`` ids
make a sequence.  What follows a document is chosen by its words: a BM25 index
returns the documents most like the one that starts a sequence, and those not
yet used fill it, whole ones first.  A search begins with the most telling words;
what would still fit is then compared by all words.  If none fits, the best match
is cut; its rest starts the next sequence and becomes the query for what follows
there.

The index is sharded.  A task reads its documents once and packs a shard of
bounded size at a time, so nothing is shuffled and memory does not depend on
the size of a partition.  What is left at the end of a shard is cut into
sequences whose lengths are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE = 1024
#: A shard is packed once its texts have so many bytes.
SHARD_BYTES = 1 << 24
#: Bytes of text that are split into words at a time.
STRETCH_BYTES = 1 << 20
#: A search begins with so many words of a document, those that tell most about it.
QUERY_WORDS = 12
#: To go in whole, a document must be more than this part as alike as the best; others share little but common words.
ALIKE = 0.5
#: The usual constants of BM25: how soon repeats of a word stop to count, and how much length matters.
K1, B = 1.2, 0.75
#: Every document ends with this id.
END_ID = 0
#: Known words are forgotten between shards once there are so many.
KNOWN_WORDS = 1 << 20

PIECE_TYPE = "start long, ids binary, doc_tokens long, sequence_id long, offset long"

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII; it only matters next to other white space.
_WIDE = "\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WIDE_SPACE = re.compile(f"[{_WIDE}]")
_MIXED_SPACE = re.compile(f"[{_WIDE}][ \t-\r]|[ \t-\r][{_WIDE}]")


def read_tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer in a local JSON file; only byte-level BPE without normalisation will do."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    before = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space"):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    # In the file printable bytes stand for themselves, the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Words:
    """Splits texts into words, numbers these as they turn up, and keeps the token ids of each.

    A word has the space before it; other white space makes words of its own.
    Byte-level BPE never joins two words, so the ids of the words are those of
    the text, and only new words have to be encoded.  Word 0 ends a document.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        self.encoding = encoding
        self.new_line = encoding.encode_single_token(b"\n")
        self.space = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
        self.values = np.random.default_rng(11).integers(1, 1 << 63, 256, np.int64).astype(np.uint64)
        self.up = self.down = np.ones(0, np.uint64)
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self.hashes, self.places = np.zeros(1, np.uint64), np.zeros(1, np.int64)
        self.ids, self.first, self.count = np.array([END_ID], np.uint32), np.array([0]), np.array([1])

    def numbers(self, texts: list[bytes], whole: list[bool]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all ``texts``, end marks included, and how many each text has.

        Texts marked as ``whole`` are one word each.
        """
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        stops = np.cumsum([len(t) + 1 for t in texts])
        space = self.space[data]
        cut = np.zeros(len(data) + 1, bool)
        before = np.roll(space, 1)
        cut[:-1] = space & ~before                      # white space begins
        first = np.flatnonzero(~space & before)         # a word begins
        cut[first[first > 0] - 1] = True                # with the white space before it,
        cut[first[data[first - 1] != 32]] = True        # unless that is no space
        cut[0] = True
        cut[stops] = cut[stops - 1] = True
        for i in np.flatnonzero(whole):
            cut[stops[i] - len(texts[i]):stops[i] - 1] = False
        edges = np.flatnonzero(cut)
        hashes = self._hashes(data, edges)
        marks = np.searchsorted(edges, stops - 1)
        hashes[marks] = 0
        return self._numbered(hashes, data, edges), np.diff(marks, prepend=-1)

    def _hashes(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes between neighbouring ``edges``, by differences of running sums."""
        if len(data) > len(self.up):
            up, down = np.full((2, len(data)), 1, np.uint64)
            up[1:], down[1:] = self.BASE, pow(self.BASE, -1, 1 << 64)
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], out=sums[1:])
        return np.diff(sums[edges]) * self.down[edges[:-1]]

    def _numbered(self, hashes: np.ndarray, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The number of each word; words not seen before get the next ones."""
        found, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        slot = np.searchsorted(self.hashes, found)
        new = self.hashes[np.minimum(slot, len(self.hashes) - 1)] != found
        if new.any():
            raw = data.tobytes()
            self._learn([raw[edges[i]:edges[i + 1]] for i in at[new]])
            fresh = np.arange(len(self.first) - new.sum(), len(self.first))
            self.hashes = np.insert(self.hashes, slot[new], found[new])
            self.places = np.insert(self.places, slot[new], fresh)
            slot = np.searchsorted(self.hashes, found)
        return self.places[slot][which]

    def _learn(self, words: list[bytes]) -> None:
        """Add the ids of new ``words``: plain ones are encoded together, one to a line."""
        plain = [len(w.split()) == 1 for w in words]
        lines = b"".join(b"\n" + w for w, p in zip(words, plain) if p).decode()
        if self.is_whole(lines) or _WIDE_SPACE.search(lines):  # rare, so only now each word is looked at
            plain = [p and not self.is_whole(t := w.decode()) and not _WIDE_SPACE.search(t)
                     for w, p in zip(words, plain)]
            lines = b"".join(b"\n" + w for w, p in zip(words, plain) if p).decode()
        ids = self.encoding.encode_to_numpy(lines, disallowed_special=())
        breaks = np.flatnonzero(ids == self.new_line)
        first, last = np.empty((2, len(words)), np.int64)
        plain = np.array(plain)
        first[plain], last[plain] = breaks + 1, np.append(breaks, len(ids))[1:]
        others = [self.encoding.encode(words[i].decode(), allowed_special="all") for i in np.flatnonzero(~plain)]
        last[~plain] = len(ids) + np.cumsum([len(o) for o in others])
        first[~plain] = last[~plain] - [len(o) for o in others]
        self.first = np.append(self.first, len(self.ids) + first)
        self.count = np.append(self.count, last - first)
        self.ids = np.concatenate([self.ids, ids, *others]).astype(np.uint32)

    def is_whole(self, text: str) -> bool:
        """Whether ``text`` must be encoded as a whole: it holds special tokens or white space of several kinds."""
        return (any(t in text for t in self.encoding.special_tokens_set)
                or not text.isascii() and bool(_WIDE_SPACE.search(text) and _MIXED_SPACE.search(text)))

    def token_ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a row of words, and how many each word has."""
        count = self.count[numbers]
        before = np.cumsum(count) - count
        return self.ids[np.repeat(self.first[numbers] - before, count) + np.arange(count.sum())], count


_KNOWN: dict[str, Words] = {}


def known_words(encoding: tiktoken.Encoding) -> Words:
    """The words that this process has learned so far; the tasks of a worker share them."""
    if encoding.name not in _KNOWN:
        _KNOWN[encoding.name] = Words(encoding)
    words = _KNOWN[encoding.name]
    if len(words.hashes) > KNOWN_WORDS:
        words.clear()
    return words


class LexicalIndex:
    """BM25 postings over the documents of one shard, of ``length`` words each."""

    def __init__(self, words: np.ndarray, length: np.ndarray) -> None:
        self.size = len(length)
        pairs = words * self.size + np.repeat(np.arange(self.size), length)
        pairs.sort()
        edges = np.flatnonzero(np.diff(pairs, prepend=-1, append=-1))
        pairs, times = pairs[edges[:-1]], np.diff(edges)
        word = pairs // self.size
        first = np.flatnonzero(np.diff(word, prepend=-1))
        found_in = np.repeat(n := np.diff(first, append=len(word)), n)
        telling = (found_in > 1) & (word > 0)  # a word of one document finds no other, and all have the end mark
        word, times, found_in = word[telling], times[telling], found_in[telling]
        self.doc = pairs[telling] - word * self.size
        self.first = np.searchsorted(word, np.arange(word[-1] + 2 if len(word) else 1))
        rarity = np.log1p((self.size - found_in + 0.5) / (found_in + 0.5))
        self.weight = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * (length / length.mean())[self.doc]))
        # Small numbers are sorted in linear time.
        self.by_doc = np.argsort(self.doc.astype(np.min_scalar_type(self.size)), kind="stable")
        self.own_word, self.own_weight = word[self.by_doc].astype(np.int32), self.weight[self.by_doc]
        self.most = np.bincount(self.doc, self.weight, self.size)  # no document is more alike to another than this
        self.words = np.bincount(self.doc, minlength=self.size)
        self.bounds = np.cumsum([0, *self.words])
        self.asked = np.zeros(len(self.first), bool)

    def search(self, doc: int, most: int | None = None) -> np.ndarray:
        """How much every document is like ``doc`` by its ``most`` telling words, or by all; 0 without any of them."""
        own = slice(*self.bounds[doc:doc + 2])
        words, weight = self.own_word[own], self.own_weight[own]
        if most and len(words) > most:
            words = words[np.argpartition(-weight, most)[:most]]
        if not len(words):
            return np.zeros(self.size)
        postings = [slice(self.first[w], self.first[w + 1]) for w in words]
        return np.bincount(np.concatenate([self.doc[p] for p in postings]),
                           np.concatenate([self.weight[p] for p in postings]), self.size)

    def compare(self, doc: int, others: np.ndarray) -> np.ndarray:
        """How much each of the ``others`` is like ``doc`` by all words."""
        words, n = self.own_word[slice(*self.bounds[doc:doc + 2])], self.words[others]
        at = np.repeat((self.bounds[others] - np.cumsum(n) + n).astype(np.int32), n)
        at += np.arange(len(at), dtype=np.int32)
        self.asked[words] = True
        shared = np.flatnonzero(self.asked[self.own_word[at]])
        self.asked[words] = False
        owner = np.searchsorted(np.cumsum(n), shared, "right")
        return np.bincount(owner, self.own_weight[at[shared]], len(others))


def packing_order(tokens: np.ndarray, index: LexicalIndex) -> list[int]:
    """The order in which documents of so many ``tokens`` fill sequences.

    A document is cut only if, by all words of the query, no other is much like it and fits as a whole.
    """
    unused, order, used = np.ones(len(tokens), bool), [], 0

    def take(doc: int) -> None:
        nonlocal used
        unused[doc] = False
        order.append(int(doc))
        used += int(tokens[doc])

    def fill(docs: np.ndarray, alike: np.ndarray, least: float) -> None:
        """Take those of ``docs`` that fit and are more than ``least`` alike, the most alike first."""
        near = np.flatnonzero(alike > least)
        for doc in docs[near[np.argsort(-alike[near], kind="stable")]]:
            if tokens[doc] <= -used % SEQUENCE:
                take(doc)

    everything = np.arange(len(tokens))
    for seed in everything:
        if not unused[seed]:
            continue
        take(seed)
        while used % SEQUENCE:
            alike = index.search(seed, QUERY_WORDS) * unused
            if not alike.any():
                alike = index.search(seed) * unused
            if not alike.any():
                break
            fill(everything, alike, ALIKE * alike.max())
            alike *= unused
            if not used % SEQUENCE or not alike.any():
                continue
            best = alike.argmax()
            least = ALIKE * index.compare(seed, np.array([best]))[0]
            fitting = np.flatnonzero(unused & (index.most > least) & (tokens <= -used % SEQUENCE))
            if len(fitting):
                fill(fitting, index.compare(seed, fitting), least)
            if used % SEQUENCE and unused[best]:
                seed = best
                take(seed)
    return order


def sequence_starts(total: int) -> np.ndarray:
    """Where the sequences of a shard of ``total`` ids start: full ones, then powers of two."""
    rest = total % SEQUENCE
    sizes = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    full = np.arange(0, total - rest, SEQUENCE)
    return np.concatenate([full, total - rest + np.cumsum([0, *sizes])[:-1]]).astype(np.int64)


def packed_shard(keys: list, texts: list[str | None], words: Words, first_sequence: int) -> tuple[pd.DataFrame, int]:
    """The pieces of one shard, and the number of the sequence after its last."""
    raw, whole = [(t or "").encode() for t in texts], [words.is_whole(t or "") for t in texts]
    size = np.cumsum([len(t) + 1 for t in raw])
    stretches = np.flatnonzero(np.diff(size // STRETCH_BYTES, prepend=0)) + 1
    parts = [words.numbers(raw[a:b], whole[a:b]) for a, b in zip([0, *stretches], [*stretches, len(raw)]) if a < b]
    numbers, length = (np.concatenate(p) for p in zip(*parts))
    ids, count = words.token_ids(numbers)
    last = np.cumsum(np.concatenate([[0], count]))[np.cumsum(np.concatenate([[0], length]))]
    order = np.array(packing_order(np.diff(last), LexicalIndex(numbers, length)))
    tokens = np.diff(last)[order]
    doc_at, sequence_at = np.cumsum(tokens) - tokens, sequence_starts(int(last[-1]))
    at = np.union1d(doc_at, sequence_at)
    doc, sequence = np.searchsorted(doc_at, at, "right") - 1, np.searchsorted(sequence_at, at, "right") - 1
    start = at - doc_at[doc]
    first = last[order[doc]] + start
    ids = ids.astype("<u4")
    pieces = pd.DataFrame({
        "key": pd.Series([keys[i] for i in order[doc]], dtype=object), "start": start,
        "ids": [ids[a:b].tobytes() for a, b in zip(first, first + np.diff(at, append=last[-1]))],
        "doc_tokens": tokens[doc], "sequence_id": first_sequence + sequence, "offset": at - sequence_at[sequence]})
    return pieces, first_sequence + len(sequence_at)


def pack_documents(docs: DataFrame, tokenizer: tiktoken.Encoding, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: (``key``, start, ids, doc_tokens, sequence_id, offset).

    ``ids`` are unsigned 32-bit numbers, the lowest byte first.  They stand at
    ``offset`` of the sequence and, from ``start`` on, in their document, which
    has ``doc_tokens`` ids with the end mark.  Every id of every document lies
    in exactly one piece; a missing or empty text is an end mark alone.
    Repeated rows and repeated or missing keys are documents of their own.
    Sequences depend on how the rows are spread over partitions.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 33
        keys, texts, size = [], [], 0
        for batch in batches:
            for name, value in zip(batch["key"], batch["text"]):
                keys.append(name)
                texts.append(value)
                size += len(value or "")
                if size >= SHARD_BYTES:
                    pieces, sequence = packed_shard(keys, texts, known_words(tokenizer), sequence)
                    yield pieces
                    keys, texts, size = [], [], 0
        if keys:
            yield packed_shard(keys, texts, known_words(tokenizer), sequence)[0]

    kind = docs.schema[key].dataType.simpleString()
    # As text, so that pandas cannot turn whole numbers with gaps into floating ones.
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(pack, f"key string, {PIECE_TYPE}").select(
        F.col("key").cast(kind).alias(key), "start", "ids", "doc_tokens", "sequence_id", "offset")


def packing_report(docs: DataFrame, tokenizer: tiktoken.Encoding) -> DataFrame:
    """Every piece with its length and a checksum in place of its ids."""
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
