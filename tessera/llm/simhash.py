"""Near-duplicate detection by SimHash and multi-index hashing.

A text's fingerprint has 64 bits, each set when more than half of the text's
hashed word shingles have it set: similar texts differ in few bits.  To find
all fingerprints within two bits of each other, a fingerprint is cut into
segments and entered in the index under every value of the small Hamming ball
(radius one) around each segment, the other segments kept.  Two fingerprints
two bits apart meet where each has moved half the way.

A slot can hold at most 65 different fingerprints, the ball around its own
value, however many near copies a corpus has: no slot is hot and no group is
compared pair by pair.  Equal fingerprints are folded into one entry before.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import utf8_words
from tessera.session import checkpoint_root

SHINGLE = 3
SEED = 42
MAX_BITS = 2
SEGMENTS = 4


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of one text as an unsigned number; zero without words.

    Only A to Z are lower-cased.  A text of fewer words than a shingle is one
    shingle of all its words.
    """
    words = [w.lower() for w in utf8_words(text)]
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for w in words:
        at += len(w) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends)]
    ends = ends[shingle - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends)], "<u8")
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = (2 * votes > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """(``key``, fingerprint) for every document; the fingerprint is a signed long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(key, fingerprint(text).alias("fingerprint"))


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``MAX_BITS`` apart.

    ``prints`` has one row per distinct ``fingerprint``.  Within a slot
    everything links to the smallest fingerprint, once the complete distance is
    verified; that connects what all pairs would.
    """
    width = 64 // SEGMENTS
    flips = F.lit(np.array([0, *(1 << (s * width + i) for s in range(SEGMENTS) for i in range(width))],
                           np.uint64).view(np.int64))
    entries = (prints.select("fingerprint", F.explode(flips).alias("flip"))
               .select(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("slot"), "flip"))
    # Few entries share a slot, so they are not combined before the shuffle.  A fingerprint is
    # its slot with one bit flipped, so one number of 64 bits holds all fingerprints of a slot.
    slots = (entries.repartition("slot").groupBy("slot")
             .agg(F.bit_or("flip").alias("flips"), F.max(F.col("flip") == 0).alias("own"))
             .filter(F.bit_count("flips") + F.col("own").cast("int") > 1))
    met = slots.select(F.transform(
        F.filter(flips, lambda f: F.when(f == 0, F.col("own")).otherwise(F.col("flips").bitwiseAND(f) != 0)),
        lambda f: F.col("slot").bitwiseXOR(f)).alias("met"))
    return (met.select(F.explode("met").alias("a"), F.array_min("met").alias("b"))
            .filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)))


def grouped(marked: DataFrame, row: str) -> DataFrame:
    """(fingerprint, first): the smallest ``row`` among all fingerprints that can be reached from each.

    ``marked`` has a row per document with its ``fingerprint``.
    """
    prints = marked.groupBy("fingerprint").agg(F.min(row).alias("low")).checkpoint()
    groups = connected_components(near_links(prints)).withColumnRenamed("node", "fingerprint")
    joined = prints.join(groups, "fingerprint", "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component"))
    firsts = joined.groupBy("component").agg(F.min("low").alias("first"))
    return joined.join(firsts, "component").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE) -> DataFrame:
    """(``key``, fingerprint, component) for every row of ``docs``.

    ``component`` is the smallest ``key`` that can be reached over links of at
    most two differing bits; it is missing where no document of the group has a
    key.  Texts without words share fingerprint zero and are linked like any
    others.  Rows that repeat a key are kept, and different texts under one key
    are not linked by it.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, key, text, shingle).checkpoint()
    return marked.join(grouped(marked, key), "fingerprint", "left").select(
        key, "fingerprint", F.col("first").alias("component"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies: that with the smallest ``key``.

    All columns stay.  A document counts as the one of its group by key and
    text: rows that repeat both are reduced to one, and another text under the
    same key, or a text without a key, has a group of its own.
    """
    checkpoint_root(docs.sparkSession)
    # A struct compares equal where both keys are missing.
    rows = docs.withColumn("_row", F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")))
    marked = fingerprints(rows, "_row", text).checkpoint()
    return (rows.join(grouped(marked, "_row").select(F.col("first").alias("_row")).distinct(), "_row", "left_semi")
            .dropDuplicates(["_row"]).select(*docs.columns))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: the fingerprint as 16 hexadecimal digits and the group it belongs to."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
