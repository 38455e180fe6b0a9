"""The corpus pipeline on a small folder of tables: what each stage drops, changes and keeps.

All texts, with the secret and the benchmark item among them, are made up for the test.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tessera.llm import quality

WORDS = ["river", "stone", "walks", "under", "light", "small", "house", "and", "the", "of", "green", "early", "boat"]
DOC = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(1)
    good = [" ".join(rng.choices(WORDS, k=80)) for _ in range(300)]
    junk = [" ".join(w + "$$$" for w in rng.choices(WORDS, k=80)) for _ in range(100)]
    item = " ".join(rng.choices(WORDS, k=30))
    marked = {400: good[0], 401: f"{good[1]} {item} {good[2]}", 402: f"{good[3]} password = abcdefabcdefabcdef12 end"}
    return good + junk + list(marked.values()), item


def folder_of(spark, scratch, texts, item):
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], DOC)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return docs


def test_every_stage_takes_effect(spark, scratch, tables):
    texts, item = tables
    docs = folder_of(spark, scratch, texts, item)
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert not set(rows) & set(range(300, 400))             # junk
    assert len(set(rows) & {0, 400}) == 1                   # one of two equal texts
    assert 401 not in rows                                  # holds a benchmark item
    assert "abcdef" not in rows[402].text                   # holds a secret
    assert set(rows) >= set(range(1, 300)) and all(rows[i].text == texts[i] for i in range(1, 300))
    assert sorted(r.position for r in rows.values()) == sorted({r.position for r in rows.values()})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns


def test_texts_without_words(spark, scratch):
    docs = folder_of(spark, scratch, [None, "", " \n"], "x")
    assert corpus_pipeline.run(spark, scratch).count() <= 3
    many = docs.repartition(7)  # more partitions than rows: some of them are empty
    scores = [r.score for r in quality.score_quality(many, spark.read.parquet(f"{scratch}/labels.parquet")).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)


def test_partitions_without_words_add_nothing(spark):
    texts = spark.createDataFrame([("a b a c",), (None,)], "text string")
    one, spread = (quality.word_vectors(texts.repartition(n)) for n in (1, 5))
    assert one.any() and (one == spread).all()
