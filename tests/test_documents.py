"""Document and conversation jobs: SQL checks and brute-force Python references."""

from __future__ import annotations

import math

import pytest
import regex
from pyspark.sql import functions as F

from tessera.operators import text


def py_chunks(t: str, limit: int) -> list[str]:
    out, cur = [], None
    for line in t.split("\n"):
        line = line.strip()
        if not line:
            continue
        if cur is None:
            cur = line
        elif len(cur) + len(line) + 1 <= limit:
            cur = cur + "\n" + line
        else:
            out.append(cur)
            cur = line
    if cur is not None:
        out.append(cur)
    return out


def test_chunk_example(spark):
    df = spark.createDataFrame([(1, "aaa\nbbb\ncccccccccc"), (2, "  \n　\n"), (3, None)],
                               "doc_id long, text string")
    got = {(r.doc_id, r.chunk_no): r.text for r in text.chunk_text(df, "doc_id", "text", 7).collect()}
    assert got == {(1, 0): "aaa\nbbb", (1, 1): "cccccccccc"}


def test_render_keeps_braces(spark):
    df = spark.createDataFrame([("a {context} b", )], "q string")
    out = df.select(text.render("Q: {question} C: {context}", {
        "question": df.q, "context": text.F.lit("{x}")}).alias("p")).first().p
    assert out == "Q: a {context} b C: {x}"


def _penalised_logistic(X, y):
    """Reference optimum of 0.5|w|^2 + sum(log loss) by Newton with exact solves in row space."""
    import numpy as np

    n = X.shape[0]
    K = X @ X.T
    a, b = np.zeros(n), 0.0          # w = X^T a at the optimum
    for _ in range(100):
        m = K @ a + b
        p = 1 / (1 + np.exp(-m))
        r = p - y
        ga = K @ (a + r)             # gradient in a-space: K (a + r)
        gb = r.sum()
        if max(np.abs(a + r).max(), abs(gb)) < 1e-10:
            break
        D = p * (1 - p)
        H = np.block([[K + K @ (D[:, None] * K), (K @ D)[:, None]],
                      [(D @ K)[None, :], np.array([[D.sum()]])]])
        step = np.linalg.lstsq(H, -np.concatenate([ga, [gb]]), rcond=None)[0]
        a, b = a + step[:-1], b + step[-1]
    return 1 / (1 + np.exp(-(K @ a + b)))


def test_keyword_search_scores_by_the_formula(spark):
    passages = ["red apple red", "green apple tree", "", "blue sky over the green green sea", "Apple", "apple"]
    questions = ["Apple RED apple", "green", "nothing here matches", None]
    p = spark.createDataFrame(list(enumerate(passages)), "doc long, text string")
    q = spark.createDataFrame(list(enumerate(questions)), "item long, text string")
    words = [t.lower().split() for t in passages]
    mean, want = sum(map(len, words)) / len(words), set()
    for i, question in enumerate(questions):
        scores = []
        for d, have in enumerate(words):
            score = 0.0
            for term in set((question or "").lower().split()):
                n, f = sum(term in w for w in words), have.count(term)
                score += math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * f * 2.2 / (
                    f + 1.2 * (0.25 + 0.75 * len(have) / mean))
            if score > 0:
                scores.append((-round(score, 6), d))
        want |= {(i, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:3], 1)}
    got = text.keyword_search(q, p.withColumn("words", text.tokens("text")), "item", ["doc"])
    assert {tuple(r) for r in got.collect()} == want


def test_keyword_search_shuffles_only_the_best_of_each_task(spark, capsys):
    passages = spark.range(4000).select("id", F.array(F.lit("common"), F.concat(F.lit("w"), F.col("id") % 50)).alias("words"))
    questions = spark.createDataFrame([(i, f"common w{i}") for i in range(40)], "item long, text string")
    found = text.keyword_search(questions, passages.repartition(2), "item", ["id"], keep=lambda counts: counts.localCheckpoint())
    assert [(r["rank"], r.id) for r in found.filter("item = 7").orderBy("rank").collect()] == [(1, 7), (2, 57), (3, 107)]
    assert found.count() == 120
    # Every passage matches every question; no step may join or group these pairs.
    found.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Join" not in plan and "Aggregate" not in plan


def test_keyword_search_takes_rows_of_one_key_as_one_passage(spark):
    rows = [(1, ["red", "apple"]), (1, ["red", "apple"]), (2, ["blue", "sky"])]
    found = text.keyword_search(spark.createDataFrame([(0, "red")], "item long, text string"),
                                spark.createDataFrame(rows, "id long, words array<string>"), "item", ["id"]).collect()
    score = math.log(1 + (3 - 1 + 0.5) / (1 + 0.5)) * 2 * 2.2 / (2 + 1.2)
    assert [tuple(r) for r in found] == [(0, 1, 1, round(score, 6))]
