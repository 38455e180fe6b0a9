"""Scalar helpers, encodings, image preparation and file readers on small built rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import scalar
from tessera.operators import features, relational
from tessera.sources import files


def test_json_field_and_recode(spark):
    df = spark.createDataFrame([('{"plan": "pro", "n": 3}', "a"), ('{"n": 1}', "z"), (None, None)],
                               "props string, code string")
    out = df.select(scalar.json_field("props", "plan", "free").alias("plan"),
                    scalar.recode("code", {"a": "alpha"}, "other").alias("r")).collect()
    assert [(r.plan, r.r) for r in out] == [("pro", "alpha"), ("free", "other"), ("free", "other")]


def test_strip_matches_python(spark):
    # made-up strings with assorted Unicode white space
    texts = ["  a b  ", " x ", "\t\n y \r", "　", "z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.s for r in df.select(scalar.strip("t").alias("s")).collect()] == [t.strip() for t in texts]


def test_round_ratio_half_up(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (2, 3), (5, 0)], "a long, b long")
    got = [r.v for r in df.select(scalar.round_ratio_half_up("a", "b", 2).alias("v")).collect()]
    assert [None if v is None else float(v) for v in got] == [0.13, -0.13, 0.67, None]


def test_parse_timestamp_junk_is_null(spark):
    df = spark.createDataFrame([("12/1/2024 8:05",), ("2/30/2024 1:00",), ("not recorded",), ("",)],
                               "d string")
    out = [r.t for r in df.select(scalar.parse_timestamp("d").alias("t")).collect()]
    assert out[0].isoformat() == "2024-12-01T08:05:00" and out[1:] == [None, None, None]


def test_share_melt_complement(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (2, 6.0, 1.0)], "id long, a double, b double")
    shares = {r.id: r.s for r in relational.share_of_total(df, "a", "s").collect()}
    assert shares == {1: 25.0, 2: 75.0}
    assert relational.melt(df, ["id"], ["a", "b"]).count() == 4
    assert [r.id for r in relational.complement(df, df.filter("id = 1"), "id").collect()] == [2]


def test_prepare_images(spark):
    img = list(range(2 * 4 * 4))   # two 4x4 channels
    df = spark.createDataFrame([(img,)], "px array<int>")
    out = features.prepare_images(df, "px", 4, 4, 2, 2, mean=[0.0, 0.5], std=[1.0, 2.0],
                                  scale=10.0).first().image
    x = np.array(img, dtype=float).reshape(2, 4, 4)[:, ::2, ::2] / 10.0
    x[1] = (x[1] - 0.5) / 2.0
    assert np.allclose(out, x.ravel())


def test_read_csv_missing_tokens(spark, scratch):
    path = os.path.join(scratch, "loans.csv")
    with open(path, "w", encoding="cp1252") as f:
        f.write("Age,Income,Credit Score,Name\n30,NA,700,José\n41,5000,,N/A\n")
    schema = T.StructType([T.StructField("Age", T.IntegerType()), T.StructField("Income", T.DoubleType()),
                           T.StructField("Credit Score", T.IntegerType()),
                           T.StructField("Name", T.StringType())])
    rows = files.read_csv(spark, path, schema, encoding="cp1252").orderBy("Age").collect()
    assert rows[0]["Income"] is None and rows[0]["Name"] == "José"
    assert rows[1]["Credit Score"] is None and rows[1]["Name"] is None
    out = os.path.join(scratch, "out")
    files.write_csv(spark.createDataFrame(rows), out, index_col="Name")
    back = spark.read.option("header", True).csv(out)
    assert back.columns[0] == "Name" and back.count() == 2


def test_label_encode_sorted(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",)], "c string")
    codes = {r.c: r.code for r in features.label_encode(df, "c").collect()}
    assert codes == {"B": 0, "a": 1, "b": 2}


def test_relational_helpers(spark):
    from tessera.operators import text

    df = spark.createDataFrame([(1, None, "x"), (2, 5.0, None), (3, 1.0, "z")],
                               "id long, `v 1` double, s string")
    assert relational.project(df, keep=["id", "v 1"], rename={"v 1": "v"}).columns == ["id", "v"]
    assert relational.fill_missing(df, {"s": "Unknown"}).filter("s = 'Unknown'").count() == 1
    assert relational.drop_missing(df).count() == 1
    order = [r.id for r in relational.sort_nulls_last(df, [("v 1", True)]).collect()]
    assert order == [3, 2, 1]
    assert [r.id for r in relational.semi_join(df, df.filter("id > 1"), "id").orderBy("id").collect()] == [2, 3]
    top = relational.top_k_per_group(df.withColumn("g", F.lit(1)), ["g"], [F.desc("id")], 2)
    assert sorted(r.id for r in top.collect()) == [2, 3]
    pages = spark.createDataFrame([(1, 2, "b"), (1, 1, "a")], "doc long, page int, t string")
    assert text.join_pages(pages, "doc", "page", "t").first().t == "a\n\nb"
    names = spark.createDataFrame([("Name: Foo Example: Bar",)], "c string")
    assert names.select(text.after_last_colon("c").alias("o")).first().o == "Bar"


def test_standardize_and_intervals(spark):
    import datetime as dt

    from tessera.operators import series

    train = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    out = features.standardize(train, ["x"])(spark.createDataFrame([(5.0,)], "x double")).first().x
    assert out == 3.0   # (5 - 2) / 1
    const = features.standardize(train.withColumn("x", F.lit(7.0)), ["x"])(train).collect()
    assert [r.x for r in const] == [-6.0, -4.0]
    back = spark.createDataFrame([(0.5, 2.0, 4.0)], "z double, m double, s double")
    assert back.select(series.unstandardize("z", "m", "s").alias("v")).first().v == 4.0
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 3, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = ts.select(scalar.elapsed_days("a", "b").alias("d"),
                    scalar.add_days(F.col("a").cast("date"), 7).alias("w")).first()
    assert row.d == 1 and row.w == dt.date(2024, 1, 8)
