"""Exact selection and splits against brute force, including a value holding a third of all rows."""

import math
from pyspark.sql import functions as F

from profitlens.operators import cleaning, split


def _values(spark, groups):
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, v double")


def test_exact_split_size_and_order(spark):
    rows = [(i, float(i)) for i in range(1, 518)]
    df = spark.createDataFrame(rows, "row_id long, x double")
    out = split.exact_split(df, "row_id", 7, 0.2)
    test = out.where(F.col("split") == "test")
    assert test.count() == math.ceil(0.2 * 517)
    from profitlens.functions.keys import split_hash

    hashed = df.select("row_id", split_hash("row_id", 7).alias("h")).collect()
    want = {r["row_id"] for r in sorted(hashed, key=lambda r: (r["h"], r["row_id"]))[: math.ceil(0.2 * 517)]}
    assert {r["row_id"] for r in test.collect()} == want


def test_dedup_with_one_key_holding_a_third_of_rows(spark):
    base = [(i, f"name {i}", float(i)) for i in range(1, 301)]
    hot = [(7, "name 7", 7.0)] * 150
    df = spark.createDataFrame(base + hot, "row_id long, name string, x double").repartition(6)
    lines = cleaning.distinct_lines(df)
    assert lines.count() == 300
    counts = cleaning.redelivered(df.withColumn("loaded_at", F.lit(1))).collect()
    assert [(r["row_id"], r["copies"]) for r in counts] == [(7, 151)]
