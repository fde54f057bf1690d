import pytest

from profitlens.operators import cleaning
from profitlens.plans import profiling

JOBS = [
    "describe_stats",
    "summary_table_exact",
    "quartiles_exact",
    "value_range",
    "pearson_corr",
    "corr_matrix",
    "corr_matrix_null_as_zero",
    "row_count",
    "order_line_dedup",
    "redelivered_lines",
    "drop_missing_profit",
    "derive_order_year",
    "derive_shipping_days",
    "preview",
]


def _within_rank(values, q, p):
    import math

    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    positions = [i + 1 for i, v in enumerate(values) if v == q]
    return any(abs(r - target) <= 0.01 * n for r in positions)


def test_sketch_quartiles_within_one_percent(spark, odd_dir):
    approx = {r["column"]: r for r in profiling.quartiles_approx(spark, odd_dir).collect()}
    lines = profiling.measure_lines(spark, odd_dir).collect()
    for c in ("sales", "quantity", "discount", "profit"):
        vals = [r[c] for r in lines if r[c] is not None]
        for p, name in ((0.25, "q1"), (0.5, "q2"), (0.75, "q3")):
            assert _within_rank(vals, approx[c][name], p)


def test_summary_table_rows_and_types(spark, small_dir):
    df = profiling.summary_table(spark, small_dir)
    assert [r["summary"] for r in df.collect()] == ["count", "mean", "stddev", "min", "max", "Q1", "Q2", "Q3"]
    assert df.schema.simpleString() == (
        "struct<summary:string,sales:double,quantity:double,discount:double,profit:double>"
    )


def test_schema_report_lists_stored_columns(spark, small_dir):
    rows = profiling.schema_report(spark, small_dir).collect()
    assert [r["position"] for r in rows] == list(range(1, 22))
    types = {r["name"]: r["type"] for r in rows}
    assert types["row_id"] == "bigint" and types["quantity"] == "int"
    assert types["order_date"] == "timestamp_ntz" and types["postal_code"] == "string"


def test_sketch_summary_matches_exact_rows(spark, odd_dir):
    sketch = {r["summary"]: r for r in profiling.summary_table(spark, odd_dir).collect()}
    exact = {r["summary"]: r for r in profiling.describe_stats(spark, odd_dir).collect()}
    lines = profiling.measure_lines(spark, odd_dir).collect()
    for c in ("sales", "quantity", "discount", "profit"):
        for label in ("count", "mean", "stddev", "min", "max"):
            assert sketch[label][c] == pytest.approx(exact[label][c], rel=1e-12)
        vals = [r[c] for r in lines if r[c] is not None]
        for p, label in ((0.25, "Q1"), (0.5, "Q2"), (0.75, "Q3")):
            assert _within_rank(vals, sketch[label][c], p)


def test_preview_goes_on_above_copies(spark):
    rows = [(k, "x") for k in (4, 9, 1, 1, 1, 1, 1, 1, 7, 7)] + [(None, "y")]
    df = spark.createDataFrame(rows, "row_id long, v string")
    assert [r["row_id"] for r in cleaning.first_lines(df, 3).collect()] == [1, 4, 7]
    assert [r["row_id"] for r in cleaning.first_lines(df, 5).collect()] == [1, 4, 7, 9]
    assert cleaning.first_lines(df.limit(0), 3).count() == 0
