"""Profile statistics of numeric columns, each computed in one pass.

The batch report asks for counts, moments, extremes, quartiles and a
correlation matrix. Each operator below folds all its columns into a single
global aggregate (partial per task, then final), so the table is scanned
once per operator rather than once per column or per pair.
"""

from __future__ import annotations

from collections.abc import Sequence
import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlens.functions.formatting import format_fixed
from profitlens.functions.numeric import missing_to_null
from profitlens.operators.selection import kth_smallest, rank_of

QUARTILES = (0.25, 0.5, 0.75)
DESCRIBE_ROWS = ("count", "mean", "stddev", "min", "max")
QUARTILE_ROWS = ("Q1", "Q2", "Q3")


def _q(name: str) -> str:
    return f"`{name}`"


def _stat_columns(columns: Sequence[str]) -> list:
    aggs = []
    for i, c in enumerate(columns):
        x = missing_to_null(F.col(_q(c)).cast("double"))
        aggs += [
            F.count(x).cast("double").alias(f"count_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"stddev_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    return aggs


def _rows(labels: Sequence[str], columns: Sequence[str], value):
    """Structs for ``inline``: one row per label, one double per column."""
    return F.array(
        *[
            F.struct(
                F.lit(label).alias("summary"),
                *[value(label, i).cast("double").alias(c) for i, c in enumerate(columns)],
            )
            for label in labels
        ]
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, stddev (sample), min, max per column; NaN counts as missing."""
    stats = df.agg(*_stat_columns(columns))
    return stats.select(F.inline(_rows(DESCRIBE_ROWS, columns, lambda s, i: F.col(f"{s}_{i}"))))


def summary_table(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.01, by: Sequence[str] = ()
) -> DataFrame:
    """The eight-row report: describe rows plus approximate Q1, Q2, Q3; one report per group when ``by`` is given.

    Quartiles come from the mergeable quantile sketch of ``percentile_approx``
    in the same aggregate, so the report is one scan and one tiny exchange.
    """
    accuracy = max(1, math.ceil(1.0 / relative_error))
    aggs = _stat_columns(columns)
    for i, c in enumerate(columns):
        x = missing_to_null(F.col(_q(c)).cast("double"))
        aggs.append(F.percentile_approx(x, list(QUARTILES), accuracy).alias(f"q_{i}"))
    stats = df.groupBy(*by).agg(*aggs)

    def value(label: str, i: int):
        if label in QUARTILE_ROWS:
            return F.col(f"q_{i}")[QUARTILE_ROWS.index(label)]
        return F.col(f"{label}_{i}")

    return stats.select(*by, F.inline(_rows(DESCRIBE_ROWS + QUARTILE_ROWS, columns, value)))


def long_values(df: DataFrame, columns: Sequence[str], name: str = "column") -> DataFrame:
    """(column, value) pairs of the present values, one row per value."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias(name), missing_to_null(F.col(_q(c)).cast("double")).alias("value"))
            for c in columns
        ]
    )
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def _exact_stats(df: DataFrame, columns: Sequence[str], probs: Sequence[float]):
    """Per-column describe statistics and exact quantiles from one persisted long table."""
    values = long_values(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = {
            r["column"]: r
            for r in values.groupBy("column")
            .agg(
                F.count(F.lit(1)).alias("count"),
                F.avg("value").alias("mean"),
                F.stddev_samp("value").alias("stddev"),
                F.min("value").alias("min"),
                F.max("value").alias("max"),
            )
            .collect()
        }
        bounds = {c: (r["count"], r["min"], r["max"]) for c, r in stats.items()}
        targets = [(c, rank_of(p, stats[c]["count"])) for c in columns if c in stats for p in probs]
        found = kth_smallest(values, "column", "value", targets, bounds=bounds)
    finally:
        values.unpersist()
    quantiles = {}
    for c in columns:
        n = stats[c]["count"] if c in stats else 0
        quantiles[c] = [found[(c, rank_of(p, n))].value if n else None for p in probs]
    return stats, quantiles


def exact_quartiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES
) -> dict[str, list[float | None]]:
    """Smallest observed value with at least p * n values at or below it.

    No interpolation (1, 2, 3, 4 give 1, 2, 3). Uses the bucket-narrowing
    selection, so no task ever holds all distinct values.
    """
    return _exact_stats(df, columns, probs)[1]


def quartiles_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: exact q1, q2, q3."""
    q = exact_quartiles(df, columns)
    rows = [(c, *q[c]) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column string, q1 double, q2 double, q3 double")


def quartiles_approx(df: DataFrame, columns: Sequence[str], relative_error: float = 0.01) -> DataFrame:
    """One row per column: sketch quartiles within ``relative_error`` of rank."""
    accuracy = max(1, math.ceil(1.0 / relative_error))
    stats = df.agg(
        *[
            F.percentile_approx(missing_to_null(F.col(_q(c)).cast("double")), list(QUARTILES), accuracy).alias(
                f"q_{i}"
            )
            for i, c in enumerate(columns)
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"q_{i}")[0].alias("q1"),
                F.col(f"q_{i}")[1].alias("q2"),
                F.col(f"q_{i}")[2].alias("q3"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return stats.select(F.inline(rows))


def summary_table_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The eight-row report with exact quartiles.

    The values are projected to long form and persisted once; one grouped
    aggregate gives the describe rows and the selection bounds, and the
    quartile rounds reuse the same persisted values.
    """
    stats, q = _exact_stats(df, columns, QUARTILES)
    schema = T.StructType(
        [T.StructField("summary", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in columns]
    )

    def stat(c: str, name: str):
        if c not in stats:
            return 0.0 if name == "count" else None
        value = stats[c][name]
        return None if value is None else float(value)

    rows = [(label, *[stat(c, label) for c in columns]) for label in DESCRIBE_ROWS]
    rows += [(label, *[q[c][j] for c in columns]) for j, label in enumerate(QUARTILE_ROWS)]
    return df.sparkSession.createDataFrame(rows, schema)


def value_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Smallest and largest present value of each column."""
    stats = df.agg(
        *[
            agg(missing_to_null(F.col(_q(c)).cast("double"))).alias(f"{name}_{i}")
            for i, c in enumerate(columns)
            for name, agg in (("lo", F.min), ("hi", F.max))
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"lo_{i}").alias("lo"), F.col(f"hi_{i}").alias("hi"))
            for i, c in enumerate(columns)
        ]
    )
    return stats.select(F.inline(rows))


def _pair_stats(a, b, prefix: str) -> list:
    return [
        F.regr_count(b, a).alias(f"{prefix}_n"),
        F.regr_sxx(b, a).alias(f"{prefix}_sxx"),
        F.regr_syy(b, a).alias(f"{prefix}_syy"),
        F.regr_sxy(b, a).alias(f"{prefix}_sxy"),
    ]


def _guarded_corr(prefix: str):
    """Pearson r from co-moments; null for fewer than two pairs or zero variance."""
    sxx, syy, sxy = (F.col(f"{prefix}_{s}") for s in ("sxx", "syy", "sxy"))
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))


def pearson_corr(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: number of complete pairs and their Pearson correlation."""
    x = missing_to_null(F.col(_q(a)).cast("double"))
    y = missing_to_null(F.col(_q(b)).cast("double"))
    stats = df.agg(*_pair_stats(x, y, "p"))
    return stats.select(F.col("p_n").cast("bigint").alias("n"), _guarded_corr("p").alias("corr"))


def corr_matrix(df: DataFrame, columns: Sequence[str], nulls: str = "pairwise") -> DataFrame:
    """All ordered pairs, diagonal included, from one aggregate over the upper triangle.

    ``nulls="pairwise"`` uses the rows where both values are present;
    ``nulls="zero"`` reads a missing value as 0, as ``DataFrame.stat.corr`` does.
    The label is the value with two decimals, as the heatmap prints it.
    """
    if nulls not in ("pairwise", "zero"):
        raise ValueError("nulls must be 'pairwise' or 'zero'")

    def val(c: str):
        x = missing_to_null(F.col(_q(c)).cast("double"))
        return F.coalesce(x, F.lit(0.0)) if nulls == "zero" else x

    aggs = []
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            aggs += _pair_stats(val(a), val(columns[j]), f"p{i}_{j}")
    stats = df.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            prefix = f"p{lo}_{hi}"
            if i == j:
                corr = F.when(F.col(f"{prefix}_sxx") > 0, F.lit(1.0))
            else:
                corr = _guarded_corr(prefix)
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr")))
    return stats.select(F.inline(F.array(*cells))).withColumn("label", format_fixed("corr", 2))

