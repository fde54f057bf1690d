"""Distribution of numeric columns: density histograms and Gaussian KDE curves.

Inputs are long-form ``(column, value)`` rows of present values, so several
columns are profiled in one job. Per-column statistics are one tiny
aggregate (one row per column) that is broadcast back to the values.

KDE evaluates ``sum_v exp(-((x - v) / h)^2 / 2)`` at every grid point. Equal
values are counted by an aggregate; each task then folds its values into one
partial sum per grid point with NumPy, so the last shuffle carries ``points``
rows per task and column, never pairs of rows. The binned variant first merges values onto
a fine grid (spacing ``h / 10``, linear binning) with a partial aggregate,
which bounds the kernel work by the value range instead of the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def _stats(values: DataFrame) -> DataFrame:
    return values.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("a"),
        F.max("value").alias("b"),
        F.stddev_samp("value").alias("s"),
    )


def density_histogram(values: DataFrame, bins: int = 100) -> DataFrame:
    """Equal-width bins from min to max, scaled to total area 1.

    Bin ``i`` holds values in ``[lo, hi)``; the last bin also holds the
    maximum. A constant column spans ``value +- 0.5``. Empty bins are kept.
    """
    stats = _stats(values).select(
        "column",
        "n",
        F.when(F.col("a") == F.col("b"), F.col("a") - 0.5).otherwise(F.col("a")).alias("start"),
        F.when(F.col("a") == F.col("b"), F.col("b") + 0.5).otherwise(F.col("b")).alias("end"),
    ).withColumn("w", (F.col("end") - F.col("start")) / bins)

    v, start, w = F.col("value"), F.col("start"), F.col("w")
    raw = F.least(F.greatest(F.floor((v - start) / w), F.lit(0)), F.lit(bins - 1))
    # Rounding can put a value one bin off its [lo, hi) edges; step back in.
    fixed = (
        F.when(v < start + raw * w, raw - 1)
        .when((raw < bins - 1) & (v >= start + (raw + 1) * w), raw + 1)
        .otherwise(raw)
    )
    # One row per column: bounded by the caller's column list.
    counts = (
        values.join(F.broadcast(stats.select("column", "start", "w")), "column")
        .groupBy("column", fixed.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = stats.select(
        "column", "n", "start", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    return (
        grid.join(counts, ["column", "bin"], "left")
        .select(
            "column",
            F.col("bin").cast("int").alias("bin"),
            (start + F.col("bin") * w).alias("lo"),
            (start + (F.col("bin") + 1) * w).alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            (F.coalesce(F.col("count"), F.lit(0)) / (F.col("n") * w)).alias("density"),
        )
    )


def _kernel_sums(points: int):
    """Per-task partial kernel sums at every grid point, for mapInPandas."""
    import numpy as np
    import pandas as pd

    chunk = 2048

    def run(batches):
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            pdf = pdf[pdf["h"].notna() & (pdf["h"] > 0)]
            for column, part in pdf.groupby("column", sort=False):
                first = part.iloc[0]
                a, b, h = float(first["a"]), float(first["b"]), float(first["h"])
                grid = a + np.arange(points) * (b - a) / (points - 1)
                vals, inverse = np.unique(part["value"].to_numpy(dtype=np.float64), return_inverse=True)
                weights = np.bincount(inverse, weights=part["weight"].to_numpy(dtype=np.float64))
                total = acc.setdefault(column, np.zeros(points))
                for s in range(0, len(vals), chunk):
                    z = (grid[None, :] - vals[s : s + chunk, None]) / h
                    total += weights[s : s + chunk] @ np.exp(-0.5 * z * z)
        for column, total in acc.items():
            yield pd.DataFrame({"column": column, "i": np.arange(points, dtype=np.int32), "s": total})

    return run


def _bandwidth(stats: DataFrame) -> DataFrame:
    """Scott's rule: h = s * n^(-1/5); null when fewer than two values or s = 0."""
    return stats.withColumn(
        "h", F.when((F.col("n") >= 2) & (F.col("s") > 0), F.col("s") * F.pow(F.col("n"), -0.2))
    )


def _curve(weighted: DataFrame, stats: DataFrame, points: int) -> DataFrame:
    sums = (
        weighted.join(F.broadcast(stats.select("column", "a", "b", "h")), "column")
        .select("column", "value", "weight", "a", "b", "h")
        .mapInPandas(_kernel_sums(points), "column string, i int, s double")
        .groupBy("column", "i")
        .agg(F.sum("s").alias("s"))
    )
    grid = stats.select(
        "column", "n", "a", "b", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    )
    x = F.col("a") + F.col("i") * (F.col("b") - F.col("a")) / (points - 1)
    density = F.when(
        F.col("h").isNotNull(), F.coalesce(F.col("s"), F.lit(0.0)) / (F.col("n") * F.col("h") * _SQRT_2PI)
    )
    return grid.join(sums, ["column", "i"], "left").select(
        "column", F.col("i").cast("int").alias("i"), x.alias("x"), density.alias("density")
    )


def gaussian_kde(values: DataFrame, points: int = 500) -> DataFrame:
    """Exact Gaussian KDE with Scott's bandwidth on ``points`` from min to max.

    Equal values are counted first, so the kernel runs once per distinct value.
    """
    stats = _bandwidth(_stats(values))
    weighted = values.groupBy("column", "value").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return _curve(weighted, stats, points)


def gaussian_kde_binned(values: DataFrame, points: int = 500, per_bandwidth: int = 10) -> DataFrame:
    """Approximate KDE: values merged onto a grid of spacing ``h / per_bandwidth``.

    Each value splits its weight between the two nearest grid nodes (linear
    binning). Error relative to the curve's peak is well under 1% at the
    default spacing; the number of nodes grows with range / h, not with rows.
    """
    stats = _bandwidth(_stats(values))
    delta = F.col("h") / per_bandwidth
    pos = (F.col("value") - F.col("a")) / delta
    node = F.floor(pos)
    frac = pos - node
    split = (
        values.join(F.broadcast(stats.select("column", "a", "h")), "column")
        .where(F.col("h").isNotNull())
        .select(
            "column",
            "a",
            "h",
            F.inline(
                F.array(
                    F.struct(node.alias("node"), (1 - frac).alias("weight")),
                    F.struct((node + 1).alias("node"), frac.alias("weight")),
                )
            ),
        )
    )
    nodes = (
        split.groupBy("column", "node")
        .agg(F.sum("weight").alias("weight"), F.first("a").alias("a"), F.first("h").alias("h"))
        .select("column", (F.col("a") + F.col("node") * F.col("h") / per_bandwidth).alias("value"), "weight")
    )
    return _curve(nodes, stats, points)
