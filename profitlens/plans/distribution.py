"""Distribution views: the histogram and density curve behind the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.operators import cleaning, distribution, profile
from profitlens.sources.tables import MEASURES, order_lines

BINS = 100
POINTS = 500


def _values(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    lines = cleaning.distinct_lines(order_lines(spark, data_dir), columns)
    return profile.long_values(lines, columns)


def profit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin density histogram of profit, total area 1."""
    hist = distribution.density_histogram(_values(spark, data_dir, ["profit"]), BINS)
    return hist.drop("column")


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histograms of the four measures in one job."""
    return distribution.density_histogram(_values(spark, data_dir, MEASURES), BINS)


def profit_kde_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Gaussian density of profit at 500 points from min to max."""
    return distribution.gaussian_kde(_values(spark, data_dir, ["profit"]), POINTS).drop("column")


def profit_kde_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned Gaussian density of profit, for inputs too large for the exact sum."""
    return distribution.gaussian_kde_binned(_values(spark, data_dir, ["profit"]), POINTS).drop("column")


def numeric_kde_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact density curves of the four measures, each on its own range."""
    return distribution.gaussian_kde(_values(spark, data_dir, MEASURES), POINTS)


def target_distribution_view(spark: SparkSession, data_dir: str, target: str = "profit") -> DataFrame:
    """Histogram bars and density curve of one target on one scale."""
    values = _values(spark, data_dir, [target])
    hist = distribution.density_histogram(values, BINS).select(
        F.lit("histogram").alias("series"), F.col("bin").alias("i"), F.col("lo").alias("x"), "density"
    )
    curve = distribution.gaussian_kde(values, POINTS).select(
        F.lit("kde").alias("series"), "i", "x", "density"
    )
    return hist.unionByName(curve)
