"""Profile jobs over the order lines: counts, statistics, quartiles, correlations.

Every job reads ``order_lines`` from a data folder, counts each line once
(re-delivered copies are dropped by key) and treats null and NaN as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.operators import cleaning, profile
from profitlens.sources.tables import MEASURES, order_lines, read_table
from profitlens.session import table_path

# The report's column order for correlations: the label first.
CORR_COLUMNS = ["profit", "sales", "quantity", "discount"]

# Rank error of the sketch quartiles; tighter than the 1% the report promises.
SKETCH_RELATIVE_ERROR = 0.001


def measure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line with the four measures as doubles, NaN as null."""
    return cleaning.measures_of_lines(order_lines(spark, data_dir), MEASURES)


def describe_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the four measures."""
    return profile.describe(measure_lines(spark, data_dir), MEASURES)


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile report's eight rows with sketch quartiles."""
    return profile.summary_table(measure_lines(spark, data_dir), MEASURES, SKETCH_RELATIVE_ERROR)


def profit_by_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile report for each customer segment and market region, whatever their case and padding."""
    groups = ["segment", "market_region"]
    lines = cleaning.distinct_lines(order_lines(spark, data_dir), [*MEASURES, *groups])
    named = lines.select(*MEASURES, *[cleaning.normalized_category(c).alias(c) for c in groups])
    return profile.summary_table(named, MEASURES, SKETCH_RELATIVE_ERROR, by=groups)


def summary_table_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile report's eight rows with exact quartiles."""
    return profile.summary_table_exact(measure_lines(spark, data_dir), MEASURES)


def quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Q1, median and Q3 of each measure, each an observed value."""
    return profile.quartiles_exact(measure_lines(spark, data_dir), MEASURES)


def quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles of each measure within a small rank error."""
    return profile.quartiles_approx(measure_lines(spark, data_dir), MEASURES, SKETCH_RELATIVE_ERROR)


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest present value of each measure."""
    return profile.value_range(measure_lines(spark, data_dir), MEASURES)


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of sales with profit over the complete pairs."""
    lines = cleaning.distinct_lines(order_lines(spark, data_dir), ["sales", "profit"])
    return profile.pearson_corr(lines, "sales", "profit")


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of all measure pairs over complete pairs, with two-decimal labels."""
    return profile.corr_matrix(measure_lines(spark, data_dir), CORR_COLUMNS, nulls="pairwise")


def corr_matrix_null_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of all measure pairs with missing values read as zero."""
    return profile.corr_matrix(measure_lines(spark, data_dir), CORR_COLUMNS, nulls="zero")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows, distinct lines and lines complete enough to model."""
    return cleaning.line_counts(order_lines(spark, data_dir), MEASURES)


def order_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line key, re-delivered copies removed."""
    return cleaning.distinct_lines(order_lines(spark, data_dir))


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line keys delivered more than once, how often and when first loaded."""
    return cleaning.redelivered(order_lines(spark, data_dir))


def drop_missing_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines whose profit is present, the series the distribution view uses."""
    return cleaning.drop_missing(order_lines(spark, data_dir), "profit")


def derive_order_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar year of each line's order day."""
    lines = cleaning.distinct_lines(order_lines(spark, data_dir), ["order_date"])
    return lines.select("row_id", cleaning.order_year().alias("order_year"))


def derive_shipping_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to shipment for each line; negative kept, null without a ship day."""
    lines = cleaning.distinct_lines(order_lines(spark, data_dir), ["order_date", "ship_date"])
    return lines.select("row_id", cleaning.shipping_days().alias("shipping_days"))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored schema of order_lines, as printing the schema shows it."""
    return cleaning.schema_rows(spark.read.parquet(table_path(data_dir, "order_lines")))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five lines with the smallest row_id, so the preview repeats."""
    return cleaning.first_lines(read_table(spark, data_dir, "order_lines"), 5)
