"""Declared schemas of the input tables and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from profitlens.session import table_path

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_code", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("ship_date", T.TimestampNTZType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("market_region", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

WHATIF_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("session_code", T.StringType()),
        T.StructField("sales_text", T.StringType()),
        T.StructField("quantity_text", T.StringType()),
        T.StructField("discount_text", T.StringType()),
    ]
)

TRAINING_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("model_kind", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("test_fraction", T.DoubleType()),
    ]
)

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "whatif_requests": WHATIF_REQUESTS_SCHEMA,
    "training_requests": TRAINING_REQUESTS_SCHEMA,
}

# The four measures profiled and modelled throughout.
MEASURES = ["sales", "quantity", "discount", "profit"]
FEATURES = ["sales", "quantity", "discount"]
LABEL = "profit"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines table of a data folder, with its declared schema."""
    return read_table(spark, data_dir, "order_lines")
