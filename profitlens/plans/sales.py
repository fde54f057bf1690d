"""Sales jobs over the order lines: where profit is made, which customers matter, what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.functions.numeric import is_present, missing_to_null
from profitlens.operators import baskets, breakdown, cleaning, forecast
from profitlens.session import new_run_dir
from profitlens.sources.tables import order_lines

PRODUCT_LEVELS = ["category", "sub_category", "product_code"]
CUSTOMER_SCORES = {"last_order": "recency_score", "orders": "frequency_score", "profit": "profit_score"}


def profit_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, losses, sales, profit and margin from the whole shop down to the single product."""
    lines = cleaning.distinct_lines(order_lines(spark, data_dir), [*PRODUCT_LEVELS, "sales", "profit"])
    complete = lines.where(is_present("sales") & is_present("profit"))
    table = breakdown.drilldown(complete, PRODUCT_LEVELS, {
        "lines": F.count(F.lit(1)), "loss_lines": F.count_if(F.col("profit") < 0), "sales": F.sum("sales"), "profit": F.sum("profit"),
    })
    level = F.when(F.col("level") == "product_code", "product").otherwise(F.col("level"))
    return table.withColumn("level", level).withColumn("margin", F.try_divide("profit", "sales"))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 by last order, number of orders and profit."""
    lines = cleaning.distinct_lines(order_lines(spark, data_dir), ["customer_code", "order_code", "order_date", "profit"])
    # By order first, so that a customer with very many lines is counted in many tasks.
    orders = lines.groupBy("customer_code", "order_code").agg(
        F.max(F.to_date("order_date")).alias("day"), F.sum(missing_to_null("profit")).alias("profit")
    )
    customers = orders.groupBy("customer_code").agg(
        F.max("day").alias("last_order"), F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit")
    )
    path = new_run_dir(spark, "customers")
    customers.write.parquet(path)
    return breakdown.rank_scores(spark.read.parquet(path), CUSTOMER_SCORES)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, and how much more often than by chance."""
    bought = order_lines(spark, data_dir).groupBy("order_code").agg(F.collect_set("product_code").alias("items"))
    path = new_run_dir(spark, "baskets")
    bought.write.parquet(path)
    return baskets.bought_together(spark.read.parquet(path))


def monthly_profit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profit a year back and a year ahead for every sub-category, its category and the whole shop."""
    lines = cleaning.distinct_lines(order_lines(spark, data_dir), ["category", "sub_category", "order_date", "profit"])
    monthly = lines.groupBy("category", "sub_category", F.trunc("order_date", "month").alias("month")).agg(
        F.coalesce(F.sum(missing_to_null("profit")), F.lit(0.0)).alias("profit")
    )
    return forecast.forecast_levels(monthly, ["category", "sub_category"], "profit")
