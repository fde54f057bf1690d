"""What-if jobs: score typed sales, quantity and discount with a fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitlens.operators import explain, scoring
from profitlens.plans import modelling
from profitlens.sources.tables import read_table

WHATIF_INPUTS = {"sales": "sales_text", "quantity": "quantity_text", "discount": "discount_text"}


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if requests with the three typed inputs parsed strictly."""
    return scoring.parse_inputs(read_table(spark, data_dir, "whatif_requests"), WHATIF_INPUTS)


def parse_whatif_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three typed texts as doubles, and whether all three are valid."""
    return parsed_requests(spark, data_dir)


def whatif_linear_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request scored by the least-squares model, or an error row."""
    return scoring.score(modelling.linear_model(spark, data_dir), parsed_requests(spark, data_dir))


def whatif_forest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request scored by the trained forest, or an error row."""
    model, _ = modelling.forest_with_split(spark, data_dir)
    return scoring.score(model, parsed_requests(spark, data_dir))


def whatif_forest_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each typed input raised or lowered the forest's prediction."""
    model, _ = modelling.forest_with_split(spark, data_dir)
    return explain.explain_forest(model, parsed_requests(spark, data_dir))
