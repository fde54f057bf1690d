"""What-if scoring: typed inputs to numbers, predictions and display text.

Every request is kept. A request whose inputs are all plain finite numbers
gets a prediction and a dollar display; any other request keeps a null
prediction and the error 'invalid input'. Scoring is the fitted pipeline's
own transform, so the model's feature order is always the one it learned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.formatting import format_currency
from profitlens.functions.numeric import parse_plain_number
from profitlens.operators.models import FittedModel

INVALID = "invalid input"


def parse_inputs(requests: DataFrame, inputs: Mapping[str, str], key: str = "request_id") -> DataFrame:
    """(key, one double per input, valid): null where a text is not a plain finite number."""
    parsed = requests.select(key, *[parse_plain_number(text).alias(name) for name, text in inputs.items()])
    valid = F.lit(True)
    for name in inputs:
        valid = valid & F.col(name).isNotNull()
    return parsed.withColumn("valid", valid)


def score(model: FittedModel, parsed: DataFrame, key: str = "request_id") -> DataFrame:
    """(key, prediction, display, error) for every parsed request."""
    filled = parsed.select(
        key, "valid", *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in model.features]
    )
    pred = model.predict(filled, keep=[key, "valid"])
    prediction = F.when(F.col("valid"), F.col("prediction"))
    return pred.select(
        key,
        prediction.alias("prediction"),
        F.when(F.col("valid"), format_currency(prediction)).alias("display"),
        F.when(~F.col("valid"), F.lit(INVALID)).alias("error"),
    )
