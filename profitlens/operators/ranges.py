"""Ranges around predictions that hold for a stated share of rows.

Errors on rows that the model has not seen are ranked within groups of similar
size. The range of a prediction spans the middle of its group's errors, so it
holds for small and large rows alike, whatever the errors' distribution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.operators.models import PREDICTION

#: Groups are at most so many, and have about as many rows as this at least.
GROUPS, GROUP_ROWS = 20, 100


@dataclass(frozen=True)
class ErrorRanges:
    """Per group of ``column``, up to the next of ``edges``: the lowest and the highest error to expect."""

    column: str
    edges: list[float]
    low: list[float]
    high: list[float]

    def save(self, spark, path: str) -> None:
        """Write the ranges beside their model."""
        row = [(self.column, self.edges, self.low, self.high)]
        spark.createDataFrame(row, "column string, edges array<double>, low array<double>, high array<double>").coalesce(1).write.json(path)

    @staticmethod
    def load(spark, path: str) -> "ErrorRanges":
        row = spark.read.schema("column string, edges array<double>, low array<double>, high array<double>").json(path).first()
        return ErrorRanges(row["column"], row["edges"], row["low"], row["high"])

    def apply(self, predicted: DataFrame) -> DataFrame:
        """Adds ``low`` and ``high``; the prediction always lies between them."""
        group = _group(self.column, self.edges)
        low, high = (F.element_at(F.lit(errors), group) for errors in (self.low, self.high))
        return predicted.withColumn("low", F.col(PREDICTION) + F.least(low, F.lit(0.0))).withColumn("high", F.col(PREDICTION) + F.greatest(high, F.lit(0.0)))


def _group(column: str, edges: list[float]) -> Column:
    """The number of a row's group, from 1."""
    value = F.col(column).cast("double")
    below = F.filter(F.lit(edges).cast("array<double>"), lambda edge: edge < value)
    return F.size(below) + 1


def fit_ranges(unseen: DataFrame, actual: str, column: str, share: float = 0.9) -> ErrorRanges:
    """Ranges that hold for ``share`` of the rows in every group of ``column``.

    ``unseen`` holds predictions for rows that the model was not fitted on.
    Two aggregates are needed: the edges of the groups, and the errors' quantiles in each.
    """
    groups = max(1, min(GROUPS, unseen.count() // GROUP_ROWS))
    edges = unseen.agg(F.percentile_approx(F.col(column).cast("double"), [i / groups for i in range(1, groups)] or [0.5], 10_000)).first()[0] or []
    edges = sorted(set(edges)) if groups > 1 else []
    tail = (1 - share) / 2
    error = F.col(actual) - F.col(PREDICTION)
    found = {r["group"]: r["q"] for r in unseen.groupBy(_group(column, edges).alias("group")).agg(
        F.percentile_approx(error, [tail, 1 - tail], 10_000).alias("q")
    ).collect()}
    low, high = zip(*[found.get(group, (0.0, 0.0)) for group in range(1, len(edges) + 2)])
    return ErrorRanges(column, [float(e) for e in edges], list(low), list(high))
