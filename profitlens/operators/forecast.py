"""Monthly forecasts whose parts add up to their totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = 12


def next_year(history: np.ndarray) -> np.ndarray:
    """Forecasts for the 12 months after ``history``.

    Half is the value of a year earlier, half the mean of the last 12 months
    plus the month's usual distance from its year's mean. The first follows
    recent changes, the second evens out chance. Without a full year the mean
    of what there is stands for every month, and 0 without any.
    """
    if len(history) < YEAR:
        return np.full(YEAR, history.mean() if len(history) else 0.0)
    years = history[len(history) % YEAR :].reshape(-1, YEAR)
    usual = (years - years.mean(axis=1, keepdims=True)).mean(axis=0)
    return (years[-1] + years[-1].mean() + usual) / 2


def forecast_levels(monthly: DataFrame, levels: Sequence[str], value: str, top: str = "total") -> DataFrame:
    """``level, <levels>, month, actual, forecast`` for a year back and a year ahead.

    ``monthly`` holds one row per member of the finest level and month with any
    value. Forecasts for the last 12 months know only the months before them.
    Only the finest members are forecast; the levels above are their sums.
    """
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    schema = monthly.select(*levels, "month").schema
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    if last is None:
        return monthly.sparkSession.createDataFrame([], f"level string, {ddl}, actual double, forecast double")
    start, months = first.year * YEAR + first.month - 1, (last.year - first.year) * YEAR + last.month - first.month + 1
    finest = monthly.groupBy(*levels).applyInArrow(_member(levels, value, start, months), f"{ddl}, actual double, forecast double")
    finest = finest.checkpoint()
    parts = []
    for depth in range(len(levels), -1, -1):
        kept = [F.col(c) if i < depth else F.lit(None).cast(schema[c].dataType).alias(c) for i, c in enumerate(levels)]
        summed = finest.groupBy(*levels[:depth], "month").agg(F.sum("actual").alias("actual"), F.sum("forecast").alias("forecast"))
        parts.append(summed.select(F.lit(levels[depth - 1] if depth else top).alias("level"), *kept, "month", "actual", "forecast"))
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def _member(levels: Sequence[str], value: str, start: int, months: int) -> Callable[[pa.Table], pa.Table]:
    """Forecasts of one member; months count from year 0."""

    def run(rows: pa.Table) -> pa.Table:
        series = np.zeros(months)
        for month, amount in zip(rows["month"].to_pylist(), rows[value].to_pylist()):
            series[month.year * YEAR + month.month - 1 - start] += amount
        back = min(YEAR, months)
        forecast = np.concatenate([next_year(series[: months - back])[:back], next_year(series)])
        if back < YEAR:  # the table is shorter than a year: earlier months have no lines
            forecast, series = np.concatenate([np.zeros(YEAR - back), forecast]), np.concatenate([np.zeros(YEAR - back), series])
        numbers = np.arange(start + months - YEAR, start + months + YEAR)
        days = (numbers - 1970 * YEAR).astype("datetime64[M]").astype("datetime64[D]")
        member = {c: pa.array([rows[c][0].as_py()] * len(numbers), rows.schema.field(c).type) for c in levels}
        actual = pa.array([*series[-YEAR:].tolist(), *[None] * YEAR], pa.float64())
        return pa.table({**member, "month": pa.array(days), "actual": actual, "forecast": forecast})

    return run
