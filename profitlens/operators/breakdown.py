"""Sums with subtotals down a hierarchy, and scores by rank among all rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.operators.selection import kth_smallest


def drilldown(lines: DataFrame, levels: Sequence[str], sums: Mapping[str, Column], top: str = "total") -> DataFrame:
    """Sums per member of every level of a hierarchy, from one pass over the lines.

    ``levels`` run from the broadest to the finest. Lines are summed per finest
    member first; subtotals then add up those few rows, so they always equal
    the sum of the level below. ``level`` names the finest level that a row
    belongs to, ``top`` the row for everything. Without lines there is no row.
    """
    finest = lines.groupBy(*levels).agg(*[total.alias(name) for name, total in sums.items()])
    names = F.array(*[F.lit(name) for name in (*reversed(levels), top)])
    # The grouping id has one low bit set per level that was summed away.
    summed_away = F.bit_count(F.grouping_id()) + 1
    rolled = finest.rollup(*levels).agg(summed_away.alias("depth"), *[F.sum(name).alias(name) for name in sums])
    return rolled.select(F.element_at(names, F.col("depth").cast("int")).alias("level"), *levels, *sums)


def rank_scores(rows: DataFrame, columns: Mapping[str, str], parts: int = 5) -> DataFrame:
    """Adds a score from 1 to ``parts`` per column: 1 + floor(parts * k / n), with k of the n rows strictly smaller.

    ``columns`` maps a column to the name of its score. Equal values share a
    score. A row reaches a further point when its value lies above the
    boundary of that part, so only ``parts - 1`` exact order statistics per
    column are needed and nothing is sorted. ``rows`` is read several times;
    its values must not be null.
    """
    n = rows.count()
    if not n:
        return rows.select("*", *[F.lit(1).alias(score) for score in columns.values()])
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), _as_number(rows, c).alias("value")) for c in columns])
    values = rows.select(F.inline(pairs))
    ranks = sorted({-(-part * n // parts) for part in range(1, parts)})
    found = kth_smallest(values, "name", "value", [(c, k) for c in columns for k in ranks])
    scores = []
    for column, score in columns.items():
        value, points = _as_number(rows, column), F.lit(1)
        for part in range(1, parts):
            points = points + (value > found[(column, -(-part * n // parts))].value).cast("int")
        scores.append(points.alias(score))
    return rows.select("*", *scores)


def _as_number(rows: DataFrame, column: str) -> Column:
    """The column as a double; days count from 1970."""
    value = F.col(column)
    return (F.unix_date(value) if rows.schema[column].dataType.typeName() == "date" else value).cast("double")
