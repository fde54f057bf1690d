"""Row-level cleaning of order lines: copies, missing values, derived dates.

Re-delivered copies share a ``row_id`` and are identical in every column, so
one row per key is kept by de-duplicating the projected lines (see
``distinct_lines``). It is the one shuffle most jobs need; callers project
first so only the needed columns move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlens.functions.numeric import is_present, missing_to_null

KEY = "row_id"


_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def distinct_lines(df: DataFrame, columns: Sequence[str] | None = None, key: str = KEY) -> DataFrame:
    """One row per key, keeping ``columns`` (all when None).

    With fixed-width columns only, a keyed de-duplication runs as a hash
    aggregate. Text columns would force a sort-based aggregate, so then the
    whole projected row is de-duplicated instead, which is the same result
    because copies are identical in every column. Both pre-aggregate in each
    task, so even a key with a huge number of copies leaves one row per task
    before the shuffle. (A whole-row de-duplication normalizes -0.0 to 0.0.)
    """
    if columns is not None:
        df = df.select(key, *[c for c in columns if c != key])
    if all(isinstance(f.dataType, _FIXED_WIDTH) for f in df.schema.fields):
        return df.dropDuplicates([key])
    return df.distinct()


def measures_of_lines(df: DataFrame, measures: Sequence[str], key: str = KEY) -> DataFrame:
    """Distinct lines with each measure as double, NaN read as missing."""
    lines = distinct_lines(df, measures, key)
    return lines.select(key, *[missing_to_null(F.col(m).cast("double")).alias(m) for m in measures])


def complete_lines(
    df: DataFrame, measures: Sequence[str], key: str = KEY, keep: Sequence[str] = ()
) -> DataFrame:
    """Distinct lines whose measures are all present (neither null nor NaN).

    Measures keep their stored types; ``keep`` adds further columns.
    """
    lines = distinct_lines(df, [*measures, *keep], key)
    cond = F.lit(True)
    for m in measures:
        cond = cond & is_present(F.col(m).cast("double"))
    return lines.where(cond)


def drop_missing(df: DataFrame, column: str, key: str = KEY) -> DataFrame:
    """Distinct lines whose ``column`` is present; other columns do not matter."""
    return distinct_lines(df, [column], key).where(is_present(column))


def redelivered(df: DataFrame, key: str = KEY, loaded_at: str = "loaded_at") -> DataFrame:
    """Keys delivered more than once, how often, and when first loaded."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(loaded_at).alias(f"first_{loaded_at}"))
        .where(F.col("copies") > 1)
    )


def line_counts(df: DataFrame, measures: Sequence[str], key: str = KEY) -> DataFrame:
    """All rows, distinct keys and distinct complete keys, in one shuffle.

    Copies are identical, so completeness is a property of the key; the
    per-key partial aggregate keeps the exchange at one row per key and task.
    """
    complete = F.lit(True)
    for m in measures:
        complete = complete & is_present(F.col(m).cast("double"))
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.max(complete.cast("int")).alias("complete")
    )
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.coalesce(F.sum("complete"), F.lit(0)).cast("bigint").alias("complete_lines"),
    )


def order_year(order_date: str = "order_date"):
    """Calendar year of the order day (timestamps carry no zone)."""
    return F.year(F.col(order_date)).cast("int")


def shipping_days(order_date: str = "order_date", ship_date: str = "ship_date"):
    """Calendar days from the order day to the ship day; negative kept."""
    return F.datediff(F.to_date(F.col(ship_date)), F.to_date(F.col(order_date))).cast("int")


def normalized_category(c: str):
    """Trim, collapse inner runs of spaces to one and lower-case."""
    return F.lower(F.regexp_replace(F.trim(F.col(c)), " +", " "))


def first_lines(df: DataFrame, n: int = 5, key: str = KEY) -> DataFrame:
    """The ``n`` distinct lines with the smallest keys, all columns, in key order.

    Only the key column is read for the choice, and every task passes on at
    most ``n`` keys. When copies fill the first ``n`` places, the search goes
    on above the last key found. The chosen keys become a filter on the scan,
    so that Parquet skips the row groups without them.
    """
    keys: list = []
    while len(keys) < n:
        above = F.col(key) > keys[-1] if keys else F.col(key).isNotNull()
        found = df.select(key).where(above).orderBy(key).limit(n).collect()
        if not found:
            break
        keys = [*keys, *sorted({row[key] for row in found})][:n]
    return distinct_lines(df.where(F.col(key).isin(keys)), key=key).orderBy(key)


def schema_rows(df: DataFrame) -> DataFrame:
    """Columns of ``df`` in order: position from 1, name, type name, nullability."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, name string, type string, nullable boolean"
    )
