"""Display formats for money, metrics and correlations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from profitlens.functions.numeric import as_column


def format_fixed(c: Column | str, decimals: int) -> Column:
    """Fixed decimals, a leading minus for negatives, no thousands separator."""
    return F.regexp_replace(F.format_number(as_column(c), decimals), ",", "")


def format_currency(c: Column | str) -> Column:
    """Dollars with thousands separators and two decimals; a loss reads $-1,234.50."""
    return F.concat(F.lit("$"), F.format_number(as_column(c), 2))
