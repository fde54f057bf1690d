"""Column expressions for numbers: missing values and strict text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, as $ would also match before a final line break.
# A plain finite number as typed: optional sign, ASCII digits with at most one
# decimal point (at least one digit), optional exponent with optional sign.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An optional sign and ASCII digits, for integer fields.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Characters trimmed from typed input: space, tab, carriage return, line feed.
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+\z"


def as_column(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that both read as missing (as pandas treats them)."""
    col = as_column(c)
    return F.nanvl(col, F.lit(None).cast("double"))


def is_present(c: Column | str) -> Column:
    """True when the value is neither null nor NaN."""
    col = as_column(c)
    return col.isNotNull() & ~F.isnan(col)


def trim_input(c: Column | str) -> Column:
    """Trim spaces, tabs, carriage returns and line feeds, nothing else."""
    return F.regexp_replace(as_column(c), _EDGE_SPACE, "")


def finite_or_null(c: Column) -> Column:
    """The value when finite; NaN, infinities and null give null (NaN sorts above infinity)."""
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def parse_plain_number(c: Column | str) -> Column:
    """Typed text to double; null unless it is a plain finite number.

    Stricter than a cast, which also accepts ``1d``, ``nan`` and ``inf``.
    """
    text = trim_input(c)
    return finite_or_null(F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double")))


def parse_decimal_field(c: Column | str) -> Column:
    """An untrimmed CSV field to double; null unless a plain finite number."""
    text = as_column(c)
    return finite_or_null(F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double")))


def parse_integer_field(c: Column | str, type_name: str) -> Column:
    """A CSV field to ``int`` or ``bigint``; null when not digits or out of range."""
    text = as_column(c)
    return F.when(text.rlike(PLAIN_INTEGER_PATTERN), text.try_cast(type_name))


def parse_date_field(c: Column | str) -> Column:
    """A ``yyyy-mm-dd`` field to a date; null unless a valid calendar day."""
    text = as_column(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
