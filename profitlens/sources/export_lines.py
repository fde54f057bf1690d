"""Parse uploaded CSV exports stored one text line per row.

Each upload (``file_id``) carries its own header in line 1, so columns are
mapped by name per file: the header row is joined back to the file's data
lines on ``file_id`` (one header row per key, so adaptive execution can
broadcast it or split a very large file's lines across tasks). Splitting,
unquoting and type checks are built-in column expressions, so parsing stays
in generated JVM code.

Rules: a leading byte order mark and a trailing carriage return are removed;
empty data lines are skipped; fields split on commas outside double quotes;
a fully quoted field is unquoted with doubled quotes read as one; an empty
field or ``NA`` is null. A line is accepted when it has as many fields as
its header and every non-null field parses; otherwise it is set aside with
the reason ``field_count`` or ``bad_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.functions.numeric import (
    PLAIN_INTEGER_PATTERN,
    PLAIN_NUMBER_PATTERN,
    parse_date_field,
    parse_decimal_field,
    parse_integer_field,
)

# A field after its comma, read from the left: quoted parts may hold commas, and an
# unclosed quote reaches to the end. Possessive, so long fields need no recursion.
_FIELD = ',((?:[^",]++|"[^"]*+(?:"|$))*+)'
_BOM = "﻿"
NULL_MARKERS = ("", "NA")

# Header names of the export format and the typed columns they load into.
EXPORT_COLUMNS = [
    ("Row ID", "row_id", "bigint"),
    ("Order Date", "order_date", "date"),
    ("Ship Date", "ship_date", "date"),
    ("Ship Mode", "ship_mode", "text"),
    ("Segment", "segment", "text"),
    ("Region", "region", "text"),
    ("Product Name", "product_name", "text"),
    ("Sales", "sales", "decimal"),
    ("Quantity", "quantity", "int"),
    ("Discount", "discount", "decimal"),
    ("Profit", "profit", "decimal"),
]

ACCEPTED_COLUMNS = ["file_id", "line_no"] + [name for _, name, _ in EXPORT_COLUMNS]


def clean_text(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and the byte order mark of line 1."""
    text = F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    bom = (line_no == 1) & text.startswith(_BOM)
    return F.when(bom, F.substring(text, 2, 1 << 30)).otherwise(text)


def split_fields(text: Column) -> Column:
    """Raw fields of a CSV line; quote-aware only when the line has a quote."""
    return F.when(text.contains('"'), F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)).otherwise(
        F.split(text, ",", -1)
    )


def cell_value(field: Column) -> Column:
    """A raw field unquoted (doubled quotes read as one); empty or NA is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(~value.isin(*NULL_MARKERS), value)


def headers(export_lines: DataFrame) -> DataFrame:
    """(file_id, names): each file's header fields in file order."""
    return export_lines.where(F.col("line_no") == 1).select(
        "file_id", F.split(clean_text(F.col("line"), F.col("line_no")), ",", -1).alias("names")
    )


def data_lines(export_lines: DataFrame) -> DataFrame:
    """Non-empty data lines with their raw (still quoted) fields."""
    return (
        export_lines.where(F.col("line_no") > 1)
        .withColumn("_text", clean_text(F.col("line"), F.col("line_no")))
        .where(F.col("_text") != "")
        .withColumn("fields", split_fields(F.col("_text")))
        .drop("_text")
    )


def _parse(raw: Column, kind: str) -> Column:
    if kind == "bigint":
        return parse_integer_field(raw, "bigint")
    if kind == "int":
        return parse_integer_field(raw, "int")
    if kind == "decimal":
        return parse_decimal_field(raw)
    if kind == "date":
        return parse_date_field(raw)
    return raw


def _header_positions(export_lines: DataFrame) -> DataFrame:
    """Per file, the field position (from 1) of each export column; 0 when absent.

    Computed once per file rather than once per line.
    """
    names = F.col("names")
    return headers(export_lines).select(
        "file_id",
        F.size(names).alias("n_names"),
        *[F.array_position(names, F.lit(h)).cast("int").alias(f"_p{i}") for i, (h, _, _) in enumerate(EXPORT_COLUMNS)],
    )


def parse(export_lines: DataFrame) -> DataFrame:
    """Every non-empty data line, typed by its file's header, with a reason when rejected.

    Columns: file_id, line_no, line (original text), the typed export
    columns, and ``reason`` (null when accepted). Each step is its own
    projection over named columns, so no expression is copied into the next
    one and the generated code stays small.
    """
    joined = data_lines(export_lines).join(_header_positions(export_lines), "file_id", "left")
    n = len(EXPORT_COLUMNS)
    keep = ["file_id", "line_no", "line"]
    same_count = (F.col("n_names").isNotNull() & (F.size("fields") == F.col("n_names"))).alias("_same")
    raw = joined.select(
        *keep, same_count,
        *[F.when(F.col(f"_p{i}") > 0, F.try_element_at(F.col("fields"), F.col(f"_p{i}"))).alias(f"_r{i}") for i in range(n)],
    )
    cells = raw.select(*keep, "_same", *[cell_value(F.col(f"_r{i}")).alias(f"_c{i}") for i in range(n)])
    typed = cells.select(
        *keep, "_same", *[f"_c{i}" for i in range(n)],
        *[_parse(F.col(f"_c{i}"), kind).alias(name) for i, (_, name, kind) in enumerate(EXPORT_COLUMNS)],
    )
    bad = F.lit(False)
    for i, (_, name, _) in enumerate(EXPORT_COLUMNS):
        bad = bad | (F.col(f"_c{i}").isNotNull() & F.col(name).isNull())
    reason = F.when(~F.col("_same"), "field_count").when(bad, "bad_value")
    return typed.select(*keep, *[name for _, name, _ in EXPORT_COLUMNS], reason.alias("reason"))


def accepted(parsed: DataFrame, *more: Column) -> DataFrame:
    """The typed rows of accepted lines, with further columns derived from the parsed line."""
    return parsed.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS, *more)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their original text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")


def inferred_schema(export_lines: DataFrame) -> DataFrame:
    """Per file and header column, the narrowest of int, bigint, double, date holding every value.

    Considers the data lines with the header's field count, bad values
    included; a column without values, or with one value fitting none of the
    types, is 'string'. One aggregate keyed by (file, position).
    """
    hdr = headers(export_lines)
    lines = data_lines(export_lines).join(hdr, "file_id").where(F.size("fields") == F.size("names"))
    cells = (
        lines.select("file_id", F.posexplode("fields").alias("pos", "raw"))
        .select("file_id", "pos", cell_value(F.col("raw")).alias("v"))
        .where(F.col("v").isNotNull())
    )
    v = F.col("v")
    stats = cells.groupBy("file_id", (F.col("pos") + 1).alias("position")).agg(
        F.bool_and(v.rlike(PLAIN_INTEGER_PATTERN) & v.try_cast("int").isNotNull()).alias("is_int"),
        F.bool_and(v.rlike(PLAIN_INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()).alias("is_bigint"),
        F.bool_and(v.rlike(PLAIN_NUMBER_PATTERN)).alias("is_double"),
        F.bool_and(parse_date_field(v).isNotNull()).alias("is_date"),
    )
    columns = hdr.select("file_id", F.posexplode("names").alias("pos", "name")).select(
        "file_id", (F.col("pos") + 1).alias("position"), "name"
    )
    kind = (
        F.when(F.col("is_int"), "int")
        .when(F.col("is_bigint"), "bigint")
        .when(F.col("is_double"), "double")
        .when(F.col("is_date"), "date")
        .otherwise("string")
    )
    return columns.join(stats, ["file_id", "position"], "left").select(
        "file_id", F.col("position").cast("int").alias("position"), "name", kind.alias("type")
    )


def file_summary(export_lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: header names, data lines accepted and rejected."""
    counts = parsed.groupBy("file_id").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("rows"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )
    return headers(export_lines).join(counts, "file_id", "left").select(
        "file_id",
        F.col("names").alias("columns"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
    )
