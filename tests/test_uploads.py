"""Upload parsing checked against a line-by-line parse with Python's csv module."""

import csv
import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from profitlens.sources import export_lines as exports

INT = re.compile(r"[+-]?[0-9]+")
NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
KINDS = {h: (name, kind) for h, name, kind in exports.EXPORT_COLUMNS}


def _value(raw, kind):
    if kind in ("int", "bigint"):
        if not INT.fullmatch(raw):
            return None
        v = int(raw)
        bound = 2**31 if kind == "int" else 2**63
        return v if -bound <= v < bound else None
    if kind == "decimal":
        if not NUM.fullmatch(raw):
            return None
        v = float(raw)
        return v if math.isfinite(v) else None
    if kind == "date":
        if not DATE.fullmatch(raw):
            return None
        try:
            return dt.date.fromisoformat(raw)
        except ValueError:
            return None
    return raw


def brute_force(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "export_lines.parquet")).to_pylist()
    headers = {}
    for r in rows:
        if r["line_no"] == 1:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            headers[r["file_id"]] = text.removeprefix("﻿").split(",")
    accepted, rejected = {}, {}
    for r in rows:
        if r["line_no"] == 1:
            continue
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if text == "":
            continue
        key = (r["file_id"], r["line_no"])
        fields = next(csv.reader([text]))
        names = headers.get(r["file_id"])
        if names is None or len(fields) != len(names):
            rejected[key] = "field_count"
            continue
        out, bad = {}, False
        for h, raw in zip(names, fields):
            if h not in KINDS:
                continue
            name, kind = KINDS[h]
            if raw in ("", "NA"):
                out[name] = None
                continue
            out[name] = _value(raw, kind)
            bad = bad or out[name] is None
        if bad:
            rejected[key] = "bad_value"
        else:
            accepted[key] = out
    return accepted, rejected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_parse_and_quarantine_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want_ok, want_bad = brute_force(data_dir)
    got = exports.parse(spark.read.parquet(os.path.join(data_dir, "export_lines.parquet"))).collect()
    got_ok = {(r["file_id"], r["line_no"]): r for r in got if r["reason"] is None}
    got_bad = {(r["file_id"], r["line_no"]): r["reason"] for r in got if r["reason"] is not None}
    assert got_bad == want_bad
    assert set(got_ok) == set(want_ok)
    for key, want in want_ok.items():
        for name, value in want.items():
            assert got_ok[key][name] == value, (key, name)


def test_inferred_schema_small_case(spark):
    # Made-up upload for the test: a file with an int, a double with one NA, a date and a text column.
    lines = [
        (1, 1, "﻿a,b,c,d\r"),
        (1, 2, "1,2.5,2020-01-02,x\r"),
        (1, 3, "3,NA,2020-02-30,\"y, z\"\r"),
        (1, 4, "4,1e3,2020-03-01\r"),
        (1, 5, "\r"),
    ]
    df = spark.createDataFrame(lines, "file_id long, line_no int, line string")
    got = {r["name"]: r["type"] for r in exports.inferred_schema(df).collect()}
    assert got == {"a": "int", "b": "double", "c": "string", "d": "string"}


def _brute_types(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "export_lines.parquet")).to_pylist()
    headers, cols = {}, {}
    for r in rows:
        if r["line_no"] == 1:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            headers[r["file_id"]] = text.removeprefix("﻿").split(",")
    for r in rows:
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 or text == "" or r["file_id"] not in headers:
            continue
        fields = next(csv.reader([text]))
        if len(fields) != len(headers[r["file_id"]]):
            continue
        for i, f in enumerate(fields):
            if f not in ("", "NA"):
                cols.setdefault((r["file_id"], i + 1), []).append(f)
    out = {}
    for fid, names in headers.items():
        for i, name in enumerate(names):
            vals = cols.get((fid, i + 1), [])
            kind = "string"
            if vals:
                if all(_value(v, "int") is not None for v in vals):
                    kind = "int"
                elif all(_value(v, "bigint") is not None for v in vals):
                    kind = "bigint"
                elif all(NUM.fullmatch(v) for v in vals):
                    kind = "double"
                elif all(_value(v, "date") is not None for v in vals):
                    kind = "date"
            out[(fid, i + 1)] = (name, kind)
    return out


def test_a_value_must_not_end_in_a_line_break(spark):
    from profitlens.functions import numeric

    # Made-up fields: one carriage return too many is left after the line's own was removed.
    fields = spark.createDataFrame([("3", "2020-01-02"), ("3\r", "2020-01-02\r"), ("3\n", "2020-01-02\u2028")], "n string, d string")
    parsed = fields.select(
        numeric.parse_integer_field("n", "int"), numeric.parse_decimal_field("n"), numeric.parse_date_field("d").cast("string")
    )
    assert [tuple(r) for r in parsed.collect()] == [(3, 3.0, "2020-01-02"), (None, None, None), (None, None, None)]
