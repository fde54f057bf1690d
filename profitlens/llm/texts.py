"""Shared steps: run a function on every text, row hashes, bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 256
_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "smallint": pa.int16(),
}


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into small ones, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of flat columns given as DDL; works inside tasks, where Spark's own parser is out of reach."""
    columns = (column.split(" ", 1) for column in ddl.split(", "))
    return pa.schema([
        (name, pa.list_(_TYPES[kind[6:-1]]) if kind.startswith("array<") else _TYPES[kind]) for name, kind in columns
    ])


def per_text(
    docs: DataFrame, result: str, prepare: Callable[[], Callable[[str | None], tuple]], keep: str = "doc_id bigint"
) -> DataFrame:
    """One row per document: its ``keep`` columns and what the prepared function returns for its whole text.

    ``result`` and ``keep`` are DDL. ``prepare`` runs once per task, so models
    and caches are built there. Only ``text`` and the kept columns are read;
    other columns of ``docs`` cannot clash.
    """
    ddl = f"{keep}, {result}"
    schema = arrow_schema(ddl)
    kept = [column.split(" ", 1) for column in keep.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = prepare()
        for part in slices(batches):
            columns = zip(*map(measure, part.column(0).to_pylist()))
            arrays = [pa.array(values, field.type) for values, field in zip(columns, list(schema)[len(kept) :])]
            yield pa.RecordBatch.from_arrays([*part.columns[1:], *arrays], schema=schema)

    return docs.select("text", *(F.col(name).cast(kind) for name, kind in kept)).mapInArrow(run, ddl)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by their id alone, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int, seed: int = 42) -> DataFrame:
    """About ``most`` rows (all when there are fewer), chosen by a hash of ``key``; repeatable on any cluster."""
    share = most / max(1, rows.count())
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000))


def with_frequent(rows: DataFrame, counts: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """The rows whose ``key`` is in ``counts`` (``key, n``), with its other columns, however many rows a single key has.

    A key that holds more than one in ``share`` of all rows would land in one
    task. There are fewer than ``share`` of those, so they are broadcast and
    their rows stay where they are. Both tables are read twice.
    """
    most = rows.count() / share
    frequent = F.broadcast(counts.where(F.col("n") > most).drop("n"))
    others = rows.join(frequent, key, "left_anti").join(counts.where(F.col("n") <= most).drop("n"), key)
    return rows.join(frequent, key).unionByName(others)
