"""Byte strings of a given length that occur more than once in the corpus.

Only parts that can hold a repeat reach a suffix array. In every window of the
wanted length one short string is chosen by its hash alone (the anchor), so
equal windows share it. Neighbouring windows with the same anchor form a
stretch. Stretches whose anchor occurs once hold no repeat; stretches that
occur again as a whole are repeats throughout. The rest are compared: a shard
takes all stretches of its anchors, and a suffix array with common prefixes
finds their repeated windows. Stretches of a very frequent anchor are dealt
over several shards, whose sorted window fingerprints are then merged by
binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
import functools
import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.llm.suffix_array import longest_repeats, suffix_array
from profitlens.llm.texts import arrow_schema, slices, with_frequent

WINDOW = 400
STRETCHES_PER_SHARD = 2048
_POSITION = np.uint64((1 << 28) - 1)
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
_STRETCHES = "anchor bigint, whole bigint, row_key binary, start int, stop int"
_SPANS = "row_key binary, start int, stop int"
_FOUND = f"{_SPANS}, part int, prints binary, places binary, anchor bigint, shard int, keys array<binary>"
_RESULT = "doc_id bigint, text string, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class WindowHashes:
    """Hashes of any byte strings of one text, from running sums."""

    def __init__(self, text: np.ndarray):
        up, self.down = _powers(1 << max(16, len(text).bit_length()))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[text] * up[: len(text)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        value = (self.sums[stops] - self.sums[starts]) * self.down[starts]
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(29))


def stretches_of(text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, hash of the whole stretch, first window start and last window start plus one."""
    n, size = len(text), max(1, window * 4 // 25)
    if n < window:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    hashes = WindowHashes(text)
    strings = hashes.of(slice(0, n - size + 1), slice(size, n + 1))
    inside, windows = window - size + 1, n - window + 1
    # 36 bits of hash, then the position: on a tie the leftmost string is the anchor
    strings = strings & ~_POSITION | np.arange(len(strings), dtype=np.uint64) & _POSITION
    # sliding minimum: the least up to the end of one block and from the start of the next
    blocks = np.full(-(-len(strings) // inside) * inside, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(strings)] = strings
    blocks = blocks.reshape(-1, inside)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = np.minimum(backward[:windows], onward[inside - 1 : inside - 1 + windows])
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    stop = np.append(first[1:], windows)
    whole = hashes.of(first, stop - 1 + window) + (stop - first).astype(np.uint64)
    at = (anchors[first] & _POSITION).astype(np.int64)
    return hashes.of(at, at + size), whole, first, stop


def _stretches(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows, columns = [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                if len(text) * 4 >= window:
                    found = stretches_of(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), window)
                    columns.append(found)
                    rows.append(np.full(len(found[0]), row))
            if columns:
                anchor, whole, start, stop = map(np.concatenate, zip(*columns))
                keys = part.column("row_key").take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), keys, pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))],
                    schema=arrow_schema(_STRETCHES),
                )

    return cut


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _search_shard(window: int):
    """Repeated windows of one shard's stretches; for a divided anchor also the fingerprints of its windows."""

    def search(table: pa.Table) -> pa.Table:
        texts = table.column("bytes").to_pylist()
        sizes = np.array([len(t) + 1 for t in texts])
        joined = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)  # no UTF-8 text holds this byte
        repeated = longest_repeats(joined, suffix_array(joined)) >= window
        offset = np.cumsum(sizes) - sizes
        usable = np.zeros(len(joined), bool)
        for at, size in zip(offset, sizes):
            usable[at : at + size - window] = True  # windows that end inside their own stretch
        keys, starts, parts = table.column("row_key").to_pylist(), table.column("start").to_numpy(), table.column("parts")[0].as_py()
        low, high = _runs(repeated & usable)
        owner = np.searchsorted(offset, low, "right") - 1
        base = starts[owner] - offset[owner]
        n = len(low)
        columns = {
            "row_key": [keys[i] for i in owner], "start": low + base, "stop": high + base - 1 + window,
            "part": [None] * n, "prints": [None] * n, "places": [None] * n, "anchor": [None] * n, "shard": [None] * n, "keys": [None] * n,
        }
        if parts > 1:
            at = np.flatnonzero(usable)
            prints = WindowHashes(joined).of(at, at + window)
            prints, first = np.unique(prints, return_index=True)  # sorted; one of equal windows stands for all
            at = at[first]
            owner = np.searchsorted(offset, at, "right") - 1
            bounds = np.searchsorted(prints, np.array([(i << 64) // parts for i in range(1, parts)], np.uint64))
            for part, chosen in enumerate(np.split(np.arange(len(prints)), bounds)):
                own, local = np.unique(owner[chosen], return_inverse=True)
                places = np.stack([local, at[chosen] - offset[owner[chosen]] + starts[owner[chosen]]]).astype(np.int32)
                values = (None, None, None, part, prints[chosen].tobytes(), places.tobytes(), table.column("anchor")[0].as_py(), table.column("shard")[0].as_py(), [keys[i] for i in own])
                for column, value in zip(columns, values):
                    columns[column] = [*columns[column], value]
        schema = arrow_schema(_FOUND)
        return pa.table([pa.array(columns[f.name], f.type) for f in schema], schema=schema)

    return search


def _merge_shards(window: int):
    """Windows of a divided anchor that several shards hold, by binary search in the others' sorted fingerprints."""

    def merge(table: pa.Table) -> pa.Table:
        prints = [np.frombuffer(p, np.uint64) for p in table.column("prints").to_pylist()]
        every = np.sort(np.concatenate(prints))  # a shard holds each of its fingerprints once
        repeated = np.append(every[1:][every[1:] == every[:-1]], np.uint64(2**64 - 1))
        shared = [repeated[np.searchsorted(repeated[:-1], p)] == p for p in prints]
        rows = []
        for marks, places, keys in zip(shared, table.column("places").to_pylist(), table.column("keys").to_pylist()):
            owner, start = np.frombuffer(places, np.int32).reshape(2, -1)[:, marks]
            rows += [(keys[o], s, s + window) for o, s in zip(owner.tolist(), start.tolist())]
        schema = arrow_schema(_SPANS)
        return pa.table([pa.array([r[c] for r in rows], f.type) for c, f in enumerate(schema)], schema=schema)

    return merge


def repeated_spans(keyed: DataFrame, window: int, per_shard: int = STRETCHES_PER_SHARD) -> DataFrame:
    """``row_key, start, stop``: byte spans, which may overlap, covered by repeated windows of ``keyed`` texts."""
    stretches = keyed.mapInArrow(_stretches(window), _STRETCHES).checkpoint()
    often = stretches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    shared = with_frequent(stretches, often, "anchor").checkpoint()  # a small part of the corpus
    place = F.min(F.struct("row_key", "start", "stop")).alias("place")
    distinct = shared.groupBy("anchor", "whole").agg(F.count("*").alias("n"), place).checkpoint()
    copied = shared.join(distinct.where("n > 1").select("anchor", "whole"), ["anchor", "whole"])
    spans = copied.select("row_key", "start", (F.col("stop") - 1 + window).alias("stop"))

    groups = distinct.groupBy("anchor").agg(F.count("*").alias("members"), F.min("n").alias("least")).where("members > 1 and least = 1")
    compared = distinct.select("anchor", "whole", "place.*").join(groups, "anchor")
    total = groups.agg(F.coalesce(F.sum("members"), F.lit(0))).first()[0]
    shards = math.ceil((total + 1) / per_shard)
    parts = F.ceil(F.col("members") / per_shard).cast("int")
    # an anchor of usual size shares a shard with others; a very frequent one has several to itself
    compared = compared.withColumn("parts", parts).select(
        "row_key", "start", "stop", "parts", F.when(parts > 1, F.col("anchor")).otherwise(0).alias("anchor"),
        F.when(parts > 1, F.pmod("whole", parts)).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(shards))).cast("int").alias("shard"),
    )
    wanted = compared.groupBy("row_key").agg(F.collect_list(F.struct("start", "stop", "parts", "anchor", "shard")).alias("stretches"))
    pieces = keyed.join(wanted, "row_key").dropDuplicates(["row_key"]).select(
        "row_key", F.encode("text", "utf-8").alias("raw"), F.explode("stretches").alias("s")
    ).select("row_key", "s.*", F.substring("raw", F.col("s.start") + 1, F.col("s.stop") - F.col("s.start") - 1 + window).alias("bytes"))
    found = pieces.groupBy("anchor", "shard").applyInArrow(_search_shard(window), _FOUND).checkpoint()
    spans = spans.union(found.where("part is null").select("row_key", "start", "stop"))
    divided = found.where("part is not null").groupBy("anchor", "part").applyInArrow(_merge_shards(window), _SPANS)
    return spans.union(divided)


def cut_text(text: str, spans: list[dict[str, int]]) -> tuple[str, int, int, int, str]:
    """The text left without ``spans`` (ordered by start), and its counts and digest as bytes."""
    raw = text.encode("utf-8", "replace")
    kept, end, removed, runs = [], 0, 0, 0
    for span in spans:
        if runs == 0 or span["start"] > end:
            kept.append(raw[end : span["start"]])
            runs += 1
            end = span["start"]
        removed += max(0, span["stop"] - end)
        end = max(end, span["stop"])
    left = b"".join([*kept, raw[end:]])
    # a span may begin or end inside a character; what is left of it is no text
    return left.decode("utf-8", "ignore"), len(raw), removed, runs, hashlib.sha256(left).hexdigest()


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = arrow_schema(_RESULT)
    for part in slices(batches):
        rows = [cut_text(text, spans or []) for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist())]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:]))], schema=schema)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, per_shard: int = STRETCHES_PER_SHARD) -> DataFrame:
    """Every document without the bytes covered by a ``window``-byte string that also starts elsewhere.

    Returns ``doc_id, text`` (what is left), ``n_bytes, n_removed, n_spans``
    (maximal removed runs) and ``kept_sha256`` (of the bytes left). Texts are
    judged as given, overlapping strings count, and no string crosses from one
    text to the next. Null texts are empty. Repeated rows repeat each other, so
    they lose all they have in windows.
    """
    return _with_spans(docs.select(F.col("doc_id").cast("bigint"), "text"), window, per_shard).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("__spans").alias("spans")
    ).mapInArrow(_cut_spans, _RESULT)


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with all their columns, ``text`` without the spans that :func:`drop_repeated_passages` removes.

    A null text stays null; documents that lose their whole text stay, with an empty one.
    """
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [
                cut_text(text, spans)[0] if spans else text
                for text, spans in zip(part.column("text").to_pylist(), part.column("__spans").to_pylist())
            ]
            at = columns.index("text")
            yield part.select(columns).set_column(at, part.schema.field("text"), pa.array(texts, part.schema.field("text").type))

    return _with_spans(docs, window, STRETCHES_PER_SHARD).mapInArrow(cut, docs.schema)


def _with_spans(docs: DataFrame, window: int, per_shard: int) -> DataFrame:
    """``docs`` with the spans to remove, by start, as ``__spans``."""
    key = F.unhex(F.md5(F.concat_ws("|", F.col("doc_id").cast("string"), "text")))
    keyed = docs.withColumn("__row_key", key)
    spans = repeated_spans(keyed.select(F.col("__row_key").alias("row_key"), F.coalesce("text", F.lit("")).alias("text")), window, per_shard)
    by_row = spans.groupBy(F.col("row_key").alias("__row_key")).agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("__spans")
    )
    return keyed.join(by_row, "__row_key", "left")
