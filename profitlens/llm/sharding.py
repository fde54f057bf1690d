"""Shards of near-equal size by a k-d tree over document metadata.

The corpus is split in two at the weighted median of its widest metadata
dimension, the halves again, and so on, so documents of one source, language
or length tend to share a shard. Weights are sizes in bytes. The medians come
from counting in ever narrower ranges; nothing is sorted or gathered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from profitlens.session import new_run_dir

DIMENSIONS = ("source", "lang", "n_chars")
#: Different places of a text dimension, such as the source; equal values always share one.
PLACES = 1024
#: Texts of up to this share of a shard may even out a split.
LIGHT = 0.01
_BUCKETS = 4096
#: Rows that are numbered in one task.
ROWS_AT_ONCE = 500_000


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row: its shard from 0 and its place there, without gaps.

    Give the number of ``shards``, or the ``target_bytes`` of one. A row's size
    is that of its text in UTF-8 (null counts as empty) plus one. Equal texts
    share a shard, except when together they fill more than half of one: then
    they are dealt in small pieces. Rows with a null in a dimension form a
    place of their own there. Without documents the result is empty; with
    fewer different texts than shards, some shards are. Texts that weigh much
    more than one in a hundred of a shard can leave sizes uneven by their own.
    """
    folder = new_run_dir(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.crc32(text)).alias("key"), *[_place(docs, name).alias(f"d{i}") for i, name in enumerate(dimensions)],
    ).write.parquet(f"{folder}/rows")
    rows = docs.sparkSession.read.parquet(f"{folder}/rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, -(-total // target_bytes))
    light = LIGHT * total / shards

    copies = rows.groupBy("key").agg(F.sum("size").alias("bytes"))
    # At most two per shard are that large.
    large = copies.where(F.col("bytes") > total / shards / 2).select("key", F.ceil(F.col("bytes") / light).alias("pieces"))
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id"), "pieces"), F.lit(0))
    rows = rows.join(large, "key", "left").withColumn("piece", piece).drop("pieces")
    first = F.min(F.struct("doc_id", *[f"d{i}" for i in range(len(dimensions))]))
    groups = rows.groupBy("key", "piece").agg(F.sum("size").alias("weight"), first.alias("first"))
    # Inside a place, texts stand in the order of their hashes, so that it can be split anywhere.
    inside = (F.pmod(F.xxhash64("key", "piece"), F.lit(1 << 40)) / float(1 << 40)).alias("inside")
    groups = groups.select("key", "piece", "weight", inside, "first.*").select(
        "key", "piece", "weight", F.lit(0).alias("node"), *[(F.col(f"d{i}") + F.col("inside")).alias(f"d{i}") for i in range(len(dimensions))]
    ).checkpoint()
    placed = _split(groups, shards, len(dimensions), light).select("key", "piece", F.col("node").alias("shard"))
    return _numbered(rows.join(placed, ["key", "piece"])).select("doc_id", "size", "text_crc32", "shard", "slot")


def _place(docs: DataFrame, name: str) -> Column:
    """A whole number per value: texts by a hash, numbers by their order of magnitude, others by day; null lies below."""
    kind, value = docs.schema[name].dataType, F.col(name)
    if isinstance(kind, T.NumericType):
        number = value.cast("double")
        place = F.floor(F.signum(number) * F.log2(F.abs(number) + 1) * 16)
    elif isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        place = F.unix_date(value.cast("date"))
    else:
        place = F.pmod(F.xxhash64(value), F.lit(PLACES))
    return F.when(value.isNotNull(), F.coalesce(place.cast("double"), F.lit(0.0))).otherwise(F.lit(-float(PLACES)))


@dataclass
class _Search:
    """A weighted median on its way: the range it lies in, and the weight still to come in it."""

    low: float
    high: float
    wanted: float
    weight: float


def _split(groups: DataFrame, shards: int, dimensions: int, light: float) -> DataFrame:
    """Split the root until every node is one shard; a node's number is its first shard.

    The open nodes are control data of one row per shard at most.
    """
    names = [f"d{i}" for i in range(dimensions)]
    parts, spans = {0: shards}, None
    while any(n > 1 for n in parts.values()):
        ranges = groups.groupBy("node").agg(F.sum("weight").alias("weight"), *[f(c).alias(f"{f.__name__}_{c}") for c in names for f in (F.min, F.max)])
        found = {r["node"]: r for r in ranges.collect() if parts[r["node"]] > 1}
        spans = spans or {c: max(found[0][f"max_{c}"] - found[0][f"min_{c}"], 1e-9) for c in names} if found else {}
        widest, searches = {}, {}
        for node, r in found.items():
            widest[node] = max(names, key=lambda c: (r[f"max_{c}"] - r[f"min_{c}"]) / spans[c])
            low, high = r[f"min_{widest[node]}"], r[f"max_{widest[node]}"]
            searches[node] = _Search(low, high, r["weight"] * (parts[node] // 2) / parts[node], r["weight"])
        if not searches:
            break
        along = F.coalesce(*[F.when(F.col("widest") == c, F.col(c)) for c in names])
        lines = groups.join(F.broadcast(_table(groups, widest, "widest string")), "node").select("node", "weight", along.alias("at"))
        cuts = _medians(lines, searches)
        # A heavy text at the cut stays right of it, and light ones from beyond fill its place on the left.
        heavy = {node: cut for node, cut in cuts.items() if cut.weight > light and cut.wanted > 0}
        beyond = lines.where(F.col("weight") <= light).join(F.broadcast(_table(groups, {n: c.low for n, c in heavy.items()}, "cut double")), "node").where("at > cut")
        fill = {
            r["node"]: _Search(r["low"], r["high"], heavy[r["node"]].wanted, r["weight"])
            for r in beyond.groupBy("node").agg(F.min("at").alias("low"), F.max("at").alias("high"), F.sum("weight").alias("weight")).collect()
        } if heavy else {}
        fill = {node: search for node, search in fill.items() if search.weight >= search.wanted}
        filled = _medians(beyond, fill)
        rows = {}
        for node, cut in cuts.items():
            # Whichever side leaves the smaller difference gets the text at the cut.
            left = node not in filled and 2 * cut.wanted >= cut.weight
            more = filled[node].low if node in filled else cut.low
            rows[node] = (widest[node], cut.low, left, more, node + parts[node] // 2)
        schema = "widest string, cut double, with_cut boolean, fill double, right int"
        at = F.coalesce(*[F.when(F.col("widest") == c, F.col(c)) for c in names])
        stays = (at < F.col("cut")) | (F.col("with_cut") & (at == F.col("cut"))) | ((at > F.col("cut")) & (at <= F.col("fill")) & (F.col("weight") <= light))
        node = F.when(F.col("right").isNull() | stays, F.col("node")).otherwise(F.col("right"))
        groups = groups.join(F.broadcast(_table(groups, rows, schema)), "node", "left").select("key", "piece", "weight", node.alias("node"), *names).checkpoint()
        parts = {first: n for node, p in parts.items() for first, n in ([(node, p // 2), (node + p // 2, p - p // 2)] if p > 1 else [(node, 1)])}
    return groups


def _table(like: DataFrame, rows: Mapping[int, object], schema: str) -> DataFrame:
    """One row per node: a small table to broadcast."""
    return like.sparkSession.createDataFrame([(n, *(v if isinstance(v, tuple) else (v,))) for n, v in rows.items()], f"node int, {schema}")


def _medians(lines: DataFrame, searches: Mapping[int, _Search]) -> dict[int, _Search]:
    """Per node, the value of ``at`` where the running weight reaches what is wanted.

    ``wanted`` of the result is the part still missing before that value, ``weight``
    what stands there. Every round keeps one of ``_BUCKETS`` equal ranges.
    """
    found = dict(searches)
    while openings := {n: (s.low, s.high, s.wanted) for n, s in found.items() if s.low < s.high}:
        inside = lines.join(F.broadcast(_table(lines, openings, "low double, high double, wanted double")), "node").where("at BETWEEN low AND high")
        bucket = F.least(F.floor((F.col("at") - F.col("low")) / (F.col("high") - F.col("low")) * _BUCKETS), F.lit(_BUCKETS - 1))
        counted = inside.groupBy("node", bucket.alias("bucket")).agg(
            F.sum("weight").alias("weight"), F.min("at").alias("low"), F.max("at").alias("high"), F.first("wanted").alias("wanted")
        )
        running = F.sum("weight").over(Window.partitionBy("node").orderBy("bucket"))
        reached = counted.withColumn("reached", running).where(F.col("reached") >= F.col("wanted"))
        for r in reached.groupBy("node").agg(F.min_by(F.struct("*"), "bucket").alias("r")).select("r.*").collect():
            found[r["node"]] = _Search(r["low"], r["high"], r["wanted"] - (r["reached"] - r["weight"]), r["weight"])
    return found


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds ``slot``, a shuffled numbering of every shard's rows; large shards are numbered in several tasks."""
    rows = rows.checkpoint()
    tasks = max(1, -(-rows.count() // ROWS_AT_ONCE))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(tasks)))
    sizes = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy(F.xxhash64("doc_id"), "doc_id"))
    starts = sizes.select("shard", "part", before.alias("before"))
    return rows.withColumn("place", place).join(starts, ["shard", "part"]).withColumn("slot", F.col("before") + F.col("place") - 1)


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write ``docs`` as one folder per shard, in the order of their slots; ``doc_id`` must be unique."""
    placed = docs.join(shards.select("doc_id", F.col("shard").alias("__shard"), F.col("slot").alias("__slot")), "doc_id")
    ordered = placed.repartition("__shard").sortWithinPartitions("__shard", "__slot").drop("__slot")
    ordered.write.partitionBy("__shard").parquet(path)
