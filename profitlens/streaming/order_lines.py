"""Streaming ingest and running statistics of order lines.

Lines are read as new Parquet files land in a folder, with the declared
schema. Re-delivered copies are dropped by a streaming de-duplication on
``row_id``: the state store remembers every key already written, however
late a copy arrives. The Parquet file sink commits each micro-batch once
through its own log, and the checkpoint records which input files were
consumed, so a restart resumes where the last committed batch ended.
``state_on_disk`` keeps that store in RocksDB, beyond the executors' memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profitlens.functions.numeric import missing_to_null
from profitlens.operators import profile
from profitlens.sources.tables import MEASURES, ORDER_LINES_SCHEMA


_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; a checkpoint stays with the store it began with."""
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_STORE, before)


def read_stream(spark: SparkSession, source: str, file_glob: str | None = None, max_files: int | None = None,
                schema=ORDER_LINES_SCHEMA) -> DataFrame:
    """A stream of the Parquet files in ``source`` (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def start_ingest(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append first-seen lines to the Parquet table at ``table``."""
    writer = (
        lines.dropDuplicates(["row_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table)


def running_stats(lines: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of the measures over distinct lines."""
    distinct = lines.dropDuplicates(["row_id"]).select(
        "row_id", *[missing_to_null(F.col(m).cast("double")).alias(m) for m in MEASURES]
    )
    return distinct.agg(
        *[agg(m).alias(f"{name}_{i}") for i, m in enumerate(MEASURES) for name, agg in (
            ("count", lambda c: F.count(c).cast("double")), ("mean", F.avg), ("stddev", F.stddev_samp),
            ("min", F.min), ("max", F.max),
        )]
    )


def stats_rows(stats: DataFrame) -> DataFrame:
    """The one-row running aggregate as the five-row summary table."""
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("summary"), *[F.col(f"{label}_{i}").alias(m) for i, m in enumerate(MEASURES)])
            for label in profile.DESCRIBE_ROWS
        ]
    )
    return stats.select(F.inline(rows))


def start_stats(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the summary table at ``table`` current; each batch overwrites it whole.

    Complete output mode emits the full aggregate every batch, so rewriting
    the table is idempotent and a restart never counts a line twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        stats_rows(batch).write.mode("overwrite").parquet(table)

    writer = (
        running_stats(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_totals(lines: DataFrame) -> DataFrame:
    """Lines, sales, profit and latest load time per order day, over distinct lines."""
    distinct = lines.dropDuplicates(["row_id"])
    return distinct.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.coalesce(F.sum(missing_to_null(c)), F.lit(0.0)).alias(c) for c in ("sales", "profit")],
        F.max("loaded_at").alias("last_loaded_at"),
    )


def start_daily_totals(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the totals per order day current; ``read_daily_totals`` reads them.

    Every batch writes the days it changed, however old, into a folder of its
    own. A batch that is repeated after a failure replaces its folder, so
    nothing is lost or counted twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = daily_totals(lines).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """The latest totals of every order day."""
    changes = spark.read.parquet(table)
    kept = [c for c in changes.columns if c not in ("batch", "order_day")]
    return changes.groupBy("order_day").agg(F.max_by(F.struct(*kept), "batch").alias("latest")).select("order_day", "latest.*")
