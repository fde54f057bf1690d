"""Streaming load of CSV uploads into typed rows and a quarantine table.

A file's lines arrive together, so each micro-batch carries whole files and
is parsed by the batch parser. Both outputs are written per batch into a
folder named by the batch id with overwrite, so a batch replayed after a
failure replaces its own earlier attempt: no loss, no duplicates.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from profitlens.sources import export_lines as exports


def start_upload_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start parsing upload lines per micro-batch into the accepted and quarantine tables."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = exports.parse(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            exports.accepted(parsed).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
            exports.quarantined(parsed).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """The rows written so far, without the batch folder column."""
    return spark.read.parquet(path).drop("batch")
