"""Streaming jobs run over a data folder until every present file is processed.

Each job reads its table as a stream, runs to completion with an
available-now trigger, is started a second time on the same checkpoint to
show that a restart resumes without loss or duplicates, and returns the
written table. Outputs and checkpoints live in the shared folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from profitlens.plans import modelling
from profitlens.plans.whatif import WHATIF_INPUTS
from profitlens.session import new_run_dir, table_path
from profitlens.sources.tables import EXPORT_LINES_SCHEMA, WHATIF_REQUESTS_SCHEMA
from profitlens.streaming import order_lines as lines_stream
from profitlens.streaming import uploads as uploads_stream
from profitlens.streaming import whatif as whatif_stream


def _table_files(data_dir: str, name: str) -> str:
    """A pattern that matches the table alone; as a stream's source it may be one file or a folder of part files."""
    return re.sub(r"(.)$", r"[\1]", table_path(data_dir, name))


def _run_twice(start) -> None:
    for _ in range(2):
        start().awaitTermination()


def order_lines_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order lines appended to a table by a restartable stream."""
    run = new_run_dir(spark, "order_lines_ingest")
    with lines_stream.state_on_disk(spark):
        _run_twice(lambda: lines_stream.start_ingest(
            lines_stream.read_stream(spark, _table_files(data_dir, "order_lines")), f"{run}/table", f"{run}/checkpoint"
        ))
    return spark.read.parquet(f"{run}/table")


def streaming_profit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-row summary of the measures, kept current as lines stream in."""
    run = new_run_dir(spark, "profit_stats")
    with lines_stream.state_on_disk(spark):
        _run_twice(lambda: lines_stream.start_stats(
            lines_stream.read_stream(spark, _table_files(data_dir, "order_lines")), f"{run}/table", f"{run}/checkpoint"
        ))
    return spark.read.parquet(f"{run}/table")


def daily_profit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit per order day, corrected when late lines arrive."""
    run = new_run_dir(spark, "daily_profit")
    with lines_stream.state_on_disk(spark):
        _run_twice(lambda: lines_stream.start_daily_totals(
            lines_stream.read_stream(spark, _table_files(data_dir, "order_lines")), f"{run}/table", f"{run}/checkpoint"
        ))
    return lines_stream.read_daily_totals(spark, f"{run}/table")


def streaming_whatif_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if requests scored as submitted by the batch least-squares model."""
    model = modelling.linear_model(spark, data_dir)
    run = new_run_dir(spark, "whatif_scoring")
    _run_twice(lambda: whatif_stream.start_scoring(
        model,
        lines_stream.read_stream(spark, _table_files(data_dir, "whatif_requests"), schema=WHATIF_REQUESTS_SCHEMA),
        WHATIF_INPUTS, f"{run}/table", f"{run}/checkpoint",
    ))
    return spark.read.parquet(f"{run}/table")


def export_upload_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads parsed as they arrive; accepted rows and quarantine as tables."""
    run = new_run_dir(spark, "upload_ingest")
    _run_twice(lambda: uploads_stream.start_upload_ingest(
        lines_stream.read_stream(spark, _table_files(data_dir, "export_lines"), schema=EXPORT_LINES_SCHEMA),
        f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint",
    ))
    return uploads_stream.read_output(spark, f"{run}/table")
