"""Streaming what-if scoring with a model fitted in batch.

Requests are scored as they are submitted; nothing is dropped for arriving
out of order. The fitted pipeline transforms the stream directly, and the
Parquet file sink with its checkpoint writes every scored request once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from profitlens.operators import scoring
from profitlens.operators.models import FittedModel


def start_scoring(model: FittedModel, requests: DataFrame, inputs: Mapping[str, str], table: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start scoring a stream of what-if requests into the Parquet table at ``table``."""
    scored = scoring.score(model, scoring.parse_inputs(requests, inputs))
    writer = scored.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table)
