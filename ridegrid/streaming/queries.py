"""Streaming queries over arriving trip files, listing crawls and responses.

Each builder takes a streaming DataFrame and returns the transformed stream;
the run_* helpers start it with a checkpoint so that a stopped query resumes
where it left off.  The Parquet file sink commits each micro-batch exactly
once through its metadata log, so a batch interrupted midway is redone
without doubling rows.  Zones and hourly readings are static tables joined
to the stream (stream-static left joins, broadcast after a size check); no
streaming state is kept, so late trips are enriched like any other and
nothing is dropped for lateness.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridegrid.operators.enrich import enrich_trips
from ridegrid.operators.weather import flatten_hourly


def enrich_stream(trips: DataFrame, zones: DataFrame, hourly: DataFrame,
                  how: str = "left", ties: str = "up", keep_static: bool = True) -> DataFrame:
    """Enriched trips as they arrive; zones and readings are static tables.

    The static sides are re-joined in every micro-batch; keep_static caches
    them (they are small and size-checked) so feed bodies are parsed once
    rather than once per batch.
    """
    if keep_static:
        zones, hourly = zones.cache(), hourly.cache()
    return enrich_trips(trips, zones, hourly, how, ties)


def hourly_stream(responses: DataFrame) -> DataFrame:
    """Hourly readings of each stored response as it arrives."""
    return flatten_hourly(responses)


def start_to_parquet(stream: DataFrame, sink: str, checkpoint: str,
                     available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append the stream to a Parquet folder, exactly once per micro-batch."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_parquet(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available now into the sink, then stop."""
    query = start_to_parquet(stream, sink, checkpoint)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Rows committed by a file sink (only committed batches are visible)."""
    return spark.read.parquet(sink)
