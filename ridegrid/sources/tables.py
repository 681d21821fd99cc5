"""Named input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPS = "trip_records"
ZONES = "taxi_zones"
RESPONSES = "weather_responses"
LISTINGS = "listing_pages"
RUNS = "run_requests"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
