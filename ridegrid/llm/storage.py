"""Intermediate tables that cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridegrid.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df under the shared checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
