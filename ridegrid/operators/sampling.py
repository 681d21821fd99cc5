"""Sample-based estimates over the trip table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.timecols import nearest_hour
from ridegrid.operators.sizing import MAX_BROADCAST_READINGS, bounded_broadcast
from ridegrid.vocab import PICKUP_RAW


def sample_fraction(n_rows: int, min_fraction: float = 0.01, min_rows: int = 20_000) -> float:
    """Bernoulli fraction giving at least min_fraction of rows and about
    min_rows rows (all rows when there are fewer)."""
    if n_rows <= min_rows:
        return 1.0
    return min(1.0, max(min_fraction, min_rows / n_rows))


def weather_match_rate(trips: DataFrame, readings: DataFrame, pickup: str = PICKUP_RAW,
                       min_fraction: float = 0.01, min_rows: int = 20_000,
                       seed: int = 17) -> DataFrame:
    """Estimated share of trips whose nearest pickup hour has a reading.

    A uniform Bernoulli sample of the trips (at least min_fraction, about
    min_rows rows, all rows when fewer) is matched against the distinct
    reading hours, broadcast after a size check.  With 20,000 sampled rows the
    relative error stays under 5% with 99% probability for match rates above
    about 0.1.  Returns match_rate and sample_rows.
    """
    n = trips.count()
    fraction = sample_fraction(n, min_fraction, min_rows)
    sample = trips if fraction >= 1.0 else trips.sample(False, fraction, seed)
    hours = readings.select(F.col("datetime").alias("_reading_hour")).distinct()
    hours = bounded_broadcast(hours, MAX_BROADCAST_READINGS)
    keyed = sample.select(nearest_hour(F.col(pickup)).alias("_hour"))
    matched = keyed.join(hours, F.col("_hour") == F.col("_reading_hour"), "left")
    return matched.agg(
        F.avg(F.col("_reading_hour").isNotNull().cast("double")).alias("match_rate"),
        F.count(F.lit(1)).alias("sample_rows"),
    )


def required_sample(rate: float, rel_error: float = 0.05, z: float = 2.576) -> int:
    """Rows needed so that a sampled rate is within rel_error with the z quantile."""
    if rate <= 0:
        return math.inf
    return math.ceil(z * z * (1 - rate) / (rate * rel_error * rel_error))
