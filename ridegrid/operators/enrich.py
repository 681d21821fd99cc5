"""Trip enrichment: decoded codes, typed times, zones and the hour's weather.

The plan is one scan of the trip fact table followed by broadcast hash joins
against the zone lookup (twice, one per role) and the hourly readings.  The
fact rows are never shuffled, all expressions are built-in, and no row is
cleaned or filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.timecols import wall_clock
from ridegrid.operators.decode import decode_trip_codes
from ridegrid.operators.weather import HOUR_KEY, attach_weather, key_readings
from ridegrid.operators.zones import attach_zones, lookup_key
from ridegrid.vocab import (DROPOFF, DROPOFF_ID, DROPOFF_RAW, DROPOFF_ROLE, PICKUP,
                            PICKUP_ID, PICKUP_RAW, PICKUP_ROLE)

# Columns used only while joining and removed before publishing.
WORKING_COLUMNS = (PICKUP_RAW, DROPOFF_RAW, PICKUP_ID, DROPOFF_ID,
                   lookup_key(PICKUP_ROLE), lookup_key(DROPOFF_ROLE),
                   HOUR_KEY, "day", "datetime")


def trip_timestamps(trips: DataFrame) -> DataFrame:
    """Adds pickup_datetime and dropoff_datetime as zone-less timestamps."""
    return trips.withColumns({PICKUP: wall_clock(F.col(PICKUP_RAW)),
                              DROPOFF: wall_clock(F.col(DROPOFF_RAW))})


def drop_working_columns(joined: DataFrame) -> DataFrame:
    """Removes raw times, location IDs, lookup keys, hour key, day and reading time."""
    return joined.drop(*WORKING_COLUMNS)


def transform_trips(trips: DataFrame, zones: DataFrame, how: str = "left",
                    unmapped: str = "package") -> DataFrame:
    """Decoded codes, typed times and both zone roles, without weather."""
    decoded = trip_timestamps(decode_trip_codes(trips, unmapped))
    return drop_working_columns(attach_zones(decoded, zones, how))


def joined_trips(trips: DataFrame, zones: DataFrame, hourly: DataFrame,
                 how: str = "left", ties: str = "up", unmapped: str = "package") -> DataFrame:
    """The enrichment before cleanup: every trip column plus all join keys.

    hourly is the flattened weather (nine hour fields and day).
    """
    decoded = trip_timestamps(decode_trip_codes(trips, unmapped))
    zoned = attach_zones(decoded, zones, how, keep_keys=True)
    return attach_weather(zoned, key_readings(hourly), PICKUP, ties, keep_keys=True)


def enrich_trips(trips: DataFrame, zones: DataFrame, hourly: DataFrame,
                 how: str = "left", ties: str = "up", unmapped: str = "package") -> DataFrame:
    """Each trip with labels, pickup and drop-off zones and its hour's weather.

    One row per trip and matching pickup zone, drop-off zone and reading; an
    unmatched side gives NULLs (how="left") so no trip is lost.  how="inner"
    drops trips with an unknown zone; ties="even" sends half-hour pickups to
    the even hour.  An input of N columns gives N + 12 columns.
    """
    return drop_working_columns(joined_trips(trips, zones, hourly, how, ties, unmapped))


def late_trip_rows(trips: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Trips whose pickup lies outside the month named by their file.

    One row per file and pickup month: source_file, pickup_month (first day)
    and n_rows.  Such rows are kept by every job; they explain trips with no
    weather, since each run fetches weather for its own days only.
    """
    from ridegrid.functions.text import file_month_start, file_month_text

    file_month = file_month_start(file_month_text(F.col(file_column)))
    pickup_month = F.trunc(F.to_date(wall_clock(F.col(PICKUP_RAW))), "MM")
    return (trips.select(F.col(file_column), file_month.alias("_file_month"),
                         pickup_month.alias("pickup_month"))
            .filter(~F.col("pickup_month").eqNullSafe(F.col("_file_month")))
            .groupBy(file_column, "pickup_month").agg(F.count(F.lit(1)).alias("n_rows")))


def fares_by_zone_and_weather(enriched: DataFrame) -> DataFrame:
    """Trips, fares and tips by pickup zone, hour of day and precipitation.

    Over enriched trips: pickup_zone, pickup_hour (0-23 of the pickup time),
    precip ('none' without a reading or precipitation, else the types joined
    by "+"), trips, fare_total and tip_total (rounded to cents) and avg_fare.
    Partial aggregation runs before the shuffle, so a busy zone is combined
    map-side instead of landing whole on one task.
    """
    precip = F.when(F.coalesce(F.array_size("preciptype"), F.lit(0)) == 0, F.lit("none")) \
        .otherwise(F.array_join("preciptype", "+"))
    return (enriched.groupBy(
                F.col("PULocation_zone").alias("pickup_zone"),
                F.hour(PICKUP).alias("pickup_hour"),
                precip.alias("precip"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.round(F.sum("fare_amount"), 2).alias("fare_total"),
                 F.round(F.sum("tip_amount"), 2).alias("tip_total"),
                 F.avg("fare_amount").alias("avg_fare")))


def trips_per_pickup_month(enriched: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Enriched trips per source file and pickup month: source_file,
    pickup_month (first day), trips, with_weather (trips that found a
    reading) and fare_total (rounded to cents).  Months other than the
    file's own are its late rows.  Grouped with partial aggregation, so a
    busy month is combined before the shuffle."""
    return (enriched.groupBy(F.col(file_column),
                             F.trunc(F.to_date(F.col(PICKUP)), "MM").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count("temp").alias("with_weather"),
                 F.round(F.sum("fare_amount"), 2).alias("fare_total")))
