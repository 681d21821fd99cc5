"""Keeping a stored dataset right after it was loaded.

merge_revised_trips      corrected trips take the place of the stored ones
repair_missing_weather   stored trips get the readings that arrived after them
audit_stored_months      listing, trip files and stored rows compared month by month
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.text import file_month_start, file_month_text
from ridegrid.functions.timecols import nearest_hour, wall_clock
from ridegrid.operators.enrich import enrich_trips
from ridegrid.operators.links import extract_links, filter_dataset_links, parse_file_month
from ridegrid.operators.rows import distinct_stored_rows
from ridegrid.operators.sizing import MAX_BROADCAST_READINGS, bounded_broadcast
from ridegrid.operators.weather import transform_weather
from ridegrid.sinks.dataset import (MONTH_COLUMN, Replaced, finish_months, in_months, month_counts, new_rows, read_dataset, replace_by_key,
                                    replace_months)
from ridegrid.vocab import DROPOFF, DROPOFF_ID, DROPOFF_RAW, PICKUP, PICKUP_ID, PICKUP_RAW, WEATHER_MEASURES

log = logging.getLogger(__name__)

TRIP_KEY = "trip_key"


def trip_key() -> Column:
    """What identifies a trip in its raw record: vendor, both times and both zones.

    Labels and zone names would not do, since several codes share them.
    """
    return F.struct(F.col("VendorID").try_cast("bigint").alias("vendor"), wall_clock(F.col(PICKUP_RAW)).alias("pickup"),
                    wall_clock(F.col(DROPOFF_RAW)).alias("dropoff"), F.col(PICKUP_ID).cast("bigint").alias("pickup_zone"),
                    F.col(DROPOFF_ID).cast("bigint").alias("dropoff_zone"))


def keyed_trips(trips: DataFrame, zones: DataFrame, hourly: DataFrame) -> DataFrame:
    """enrich_trips with each trip's key, which a dataset needs to take corrections."""
    return enrich_trips(trips.withColumn(TRIP_KEY, trip_key()), zones, hourly)


def read_keyed(spark: SparkSession, target: str) -> DataFrame:
    """The distinct enriched rows of a dataset that keeps trip keys."""
    return distinct_stored_rows(read_dataset(spark, target).drop(TRIP_KEY))


def merge_revised_trips(revised: DataFrame, zones: DataFrame, hourly: DataFrame, target: str) -> Replaced:
    """Put corrected raw trips in the place of the stored versions.

    Every stored row whose trip key occurs among the corrections is removed, whatever file it came
    from, and all corrected trips are added; rows that share a key among the corrections, like a trip
    and its refund, all stay.  The target must be a per-month one that was stored with keys
    (keyed_trips).  Only the months of the corrected pickups are rewritten.  Merging again changes nothing.
    """
    done = replace_by_key(keyed_trips(revised, zones, hourly), target, TRIP_KEY)
    log.info("%s: %d stored rows replaced by %d corrected ones", target, *done)
    return done


class Repair(NamedTuple):
    """Stored rows that got weather, and rows that still have none."""
    repaired: int
    without_weather: int


def repair_missing_weather(spark: SparkSession, target: str, hourly: DataFrame) -> Repair:
    """Give stored trips without any weather the readings of their nearest hour.

    A row becomes one row per reading of its hour; without a reading it stays, as do all rows with
    weather.  The target must have the per-month layout; months in which no row gains anything keep
    their files.  Repeating it changes nothing.
    """
    target = target.rstrip("/")
    finish_months(spark, target)
    found = [f"found_{m}" for m in WEATHER_MEASURES]
    readings = bounded_broadcast(
        transform_weather(hourly).filter("datetime IS NOT NULL").distinct()
        .select(F.col("datetime").alias("found_hour"), *[F.col(m).alias(f) for m, f in zip(WEATHER_MEASURES, found)]), MAX_BROADCAST_READINGS)
    stored = spark.read.parquet(target)
    lacking = ~F.greatest(*[F.col(m).isNotNull() for m in WEATHER_MEASURES])
    gains = F.greatest(*[F.col(f).isNotNull() for f in found])
    hour = nearest_hour(F.col(PICKUP))
    without = stored.filter(lacking)
    counts = (without.select(MONTH_COLUMN, PICKUP).join(readings.filter(gains).select("found_hour").distinct(), hour == F.col("found_hour"), "left")
              .groupBy(MONTH_COLUMN).agg(F.count("found_hour").alias("gaining"), F.count(F.lit(1)).alias("lacking")).collect())
    done = Repair(sum(r.gaining for r in counts), sum(r.lacking - r.gaining for r in counts))
    months = [r[MONTH_COLUMN] for r in counts if r.gaining]
    if months:
        rows = stored.filter(in_months(months))
        joined = rows.join(readings, lacking & (hour == F.col("found_hour")), "left")
        filled = joined.withColumns({m: F.coalesce(F.col(m), F.col(f)) for m, f in zip(WEATHER_MEASURES, found)}).select(*stored.columns)
        replace_months(new_rows(filled, None, month_counts(rows)), target, months)
    log.info("%s: %d rows got weather, %d still have none", target, *done)
    return done


def audit_stored_months(page: DataFrame, trips: DataFrame, stored: DataFrame, file_column: str = "source_file") -> DataFrame:
    """For each month with a link or a trip file: how much of the file the dataset holds.

    page is one listing page, trips the rows of all files, stored the dataset.  Columns month, n_links,
    file_trips (distinct pickup and drop-off times in the file), missing_trips (those without a stored
    row of the same file) and status: loaded, partial, not_listed, no_file or to_load.
    A trip belongs to its file's month, whatever its pickup.
    """
    def times(rows: DataFrame, pickup: str, dropoff: str, in_file: bool) -> DataFrame:
        return rows.select(F.col(file_column).alias("file"), wall_clock(F.col(pickup)).alias("pickup"),
                           wall_clock(F.col(dropoff)).alias("dropoff"), F.lit(in_file).alias("in_file"))

    # Files and dataset meet in one aggregation, combined before the shuffle; no row is joined.
    pairs = (times(trips, PICKUP_RAW, DROPOFF_RAW, True).unionByName(times(stored, PICKUP, DROPOFF, False))
             .groupBy("file", "pickup", "dropoff").agg(F.bool_or("in_file").alias("in_file"), F.bool_or(~F.col("in_file")).alias("kept")))
    files = (pairs.filter("in_file").groupBy(file_month_start(file_month_text(F.col("file"))).alias("month"))
             .agg(F.count(F.lit(1)).alias("file_trips"), F.count_if(~F.col("kept")).alias("missing_trips")))
    links = parse_file_month(filter_dataset_links(extract_links(page))).groupBy(F.col("month_start").alias("month")).agg(F.count(F.lit(1)).alias("n_links"))
    n_links, held, missing = F.col("n_links"), F.col("file_trips"), F.col("missing_trips")
    return (files.unionByName(links, allowMissingColumns=True).filter("month IS NOT NULL").groupBy("month")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_links", "file_trips", "missing_trips")])
            .withColumn("status", F.when((held > 0) & (missing == 0), "loaded").when((missing > 0) & (missing < held), "partial")
                        .when(n_links == 0, "not_listed").when(held == 0, "no_file").otherwise("to_load")))
