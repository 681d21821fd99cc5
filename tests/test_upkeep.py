"""Corrections, weather repair and audits of stored datasets, on small made-up trips."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ridegrid.operators.enrich import enrich_trips
from ridegrid.plans import upkeep
from tests.builders import hourly_df, month_rows, zones_df

TRIPS = ("VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, RatecodeID bigint, store_and_fwd_flag string, "
         "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, source_file string")


def trips_df(spark, *months):
    return spark.createDataFrame([r for m in months for r in month_rows(m)], TRIPS)


def rows(df):
    return sorted(map(repr, df.collect()))


def files_of(target):
    return {os.path.join(f, n): os.stat(os.path.join(f, n)).st_mtime_ns for f, _, names in os.walk(target) for n in names if n.endswith(".parquet")}


def test_audit_names_every_status(spark):
    months = ["2024-01", "2024-02", "2024-03", "2024-04"]
    trips, hourly = trips_df(spark, *months), hourly_df(spark, months)
    name = "yellow_tripdata_2024-{:02d}.parquet"
    links = "".join(f"<a href='/{name.format(m)}'>x</a>" for m in (1, 2, 2, 3, 5, 13))
    page = spark.createDataFrame([(1, links)], "page_id int, html string")
    stored = enrich_trips(trips.filter(F.col("source_file").isin(name.format(1)) | (F.col("source_file") == name.format(2)) & (F.col("VendorID") < 3)),
                          zones_df(spark), hourly)
    found = {r.month: tuple(r)[1:] for r in upkeep.audit_stored_months(page, trips, stored).collect()}
    assert found == {date(2024, 1, 1): (1, 7, 0, "loaded"), date(2024, 2, 1): (2, 7, 4, "partial"), date(2024, 3, 1): (1, 7, 7, "to_load"),
                     date(2024, 4, 1): (0, 7, 7, "not_listed"), date(2024, 5, 1): (1, 0, 0, "no_file")}
