import os
from datetime import datetime

import duckdb
import pytest

from ridegrid.operators.enrich import enrich_trips, transform_trips
from ridegrid.operators.weather import attach_weather, flatten_hourly, transform_weather
from ridegrid.operators.zones import attach_zone, attach_zones, prefix_dimension
from ridegrid.plans import jobs
from ridegrid.plans import sql_statements as sql

TRIP_SCHEMA = ("VendorID int, tpep_pickup_datetime timestamp_ntz, "
               "tpep_dropoff_datetime timestamp_ntz, RatecodeID bigint, "
               "store_and_fwd_flag string, PULocationID int, DOLocationID int, "
               "payment_type bigint, fare_amount double")


@pytest.fixture
def trips(spark):
    t = datetime(2024, 11, 3, 1, 10)
    rows = [
        (1, t, t, 1, "N", 1, 2, 1, 10.0),
        (1, t, t, 1, "N", 1, 2, 1, 10.0),
        (None, datetime(2024, 11, 3, 2, 30), t, None, None, 999, 57, 7, -3.0),
        (5, datetime(2024, 11, 3, 5, 10), t, 8, "n", 57, 1, None, 0.0),
    ]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


@pytest.fixture
def zones(spark):
    return spark.createDataFrame(
        [(1, "A", "One", "Core Zone"), (2, "B", "Two, east", "N/A"),
         (57, "C", "Fifty", "Boro Zone"), (57, "C", "Fifty", "Boro Zone")],
        "LocationID int, Borough string, Zone string, service_zone string")


@pytest.fixture
def hourly(spark):
    return spark.createDataFrame(
        [("01:00:00", 50.0, "2024-11-03"), ("01:00:00", 49.0, "2024-11-03"),
         ("03:00:00", 40.0, "2024-11-03")], "datetime string, temp double, day string"
    ).selectExpr("datetime", "temp", "1.0 dew", "2.0 humidity", "0.0 precip",
                 "array('rain') preciptype", "0.0 snow", "cast(null as double) snowdepth",
                 "9.0 visibility", "day")


def test_zone_joins(trips, zones):
    left = attach_zone(trips, zones, "PULocation")
    assert left.count() == 5
    assert "PULocation_borough" in left.columns and "LocationID" not in left.columns
    inner = attach_zones(trips, zones, how="inner")
    assert inner.count() == 4
    assert prefix_dimension(zones, "DOLocation").columns == [
        "LocationID", "DOLocation_borough", "DOLocation_zone", "DOLocation_service_zone"]


def test_hour_join_not_as_of(trips, hourly):
    out = attach_weather(trips, transform_weather(hourly), "tpep_pickup_datetime").collect()
    temps = sorted((r.tpep_pickup_datetime.hour, r.temp) for r in out)
    assert temps == [(1, 49.0), (1, 49.0), (1, 50.0), (1, 50.0), (2, 40.0), (5, None)]


def test_enrich_columns_and_rows(trips, zones, hourly):
    out = enrich_trips(trips, zones, hourly)
    assert len(out.columns) == len(trips.columns) + 12
    assert out.columns[:4] == ["VendorID", "RatecodeID", "store_and_fwd_flag", "payment_type"]
    assert out.columns[-8:] == ["temp", "dew", "humidity", "precip", "preciptype", "snow",
                                "snowdepth", "visibility"]
    rows = out.collect()
    assert len(rows) == 2 * 2 + 2 + 2
    odd = [r for r in rows if r.fare_amount == 0.0]
    assert {(r.VendorID, r.RatecodeID, r.store_and_fwd_flag, r.payment_type) for r in odd} == \
        {("Unknown", None, None, None)}
    assert transform_trips(trips, zones).count() == 2 + 2 + 2


def test_enrich_plan_broadcasts_and_never_shuffles_trips(spark, data_dir):
    df = jobs.enrich_trips(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "Exchange hashpartitioning" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_enrich_same_rows_in_any_session_zone(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    utc = sorted(map(tuple, jobs.enrich_trips(spark, folder).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = sorted(map(tuple, jobs.enrich_trips(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == ny


def test_enrich_keeps_every_trip_when_keys_unique(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    trips = spark.read.parquet(f"{folder}/trip_records.parquet")
    zones = spark.read.parquet(f"{folder}/taxi_zones.parquet").dropDuplicates(["LocationID"])
    hourly = flatten_hourly(spark.read.parquet(f"{folder}/weather_responses.parquet"))
    unique = hourly.dropDuplicates(["day", "datetime"])
    assert enrich_trips(trips, zones, unique).count() == trips.count()


def _duck(folder):
    con = duckdb.connect()
    for t in ["trip_records", "taxi_zones", "weather_responses", "listing_pages", "run_requests"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(rows):
    def v(x):
        if isinstance(x, float):
            return round(x, 9)
        if isinstance(x, (list, tuple)):
            return tuple(v(i) for i in x)
        return x
    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


SQL_CHECKED = [
    ("enrich_trips", sql.ENRICH_TRIPS_SQL), ("transform_trips", sql.TRANSFORM_TRIPS_SQL),
    ("enrich_trips_inner_zones", sql.ENRICH_TRIPS_INNER_ZONES_SQL),
    ("enrich_trips_half_even", sql.ENRICH_TRIPS_HALF_EVEN_SQL),
    ("join_hourly_weather", sql.JOIN_HOURLY_WEATHER_SQL),
    ("join_pickup_zone", sql.JOIN_PICKUP_ZONE_SQL), ("join_dropoff_zone", sql.JOIN_DROPOFF_ZONE_SQL),
    ("join_zones_inner", sql.JOIN_ZONES_INNER_SQL), ("decode_vendor", sql.DECODE_VENDOR_SQL),
    ("decode_ratecode", sql.DECODE_RATECODE_SQL), ("decode_store_flag", sql.DECODE_STORE_FLAG_SQL),
    ("decode_payment", sql.DECODE_PAYMENT_SQL), ("replace_values", sql.REPLACE_VALUES_SQL),
    ("prefix_dimension", sql.PREFIX_DIMENSION_SQL), ("transform_weather", sql.TRANSFORM_WEATHER_SQL),
    ("flatten_hourly", sql.FLATTEN_HOURLY_SQL), ("weather_timestamp", sql.WEATHER_TIMESTAMP_SQL),
    ("nearest_hour", sql.NEAREST_HOUR_SQL), ("trip_timestamps", sql.TRIP_TIMESTAMPS_SQL),
    ("distinct_rows", sql.DISTINCT_ROWS_SQL), ("table_shape", sql.TABLE_SHAPE_SQL),
    ("route_by_status", sql.ROUTE_BY_STATUS_SQL), ("days_per_response", sql.DAYS_PER_RESPONSE_SQL),
    ("feed_metadata", sql.FEED_METADATA_SQL), ("weather_coverage", sql.WEATHER_COVERAGE_SQL),
    ("validate_weather_responses", sql.VALIDATE_WEATHER_RESPONSES_SQL),
    ("validate_run_requests", sql.VALIDATE_RUN_REQUESTS_SQL),
    ("month_windows", sql.MONTH_WINDOWS_SQL), ("weather_requests", sql.WEATHER_REQUESTS_SQL),
    ("request_url", sql.REQUEST_URL_SQL), ("select_hour_fields", sql.SELECT_HOUR_FIELDS_SQL),
    ("drop_working_columns", sql.ENRICH_TRIPS_SQL),
    ("late_trip_rows", sql.LATE_TRIP_ROWS_SQL), ("weather_gaps", sql.WEATHER_GAPS_SQL),
    ("zone_lookup_conflicts", sql.ZONE_LOOKUP_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,query", SQL_CHECKED, ids=[n for n, _ in SQL_CHECKED])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_jobs_match_sql_statements(spark, data_dir, name, query, sf):
    folder = f"{data_dir}/{sf}"
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    df = getattr(jobs, name)(spark, folder)
    res = _duck(folder).execute(query)
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description]
    assert _norm(df.collect()) == _norm(res.fetchall())
