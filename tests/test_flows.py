"""Reports over small hand-worked tables: each trip counts once."""

import json
from datetime import date, datetime

import pytest

from ridegrid.operators.flows import borough_flows, hourly_zone_demand, one_line_each
from ridegrid.operators.weather import refetch_requests, weather_gaps

TRIPS = ("tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int, fare_amount double, "
         "trip_distance double, source_file string")
FILE = "yellow_tripdata_2024-11.parquet"


@pytest.fixture
def trips(spark):
    return spark.createDataFrame([
        (datetime(2024, 11, 3, 1, 10), 1, 2, 5.0, 1.0, FILE), (datetime(2024, 11, 3, 1, 10), 1, 2, 5.0, 1.0, FILE),
        (datetime(2024, 10, 31, 23, 40), 9, 1, -2.0, None, FILE)], TRIPS)


@pytest.fixture
def zones(spark):
    return spark.createDataFrame([(1, "B"), (1, "A"), (2, None)], "LocationID int, Borough string")


def test_repeated_zone_line_does_not_repeat_trips(trips, zones):
    rows = {tuple(r) for r in borough_flows(trips, zones).collect()}
    assert rows == {(date(2024, 11, 1), "A", None, 2, 10.0, 1.0), (date(2024, 10, 1), None, "A", 1, -2.0, None)}
    assert sorted(map(tuple, one_line_each(zones, ["LocationID"]).collect())) == [(1, "A"), (2, None)]


def test_hours_without_trips_are_listed(spark, trips, zones):
    readings = spark.createDataFrame([(datetime(2024, 11, 3, 1), t, None, 0.0) for t in (1.0, 3.0)],
                                     "datetime timestamp_ntz, temp double, precip double, snow double")
    rows = {(r.LocationID, r.hour): r for r in hourly_zone_demand(trips, zones, readings).collect()}
    assert len(rows) == 2 * 30 * 24 + 1 and sum(r.trips for r in rows.values()) == 3
    busy = rows[1, datetime(2024, 11, 3, 1)]
    assert (busy.trips, busy.temp, busy.precip, busy.snow) == (2, 2.0, None, 0.0)
    assert rows[9, datetime(2024, 11, 1)].trips == 1


def test_hour_skipped_in_spring_is_no_gap(spark):
    hours = [{"datetime": f"{h:02d}:00:00"} for h in range(24) if h not in (2, 7)]
    body = json.dumps({"timezone": "America/New_York", "days": [{"datetime": "2025-03-09", "hours": hours}]})
    responses = spark.createDataFrame([(1, date(2025, 3, 9), date(2025, 3, 9), 200, body)],
                                      "response_id bigint, window_start date, window_end date, status int, body string")
    assert [tuple(r) for r in weather_gaps(responses).collect()] == [(1, datetime(2025, 3, 9, 7))]


def test_refetch_lists_failed_windows_and_missing_hours(spark):
    day = date(2025, 3, 9)
    body = lambda hours: json.dumps({"days": [{"datetime": "2025-03-09", "hours": [{"datetime": f"{h:02}:00:00"} for h in hours]}]})
    at = lambda h: datetime(2025, 4, 1, h)
    responses = spark.createDataFrame([
        # Two usable responses of one window complete each other but for 07:00; clocks skip 02:00.
        (1, day, day, "a", 200, at(1), body(range(0, 7))), (2, day, day, "a", 200, at(2), body(range(8, 24))), (3, day, day, "a", 500, at(3), "down"),
        (4, day, day, "b", 200, at(1), body(range(24))),
        (5, day, day, None, 500, at(2), "down"), (6, day, day, None, 429, at(2), "slow"), (7, day, day, None, 200, at(1), "{"),
        (8, day, None, "c", 200, at(1), "{")],
        "response_id bigint, window_start date, window_end date, url string, status int, fetched_at timestamp_ntz, body string")
    assert {tuple(r)[2:] for r in refetch_requests(responses).collect()} == {
        ("a", "missing_hours", 1), (None, "rate_limited", 23), ("c", "malformed", 0)}
