import json

import pytest

from ridegrid.operators.weather import (days_per_response, feed_metadata, flatten_hourly,
                                        route_by_status, select_hour_fields, transform_weather,
                                        validate_responses, weather_coverage)

# Made-up feed responses: metadata, a day without hours, missing and extra keys.
GOOD = {
    "queryCost": 3, "latitude": 1.5, "longitude": -2, "resolvedAddress": "Somewhere",
    "address": "Place", "timezone": "X/Y", "tzoffset": -5, "description": "d",
    "days": [
        {"datetime": "2024-11-03", "tempmax": 9, "hours": [
            {"datetime": "00:00:00", "temp": 50, "dew": 40.5, "humidity": 80, "precip": 0,
             "preciptype": ["rain", "snow"], "snow": 0, "snowdepth": None, "visibility": 9,
             "feelslike": 47},
            {"datetime": "01:00:00", "temp": 49, "preciptype": None},
            {"datetime": "01:00:00", "temp": 48.5},
        ]},
        {"datetime": "2024-11-04"},
        {"datetime": "2024-11-05", "hours": None},
    ],
    "alerts": [], "stations": {},
}
LATER = {"address": "Later", "days": [{"datetime": "2024-12-01", "hours": [
    {"datetime": None, "temp": 1}]}]}


@pytest.fixture
def responses(spark):
    rows = [(1, "2024-11-01", 200, json.dumps(GOOD)), (2, "2024-10-01", 429, "slow down"),
            (3, "2024-12-01", 200, json.dumps(LATER)), (4, "2025-01-01", 500, "oops"),
            (5, "2025-02-01", 200, '{"days": [ {"datetime": "2025-02-01", "hours": ['),
            (6, "2025-03-01", 206, json.dumps(GOOD)), (7, "2024-09-01", 200, "[1, 2]")]
    return spark.createDataFrame(rows, "response_id bigint, ws string, status int, body string") \
        .selectExpr("response_id", "cast(ws as date) window_start", "status", "body")


def test_flatten(responses):
    rows = flatten_hourly(responses).collect()
    assert len(rows) == 4
    first = [r for r in rows if r.datetime == "00:00:00"][0]
    assert first.day == "2024-11-03" and first.temp == 50.0 and first.humidity == 80.0
    assert first.preciptype == ["rain", "snow"] and first.snowdepth is None
    third = [r for r in rows if r.temp == 48.5][0]
    assert third.snow is None and third.preciptype is None
    assert select_hour_fields(responses).columns[0] == "datetime"


def test_outcomes(responses):
    got = {r.response_id: r.outcome for r in route_by_status(responses).collect()}
    assert got == {1: "ok", 2: "rate_limited", 3: "ok", 4: "error", 5: "ok", 6: "error", 7: "ok"}
    checked = {r.response_id: (r.outcome, r.n_hours)
               for r in validate_responses(responses).collect()}
    assert checked == {1: ("ok", 3), 2: ("rate_limited", 0), 3: ("ok", 1), 4: ("error", 0),
                       5: ("malformed", 0), 6: ("error", 0), 7: ("malformed", 0)}


def test_days_per_response(responses):
    got = {r.response_id: r.n_days for r in days_per_response(responses).collect()}
    assert got == {1: 3, 2: 0, 3: 1, 4: 0, 5: 0, 6: 3, 7: 0}


def test_feed_metadata_takes_earliest_success(responses):
    rows = feed_metadata(responses).collect()
    assert len(rows) == 1
    assert rows[0].address == "Place" and rows[0].queryCost == 3 and rows[0].tzoffset == -5.0
    assert feed_metadata(responses.filter("status <> 200")).count() == 0


def test_coverage_rounds_down(spark):
    hourly = spark.range(47).selectExpr("cast(id as string) datetime")
    row = weather_coverage(hourly).collect()[0]
    assert (row.hourly_rows, row.n_days) == (47, 1)


def test_transform_weather_keys(responses):
    rows = transform_weather(flatten_hourly(responses)).collect()
    keys = sorted(str(r.datetime) for r in rows)
    assert keys == ["2024-11-03 00:00:00", "2024-11-03 01:00:00", "2024-11-03 01:00:00",
                    "2024-12-01 00:00:00"]
    assert "day" not in transform_weather(flatten_hourly(responses)).columns
