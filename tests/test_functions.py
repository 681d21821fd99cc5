from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridegrid.functions.codes import decode, keep_unmapped
from ridegrid.functions.text import (absolute_url, file_month_start, file_month_text,
                                     strict_date, unescape_html)
from ridegrid.functions.timecols import nearest_hour, reading_timestamp
from ridegrid.vocab import (PAYMENT_LABELS, RATECODE_LABELS, STORE_FLAG_LABELS,
                            UNKNOWN_VENDOR, VENDOR_LABELS)


def one_col(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_vendor_unknown_and_null(spark):
    df = one_col(spark, [1, 5, None, 7], "int")
    got = [r[0] for r in df.select(decode(F.col("v"), VENDOR_LABELS, UNKNOWN_VENDOR)).collect()]
    assert got == ["Creative Mobile Technologies, LLC", "Unknown", "Unknown", "Helix"]


def test_ratecode_numbers_compare_as_numbers(spark):
    df = one_col(spark, ["99", "8", None, "2.0", "1.5", "2"], "string")
    got = [r[0] for r in df.select(decode(F.col("v"), RATECODE_LABELS)).collect()]
    assert got == ["Null/unknown", None, None, "JFK", None, "JFK"]
    dbl = one_col(spark, [2.0, 1.5], "double")
    assert [r[0] for r in dbl.select(decode(F.col("v"), RATECODE_LABELS)).collect()] == ["JFK", None]


def test_store_flag_is_exact(spark):
    df = one_col(spark, ["Y", "n", None, " N", "N"], "string")
    got = [r[0] for r in df.select(decode(F.col("v"), STORE_FLAG_LABELS)).collect()]
    assert got == ["Yes", None, None, None, "No"]


def test_payment(spark):
    df = one_col(spark, [0, 5, 7], "bigint")
    got = [r[0] for r in df.select(decode(F.col("v"), PAYMENT_LABELS)).collect()]
    assert got == ["Flex Fair Trip", "Unknown", None]


def test_keep_unmapped(spark):
    flags = one_col(spark, ["Y", "n", " N", None], "string")
    assert [r[0] for r in flags.select(keep_unmapped(F.col("v"), STORE_FLAG_LABELS)).collect()] \
        == ["Yes", "n", " N", None]
    codes = one_col(spark, [8, 1, None], "bigint")
    assert [r[0] for r in codes.select(keep_unmapped(F.col("v"), RATECODE_LABELS)).collect()] \
        == ["8", "Standard rate", None]


ROUNDING = [
    (datetime(2024, 1, 1, 10, 29, 59, 999999), datetime(2024, 1, 1, 10)),
    (datetime(2024, 1, 1, 10, 30), datetime(2024, 1, 1, 11)),
    (datetime(2024, 2, 29, 23, 30), datetime(2024, 3, 1, 0)),
    (datetime(2024, 3, 10, 1, 45), datetime(2024, 3, 10, 2)),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_nearest_hour_ties_up_any_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(a,) for a, _ in ROUNDING], "t timestamp_ntz")
        got = [r[0] for r in df.select(nearest_hour(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [b for _, b in ROUNDING]


def test_nearest_hour_half_even(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 10, 30),), (datetime(2024, 1, 1, 11, 30),),
                                (datetime(2024, 1, 1, 23, 30),),
                                (datetime(2024, 1, 1, 11, 30, 0, 1),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(nearest_hour(F.col("t"), "even")).collect()]
    assert got == [datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 12), datetime(2024, 1, 2, 0),
                   datetime(2024, 1, 1, 12)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.datetimes(min_value=datetime(1960, 1, 1), max_value=datetime(2090, 1, 1)),
                min_size=1, max_size=30))
def test_nearest_hour_laws(spark, stamps):
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz")
    out = df.select("t", nearest_hour(F.col("t")).alias("h"))
    out = out.select("t", "h", nearest_hour(F.col("h")).alias("hh")).collect()
    for t, h, hh in out:
        assert h == hh
        assert h.minute == 0 and h.second == 0 and h.microsecond == 0
        assert abs((t - h).total_seconds()) <= 1800


def test_reading_timestamp(spark):
    df = spark.createDataFrame(
        [("2024-03-10", None), (None, "02:00:00"), ("2024-11-03", "01:00:00"),
         ("2024-13-01", "01:00:00"), ("2024-01-01", "25:00:00"), ("2024-01-01", "1:00")],
        "d string, t string")
    got = [r[0] for r in df.select(reading_timestamp(F.col("d"), F.col("t"))).collect()]
    assert got == [datetime(2024, 3, 10), None, datetime(2024, 11, 3, 1), None, None, None]


def test_links_text(spark):
    df = spark.createDataFrame(
        [("/x/YELLOW_TRIPDATA_2024-01.PARQUET?v=2",), ("yellow_tripdata_2024-13.parquet",),
         ("https://h/yellow_tripdata_2024-02.parquet",), ("HTTPS://h/a",), ("  https://h/b",),
         ("",), ("a&amp;b&#39;c",)], "href string")
    rows = df.select(
        file_month_text(F.col("href")).alias("m"),
        file_month_start(file_month_text(F.col("href"))).alias("d"),
        absolute_url(F.col("href"), "https://o.test").alias("u"),
        unescape_html(F.col("href")).alias("x")).collect()
    assert [r.m for r in rows][:3] == ["2024-01", "2024-13", "2024-02"]
    assert [str(r.d) if r.d else None for r in rows][:3] == ["2024-01-01", None, "2024-02-01"]
    assert rows[2].u == "https://h/yellow_tripdata_2024-02.parquet"
    assert rows[3].u == "https://o.testHTTPS://h/a"
    assert rows[4].u == "https://o.test  https://h/b"
    assert rows[5].u == "https://o.test"
    assert rows[6].x == "a&b'c"


def test_strict_date(spark):
    df = one_col(spark, ["2024-02-29", "2024-02-30", "2024-13-01", " 2024-01-01", "",
                         None, "01-10-2024", "2024-1-05"], "string")
    got = [str(r[0]) if r[0] else None for r in df.select(strict_date(F.col("v"))).collect()]
    assert got == ["2024-02-29", None, None, None, None, None, None, None]
