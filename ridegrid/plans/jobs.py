"""Jobs over the input tables, one per published query.

Every job takes a SparkSession and the folder holding the input tables as
Parquet (trip_records, taxi_zones, weather_responses, listing_pages,
run_requests) and returns a lazy DataFrame.  Parameters have the values of
the example range the tables were collected for and can be overridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.codes import decode
from ridegrid.functions.text import absolute_url as absolute_url_col
from ridegrid.functions.text import request_url as url_of
from ridegrid.functions.timecols import nearest_hour as nearest_hour_col
from ridegrid.functions.timecols import reading_timestamp
from ridegrid.operators import links as L
from ridegrid.operators import rows as R
from ridegrid.operators import runs as RQ
from ridegrid.operators import weather as W
from ridegrid.operators.decode import decode_trip_codes
from ridegrid.operators.enrich import drop_working_columns as drop_working
from ridegrid.operators.enrich import enrich_trips as enrich
from ridegrid.operators.enrich import fares_by_zone_and_weather as fares
from ridegrid.operators.enrich import joined_trips
from ridegrid.operators.enrich import late_trip_rows as late
from ridegrid.operators.enrich import transform_trips as transform
from ridegrid.operators.enrich import trips_per_pickup_month as per_month
from ridegrid.operators.enrich import trip_timestamps as timestamps
from ridegrid.operators.flows import borough_flows as flows
from ridegrid.operators.flows import hourly_zone_demand as demand
from ridegrid.operators.flows import one_line_each
from ridegrid.operators.sampling import weather_match_rate
from ridegrid.operators.zones import attach_zone, attach_zones
from ridegrid.operators.zones import prefix_dimension as prefix
from ridegrid.operators.zones import zone_lookup_conflicts as conflicts
from ridegrid.plans.etl import extract_weather as extract
from ridegrid.session import scratch_path
from ridegrid.sources.fetch import stored_feed
from ridegrid.sources.tables import LISTINGS, RESPONSES, RUNS, TRIPS, ZONES, read_table
from ridegrid.vocab import (DEFAULT_LOCATION, DROPOFF_ROLE, PAYMENT_LABELS, PICKUP_RAW,
                            PICKUP_ROLE, RATECODE_LABELS, STORE_FLAG_LABELS,
                            UNKNOWN_VENDOR, VENDOR_LABELS)

# The example range and endpoints the stored tables were collected for.
EXAMPLE_START = "2024-10-15"
EXAMPLE_END = "2025-02-10"
EXAMPLE_WEATHER_START = "2024-08-25"
EXAMPLE_WEATHER_END = "2025-03-05"
EXAMPLE_ORIGIN = "https://records.example.test"
EXAMPLE_FEED_BASE = "https://wx.example.invalid/rest/timeline"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    return W.flatten_hourly(_t(spark, folder, RESPONSES))


# Links and the file manifest ------------------------------------------------

def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    return L.extract_links(_t(spark, folder, LISTINGS))


def filter_dataset_links(spark: SparkSession, folder: str) -> DataFrame:
    return L.filter_dataset_links(extract_links(spark, folder))


def parse_file_month(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_file_month(filter_dataset_links(spark, folder)).select(
        "page_id", "pos", "month_text", "month_start")


def filter_month_range(spark: SparkSession, folder: str, start: str = EXAMPLE_START,
                       end: str = EXAMPLE_END) -> DataFrame:
    return L.filter_month_range(extract_links(spark, folder), start, end)


def _set_aside(rows: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write rows to a side table, by default a new one in the scratch folder, and read it back."""
    spark = rows.sparkSession
    path = path or scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def quarantine_bad_links(spark: SparkSession, folder: str, side_table: str | None = None) -> DataFrame:
    """Dataset links without a readable month, written to the side table; manifests go on without them."""
    return _set_aside(L.quarantine_bad_links(extract_links(spark, folder)), side_table, "quarantined-links")


def absolute_url(spark: SparkSession, folder: str, origin: str = EXAMPLE_ORIGIN) -> DataFrame:
    return extract_links(spark, folder).select(
        "page_id", "pos", absolute_url_col(F.col("href"), origin).alias("url"))


def file_manifest(spark: SparkSession, folder: str, start: str = EXAMPLE_START,
                  end: str = EXAMPLE_END, origin: str = EXAMPLE_ORIGIN) -> DataFrame:
    return L.file_manifest(_t(spark, folder, LISTINGS), start, end, origin)


# Code decoding ---------------------------------------------------------------

def decode_vendor(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, TRIPS).select(
        "VendorID", decode(F.col("VendorID"), VENDOR_LABELS, UNKNOWN_VENDOR).alias("vendor"))


def decode_ratecode(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, TRIPS).select(
        "RatecodeID", decode(F.col("RatecodeID"), RATECODE_LABELS).alias("ratecode"))


def decode_store_flag(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, TRIPS).select(
        "store_and_fwd_flag",
        decode(F.col("store_and_fwd_flag"), STORE_FLAG_LABELS).alias("store_flag"))


def decode_payment(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, TRIPS).select(
        "payment_type", decode(F.col("payment_type"), PAYMENT_LABELS).alias("payment"))


def replace_values(spark: SparkSession, folder: str) -> DataFrame:
    codes = ["VendorID", "RatecodeID", "store_and_fwd_flag", "payment_type"]
    return decode_trip_codes(_t(spark, folder, TRIPS).select(*codes), unmapped="keep")


# Times ----------------------------------------------------------------------

def trip_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return timestamps(_t(spark, folder, TRIPS)).select("pickup_datetime", "dropoff_datetime")


def nearest_hour(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, TRIPS).select(
        PICKUP_RAW, nearest_hour_col(F.col(PICKUP_RAW)).alias("pickup_hour"))


def weather_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_weather(spark, folder).select(
        "day", F.col("datetime").alias("time"),
        reading_timestamp(F.col("day"), F.col("datetime")).alias("ts"))


# Zones and enrichment ----------------------------------------------------------

def prefix_dimension(spark: SparkSession, folder: str, role: str = PICKUP_ROLE) -> DataFrame:
    return prefix(_t(spark, folder, ZONES), role)


def join_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    return attach_zone(_t(spark, folder, TRIPS), _t(spark, folder, ZONES), PICKUP_ROLE)


def join_dropoff_zone(spark: SparkSession, folder: str) -> DataFrame:
    return attach_zone(_t(spark, folder, TRIPS), _t(spark, folder, ZONES), DROPOFF_ROLE)


def join_zones_inner(spark: SparkSession, folder: str) -> DataFrame:
    return attach_zones(_t(spark, folder, TRIPS), _t(spark, folder, ZONES), how="inner")


def join_hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    return W.attach_weather(_t(spark, folder, TRIPS),
                            W.transform_weather(hourly_weather(spark, folder)), PICKUP_RAW)


def transform_trips(spark: SparkSession, folder: str) -> DataFrame:
    return transform(_t(spark, folder, TRIPS), _t(spark, folder, ZONES))


def transform_weather(spark: SparkSession, folder: str) -> DataFrame:
    return W.transform_weather(hourly_weather(spark, folder))


def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    return enrich(_t(spark, folder, TRIPS), _t(spark, folder, ZONES),
                  hourly_weather(spark, folder))


def enrich_trips_inner_zones(spark: SparkSession, folder: str) -> DataFrame:
    return enrich(_t(spark, folder, TRIPS), _t(spark, folder, ZONES),
                  hourly_weather(spark, folder), how="inner")


def enrich_trips_half_even(spark: SparkSession, folder: str) -> DataFrame:
    return enrich(_t(spark, folder, TRIPS), _t(spark, folder, ZONES),
                  hourly_weather(spark, folder), ties="even")


def drop_working_columns(spark: SparkSession, folder: str) -> DataFrame:
    joined = joined_trips(_t(spark, folder, TRIPS), _t(spark, folder, ZONES),
                          hourly_weather(spark, folder))
    return drop_working(joined)


# Whole-row operators -----------------------------------------------------------

def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_rows(_t(spark, folder, TRIPS))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return R.table_shape(_t(spark, folder, TRIPS))


def approx_distinct_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_distinct_rows(enrich_trips(spark, folder))


def approx_weather_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    return weather_match_rate(_t(spark, folder, TRIPS),
                              W.transform_weather(hourly_weather(spark, folder)))


# Weather feed ------------------------------------------------------------------

def route_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return W.route_by_status(_t(spark, folder, RESPONSES))


def validate_weather_responses(spark: SparkSession, folder: str, side_table: str | None = None) -> DataFrame:
    """Each response's outcome and hours; malformed ones are written to the side table with their body."""
    responses = _t(spark, folder, RESPONSES)
    malformed = W.response_outcome(F.col("status"), F.col("body")) == "malformed"
    _set_aside(responses.filter(malformed), side_table, "malformed-responses")
    return W.validate_responses(responses)


def days_per_response(spark: SparkSession, folder: str) -> DataFrame:
    return W.days_per_response(_t(spark, folder, RESPONSES))


def flatten_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_weather(spark, folder)


def select_hour_fields(spark: SparkSession, folder: str) -> DataFrame:
    return W.select_hour_fields(_t(spark, folder, RESPONSES))


def feed_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return W.feed_metadata(_t(spark, folder, RESPONSES))


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return W.weather_coverage(hourly_weather(spark, folder))


def request_url(spark: SparkSession, folder: str, base: str = EXAMPLE_FEED_BASE,
                location: str = DEFAULT_LOCATION) -> DataFrame:
    return _t(spark, folder, RESPONSES).select(
        "response_id", url_of(base, F.lit(location), F.col("window_start"),
                              F.col("window_end")).alias("url"))


def extract_weather(spark: SparkSession, folder: str, start: str = EXAMPLE_WEATHER_START,
                    end: str = EXAMPLE_WEATHER_END, location: str = DEFAULT_LOCATION,
                    base: str = EXAMPLE_FEED_BASE) -> DataFrame:
    """Plan the month windows of the range, answer them from the stored
    responses, store every answer once and flatten the successful ones into
    hourly rows."""
    return extract(spark, start, end, stored_feed(_t(spark, folder, RESPONSES)),
                   location=location, base=base,
                   responses_dir=scratch_path(spark, "weather-responses"))


# Requested runs ---------------------------------------------------------------

def validate_run_requests(spark: SparkSession, folder: str, side_table: str | None = None) -> DataFrame:
    """Each request's days and whether it can run; those that cannot are written to the side table as they came."""
    runs = _t(spark, folder, RUNS)
    checked = RQ.validate_run_requests(runs)
    _set_aside(runs.join(checked.filter("NOT valid").select("run_id"), "run_id", "left_semi"), side_table, "invalid-requests")
    return checked


def month_windows(spark: SparkSession, folder: str) -> DataFrame:
    runs = _t(spark, folder, RUNS)
    checked = RQ.validate_run_requests(runs)
    return RQ.month_windows(checked, keep=("run_id",))


def weather_requests(spark: SparkSession, folder: str,
                     base: str = EXAMPLE_FEED_BASE) -> DataFrame:
    return RQ.weather_requests(_t(spark, folder, RUNS), base)



# Data quality ----------------------------------------------------------------

def enriched_once(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched trips for sums: each trip is one row, however often its zone or hour is listed."""
    return enrich(_t(spark, folder, TRIPS), one_line_each(_t(spark, folder, ZONES), ["LocationID"]),
                  one_line_each(hourly_weather(spark, folder), ["day", "datetime"]))


def late_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    return late(_t(spark, folder, TRIPS))


def weather_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return W.weather_gaps(_t(spark, folder, RESPONSES))


def weather_refetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    return W.refetch_requests(_t(spark, folder, RESPONSES))


def zone_lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return conflicts(_t(spark, folder, ZONES))


def fares_by_zone_and_weather(spark: SparkSession, folder: str) -> DataFrame:
    return fares(enriched_once(spark, folder))


def trips_per_pickup_month(spark: SparkSession, folder: str) -> DataFrame:
    return per_month(enriched_once(spark, folder))


def borough_flows(spark: SparkSession, folder: str) -> DataFrame:
    return flows(_t(spark, folder, TRIPS), _t(spark, folder, ZONES))


def hourly_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    return demand(_t(spark, folder, TRIPS), _t(spark, folder, ZONES),
                  W.transform_weather(hourly_weather(spark, folder)))
