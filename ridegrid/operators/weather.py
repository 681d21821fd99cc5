"""Weather feed responses: outcome labels, flattening and the hourly join.

Responses are few (one per place and month window) but each body is a large
JSON document; they are parsed with a declared schema so that only the used
fields are materialised.  Hourly readings are a small dimension, broadcast to
the trips after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.timecols import nearest_hour, reading_timestamp
from ridegrid.operators.sizing import MAX_BROADCAST_READINGS, bounded_broadcast
from ridegrid.schemas import (DAYS_ONLY_SCHEMA, FEED_METADATA_FIELDS, HOUR_FIELDS,
                              RESPONSE_BODY_SCHEMA)
from ridegrid.vocab import WEATHER_MEASURES

HOUR_KEY = "pickup_hour"


def status_outcome(status: Column) -> Column:
    """'ok' for 200, 'rate_limited' for 429, 'error' for anything else."""
    return (F.when(status == 200, "ok")
            .when(status == 429, "rate_limited")
            .otherwise("error"))


def is_json_object(body: Column) -> Column:
    """True when the text is one well-formed JSON object."""
    return F.json_object_keys(body).isNotNull()


def route_by_status(responses: DataFrame) -> DataFrame:
    """Each response with its HTTP outcome; only 'ok' rows yield readings."""
    return responses.select("response_id", "status",
                            status_outcome(F.col("status")).alias("outcome"))


def response_outcome(status: Column, body: Column) -> Column:
    """Like status_outcome, but a 200 whose body is no JSON object is 'malformed'."""
    return (F.when((status == 200) & is_json_object(body), "ok")
            .when(status == 200, "malformed")
            .when(status == 429, "rate_limited")
            .otherwise("error"))


def _days(body: Column) -> Column:
    return F.from_json(body, DAYS_ONLY_SCHEMA).getField("days")


def hours_in_body(body: Column) -> Column:
    """Number of hourly elements over all days of a body (0 when none)."""
    return F.aggregate(
        _days(body), F.lit(0).cast("bigint"),
        lambda acc, d: acc + F.coalesce(F.array_size(d.getField("hours")), F.lit(0)),
    )


def days_per_response(responses: DataFrame) -> DataFrame:
    """Number of elements of each body's top-level days list, 0 when absent."""
    return responses.select(
        "response_id",
        F.coalesce(F.array_size(_days(F.col("body"))), F.lit(0)).alias("n_days"))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Outcome of each response and the hourly rows it yields (0 unless ok)."""
    outcome = response_outcome(F.col("status"), F.col("body"))
    return responses.select(
        "response_id",
        outcome.alias("outcome"),
        F.when(outcome == "ok", F.coalesce(hours_in_body(F.col("body")), F.lit(0)))
         .otherwise(F.lit(0)).cast("bigint").alias("n_hours"),
    )


def flatten_hourly(responses: DataFrame, with_position: bool = False,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per days[].hours[] element of each successful response.

    Only status 200 bodies that are JSON objects count.  A missing or null
    days or hours list gives no rows; repeated hours stay.  Columns: the nine
    hour fields (datetime is the hour's time text) and day, the parent day's
    datetime text.  with_position adds window_start and the day and hour
    positions (for ordering); keep carries envelope columns (e.g.
    response_id) to every hourly row.
    """
    ok = responses.filter(F.col("status") == 200)
    envelope = list(keep) + (["window_start"] if with_position and "window_start" not in keep
                             else [])
    days = ok.select(*envelope, F.posexplode(_days(F.col("body"))).alias("day_pos", "d"))
    hours = days.select(
        *envelope, *(["day_pos"] if with_position else []),
        F.col("d").getField("datetime").alias("day"),
        F.posexplode(F.col("d").getField("hours")).alias("hour_pos", "h"),
    )
    cols = [F.col("h").getField(f).alias(f) for f in HOUR_FIELDS] + [F.col("day")]
    if with_position:
        cols = [F.col("day_pos"), F.col("hour_pos")] + cols
    return hours.select(*[F.col(c) for c in envelope], *cols)


def select_hour_fields(responses: DataFrame) -> DataFrame:
    """The nine used fields of every hourly element, without the day."""
    return flatten_hourly(responses).select(*HOUR_FIELDS)


def feed_metadata(responses: DataFrame) -> DataFrame:
    """Place and query metadata of the first successful response.

    First means earliest window_start, then smallest response_id.  No row when
    no response succeeded.  One partial aggregate per task; nothing is sorted.
    """
    ok = responses.filter((F.col("status") == 200) & is_json_object(F.col("body")))
    meta = F.from_json(F.col("body"), RESPONSE_BODY_SCHEMA)
    first = ok.agg(F.min_by(
        F.struct(*[meta.getField(f).alias(f) for f in FEED_METADATA_FIELDS]),
        F.struct("window_start", "response_id"),
    ).alias("m"))
    return first.filter(F.col("m").isNotNull()).select("m.*")


def weather_coverage(hourly: DataFrame) -> DataFrame:
    """Hourly rows and days covered estimated as rows div 24 (not distinct days)."""
    return (hourly.agg(F.count(F.lit(1)).alias("hourly_rows"))
            .withColumn("n_days", F.expr("hourly_rows div 24")))


def key_readings(hourly: DataFrame) -> DataFrame:
    """Hourly rows with datetime read as one wall-clock timestamp, day kept."""
    return hourly.withColumn("datetime", reading_timestamp(F.col("day"), F.col("datetime")))


def transform_weather(hourly: DataFrame) -> DataFrame:
    """Hourly readings keyed by a wall-clock timestamp; the day column dropped."""
    return key_readings(hourly).select("datetime", *WEATHER_MEASURES)


def attach_weather(trips: DataFrame, keyed: DataFrame, pickup: str, ties: str = "up",
                   keep_keys: bool = False,
                   broadcast_rows: int = MAX_BROADCAST_READINGS) -> DataFrame:
    """Left-join the reading whose timestamp equals the pickup's nearest hour.

    Not an as-of match: an hour without a reading gives NULL measures and an
    hour with two readings repeats the trip.  keyed holds datetime (a
    timestamp) and the measures; keep_keys keeps the hour key, datetime and
    any other reading columns.
    """
    readings = bounded_broadcast(keyed, broadcast_rows)
    with_key = trips.withColumn(HOUR_KEY, nearest_hour(F.col(pickup), ties))
    joined = with_key.join(readings, F.col(HOUR_KEY) == F.col("datetime"), "left")
    if keep_keys:
        return joined
    return joined.select(*trips.columns, *WEATHER_MEASURES)


def _window_hours(zone: Column) -> Column:
    """Every hour of window_start to window_end that the time zone has; null for an impossible window."""
    start, end = (F.to_timestamp_ntz(F.date_format(c, "yyyy-MM-dd")) for c in ("window_start", "window_end"))
    hours = F.when(start <= end, F.sequence(start, end + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR")))
    # An hour that clocks skip in spring does not survive the way to UTC and back.
    return F.filter(hours, lambda hour: hour == F.convert_timezone(
        F.lit("UTC"), zone, F.convert_timezone(zone, F.lit("UTC"), hour)))


def refetch_requests(responses: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Weather windows to request again, with the reason and how many hours lack a reading.

    A window (window_start, window_end, url) may have several responses.  With a usable one it
    is listed for its 'missing_hours'; without any, for the outcome of the newest response, and
    all of its hours are missing.  Windows and readings meet in one aggregation, which
    treats null urls as equal.
    """
    window = ["window_start", "window_end", "url"]
    outcome = response_outcome(F.col("status"), F.col("body"))
    judged = responses.withColumn("outcome", outcome)
    expected = (judged.groupBy(*window)
                .agg(F.bool_or(F.col("outcome") == "ok").alias("usable"),
                     F.max_by("outcome", F.struct("fetched_at", "response_id")).alias("newest"))
                .withColumn("hour", F.explode_outer(_window_hours(F.lit(zone)))))
    read = key_readings(flatten_hourly(judged.filter(F.col("outcome") == "ok"), keep=tuple(window)))
    hours = (expected.withColumn("read", F.lit(False))
             .unionByName(read.select(*window, F.col("datetime").alias("hour"), F.lit(True).alias("read")),
                          allowMissingColumns=True)
             .groupBy(*window, "hour")
             .agg(F.max("usable").alias("usable"), F.max("newest").alias("newest"), F.bool_or("read").alias("read")))
    return (hours.filter(F.col("usable").isNotNull())
            .groupBy(*window)
            .agg(F.max(F.when(F.col("usable"), "missing_hours").otherwise(F.col("newest"))).alias("reason"),
                 F.count_if(F.col("hour").isNotNull() & ~F.col("read")).alias("missing_hours"))
            .filter((F.col("missing_hours") > 0) | (F.col("reason") != "missing_hours")))


def weather_gaps(responses: DataFrame) -> DataFrame:
    """Hours of each successful response's window that have no reading.

    One row per response and missing hour (response_id, hour).  Every hour
    of every day in [window_start, window_end] that the feed's time zone has is
    expected once, so not the one that clocks skip in spring; readings are matched on their wall-clock timestamp.  A gap is a reason to fetch
    the window again, since trips in that hour get NULL weather.
    """
    ok = responses.filter((F.col("status") == 200) & is_json_object(F.col("body")))
    zoned = ok.select("response_id", "window_start", "window_end",
                      F.coalesce(F.get_json_object("body", "$.timezone"), F.lit("UTC")).alias("_zone"))
    expected = zoned.select("response_id", F.explode(_window_hours(F.col("_zone"))).alias("hour"))
    seen = (key_readings(flatten_hourly(ok, keep=("response_id",)))
            .select(F.col("response_id").alias("_rid"), F.col("datetime").alias("_hour"))
            .filter(F.col("_hour").isNotNull()))
    return expected.join(
        seen, (F.col("response_id") == F.col("_rid")) & (F.col("hour") == F.col("_hour")),
        "left_anti")
