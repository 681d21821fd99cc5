"""Extract, enrich and load for a date range.

extract_trip_files  listing page + range -> staged monthly files -> stacked trips
extract_weather     range -> month windows -> feed responses -> hourly rows
run_trip_etl        both extracts, the enrichment and one de-duplicated save
backfill_months     run_trip_etl month by month into one target
run_all_requests    every valid requested run, computed as one set-based job

A feed is any function from a requests DataFrame (window_start, window_end,
url) to a responses DataFrame (window_start, window_end, url, status, body),
e.g. sources.fetch.http_feed or sources.fetch.stored_feed.
"""

from __future__ import annotations

import calendar
import logging
import re
import uuid
from collections import Counter
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions.text import request_url, strict_date
from ridegrid.functions.timecols import nearest_hour, wall_clock
from ridegrid.operators.enrich import enrich_trips
from ridegrid.operators.links import (extract_links, file_manifest, latest_listing,
                                      quarantine_bad_links)
from ridegrid.operators.runs import month_windows, validate_run_requests
from ridegrid.operators.rows import DIGEST, first_of_equal, plain_zeros, row_digest
from ridegrid.operators.sizing import PART, bounded_broadcast, deal_groups
from ridegrid.operators.weather import (feed_metadata, flatten_hourly, response_outcome,
                                        weather_coverage)
from ridegrid.sinks.dataset import (MONTH_COLUMN, Shape, adopt_months, has_data, partition_folders,
                                    pickup_month, read_dataset, store)
from ridegrid.sources.fetch import Transport, stage_files
from ridegrid.sources.files import parquet_footers, scan_parquet_files
from ridegrid.vocab import DEFAULT_LOCATION, DROPOFF_RAW, PICKUP, PICKUP_RAW, WEATHER_MEASURES

log = logging.getLogger(__name__)

Feed = Callable[[DataFrame], DataFrame]
_ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
# Groups of requested runs per target and month hold few merged day ranges.
MAX_BROADCAST_RANGES = 5_000_000


def parse_range(start: str, end: str) -> tuple[date, date]:
    """Both bounds as dates; raises ValueError unless both are yyyy-MM-dd."""
    out = []
    for name, text in (("start", start), ("end", end)):
        if not isinstance(text, str) or not _ISO.match(text):
            raise ValueError(f"{name} date must be yyyy-MM-dd, got {text!r}")
        out.append(datetime.strptime(text, "%Y-%m-%d").date())
    return out[0], out[1]


def origin_of(url_col):
    """scheme://host of a page URL, used to make relative links absolute."""
    return F.regexp_extract(url_col, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)


def staged_manifest(pages: DataFrame, start: str, end: str, staging_dir: str,
                    transport: Transport | None = None, origin: str | None = None,
                    parallelism: int | None = None,
                    quarantine_dir: str | None = None) -> DataFrame:
    """Manifest of the latest listing page for the range, with staged paths.

    Columns page_id, pos, month, file_url, status, path.  Every distinct file
    is staged once; a failed download has status <> 200 and a NULL path.
    Dataset links whose month cannot be read are left out of the manifest
    and, with quarantine_dir, written there as a side table.
    """
    s, e = parse_range(start, end)
    page = latest_listing(pages)
    if quarantine_dir:
        quarantine_bad_links(extract_links(page)).write.mode("append").parquet(quarantine_dir)
    if origin is None:
        origin = page.select(origin_of(F.col("url"))).first()
        origin = origin[0] if origin else ""
    manifest = file_manifest(page, s, e, origin)
    staged = stage_files(manifest, staging_dir, transport, parallelism)
    return manifest.join(staged, "file_url", "left")


# Types of the required trip columns, used for an empty result.
EMPTY_TRIPS_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "RatecodeID bigint, store_and_fwd_flag string, PULocationID bigint, DOLocationID bigint, "
    "payment_type bigint")


def staged_trip_paths(spark: SparkSession, pages: DataFrame, start: str, end: str,
                      staging_dir: str, transport: Transport | None = None,
                      origin: str | None = None, quarantine_dir: str | None = None,
                      check_schema: bool = True) -> list[str]:
    """Staged paths of the range's monthly files, in listing order.

    The range is validated first.  Listed files are staged in parallel; a
    failed one is skipped and logged.  With check_schema each staged file's
    footer is checked for the eight required columns in accepted types, and
    a file that fails is excluded and logged.  A file listed twice appears
    twice.
    """
    staged = staged_manifest(pages, start, end, staging_dir, transport, origin,
                             quarantine_dir=quarantine_dir)
    rows = staged.select("pos", "file_url", "status", "path").orderBy("pos").collect()
    for r in rows:
        if r["status"] != 200:
            log.warning("skipping %s: status %s", r["file_url"], r["status"])
    paths = [r["path"] for r in rows if r["status"] == 200]
    if not check_schema:
        return paths
    rows_in = loadable_files(spark, paths)
    return [p for p in paths if p in rows_in]


def loadable_files(spark: SparkSession, paths: list[str]) -> dict[str, int]:
    """Row counts of the staged files that can be enriched, by path; others are logged.

    Only footers are read: a file needs the eight required columns in accepted types.
    """
    if not paths:
        return {}
    checked = {r.path: r for r in parquet_footers(spark, paths).groupBy("path").agg(
        F.sum("n_rows").alias("n_rows"), F.max("problems").alias("problems")).collect()}
    for p in dict.fromkeys(paths):
        problems = checked[p].problems if p in checked else "no Parquet data"
        if problems:
            log.warning("excluding %s from the load: %s", p, problems)
    return {p: r.n_rows for p, r in checked.items() if not r.problems}


def extract_trip_files(spark: SparkSession, pages: DataFrame, start: str, end: str,
                       staging_dir: str, transport: Transport | None = None,
                       origin: str | None = None,
                       quarantine_dir: str | None = None,
                       check_schema: bool = True) -> DataFrame:
    """All rows of the range's monthly files from the latest listing page.

    Files come from staged_trip_paths and are stacked by name in listing
    order, a file listed twice twice; rows are never filtered by date.  When
    no file could be staged the result is empty, with the required columns.
    """
    paths = staged_trip_paths(spark, pages, start, end, staging_dir, transport, origin,
                              quarantine_dir, check_schema)
    if not paths:
        return spark.createDataFrame([], EMPTY_TRIPS_SCHEMA)
    return scan_parquet_files(spark, paths)


def weather_requests_for(spark: SparkSession, start: str, end: str,
                         location: str = DEFAULT_LOCATION, base: str = "") -> DataFrame:
    """One request per calendar-month window of [start, end]."""
    s, e = parse_range(start, end)
    one = spark.range(1).select(F.lit(s).alias("start_day"), F.lit(e).alias("end_day"))
    windows = month_windows(one)
    return windows.select(
        "window_start", "window_end",
        request_url(base, F.lit(location), F.col("window_start"),
                    F.col("window_end")).alias("url"))


def extract_weather(spark: SparkSession, start: str, end: str, feed: Feed,
                    location: str = DEFAULT_LOCATION, base: str = "",
                    responses_dir: str | None = None, report: bool = True) -> DataFrame:
    """Hourly readings for [start, end], fetched month window by month window.

    Every response, failed ones included, is kept with its status; with
    responses_dir they are stored there once before use, so later steps never
    fetch again, and malformed 200 bodies are also copied to a side folder
    beside it.  With report, outcomes (429 as rate-limited, other failures as
    errors), the feed metadata of the first successful response and the row
    count with rows div 24 as days are logged.  Only status 200 JSON bodies
    yield rows, limited to the requested days, in window, day and hour order.
    """
    s, e = parse_range(start, end)
    responses = feed(weather_requests_for(spark, start, end, location, base))
    if responses_dir:
        responses.write.mode("errorifexists").parquet(responses_dir)
        responses = spark.read.parquet(responses_dir)
        numbered = responses.withColumn("response_id", F.monotonically_increasing_id())
        malformed = numbered.filter(response_outcome(F.col("status"), F.col("body"))
                                    == "malformed")
        malformed.write.mode("errorifexists").parquet(f"{responses_dir.rstrip('/')}.malformed")
        if report:
            # One small row per month window (never the bodies).
            summary = numbered.select(
                "window_start", "window_end", "status",
                response_outcome(F.col("status"), F.col("body")).alias("outcome")).collect()
            log.info("weather responses by outcome: %s",
                     dict(Counter(r.outcome for r in summary)))
            for r in summary:
                if r.status != 200:
                    kind = "rate-limited" if r.status == 429 else "error"
                    log.warning("window %s..%s %s (status %s)", r.window_start,
                                r.window_end, kind, r.status)
            meta = feed_metadata(numbered).collect()
            log.info("feed metadata: %s", meta[0].asDict() if meta else None)
    hourly = readings_in_range(flatten_hourly(responses, with_position=True), s, e)
    ordered = hourly.orderBy("window_start", "day_pos", "hour_pos").drop(
        "window_start", "day_pos", "hour_pos")
    if responses_dir and report:
        cover = weather_coverage(hourly).first()
        log.info("weather rows %s, about %s days", cover.hourly_rows, cover.n_days)
    return ordered


def readings_in_range(hourly: DataFrame, start: date, end: date) -> DataFrame:
    """Hourly rows whose day lies in [start, end] (the feed is fetched by day)."""
    return hourly.filter(F.col("day").try_cast("date").between(F.lit(start), F.lit(end)))


def _readings_for(spark: SparkSession, weather, start: str, end: str,
                  responses_dir: str | None, location: str, base: str) -> DataFrame:
    s, e = parse_range(start, end)
    if callable(weather):
        return extract_weather(spark, start, end, weather, location, base, responses_dir)
    return readings_in_range(weather, s, e)


def dealt_by_month(trips: DataFrame, copies: int = 1, merge: bool = False) -> DataFrame:
    """Raw trips dealt to tasks by pickup month, before labels and weather make them grow.

    Equal rows have equal times and so lie in the same part.  Adds pickup_month and the part, which
    enrich_trips keeps and save_by_month needs.  copies and merge are those of deal_groups.
    """
    keys = {MONTH_COLUMN: pickup_month(wall_clock(F.col(PICKUP_RAW))),
            "_from": wall_clock(F.col(PICKUP_RAW)), "_to": wall_clock(F.col(DROPOFF_RAW))}
    per_month = {r[0]: r[1] for r in trips.groupBy(keys[MONTH_COLUMN]).count().collect()}
    return deal_groups(trips.withColumns(keys), MONTH_COLUMN, per_month, "_from", "_to", copies=copies, merge=merge).drop("_from", "_to")


def run_trip_etl(spark: SparkSession, pages: DataFrame, zones: DataFrame,
                 weather, start: str, end: str, target: str, staging_dir: str,
                 transport: Transport | None = None, origin: str | None = None,
                 layout: str = "by_month", location: str = DEFAULT_LOCATION,
                 weather_base: str = "", quarantine_dir: str | None = None) -> Shape:
    """Extract the range's trips, enrich them with zones and the range's
    weather, and merge them into target with one de-duplicated write.

    weather is a feed (see sources.fetch), whose month windows for the range
    are fetched and stored under staging_dir once, or the feed's already
    flattened hourly readings; only days in [start, end] are used.  A live
    feed needs weather_base, its address up to the place.  quarantine_dir takes dataset links whose month cannot be read.  A
    malformed range raises before anything is fetched or written.  Returns
    the batch shape.  Running the same range again changes nothing.  layout
    "by_month" (default) appends only new rows into per-month folders, so a
    load never rewrites stored data; "replace" rewrites the target through a
    staged swap.
    """
    parse_range(start, end)
    paths = staged_trip_paths(spark, pages, start, end, staging_dir, transport, origin,
                              quarantine_dir)
    if not paths:
        log.warning("no trip files for %s..%s; nothing saved", start, end)
        return Shape(0, 0)
    trips = scan_parquet_files(spark, paths)
    run = uuid.uuid4().hex[:12]
    readings = _readings_for(spark, weather, start, end,
                             f"{staging_dir.rstrip('/')}/weather-responses-{run}", location, weather_base)
    if layout == "by_month" and not has_data(spark, target):
        trips = dealt_by_month(trips)
    batch = enrich_trips(trips, zones, readings)
    shape = store(batch, target, layout)
    log.info("saved %s..%s into %s: %s rows, %s columns", start, end, target, *shape)
    return shape


def backfill_months(spark: SparkSession, pages: DataFrame, zones: DataFrame,
                    weather, months: list[str], target: str, staging_dir: str,
                    transport: Transport | None = None, origin: str | None = None,
                    layout: str = "by_month", **options) -> dict[str, Shape]:
    """run_trip_etl for each YYYY-MM month in order, each from its first to
    its last day, into one target (weather: a feed or hourly readings).  The
    target is readable after every step and a failed month can be rerun
    alone.  Other options are those of run_trip_etl."""
    shapes = {}
    for month in sorted(months):
        first = date.fromisoformat(f"{month}-01")
        last = first.replace(day=calendar.monthrange(first.year, first.month)[1])
        shapes[month] = run_trip_etl(spark, pages, zones, weather, first.isoformat(),
                                     last.isoformat(), target,
                                     f"{staging_dir.rstrip('/')}/{month}", transport, origin,
                                     layout, **options)
    return shapes


# All requested runs as one job -----------------------------------------------------

def _covered_months(runs: DataFrame) -> DataFrame:
    """(target_path, start_day, end_day, month) for each month whose first day
    lies in a valid run's range (the months whose files the run loads)."""
    s, e = F.col("start_day"), F.col("end_day")
    first = F.add_months(F.trunc(F.date_add(s, -1), "MM"), 1)
    return runs.filter(first <= F.trunc(e, "MM")).select(
        "target_path", "start_day", "end_day",
        F.explode(F.sequence(first, F.trunc(e, "MM"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))


def _merged_ranges(covered: DataFrame) -> DataFrame:
    """Per target and month, the union of the runs' day ranges as disjoint ranges."""
    w = Window.partitionBy("target_path", "month").orderBy("start_day", "end_day")
    reach = F.max("end_day").over(w.rowsBetween(Window.unboundedPreceding, -1))
    # Requested ranges repeat; removing repeats first (map-side) keeps a busy
    # target and month from sorting one row per request.
    starts = covered.select("target_path", "month", "start_day", "end_day").distinct().withColumn(
        "new_range", F.when(reach.isNull() | (F.col("start_day") > F.date_add(reach, 1)), 1)
        .otherwise(0))
    numbered = starts.withColumn(
        "range_no", F.sum("new_range").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("target_path", "month", "range_no").agg(
        F.min("start_day").alias("range_start"), F.max("end_day").alias("range_end"))


def requested_batches(runs: DataFrame, trips: DataFrame, zones: DataFrame,
                      hourly: DataFrame) -> DataFrame:
    """Distinct enriched rows each target would hold after all its valid runs.

    Equivalent to running run_trip_etl for every valid run (in any order)
    but computed once, with no job per request: a trip of file month m whose
    pickup hour falls on day d is stored for a target with weather when some
    run of that target loads m and covers d, and without weather when some
    run loads m but does not cover d.  trips must carry file_month (first day
    of its file's month).  Returns target_path, the enriched columns and
    pickup_month, distinct per target and with each target's months together.
    """
    valid = runs.select("target_path",
                        strict_date(F.col("start_date")).alias("start_day"),
                        strict_date(F.col("end_date")).alias("end_day")).filter(
        F.col("start_day").isNotNull() & F.col("end_day").isNotNull()
        & (F.col("start_day") <= F.col("end_day")))
    covered = _covered_months(valid)
    covers = bounded_broadcast(_merged_ranges(covered).select(
        F.col("target_path").alias("_covered_target"), F.col("month").alias("_covered_month"),
        "range_start", "range_end"), MAX_BROADCAST_RANGES)
    # A path that can't be NULL keeps its order up to the write, which then sorts nothing again.
    bounds = bounded_broadcast(
        covered.groupBy(F.coalesce("target_path", F.lit("")).alias("target_path"), "month").agg(
            F.max("start_day").alias("last_start"), F.min("end_day").alias("first_end")),
        MAX_BROADCAST_RANGES)

    # Trips don't move again after they are dealt out.
    copies = 2 * max(1, covered.select("target_path").distinct().count())
    enriched = enrich_trips(dealt_by_month(trips, copies, merge=True), zones, hourly)
    place = [MONTH_COLUMN, PART]
    columns = [c for c in enriched.columns if c not in ("file_month", *place)]

    # Each trip counts with its weather and as it is stored where its day was not asked for; a trip
    # without any reading is the same either way.
    found = F.greatest(*[F.col(m).isNotNull() for m in WEATHER_MEASURES])
    told, bare = (F.struct(F.lit(w).alias("_weather"), F.col("file_month")) for w in (True, False))
    forms = (plain_zeros(enriched).select(*columns, *place, (~found).alias("_always"),
                                          F.inline(F.when(found, F.array(told, bare)).otherwise(F.array(bare))))
             .withColumns({m: F.when(F.col("_weather"), F.col(m)) for m in WEATHER_MEASURES}))
    forms = forms.withColumns(dict(zip(DIGEST, row_digest(forms.select(*columns)), strict=True)))
    # All rows are made distinct here, once, and only then copied for the targets.
    same = [*place, *DIGEST, "_weather"]
    rows = forms.groupBy(*same).agg(F.collect_set("file_month").alias("_months"), F.bool_or("_always").alias("_always"),
                                    *[F.first(c).alias(c) for c in columns])
    day = F.col("_day")
    copied = (rows.withColumns({"_month": F.explode("_months"), "_day": F.to_date(nearest_hour(F.col(PICKUP)))})
              .join(bounds, F.col("_month") == F.col("month"))
              .join(covers, (F.col("_month") == F.col("_covered_month")) & (F.col("target_path") == F.col("_covered_target"))
                    & day.between(F.col("range_start"), F.col("range_end")), "left"))
    wanted = copied.filter(F.when(F.col("_weather"), F.col("range_start").isNotNull()).otherwise(
        F.col("_always") | day.isNull() | (day < F.col("last_start")) | (day > F.col("first_end"))))
    # A row that several months' files hold can reach one target twice.
    return first_of_equal(wanted, ["target_path", *same]).select("target_path", *columns, MONTH_COLUMN)


def run_all_requests(spark: SparkSession, runs: DataFrame, trips: DataFrame,
                     zones: DataFrame, hourly: DataFrame,
                     resolve_target: Callable[[str], str] = lambda p: p,
                     scratch: str | None = None,
                     quarantine_dir: str | None = None,
                     layout: str = "by_month") -> dict[str, Shape]:
    """Serve every valid requested run and merge each target once.

    Invalid requests are logged, written to quarantine_dir when given, and
    write nothing.  The batches of all runs are computed in one job and
    written to scratch (shared storage) grouped by target and month.  A target that holds
    nothing yet takes its folders over as they are; any other gets one de-duplicated save.
    There is one writer per target and every target is readable throughout.
    """
    checked = validate_run_requests(runs)
    invalid_rows = checked.filter(~F.col("valid"))
    if quarantine_dir:
        invalid_rows.join(runs, "run_id").write.mode("append").parquet(quarantine_dir)
    invalid = invalid_rows.count()
    if invalid:
        log.warning("%d requested runs are invalid and were skipped", invalid)
    batches = requested_batches(runs, trips, zones, hourly)
    if scratch is None:
        from ridegrid.session import scratch_path
        scratch = scratch_path(spark, "requested-batches")
    # One job writes the rows of all targets, each in the per-month layout.
    batches.write.partitionBy("target_path", MONTH_COLUMN).parquet(scratch)
    batches = batches.drop(MONTH_COLUMN)
    # Read back with the written schema so target paths stay text.
    stored = spark.read.schema(batches.schema).parquet(scratch)
    rows_of = {r[0]: r[1] for r in stored.groupBy("target_path").count().collect()}
    folders = partition_folders(spark, scratch, "target_path")
    shapes = {}
    for target in sorted(rows_of):
        path = resolve_target(target)
        if layout == "by_month" and adopt_months(spark, folders[target], path):
            shapes[target] = Shape(rows_of[target], len(batches.columns) - 1)
        else:
            batch = stored.filter(F.col("target_path") == target).drop("target_path")
            shapes[target] = store(batch, path, layout, distinct_batch=True)
    return shapes


def read_targets(spark: SparkSession, targets: dict[str, str]) -> DataFrame:
    """Stored rows of several targets, tagged with their requested path."""
    frames = [read_dataset(spark, path).select(F.lit(name).alias("target_path"), "*")
              for name, path in sorted(targets.items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

