"""A whole run from nothing but a date range, a target and the addresses to ask.

The listing page and the zone lookup are fetched first, and the run stops there if either
fails: without them nothing right could be stored.  Trip files and weather windows are many,
so a failed one is passed over and the rest is loaded.  Every request ends up in one report.
"""

from __future__ import annotations

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.operators.enrich import enrich_trips
from ridegrid.operators.links import file_manifest
from ridegrid.operators.weather import flatten_hourly
from ridegrid.plans.etl import dealt_by_month, extract_weather, loadable_files, origin_of, parse_range
from ridegrid.sinks.dataset import Shape, has_data, store
from ridegrid.sources.fetch import Transport, http_feed, stage_files
from ridegrid.sources.files import scan_parquet_files, scan_zone_csv
from ridegrid.vocab import DEFAULT_LOCATION, ZONE_KEY

log = logging.getLogger(__name__)

REQUESTS_SCHEMA = "kind string, url string, status int, n_rows bigint"


class Addresses(NamedTuple):
    """Where a run asks: the listing page, the zone lookup and the weather feed up to the place."""
    listing: str
    zones: str
    weather: str
    place: str = DEFAULT_LOCATION


class Report(NamedTuple):
    """What a run stored, and one row per address asked: kind, url, status and n_rows."""
    saved: Shape
    requests: DataFrame


class RequestFailed(RuntimeError):
    """A request without which the run cannot go on."""


def _fetched(spark: SparkSession, urls: list[str], folder: str, transport: Transport | None) -> dict[str, tuple[int, str | None]]:
    """(status, staged path) of each address; one row per address reaches the driver."""
    wanted = spark.createDataFrame([(u,) for u in urls], "file_url string")
    return {r.file_url: (r.status, r.path) for r in stage_files(wanted, folder, transport).collect()}


def run_from_addresses(spark: SparkSession, start: str, end: str, target: str, staging_dir: str,
                       addresses: Addresses, api_key: str | None = None,
                       transport: Transport | None = None, pause_seconds: float = 3.0,
                       layout: str = "by_month") -> Report:
    """Fetch, enrich and store the trips of [start, end], as run_trip_etl does, and report every request.

    n_rows of the report is what an answer gave: monthly files of the range on the listing, zone
    lines, rows of a trip file, or hourly readings; 0 for a failed one.  The key is sent with weather
    requests only; neither the report nor stored answers, messages or the target hold it.  transport
    answers all addresses instead of the network.  Raises ValueError for a malformed range and
    RequestFailed for a failed listing or zone lookup, both before anything is written to the target.
    """
    first, last = parse_range(start, end)
    work = f"{staging_dir.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    base = _fetched(spark, [addresses.listing, addresses.zones], f"{work}/base", transport)
    for url, (status, _) in base.items():
        if status != 200:
            raise RequestFailed(f"{url} answered {status}; nothing was stored")

    zones = scan_zone_csv(spark, base[addresses.zones][1])
    n_zones = zones.filter(F.col(ZONE_KEY).isNotNull()).count()
    if not n_zones:
        raise RequestFailed(f"{addresses.zones} holds no zones; nothing was stored")
    page = spark.read.text(base[addresses.listing][1], wholetext=True).select(F.lit(1).alias("page_id"), F.col("value").alias("html"))
    origin = spark.range(1).select(origin_of(F.lit(addresses.listing))).first()[0]
    listed = [r.file_url for r in file_manifest(page, first, last, origin).orderBy("pos").collect()]
    report = [("listing", addresses.listing, 200, len(listed)), ("zones", addresses.zones, 200, n_zones)]

    files = _fetched(spark, listed, f"{work}/trips", transport) if listed else {}
    rows_in = loadable_files(spark, [path for _, path in files.values() if path])
    for url, (status, path) in files.items():
        if status != 200:
            log.warning("going on without %s: status %s", url, status)
        report.append(("trips", url, status, rows_in.get(path, 0)))

    feed = http_feed(api_key, pause_seconds, transport)
    hourly = extract_weather(spark, start, end, feed, addresses.place, addresses.weather, f"{work}/weather")
    answers = spark.read.parquet(f"{work}/weather")
    readings = flatten_hourly(answers, keep=("url",)).groupBy("url").agg(F.count(F.lit(1)).alias("n_rows"))
    weather = answers.join(readings, "url", "left").select(F.lit("weather").alias("kind"), "url", "status", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))

    paths = [files[url][1] for url in listed if files[url][1] in rows_in]
    saved = Shape(0, 0)
    if paths:
        trips = scan_parquet_files(spark, paths)
        if layout == "by_month" and not has_data(spark, target):
            trips = dealt_by_month(trips)
        saved = store(enrich_trips(trips, zones, hourly), target, layout)
    log.info("saved %s..%s into %s: %s rows, %s columns", start, end, target, *saved)
    return Report(saved, spark.createDataFrame(report, REQUESTS_SCHEMA).unionByName(weather))
