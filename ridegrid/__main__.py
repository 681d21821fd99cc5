"""Command line: run the enrichment jobs against a folder of input tables.

  python -m ridegrid enrich --tables DIR --out PATH
      Enrich every trip of DIR/trip_records.parquet with zones and weather and
      write the result as Parquet.

  python -m ridegrid run --tables DIR --start YYYY-MM-DD --end YYYY-MM-DD
                         --target PATH --staging PATH [--by-month]
      Find the range's monthly files on the latest listing page, stage them,
      enrich them with the range's weather and merge them into the target.

  python -m ridegrid fetch --start YYYY-MM-DD --end YYYY-MM-DD --target PATH --staging PATH
                           --listing URL --zones URL --weather URL [--place NAME] [--key-variable NAME]
      Fetch everything a range needs from these addresses, enrich and merge it into the
      target, and show every request.  The weather key is read from the environment
      variable named by --key-variable (WEATHER_KEY unless given).

  python -m ridegrid requests --tables DIR --target-root PATH --staging PATH
      Serve every valid requested run of DIR/run_requests.parquet, writing
      each requested target under target-root.

  python -m ridegrid query NAME --tables DIR [--out PATH]
      Run one table job (see ridegrid.plans.jobs) and write or show it.

The session comes from spark-submit; locally a session on all cores is made.
"""

from __future__ import annotations

import argparse
import hashlib
import logging
import os
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ridegrid.vocab import DEFAULT_LOCATION


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from ridegrid.session import local_session
    return local_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridegrid", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    e = sub.add_parser("enrich")
    e.add_argument("--tables", required=True)
    e.add_argument("--out", required=True)
    r = sub.add_parser("run")
    for a in ("--tables", "--start", "--end", "--target", "--staging"):
        r.add_argument(a, required=True)
    r.add_argument("--origin")
    f = sub.add_parser("fetch")
    for a in ("--start", "--end", "--target", "--staging", "--listing", "--zones", "--weather"):
        f.add_argument(a, required=True)
    f.add_argument("--place", default=DEFAULT_LOCATION)
    f.add_argument("--key-variable", default="WEATHER_KEY")
    q = sub.add_parser("requests")
    for a in ("--tables", "--target-root", "--staging"):
        q.add_argument(a, required=True)
    j = sub.add_parser("query")
    j.add_argument("name")
    j.add_argument("--tables", required=True)
    j.add_argument("--out")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")

    spark = _session()
    from ridegrid.operators.weather import flatten_hourly
    from ridegrid.plans import etl, jobs
    from ridegrid.sources.tables import LISTINGS, RESPONSES, RUNS, ZONES, read_table

    if args.command == "enrich":
        jobs.enrich_trips(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    elif args.command == "run":
        shape = etl.run_trip_etl(
            spark, read_table(spark, args.tables, LISTINGS), read_table(spark, args.tables, ZONES),
            flatten_hourly(read_table(spark, args.tables, RESPONSES)), args.start, args.end,
            args.target, args.staging, origin=args.origin)
        print(f"saved {shape.n_rows} rows, {shape.n_columns} columns")
    elif args.command == "fetch":
        from ridegrid.plans.fetched_run import Addresses, run_from_addresses

        report = run_from_addresses(
            spark, args.start, args.end, args.target, args.staging,
            Addresses(args.listing, args.zones, args.weather, args.place),
            api_key=os.environ.get(args.key_variable))
        report.requests.orderBy("kind", "url").show(1000, truncate=False)
        print(f"saved {report.saved.n_rows} rows, {report.saved.n_columns} columns")
    elif args.command == "requests":
        from ridegrid.functions.text import file_month_start, file_month_text
        from ridegrid.sources.files import scan_parquet_files
        staged = etl.staged_manifest(read_table(spark, args.tables, LISTINGS), "1900-01-01",
                                     "2999-12-31", f"{args.staging}/files")
        paths = [r.path for r in staged.orderBy("pos").collect() if r.status == 200]
        if not paths:
            print("no trip files could be staged")
            return 1
        trips = scan_parquet_files(spark, paths, file_column="_file").withColumn(
            "file_month", file_month_start(file_month_text(F.col("_file")))).drop("_file")
        root = args.target_root.rstrip("/")

        def resolve(path: str) -> str:
            return f"{root}/{hashlib.sha1(path.encode('utf-8')).hexdigest()[:12]}"

        shapes = etl.run_all_requests(
            spark, read_table(spark, args.tables, RUNS), trips,
            read_table(spark, args.tables, ZONES),
            flatten_hourly(read_table(spark, args.tables, RESPONSES)), resolve,
            f"{args.staging}/batches")
        for target, shape in sorted(shapes.items()):
            print(f"{target} -> {resolve(target)}: {shape.n_rows} rows")
    else:
        job = getattr(jobs, args.name, None)
        if (job is None or args.name.startswith("_") or not callable(job)
                or getattr(job, "__module__", None) != jobs.__name__):
            print(f"unknown job {args.name}", file=sys.stderr)
            return 2
        df = job(spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
