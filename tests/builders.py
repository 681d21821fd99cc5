"""Small trip inputs built for tests: files, listing pages, zones and readings."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

TRIP_FIELDS = [("VendorID", pa.int32()), ("tpep_pickup_datetime", pa.timestamp("us")),
               ("tpep_dropoff_datetime", pa.timestamp("us")), ("RatecodeID", pa.int64()),
               ("store_and_fwd_flag", pa.string()), ("PULocationID", pa.int32()),
               ("DOLocationID", pa.int32()), ("payment_type", pa.int64()),
               ("fare_amount", pa.float64()), ("source_file", pa.string())]


def month_rows(month: str, n: int = 6):
    """Trips of one file: hourly pickups from day 1, a repeat and a late row."""
    y, m = map(int, month.split("-"))
    name = f"yellow_tripdata_{month}.parquet"
    rows = []
    for i in range(n):
        t = datetime(y, m, 1 + i % 27, (3 * i) % 24, 30 if i % 4 == 0 else 10)
        rows.append((1 + i % 7, t, t, 1 + i % 3, "N" if i % 2 else "n", 1 + i % 3, 2, i % 8,
                     float(i), name))
    rows.append(rows[1])
    rows.append((2, datetime(2002, 12, 31, 23, 6), datetime(2003, 1, 1, 0, 1), 99, None, 9, 1,
                 1, -1.0, name))
    return rows


def write_month_file(folder: str, month: str, n: int = 6) -> str:
    rows = month_rows(month, n)
    table = pa.Table.from_pylist([dict(zip([f for f, _ in TRIP_FIELDS], r)) for r in rows],
                                 schema=pa.schema(TRIP_FIELDS))
    path = f"{folder}/yellow_tripdata_{month}.parquet"
    pq.write_table(table, path)
    return path


def listing_html(urls):
    links = "\n".join(f'<li><a href="{u}">Yellow Taxi Trip Records</a></li>' for u in urls)
    return f"<html><body><!-- <a href='x'>old</a> --><ul>{links}</ul></body></html>"


def pages_df(spark, html):
    return spark.createDataFrame(
        [(1, "file:///listing/page", datetime(2025, 1, 1), html)],
        "page_id bigint, url string, fetched_at timestamp_ntz, html string")


def zones_df(spark):
    return spark.createDataFrame(
        [(1, "A", "One", "Core Zone"), (2, "B", "Two", "N/A"), (3, "C", "Three", "Airports")],
        "LocationID int, Borough string, Zone string, service_zone string")


def hourly_df(spark, months):
    rows = []
    for month in months:
        y, m = map(int, month.split("-"))
        for d in range(1, 29):
            for h in range(0, 24, 2):
                rows.append((f"{h:02d}:00:00", float(h), f"{y:04d}-{m:02d}-{d:02d}"))
    return spark.createDataFrame(rows, "datetime string, temp double, day string").selectExpr(
        "datetime", "temp", "temp - 5 dew", "50.0 humidity", "0.0 precip",
        "cast(null as array<string>) preciptype", "0.0 snow", "0.0 snowdepth",
        "10.0 visibility", "day")
