import os

import pytest
from pyspark.sql import functions as F
from ridegrid.plans import etl
from tests.builders import hourly_df, listing_html, pages_df, write_month_file, zones_df

MONTHS = ["2024-01", "2024-02", "2024-03"]


@pytest.fixture
def world(spark, tmp):
    os.makedirs(f"{tmp}/files")
    # Site-relative links resolve against the page's file:// origin.
    urls = [write_month_file(f"{tmp}/files", m) for m in MONTHS]
    urls.append(urls[1])
    urls.append(f"{tmp}/files/yellow_tripdata_2024-04.parquet")
    return {"pages": pages_df(spark, listing_html(urls)), "zones": zones_df(spark),
            "hourly": hourly_df(spark, MONTHS), "tmp": tmp}


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_extract_trip_files_stacks_listed_files(spark, world):
    trips = etl.extract_trip_files(spark, world["pages"], "2024-01-15", "2024-04-30",
                                   f"{world['tmp']}/staged")
    per_file = {r.source_file: r["count"] for r in trips.groupBy("source_file").count().collect()}
    assert per_file == {"yellow_tripdata_2024-02.parquet": 16, "yellow_tripdata_2024-03.parquet": 8}


def test_command_line_query(spark, data_dir, capsys):
    from ridegrid.__main__ import main

    assert main(["query", "table_shape", "--tables", f"{data_dir}/sf0.001"]) == 0
    assert "n_rows" in capsys.readouterr().out
    assert main(["query", "no_such_job", "--tables", f"{data_dir}/sf0.001"]) == 2
    assert main(["query", "enrich", "--tables", f"{data_dir}/sf0.001"]) == 2


def test_no_listed_files_gives_empty_typed_trips(spark, world):
    trips = etl.extract_trip_files(spark, world["pages"], "2030-01-01", "2030-12-31",
                                   f"{world['tmp']}/none")
    assert trips.count() == 0 and "PULocationID" in trips.columns


def test_requests_enrich_before_copying_for_targets(spark, world):
    runs = spark.createDataFrame(
        [(1, "2024-01-10", "2024-02-14", "/t/one"), (2, "2024-02-01", "2024-03-05", "/t/two")],
        "run_id bigint, start_date string, end_date string, target_path string")
    trips = spark.read.parquet(f"{world['tmp']}/files/yellow_tripdata_2024-02.parquet").withColumn(
        "file_month", F.lit("2024-02-01").cast("date"))
    plan = etl.requested_batches(runs, trips, world["zones"], world["hourly"])._jdf.queryExecution().optimizedPlan().toString()
    # A plan is written from the result down: the copy for each target stands above the distinct rows, which stand above the zones.
    assert plan.index("target_path") < plan.index("collect_set(file_month") < plan.index("LocationID")
    assert "target_path" not in plan[plan.index("collect_set(file_month"):].split("Join")[0]


def test_requested_trips_cross_the_network_once(spark, world):
    runs = spark.createDataFrame([(1, "2024-01-10", "2024-02-14", "/t/one"), (2, "2024-02-01", "2024-03-05", "/t/two")],
                                 "run_id bigint, start_date string, end_date string, target_path string")
    trips = spark.read.parquet(f"{world['tmp']}/files/yellow_tripdata_2024-02.parquet").withColumn("file_month", F.lit("2024-02-01").cast("date"))
    plan = etl.requested_batches(runs, trips, world["zones"], world["hourly"])._jdf.queryExecution().executedPlan().toString()
    # Trips are dealt out by month and part; copies for the targets stay where they are made.
    assert plan.count("Exchange hashpartitioning(pickup_month") == 1
    assert "Exchange hashpartitioning(target_path" not in plan.split("BroadcastExchange")[0]
