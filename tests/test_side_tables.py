"""Rows that validation sets aside are kept in side tables."""

from datetime import date, datetime

from ridegrid.plans import jobs


def test_bad_links_requests_and_responses_are_kept(spark, tmp):
    # Made-up inputs, each with one row that must be set aside.
    html = "<a href='/yellow_tripdata_2024-13.parquet'>x</a><a href='/yellow_tripdata_2024-12.parquet'>y</a>"
    spark.createDataFrame([(1, "u", datetime(2025, 1, 1), html)], "page_id bigint, url string, fetched_at timestamp_ntz, html string").write.parquet(f"{tmp}/listing_pages.parquet")
    runs = [(1, "2024-01-01", "2024-01-02", "/t"), (2, "2024-02-30", "2024-03-01", "/t"), (3, "2024-03-02", "2024-03-01", "/t")]
    spark.createDataFrame(runs, "run_id bigint, start_date string, end_date string, target_path string").write.parquet(f"{tmp}/run_requests.parquet")
    day = date(2024, 1, 1)
    responses = [(1, day, day, "u", 200, '{"days": []}'), (2, day, day, "u", 200, "<html>"), (3, day, day, "u", 500, "down")]
    spark.createDataFrame(responses, "response_id bigint, window_start date, window_end date, url string, status int, body string").write.parquet(
        f"{tmp}/weather_responses.parquet")

    links = jobs.quarantine_bad_links(spark, tmp, f"{tmp}/links").collect()
    assert [r.href for r in links] == ["/yellow_tripdata_2024-13.parquet"] and spark.read.parquet(f"{tmp}/links").collect() == links
    assert jobs.validate_run_requests(spark, tmp, f"{tmp}/runs").count() == 3
    assert sorted(map(tuple, spark.read.parquet(f"{tmp}/runs").select("run_id", "start_date", "end_date", "target_path").collect())) == runs[1:]
    assert jobs.validate_weather_responses(spark, tmp, f"{tmp}/responses").count() == 3
    assert [(r.response_id, r.body) for r in spark.read.parquet(f"{tmp}/responses").collect()] == [(2, "<html>")]
