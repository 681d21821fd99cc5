from pyspark.sql import functions as F

from ridegrid.operators.sizing import deal_groups


def test_parts_that_meet_by_chance_fit_a_task(spark, monkeypatch):
    monkeypatch.setattr("ridegrid.operators.sizing.ROWS_PER_TASK", 4000)
    rows = spark.range(80_000).selectExpr("id", "202401 AS month")
    dealt = deal_groups(rows, "month", {202401: 80_000}, "id", merge=True)
    held = dealt.groupBy(F.spark_partition_id()).count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert held.agg(F.max("count")).first()[0] < 1.5 * 4000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
