import pytest
from pyspark.sql import functions as F

from ridegrid.operators.rows import (approx_distinct_rows, distinct_rows, distinct_stored_rows, table_shape,
                                     union_by_name, union_by_position)
from ridegrid.operators.sizing import deal_groups


def test_distinct_null_nan_signed_zero(spark):
    df = spark.createDataFrame(
        [(None, float("nan"), "a"), (None, float("nan"), "a"), (1, 0.0, "a"), (1, -0.0, "a"),
         (1, 0.0, "A"), (1, 0.0, "a ")], "i int, d double, s string")
    assert distinct_rows(df).count() == 4


def test_shape(spark):
    row = table_shape(spark.range(5).selectExpr("id", "id x", "id y")).collect()[0]
    assert (row.n_rows, row.n_columns) == (5, 3)


def test_union_by_name_and_missing(spark):
    a = spark.createDataFrame([(1, "x")], "i int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, i int")
    assert [tuple(r) for r in union_by_name([a, b]).collect()] == [(1, "x"), (2, "y")]
    c = spark.createDataFrame([(3,)], "i int")
    with pytest.raises(Exception):
        union_by_name([a, c]).collect()
    out = union_by_name([a, c], allow_missing=True)
    assert sorted(out.collect(), key=repr)[-1].s is None


def test_union_by_position(spark):
    a = spark.createDataFrame([(1, "x")], "i int, s string")
    b = spark.createDataFrame([(2, "y")], "j bigint, t string")
    out = union_by_position([a, b])
    assert out.columns == ["i", "s"] and out.count() == 2
    with pytest.raises(ValueError):
        union_by_position([a, spark.createDataFrame([(1,)], "i int")])
    with pytest.raises(ValueError):
        union_by_position([a, spark.createDataFrame([("z", "y")], "i string, s string")])


def test_approx_distinct_close_to_exact(spark):
    df = spark.range(20000).selectExpr("id % 7000 a", "cast(id % 3 as string) b")
    exact = df.distinct().count()
    est = approx_distinct_rows(df).collect()[0][0]
    assert abs(est - exact) / exact < 0.02


def test_tasks_of_a_large_table_hold_few_rows(spark, monkeypatch):
    monkeypatch.setattr("ridegrid.operators.rows.ROWS_PER_TASK", 100)
    rows = spark.range(4000).selectExpr("id % 2000 a", "cast(id % 2000 as string) b")
    kept = distinct_rows(rows)
    assert kept.count() == 2000
    assert max(len(part) for part in kept.rdd.glom().collect()) < 150


def test_no_task_gets_two_parts_of_large_groups(spark, monkeypatch):
    monkeypatch.setattr("ridegrid.operators.sizing.ROWS_PER_TASK", 100)
    rows = spark.range(6000).selectExpr("nullif(id % 20, 0) g", "id")
    dealt = deal_groups(rows, "g", {g or None: 300 for g in range(20)}, "id")
    sizes = [len(part) for part in dealt.rdd.glom().collect()]
    assert sum(sizes) == 6000 and len(sizes) == 60 and max(sizes) < 150


@pytest.mark.parametrize("most", [0, 10])
def test_stored_rows_become_distinct(spark, monkeypatch, most):
    monkeypatch.setattr("ridegrid.operators.rows.MAX_BROADCAST_REPEATS", most)
    rows = spark.range(50).selectExpr("id a", "if(id % 2 = 0, 0.0D, -0.0D) b", "nullif(id, 3) c")
    rows = rows.unionByName(rows.filter("a < 5").withColumn("b", -F.col("b")))
    assert sorted(map(repr, distinct_stored_rows(rows).collect())) == sorted(map(repr, distinct_rows(rows).collect()))
    assert distinct_stored_rows(rows).count() == 50
