import os
import time


from ridegrid.operators.enrich import enrich_trips
from ridegrid.streaming import queries as S
from tests.builders import hourly_df, write_month_file, zones_df

MONTHS = ["2024-01", "2024-02", "2024-03", "2024-04"]


def _source(spark, folder):
    os.makedirs(folder)
    for m in MONTHS:
        write_month_file(folder, m)
        time.sleep(0.02)
    static = spark.read.parquet(folder)
    return static, spark.readStream.schema(static.schema).option(
        "maxFilesPerTrigger", 1).parquet(folder)


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_stream_equals_batch(spark, tmp):
    static, stream = _source(spark, f"{tmp}/in")
    zones, hourly = zones_df(spark), hourly_df(spark, MONTHS)
    S.run_to_parquet(S.enrich_stream(stream, zones, hourly), f"{tmp}/out", f"{tmp}/ck")
    assert _bag(S.read_sink(spark, f"{tmp}/out")) == _bag(enrich_trips(static, zones, hourly))


def test_restart_from_checkpoint(spark, tmp):
    static, stream = _source(spark, f"{tmp}/in")
    zones, hourly = zones_df(spark), hourly_df(spark, MONTHS)
    q = S.start_to_parquet(S.enrich_stream(stream, zones, hourly), f"{tmp}/out", f"{tmp}/ck",
                           available_now=False)
    deadline = time.time() + 60
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress["batchId"] < 1):
        time.sleep(0.1)
    q.stop()
    S.run_to_parquet(S.enrich_stream(stream, zones, hourly), f"{tmp}/out", f"{tmp}/ck")
    assert _bag(S.read_sink(spark, f"{tmp}/out")) == _bag(enrich_trips(static, zones, hourly))
