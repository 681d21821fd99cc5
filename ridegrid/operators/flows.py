"""Where and when trips happen, each trip counted once whatever the lookups repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.text import file_month_start, file_month_text
from ridegrid.functions.timecols import nearest_hour, wall_clock
from ridegrid.vocab import DROPOFF_ID, PICKUP_ID, PICKUP_RAW, ZONE_KEY


def one_line_each(lookup: DataFrame, key: list[str]) -> DataFrame:
    """One line for each key: the smallest of those that share it."""
    rest = [c for c in lookup.columns if c not in key]
    return (lookup.groupBy(*key).agg(F.min(F.struct(*rest)).alias("_line"))
            .select(*[F.col(c) if c in key else F.col(f"_line.{c}").alias(c) for c in lookup.columns]))


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, fares and mean distance by pickup month and pickup and drop-off borough.

    A zone's borough is the smallest that its lines name.  Zones without one form a
    NULL group.  Trips are summed by zone pair first, so the lookup meets few rows.
    """
    month = F.trunc(F.to_date(wall_clock(F.col(PICKUP_RAW))), "MM")
    pairs = trips.groupBy(month.alias("pickup_month"), PICKUP_ID, DROPOFF_ID).agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fares"),
        F.sum("trip_distance").alias("miles"), F.count("trip_distance").alias("measured"))
    borough = zones.groupBy(ZONE_KEY).agg(F.min("Borough").alias("borough"))
    for zone_id, name in ((PICKUP_ID, "pickup_borough"), (DROPOFF_ID, "dropoff_borough")):
        pairs = pairs.join(borough.select(F.col(ZONE_KEY).alias(zone_id), F.col("borough").alias(name)),
                           zone_id, "left")
    return pairs.groupBy("pickup_month", "pickup_borough", "dropoff_borough").agg(
        F.sum("n").alias("trips"), F.sum("fares").alias("fare_total"),
        F.try_divide(F.sum("miles"), F.sum("measured")).alias("mean_distance"))


def hourly_zone_demand(trips: DataFrame, zones: DataFrame, readings: DataFrame,
                       file_column: str = "source_file") -> DataFrame:
    """Pickups of each zone in each hour, with the hour's mean temperature, precipitation and snow.

    Every zone of the lookup has every hour of the months that the files name,
    with 0 trips where there were none; other zones and hours appear where they have trips.
    """
    counted = trips.groupBy(F.col(PICKUP_ID).cast("int").alias(ZONE_KEY),
                            nearest_hour(wall_clock(F.col(PICKUP_RAW))).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    file_month = file_month_start(file_month_text(F.col(file_column)))
    first, last = trips.agg(F.min(file_month), F.max(file_month)).first()
    ids = zones.select(F.col(ZONE_KEY).cast("int").alias(ZONE_KEY)).where(F.col(ZONE_KEY).isNotNull()).distinct()
    start, end = (F.lit(x).cast("date").cast("timestamp_ntz") for x in (first, last))
    hours = F.sequence(start, end + F.expr("INTERVAL 1 MONTH") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    grid = ids.select(ZONE_KEY, F.explode(hours).alias("hour"), F.lit(0).cast("bigint").alias("n"))
    weather = readings.groupBy(F.col("datetime").alias("hour")).agg(*[F.avg(c).alias(c) for c in ("temp", "precip", "snow")])
    return (counted.unionByName(grid).groupBy(ZONE_KEY, "hour").agg(F.sum("n").alias("trips"))
            .join(weather, "hour", "left").select(ZONE_KEY, "hour", "trips", "temp", "precip", "snow"))
