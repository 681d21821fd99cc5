"""Declared schemas of the inputs whose types would otherwise be inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# One hourly element of a weather feed response, in published order.
HOUR_FIELDS = ("datetime", "temp", "dew", "humidity", "precip", "preciptype",
               "snow", "snowdepth", "visibility")

HOUR_SCHEMA = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("dew", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("precip", T.DoubleType()),
    T.StructField("preciptype", T.ArrayType(T.StringType())),
    T.StructField("snow", T.DoubleType()),
    T.StructField("snowdepth", T.DoubleType()),
    T.StructField("visibility", T.DoubleType()),
])

DAY_SCHEMA = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("hours", T.ArrayType(HOUR_SCHEMA)),
])

# Feed place and query metadata kept from a response.
FEED_METADATA_FIELDS = ("queryCost", "latitude", "longitude", "resolvedAddress",
                        "address", "timezone", "tzoffset", "description")

RESPONSE_BODY_SCHEMA = T.StructType([
    T.StructField("queryCost", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("resolvedAddress", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("tzoffset", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("days", T.ArrayType(DAY_SCHEMA)),
])

# Only the days are needed to flatten hourly readings; a narrow schema lets
# the JSON parser skip everything else in the document.
DAYS_ONLY_SCHEMA = T.StructType([T.StructField("days", T.ArrayType(DAY_SCHEMA))])

ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# Stored weather feed responses: one row per requested window.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
