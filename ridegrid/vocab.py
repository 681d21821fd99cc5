"""Trip-specific names and code dictionaries.

Everything that ties the generic operators to the yellow taxi trip files
lives here: the label dictionaries for the four coded columns, the column
names the jobs read and publish, and the default feed settings.
"""

from __future__ import annotations

# Label dictionaries of the published trip table: code -> label.
# Codes are compared as numbers (store_and_fwd_flag as exact text).
VENDOR_LABELS = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}
RATECODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/unknown",
}
STORE_FLAG_LABELS = {
    "N": "No",
    "Y": "Yes",
}
# "Flex Fair Trip" is spelled as in the published data dictionary labels.
PAYMENT_LABELS = {
    0: "Flex Fair Trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
# Label given to a vendor code that is missing or not in VENDOR_LABELS.
UNKNOWN_VENDOR = "Unknown"

# Raw trip columns the jobs read.
PICKUP_RAW = "tpep_pickup_datetime"
DROPOFF_RAW = "tpep_dropoff_datetime"
PICKUP_ID = "PULocationID"
DROPOFF_ID = "DOLocationID"

# Published trip time columns.
PICKUP = "pickup_datetime"
DROPOFF = "dropoff_datetime"

# Zone roles: attribute prefix and the trip column holding the zone ID.
PICKUP_ROLE = "PULocation"
DROPOFF_ROLE = "DOLocation"
ZONE_KEY = "LocationID"
ZONE_ATTRIBUTES = ("Borough", "Zone", "service_zone")
ZONE_ATTRIBUTE_SUFFIXES = ("borough", "zone", "service_zone")

# Hourly weather measures attached to each trip, in published order.
WEATHER_MEASURES = ("temp", "dew", "humidity", "precip", "preciptype",
                    "snow", "snowdepth", "visibility")

# The eight columns a monthly trip file needs before it can be enriched.
REQUIRED_TRIP_COLUMNS = ("VendorID", PICKUP_RAW, DROPOFF_RAW, "RatecodeID",
                         "store_and_fwd_flag", PICKUP_ID, DROPOFF_ID,
                         "payment_type")

# Monthly yellow trip file names: yellow_tripdata_YYYY-MM.parquet.
TRIP_FILE_PREFIX = "yellow_tripdata_"

# Default weather place and the fixed query settings added at fetch time.
DEFAULT_LOCATION = "New York NY United States"
FEED_QUERY = {
    "unitGroup": "us",
    "include": "days,hours,current,alerts,stations",
    "contentType": "json",
}
