"""SQL statements of what the table jobs return.

Each constant is standard SQL over the input tables registered as views under
their table names (trip_records, taxi_zones, weather_responses, listing_pages,
run_requests).  They state results independently of the DataFrame code and
are used to check it on another SQL engine.
"""

# Hourly readings: one row per days[].hours[] element of each 200 JSON body.
HOURLY_WEATHER_SQL = """
SELECT
  json_extract_string(h, '$.datetime') AS datetime,
  TRY_CAST(json_extract_string(h, '$.temp') AS DOUBLE) AS temp,
  TRY_CAST(json_extract_string(h, '$.dew') AS DOUBLE) AS dew,
  TRY_CAST(json_extract_string(h, '$.humidity') AS DOUBLE) AS humidity,
  TRY_CAST(json_extract_string(h, '$.precip') AS DOUBLE) AS precip,
  CAST(json_extract(h, '$.preciptype') AS VARCHAR[]) AS preciptype,
  TRY_CAST(json_extract_string(h, '$.snow') AS DOUBLE) AS snow,
  TRY_CAST(json_extract_string(h, '$.snowdepth') AS DOUBLE) AS snowdepth,
  TRY_CAST(json_extract_string(h, '$.visibility') AS DOUBLE) AS visibility,
  day
FROM (
  SELECT json_extract_string(d, '$.datetime') AS day,
         unnest(CAST(json_extract(d, '$.hours') AS JSON[])) AS h
  FROM (
    SELECT unnest(CAST(json_extract(body, '$.days') AS JSON[])) AS d
    FROM weather_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  ) days
) hours
"""

# Reading time: day and time text joined by a space, read without a zone.
_READING_TS = """CASE WHEN day IS NOT NULL
       AND regexp_full_match(concat_ws(' ', day, datetime),
                             '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
  THEN TRY_CAST(concat_ws(' ', day, datetime) AS TIMESTAMP) END"""

TRANSFORM_WEATHER_SQL = f"""
SELECT {_READING_TS} AS datetime, temp, dew, humidity, precip, preciptype, snow,
       snowdepth, visibility
FROM ({HOURLY_WEATHER_SQL}) w
"""

_VENDOR = """CASE TRY_CAST(VendorID AS DOUBLE)
    WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
    WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Unknown' END"""
_RATECODE = """CASE TRY_CAST(RatecodeID AS DOUBLE)
    WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
    WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare'
    WHEN 6 THEN 'Group ride' WHEN 99 THEN 'Null/unknown' END"""
_STORE_FLAG = """CASE store_and_fwd_flag WHEN 'N' THEN 'No' WHEN 'Y' THEN 'Yes' END"""
_PAYMENT = """CASE TRY_CAST(payment_type AS DOUBLE)
    WHEN 0 THEN 'Flex Fair Trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
    WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
    WHEN 6 THEN 'Voided trip' END"""

DECODE_VENDOR_SQL = f"SELECT VendorID, {_VENDOR} AS vendor FROM trip_records"
DECODE_RATECODE_SQL = f"SELECT RatecodeID, {_RATECODE} AS ratecode FROM trip_records"
DECODE_STORE_FLAG_SQL = (f"SELECT store_and_fwd_flag, {_STORE_FLAG} AS store_flag "
                         "FROM trip_records")
DECODE_PAYMENT_SQL = f"SELECT payment_type, {_PAYMENT} AS payment FROM trip_records"

REPLACE_VALUES_SQL = f"""
SELECT
  CASE WHEN VendorID IS NULL THEN NULL
       WHEN TRY_CAST(VendorID AS DOUBLE) IN (1, 2, 6, 7) THEN {_VENDOR}
       ELSE CAST(VendorID AS VARCHAR) END AS VendorID,
  coalesce({_RATECODE}, CAST(RatecodeID AS VARCHAR)) AS RatecodeID,
  coalesce({_STORE_FLAG}, store_and_fwd_flag) AS store_and_fwd_flag,
  coalesce({_PAYMENT}, CAST(payment_type AS VARCHAR)) AS payment_type
FROM trip_records
"""

PREFIX_DIMENSION_SQL = """
SELECT LocationID, Borough AS PULocation_borough, Zone AS PULocation_zone,
       service_zone AS PULocation_service_zone
FROM taxi_zones
"""

_PASS_THROUGH = """t.passenger_count, t.trip_distance"""
_AMOUNTS = """t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount,
  t.improvement_surcharge, t.total_amount, t.congestion_surcharge, t.Airport_fee,
  t.source_file"""
_ZONE_COLUMNS = """pz.Borough AS PULocation_borough, pz.Zone AS PULocation_zone,
  pz.service_zone AS PULocation_service_zone,
  dz.Borough AS DOLocation_borough, dz.Zone AS DOLocation_zone,
  dz.service_zone AS DOLocation_service_zone"""
_WEATHER_COLUMNS = """w.temp, w.dew, w.humidity, w.precip, w.preciptype, w.snow,
  w.snowdepth, w.visibility"""
_DECODED = f"""{_VENDOR.replace('VendorID', 't.VendorID')} AS VendorID, {_PASS_THROUGH},
  {_RATECODE.replace('RatecodeID', 't.RatecodeID')} AS RatecodeID,
  {_STORE_FLAG.replace('store_and_fwd_flag', 't.store_and_fwd_flag')} AS store_and_fwd_flag,
  {_PAYMENT.replace('payment_type', 't.payment_type')} AS payment_type,
  {_AMOUNTS},
  t.tpep_pickup_datetime AS pickup_datetime, t.tpep_dropoff_datetime AS dropoff_datetime"""


def _enrich_sql(zone_join: str, hour: str) -> str:
    return f"""
SELECT {_DECODED},
  {_ZONE_COLUMNS},
  {_WEATHER_COLUMNS}
FROM trip_records t
{zone_join} JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
{zone_join} JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
LEFT JOIN ({TRANSFORM_WEATHER_SQL}) w ON w.datetime = {hour}
"""


_NEAREST_HOUR = "date_trunc('hour', t.tpep_pickup_datetime + INTERVAL 30 MINUTE)"
_HALF_EVEN_HOUR = f"""CASE WHEN strftime(t.tpep_pickup_datetime, '%M:%S.%f') = '30:00.000000'
       AND hour({_NEAREST_HOUR}) % 2 = 1
  THEN {_NEAREST_HOUR} - INTERVAL 1 HOUR ELSE {_NEAREST_HOUR} END"""

ENRICH_TRIPS_SQL = _enrich_sql("LEFT", _NEAREST_HOUR)
ENRICH_TRIPS_INNER_ZONES_SQL = _enrich_sql("INNER", _NEAREST_HOUR)
ENRICH_TRIPS_HALF_EVEN_SQL = _enrich_sql("LEFT", _HALF_EVEN_HOUR)

TRANSFORM_TRIPS_SQL = f"""
SELECT {_DECODED},
  {_ZONE_COLUMNS}
FROM trip_records t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
"""

JOIN_PICKUP_ZONE_SQL = """
SELECT t.*, z.Borough AS PULocation_borough, z.Zone AS PULocation_zone,
       z.service_zone AS PULocation_service_zone
FROM trip_records t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
"""
JOIN_DROPOFF_ZONE_SQL = """
SELECT t.*, z.Borough AS DOLocation_borough, z.Zone AS DOLocation_zone,
       z.service_zone AS DOLocation_service_zone
FROM trip_records t LEFT JOIN taxi_zones z ON t.DOLocationID = z.LocationID
"""
JOIN_ZONES_INNER_SQL = """
SELECT t.*, pz.Borough AS PULocation_borough, pz.Zone AS PULocation_zone,
       pz.service_zone AS PULocation_service_zone,
       dz.Borough AS DOLocation_borough, dz.Zone AS DOLocation_zone,
       dz.service_zone AS DOLocation_service_zone
FROM trip_records t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
"""
JOIN_HOURLY_WEATHER_SQL = f"""
SELECT t.*, {_WEATHER_COLUMNS}
FROM trip_records t
LEFT JOIN ({TRANSFORM_WEATHER_SQL}) w ON w.datetime = {_NEAREST_HOUR}
"""

TRIP_TIMESTAMPS_SQL = """
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
FROM trip_records
"""
NEAREST_HOUR_SQL = """
SELECT tpep_pickup_datetime,
       date_trunc('hour', tpep_pickup_datetime + INTERVAL 30 MINUTE) AS pickup_hour
FROM trip_records
"""
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM trip_records"
TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows, CAST(20 AS INTEGER) AS n_columns FROM trip_records
"""

ROUTE_BY_STATUS_SQL = """
SELECT response_id, status,
       CASE WHEN status = 200 THEN 'ok' WHEN status = 429 THEN 'rate_limited'
            ELSE 'error' END AS outcome
FROM weather_responses
"""
DAYS_PER_RESPONSE_SQL = """
SELECT response_id,
       CAST(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                 THEN coalesce(json_array_length(body, '$.days'), 0) ELSE 0 END
            AS INTEGER) AS n_days
FROM weather_responses
"""
FLATTEN_HOURLY_SQL = HOURLY_WEATHER_SQL
SELECT_HOUR_FIELDS_SQL = f"""
SELECT datetime, temp, dew, humidity, precip, preciptype, snow, snowdepth, visibility
FROM ({HOURLY_WEATHER_SQL}) w
"""
WEATHER_TIMESTAMP_SQL = f"""
SELECT day, datetime AS time, {_READING_TS} AS ts FROM ({HOURLY_WEATHER_SQL}) w
"""
WEATHER_COVERAGE_SQL = f"""
SELECT count(*) AS hourly_rows, CAST(count(*) // 24 AS BIGINT) AS n_days
FROM ({HOURLY_WEATHER_SQL}) w
"""
FEED_METADATA_SQL = """
SELECT CAST(json_extract(body, '$.queryCost') AS BIGINT) AS queryCost,
       CAST(json_extract(body, '$.latitude') AS DOUBLE) AS latitude,
       CAST(json_extract(body, '$.longitude') AS DOUBLE) AS longitude,
       json_extract_string(body, '$.resolvedAddress') AS resolvedAddress,
       json_extract_string(body, '$.address') AS address,
       json_extract_string(body, '$.timezone') AS timezone,
       CAST(json_extract(body, '$.tzoffset') AS DOUBLE) AS tzoffset,
       json_extract_string(body, '$.description') AS description
FROM weather_responses
WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
ORDER BY window_start, response_id
LIMIT 1
"""
VALIDATE_WEATHER_RESPONSES_SQL = """
SELECT r.response_id,
       CASE WHEN r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
              THEN 'ok'
            WHEN r.status = 200 THEN 'malformed'
            WHEN r.status = 429 THEN 'rate_limited'
            ELSE 'error' END AS outcome,
       CAST(coalesce(h.n, 0) AS BIGINT) AS n_hours
FROM weather_responses r
LEFT JOIN (
  SELECT response_id, sum(coalesce(json_array_length(d, '$.hours'), 0)) AS n
  FROM (SELECT response_id, unnest(CAST(json_extract(body, '$.days') AS JSON[])) AS d
        FROM weather_responses
        WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT') x
  GROUP BY response_id
) h ON h.response_id = r.response_id
"""
REQUEST_URL_SQL = """
SELECT response_id,
       concat_ws('/', 'https://wx.example.invalid/rest/timeline', 'New York NY United States',
                 strftime(window_start, '%Y-%m-%d'), strftime(window_end, '%Y-%m-%d')) AS url
FROM weather_responses
"""

_STRICT_START = """CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN TRY_CAST(start_date AS DATE) END"""
_STRICT_END = """CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN TRY_CAST(end_date AS DATE) END"""

VALIDATE_RUN_REQUESTS_SQL = f"""
SELECT run_id, s AS start_day, e AS end_day,
       coalesce(s IS NOT NULL AND e IS NOT NULL AND s <= e, false) AS valid
FROM (SELECT run_id, {_STRICT_START} AS s, {_STRICT_END} AS e FROM run_requests) r
"""
MONTH_WINDOWS_SQL = f"""
SELECT run_id, greatest(s, CAST(m AS DATE)) AS window_start,
       least(e, CAST(last_day(m) AS DATE)) AS window_end
FROM (SELECT run_id, s, e,
             unnest(generate_series(date_trunc('month', s), date_trunc('month', e),
                                    INTERVAL 1 MONTH)) AS m
      FROM (SELECT run_id, {_STRICT_START} AS s, {_STRICT_END} AS e FROM run_requests) r
      WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e) w
"""
WEATHER_REQUESTS_SQL = f"""
SELECT run_id, greatest(s, CAST(m AS DATE)) AS window_start,
       least(e, CAST(last_day(m) AS DATE)) AS window_end,
       concat_ws('/', 'https://wx.example.invalid/rest/timeline',
                 coalesce(location, 'New York NY United States'),
                 strftime(greatest(s, CAST(m AS DATE)), '%Y-%m-%d'),
                 strftime(least(e, CAST(last_day(m) AS DATE)), '%Y-%m-%d')) AS url
FROM (SELECT run_id, location, s, e,
             unnest(generate_series(date_trunc('month', s), date_trunc('month', e),
                                    INTERVAL 1 MONTH)) AS m
      FROM (SELECT run_id, location, {_STRICT_START} AS s, {_STRICT_END} AS e
            FROM run_requests) r
      WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e) w
"""

LATE_TRIP_ROWS_SQL = """
SELECT source_file, pickup_month, count(*) AS n_rows
FROM (SELECT source_file,
             CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
             TRY_CAST(regexp_extract(source_file, '(?i)yellow_tripdata_([0-9]{4}-[0-9]{2})', 1)
                      || '-01' AS DATE) AS file_month
      FROM trip_records) t
WHERE pickup_month IS DISTINCT FROM file_month
GROUP BY source_file, pickup_month
"""

WEATHER_GAPS_SQL = f"""
SELECT e.response_id, e.hour
FROM (SELECT response_id,
             unnest(generate_series(CAST(window_start AS TIMESTAMP),
                                    CAST(window_end AS TIMESTAMP) + INTERVAL 23 HOUR,
                                    INTERVAL 1 HOUR)) AS hour
      FROM weather_responses
      WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT') e
WHERE NOT EXISTS (
  SELECT 1 FROM (
    SELECT response_id, {_READING_TS} AS ts
    FROM (SELECT r.response_id, json_extract_string(d, '$.datetime') AS day,
                 json_extract_string(h, '$.datetime') AS datetime
          FROM (SELECT response_id, json_extract_string(d0, '$.datetime') AS dd, d0 AS d,
                       unnest(CAST(json_extract(d0, '$.hours') AS JSON[])) AS h
                FROM (SELECT response_id,
                             unnest(CAST(json_extract(body, '$.days') AS JSON[])) AS d0
                      FROM weather_responses
                      WHERE status = 200 AND json_valid(body)
                        AND json_type(body) = 'OBJECT') x) r) y) s
  WHERE s.response_id = e.response_id AND s.ts = e.hour)
"""

ZONE_LOOKUP_CONFLICTS_SQL = """
SELECT LocationID, count(*) AS n_lines,
       count(DISTINCT (Borough, Zone, service_zone)) AS n_distinct_lines
FROM taxi_zones GROUP BY LocationID HAVING count(*) > 1
"""

# Hourly rows of the windows of 2024-08-25..2025-03-05, limited to those days.
EXTRACT_WEATHER_SQL = f"""
SELECT * FROM ({HOURLY_WEATHER_SQL}) w
WHERE TRY_CAST(day AS DATE) BETWEEN DATE '2024-08-25' AND DATE '2025-03-05'
"""
