"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each constant is a complete DuckDB query over views named after the source
tables (``yellow_tripdata``, ``green_tripdata``, ``landed_files``,
``zone_lookup``).  They restate the jobs independently of the Spark code:
delivery resolution by window ranking, the organise conversions, the digest
text forms, staging, the fact joins and every report.  The tests compare the
Spark jobs with them.

Green staging keeps, per (vendor, pickup time), the row that comes first by
``unique_row_id`` and then by every other column name in ascending order,
NULLs first: the survivor the Spark job picks.
"""

from __future__ import annotations

# Spark's text form of a double ``x``: shortest digits with a point, and the
# 1.0E7 form from 10^7 up and below 10^-3.
DOUBLE_TEXT = """CASE WHEN x IS NULL THEN NULL
 WHEN isnan(x) THEN 'NaN'
 WHEN isinf(x) THEN CASE WHEN x > 0 THEN 'Infinity' ELSE '-Infinity' END
 WHEN x = 0 THEN '0.0'
 WHEN abs(x) >= 0.001 AND abs(x) < 10000000 THEN CAST(x AS VARCHAR)
 ELSE (CASE WHEN x < 0 THEN '-' ELSE '' END) || list_transform([CAST(abs(x) AS VARCHAR)], lambda s:
   CASE WHEN s LIKE '%e%' THEN
     list_transform([rtrim(replace(split_part(s, 'e', 1), '.', ''), '0')], lambda d:
       left(d, 1) || '.' || CASE WHEN length(d) > 1 THEN substr(d, 2) ELSE '0' END
       || 'E' || CAST(CAST(split_part(s, 'e', 2) AS INTEGER) AS VARCHAR))[1]
   WHEN split_part(s, '.', 1) <> '0' THEN
     list_transform([rtrim(split_part(s, '.', 1) || split_part(s, '.', 2), '0')], lambda d:
       left(d, 1) || '.' || CASE WHEN length(d) > 1 THEN substr(d, 2) ELSE '0' END
       || 'E' || CAST(length(split_part(s, '.', 1)) - 1 AS VARCHAR))[1]
   ELSE
     list_transform([split_part(s, '.', 2)], lambda f:
       list_transform([rtrim(ltrim(f, '0'), '0')], lambda d:
         left(d, 1) || '.' || CASE WHEN length(d) > 1 THEN substr(d, 2) ELSE '0' END
         || 'E-' || CAST(length(f) - length(ltrim(f, '0')) + 1 AS VARCHAR))[1])[1]
   END)[1]
END"""

# Current delivery of every (service, file name), with the delivery count.
CURRENT_FILES = """files AS (
  SELECT *, regexp_replace(source_file, '^.*/', '') AS file_name FROM landed_files
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY service, file_name
                               ORDER BY landed_at DESC, source_file DESC) AS rn,
         count(*) OVER (PARTITION BY service, file_name) AS deliveries
  FROM files
), cur AS (SELECT * FROM ranked WHERE rn = 1)"""


def _int(c: str) -> str:
    return f"TRY_CAST(trunc(CAST(t.{c} AS DOUBLE)) AS INTEGER) AS {c}"


# Converted columns of raw yellow and green rows (before the derived ones).
_YELLOW_CONVERTED = ", ".join([
    _int("VendorID"), "t.tpep_pickup_datetime AS pickup_datetime",
    "t.tpep_dropoff_datetime AS dropoff_datetime", _int("passenger_count"), "t.trip_distance",
    _int("RatecodeID"), "t.store_and_fwd_flag", _int("PULocationID"), _int("DOLocationID"),
    _int("payment_type"), "t.fare_amount", "t.extra", "t.mta_tax", "t.tip_amount",
    "t.tolls_amount", "t.improvement_surcharge", "t.total_amount", "t.congestion_surcharge",
    "t.airport_fee", "t.source_file"])
_GREEN_CONVERTED = ", ".join([
    _int("VendorID"), "t.lpep_pickup_datetime AS pickup_datetime",
    "t.lpep_dropoff_datetime AS dropoff_datetime", "t.store_and_fwd_flag", _int("RatecodeID"),
    _int("PULocationID"), _int("DOLocationID"), _int("passenger_count"), "t.trip_distance",
    "t.fare_amount", "t.extra", "t.mta_tax", "t.tip_amount", "t.tolls_amount", "t.ehail_fee",
    "t.improvement_surcharge", "t.total_amount", _int("payment_type"), _int("trip_type"),
    "t.congestion_surcharge", "t.source_file"])

_DIGEST = ("md5(coalesce(CAST(VendorID AS VARCHAR), '') || coalesce(CAST(pickup_datetime AS VARCHAR), '')"
           " || coalesce(CAST(dropoff_datetime AS VARCHAR), '') || coalesce(CAST(PULocationID AS VARCHAR), '')"
           " || coalesce(CAST(DOLocationID AS VARCHAR), '') || coalesce(_t[1], '') || coalesce(_t[2], ''))")


def _organised(service: str, converted: str, where: str = "TRUE", current: bool = True) -> str:
    join = (f"JOIN cur c ON c.source_file = t.source_file AND c.service = '{service}'"
            if current else "")
    month = "c.data_month" if current else "NULL::DATE"
    return f"""(SELECT * EXCLUDE (_t, data_month), data_month FROM (
  SELECT *, '{service}' AS service_type,
         CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
         {_DIGEST} AS unique_row_id
  FROM (SELECT *, list_transform([fare_amount, trip_distance], lambda x: {DOUBLE_TEXT}) AS _t
        FROM (SELECT {converted}, {month} AS data_month
              FROM {service}_tripdata t {join} WHERE {where}))))"""


# Organised current rows of every load month.
ORGANISED_YELLOW = _organised("yellow", _YELLOW_CONVERTED)
ORGANISED_GREEN = _organised("green", _GREEN_CONVERTED)

_ORGANISED_CTES = f"""WITH {CURRENT_FILES},
oy AS (SELECT * FROM {ORGANISED_YELLOW}),
og AS (SELECT * FROM {ORGANISED_GREEN})"""

_COMBINED_COLUMNS = ("VendorID, pickup_datetime, dropoff_datetime, store_and_fwd_flag, RatecodeID, "
                     "PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, "
                     "mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
                     "payment_type, congestion_surcharge, source_file, service_type, pickup_month, "
                     "unique_row_id")

CURRENT_DELIVERIES = f"""WITH {CURRENT_FILES},
paths AS (SELECT source_file, count(*) AS n FROM (
  SELECT source_file FROM yellow_tripdata UNION ALL SELECT source_file FROM green_tripdata)
  GROUP BY source_file),
counted AS (SELECT f.service, f.file_name, f.source_file, coalesce(p.n, 0) AS n
            FROM files f LEFT JOIN paths p ON p.source_file = f.source_file)
SELECT c.service, c.file_name, c.data_month, c.file_id AS current_file_id,
       c.source_file AS current_source_file, c.landed_at AS current_landed_at,
       CAST(c.deliveries AS BIGINT) AS deliveries,
       CAST(sum(CASE WHEN k.source_file = c.source_file THEN k.n ELSE 0 END) AS BIGINT) AS current_rows,
       CAST(sum(CASE WHEN k.source_file <> c.source_file THEN k.n ELSE 0 END) AS BIGINT) AS superseded_rows
FROM cur c JOIN counted k ON k.service = c.service AND k.file_name = c.file_name
GROUP BY ALL"""

STRAY_PICKUP_DAYS = f"""{_ORGANISED_CTES},
both_services AS (SELECT service_type, pickup_datetime, data_month FROM oy
                  UNION ALL SELECT service_type, pickup_datetime, data_month FROM og)
SELECT service_type, data_month, CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(count(*) AS BIGINT) AS trips
FROM both_services
WHERE pickup_datetime IS NULL OR date_trunc('month', pickup_datetime) <> data_month
GROUP BY ALL"""

ORGANISE_YELLOW_DECEMBER = f"""{_ORGANISED_CTES}
SELECT * EXCLUDE (data_month) FROM oy WHERE data_month = DATE '2023-12-01'"""
ORGANISE_GREEN_DECEMBER = f"""{_ORGANISED_CTES}
SELECT * EXCLUDE (data_month) FROM og WHERE data_month = DATE '2023-12-01'"""
YELLOW_TRIP_TABLE = f"""{_ORGANISED_CTES}
SELECT * EXCLUDE (data_month) FROM oy"""
GREEN_TRIP_TABLE = f"""{_ORGANISED_CTES}
SELECT * EXCLUDE (data_month) FROM og"""

COMBINED_TRIP_RECORDS = f"""{_ORGANISED_CTES}
SELECT {_COMBINED_COLUMNS} FROM og UNION ALL SELECT {_COMBINED_COLUMNS} FROM oy"""

# Missing-value tokens of the zone CSV conversion.
_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
           "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")

ZONE_TABLE = f"""SELECT CAST(LocationID AS INTEGER) AS LocationID,
  CASE WHEN Borough IN ({_TOKENS}) THEN NULL ELSE Borough END AS Borough,
  CASE WHEN Zone IN ({_TOKENS}) THEN NULL ELSE Zone END AS Zone,
  CASE WHEN service_zone IN ({_TOKENS}) THEN NULL ELSE service_zone END AS service_zone
FROM zone_lookup"""


def _exact_sum(c: str, alias: str) -> str:
    return f"CAST(sum(TRY_CAST({c} AS DECIMAL(38,9))) AS DOUBLE) AS {alias}"


def _daily(where: str = "TRUE") -> str:
    return f"""{_ORGANISED_CTES},
combined AS (SELECT {_COMBINED_COLUMNS}, data_month FROM og
             UNION ALL SELECT {_COMBINED_COLUMNS}, data_month FROM oy),
z AS ({ZONE_TABLE}),
daily AS (
  SELECT PULocationID AS revenue_zoneId, CAST(pickup_datetime AS DATE) AS pickup_date, service_type,
    {_exact_sum('fare_amount', 'revenue_daily_fare')},
    {_exact_sum('extra', 'revenue_daily_extra')},
    {_exact_sum('mta_tax', 'revenue_daily_mta_tax')},
    {_exact_sum('tip_amount', 'revenue_daily_tip_amount')},
    {_exact_sum('tolls_amount', 'revenue_daily_tolls_amount')},
    {_exact_sum('improvement_surcharge', 'revenue_daily_improvement_surcharge')},
    {_exact_sum('total_amount', 'revenue_daily_total_amount')},
    {_exact_sum('congestion_surcharge', 'revenue_daily_congestion_surcharge')},
    {_exact_sum('trip_distance', 'daily_trip_distance')},
    CAST(count(passenger_count) AS BIGINT) AS daily_passenger_cnt,
    CAST(count(*) AS BIGINT) AS daily_trips_cnt,
    CAST(avg(passenger_count) AS DOUBLE) AS avg_daily_passenger_cnt,
    CAST(avg(TRY_CAST(trip_distance AS DECIMAL(38,9))) AS DOUBLE) AS avg_daily_trip_distance
  FROM combined WHERE {where} GROUP BY ALL)
SELECT d.*, z.Zone AS pickup_zone, z.Borough FROM daily d LEFT JOIN z ON z.LocationID = d.revenue_zoneId"""


DAILY_ZONE_REVENUE = _daily()
DAILY_ZONE_REVENUE_DECEMBER_LOAD = _daily("data_month = DATE '2023-12-01'")

MONTHLY_SERVICE_REVENUE = f"""{_ORGANISED_CTES},
combined AS (SELECT {_COMBINED_COLUMNS} FROM og UNION ALL SELECT {_COMBINED_COLUMNS} FROM oy)
SELECT CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, service_type,
  {_exact_sum('fare_amount', 'revenue_monthly_fare')},
  {_exact_sum('extra', 'revenue_monthly_extra')},
  {_exact_sum('mta_tax', 'revenue_monthly_mta_tax')},
  {_exact_sum('tip_amount', 'revenue_monthly_tip_amount')},
  {_exact_sum('tolls_amount', 'revenue_monthly_tolls_amount')},
  {_exact_sum('improvement_surcharge', 'revenue_monthly_improvement_surcharge')},
  {_exact_sum('total_amount', 'revenue_monthly_total_amount')},
  CAST(avg(passenger_count) AS DOUBLE) AS avg_monthly_passenger_count,
  CAST(avg(TRY_CAST(trip_distance AS DECIMAL(38,9))) AS DOUBLE) AS avg_monthly_trip_distance
FROM combined GROUP BY ALL"""

SERVICE_REVENUE_CHANGE = f"""WITH m AS ({MONTHLY_SERVICE_REVENUE})
SELECT m.service_type, m.revenue_month, m.revenue_monthly_total_amount,
  p.revenue_monthly_total_amount AS previous_total_amount,
  m.revenue_monthly_total_amount - p.revenue_monthly_total_amount AS revenue_change,
  CASE WHEN p.revenue_monthly_total_amount <> 0 THEN 100.0 * (m.revenue_monthly_total_amount
       - p.revenue_monthly_total_amount) / p.revenue_monthly_total_amount END AS revenue_change_pct
FROM m LEFT JOIN m p ON p.service_type = m.service_type
  AND p.revenue_month = m.revenue_month - INTERVAL 1 MONTH"""

DIM_ZONES = """SELECT LocationID AS locationid, Borough AS borough, Zone AS zone,
  replace(service_zone, 'Boro', 'Green') AS service_zone FROM zone_lookup"""


def _dec(c: str) -> str:
    return f"TRY_CAST({c} AS DECIMAL(38,9)) AS {c}"


_TRIPID = ("md5(coalesce(CAST(VendorID AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || "
           "coalesce(CAST(pickup_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || "
           "coalesce(CAST(dropoff_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || "
           "coalesce(_t[2], '_dbt_utils_surrogate_key_null_') || '-' || "
           "coalesce(_t[1], '_dbt_utils_surrogate_key_null_'))")
_PAYMENT = ("CASE CAST(payment_type AS BIGINT) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' "
            "WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' "
            "WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END")
_MONEY = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")

STG_YELLOW = f"""(SELECT {_TRIPID} AS tripid, CAST(VendorID AS BIGINT) AS vendorid, pickup_datetime,
  dropoff_datetime, CAST(passenger_count AS BIGINT) AS passenger_count, {_dec('trip_distance')},
  CAST(RatecodeID AS BIGINT) AS ratecodeid, store_and_fwd_flag,
  CAST(PULocationID AS BIGINT) AS pulocationid, CAST(DOLocationID AS BIGINT) AS dolocationid,
  {_PAYMENT} AS payment_type_descripted, CAST(payment_type AS BIGINT) AS payment_type,
  {', '.join(_dec(c) for c in _MONEY)}, {_dec('improvement_surcharge')}, {_dec('total_amount')},
  {_dec('congestion_surcharge')}, {_dec('airport_fee')}, service_type, pickup_month, unique_row_id
FROM (SELECT *, list_transform([fare_amount, trip_distance], lambda x: {DOUBLE_TEXT}) AS _t FROM oy))"""

# Survivor order of green deduplication: unique_row_id, then the other
# organised columns by name (byte order), NULLs first.
_GREEN_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in [
    "unique_row_id", "DOLocationID", "PULocationID", "RatecodeID", "congestion_surcharge",
    "dropoff_datetime", "ehail_fee", "extra", "fare_amount", "improvement_surcharge", "mta_tax",
    "passenger_count", "payment_type", "pickup_month", "service_type", "source_file",
    "store_and_fwd_flag", "tip_amount", "tolls_amount", "total_amount", "trip_distance",
    "trip_type"])

STG_GREEN = f"""(SELECT {_TRIPID} AS tripid, CAST(VendorID AS BIGINT) AS vendorid, pickup_datetime,
  dropoff_datetime, store_and_fwd_flag, CAST(RatecodeID AS BIGINT) AS ratecodeid,
  CAST(PULocationID AS BIGINT) AS pulocationid, CAST(DOLocationID AS BIGINT) AS dolocationid,
  CAST(passenger_count AS BIGINT) AS passenger_count, {_dec('trip_distance')},
  CAST(trip_type AS BIGINT) AS trip_type, {', '.join(_dec(c) for c in _MONEY)}, {_dec('ehail_fee')},
  {_dec('improvement_surcharge')}, {_dec('total_amount')}, CAST(payment_type AS BIGINT) AS payment_type,
  {_PAYMENT} AS payment_type_descripted, {_dec('congestion_surcharge')}, service_type, pickup_month,
  unique_row_id
FROM (SELECT *, list_transform([fare_amount, trip_distance], lambda x: {DOUBLE_TEXT}) AS _t
      FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, pickup_datetime
                                         ORDER BY {_GREEN_ORDER}) AS _rn
            FROM og WHERE VendorID IS NOT NULL) WHERE _rn = 1))"""

STG_YELLOW_TRIPDATA = f"""{_ORGANISED_CTES}
SELECT * FROM {STG_YELLOW}"""
STG_GREEN_TRIPDATA = f"""{_ORGANISED_CTES}
SELECT * FROM {STG_GREEN}"""

_FACT_TRIP = ("tripid, vendorid, pickup_datetime, dropoff_datetime, store_and_fwd_flag, ratecodeid, "
              "pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, "
              "tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, "
              "payment_type, payment_type_descripted")

_FACT_CTES = f"""{_ORGANISED_CTES},
sy AS (SELECT * FROM {STG_YELLOW}),
sg AS (SELECT * FROM {STG_GREEN}),
dz AS (SELECT * FROM ({DIM_ZONES}) WHERE borough <> 'Unknown'),
u AS (SELECT 'Green' AS service_type, {_FACT_TRIP} FROM sg
      UNION ALL SELECT 'Yellow' AS service_type, {_FACT_TRIP} FROM sy),
fact AS (SELECT u.*, pz.borough AS pickup_zone, dz2.borough AS dropoff_zone FROM u
         LEFT JOIN dz pz ON u.pulocationid = pz.locationid
         LEFT JOIN dz dz2 ON u.dolocationid = dz2.locationid)"""

FACT_TRIPS = f"""{_FACT_CTES}
SELECT * FROM fact"""

FACT_TRIPS_DECEMBER = f"""{_FACT_CTES}
SELECT * FROM fact WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'"""


_MART = f"""mart AS (
  SELECT pickup_zone AS revenue_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
    service_type,
    CAST(sum(fare_amount) AS DECIMAL(38,9)) AS revenue_monthly_fare,
    CAST(sum(extra) AS DECIMAL(38,9)) AS revenue_monthly_extra,
    CAST(sum(mta_tax) AS DECIMAL(38,9)) AS revenue_monthly_mta_tax,
    CAST(sum(tip_amount) AS DECIMAL(38,9)) AS revenue_monthly_tip_amount,
    CAST(sum(tolls_amount) AS DECIMAL(38,9)) AS revenue_monthly_tolls_amount,
    CAST(sum(improvement_surcharge) AS DECIMAL(38,9)) AS revenue_monthly_improvement_surcharge,
    CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue_monthly_total_amount,
    CAST(count(tripid) AS BIGINT) AS total_monthly_trips,
    CAST(avg(passenger_count) AS DOUBLE) AS avg_monthly_passenger_count,
    CAST(avg(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance
  FROM fact GROUP BY ALL)"""

MONTHLY_ZONE_REVENUE = f"""{_FACT_CTES},
{_MART}
SELECT * FROM mart"""

ZONE_REVENUE_CHANGE = f"""{_FACT_CTES},
{_MART}
SELECT m.revenue_zone, m.service_type, m.revenue_month, m.revenue_monthly_total_amount,
  p.revenue_monthly_total_amount AS previous_total_amount,
  CAST(m.revenue_monthly_total_amount - p.revenue_monthly_total_amount AS DECIMAL(38,9)) AS revenue_change,
  CASE WHEN p.revenue_monthly_total_amount <> 0 THEN 100.0 * CAST(m.revenue_monthly_total_amount
       - p.revenue_monthly_total_amount AS DOUBLE) / CAST(p.revenue_monthly_total_amount AS DOUBLE)
  END AS revenue_change_pct
FROM mart m LEFT JOIN mart p ON p.service_type = m.service_type
  AND p.revenue_zone IS NOT DISTINCT FROM m.revenue_zone
  AND p.revenue_month = m.revenue_month - INTERVAL 1 MONTH"""

CHECK_MART_TOTAL_NOT_NULL = f"""{_FACT_CTES},
{_MART}
SELECT * FROM mart WHERE revenue_monthly_total_amount IS NULL"""

CHECK_UNIQUE_TRIPID = f"""{_ORGANISED_CTES}
SELECT tripid, CAST(count(*) AS BIGINT) AS n_records FROM {STG_YELLOW}
WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1"""

_STAGED_CTES = f"""{_ORGANISED_CTES},
sy AS (SELECT * FROM {STG_YELLOW}),
sg AS (SELECT * FROM {STG_GREEN})"""

CHECK_ZONE_RELATIONSHIPS = f"""{_STAGED_CTES},
ids AS (SELECT 'stg_yellow_tripdata' AS model, 'pulocationid' AS column_name, pulocationid AS value FROM sy
        UNION ALL SELECT 'stg_yellow_tripdata', 'dolocationid', dolocationid FROM sy
        UNION ALL SELECT 'stg_green_tripdata', 'pulocationid', pulocationid FROM sg
        UNION ALL SELECT 'stg_green_tripdata', 'dolocationid', dolocationid FROM sg)
SELECT model, column_name, value, CAST(count(*) AS BIGINT) AS n_records FROM ids
WHERE value IS NOT NULL AND value NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
GROUP BY ALL"""

CHECK_ACCEPTED_PAYMENT_TYPES = f"""{_STAGED_CTES},
codes AS (SELECT 'stg_yellow_tripdata' AS model, payment_type FROM sy
          UNION ALL SELECT 'stg_green_tripdata', payment_type FROM sg)
SELECT model, payment_type, CAST(count(*) AS BIGINT) AS n_records FROM codes
WHERE payment_type IS NOT NULL AND payment_type NOT IN (0, 1, 2, 3, 4, 5) GROUP BY ALL"""

QUALITY_REPORT = f"""{_FACT_CTES},
sy2 AS (SELECT * FROM sy), sg2 AS (SELECT * FROM sg),
{_MART},
counts AS (
  SELECT 'stg_yellow_tripdata' AS model, 'tripid' AS column_name, 'unique' AS "check", 'warn' AS severity,
         (SELECT count(*) FROM (SELECT tripid FROM sy2 WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_yellow_tripdata', 'tripid', 'not_null', 'warn', (SELECT count(*) FROM sy2 WHERE tripid IS NULL)
  UNION ALL SELECT 'stg_yellow_tripdata', 'pulocationid', 'relationships', 'warn',
         (SELECT count(*) FROM sy2 WHERE pulocationid IS NOT NULL AND pulocationid NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL))
  UNION ALL SELECT 'stg_yellow_tripdata', 'dolocationid', 'relationships', 'warn',
         (SELECT count(*) FROM sy2 WHERE dolocationid IS NOT NULL AND dolocationid NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL))
  UNION ALL SELECT 'stg_yellow_tripdata', 'payment_type', 'accepted_values', 'warn',
         (SELECT count(DISTINCT payment_type) FROM sy2 WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5))
  UNION ALL SELECT 'stg_green_tripdata', 'pulocationid', 'relationships', 'warn',
         (SELECT count(*) FROM sg2 WHERE pulocationid IS NOT NULL AND pulocationid NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL))
  UNION ALL SELECT 'stg_green_tripdata', 'dolocationid', 'relationships', 'warn',
         (SELECT count(*) FROM sg2 WHERE dolocationid IS NOT NULL AND dolocationid NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL))
  UNION ALL SELECT 'stg_green_tripdata', 'payment_type', 'accepted_values', 'warn',
         (SELECT count(DISTINCT payment_type) FROM sg2 WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5))
  UNION ALL SELECT 'dm_monthly_zone_revenue', 'revenue_monthly_total_amount', 'not_null', 'error',
         (SELECT count(*) FROM mart WHERE revenue_monthly_total_amount IS NULL))
SELECT model, column_name, "check", severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM counts"""

GREEN_DEDUP_COLLISIONS = f"""{_ORGANISED_CTES},
known AS (SELECT * EXCLUDE (data_month) FROM og WHERE VendorID IS NOT NULL)
SELECT VendorID AS vendorid, pickup_datetime, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_distinct_rows
FROM (SELECT *, count(*) AS n FROM known GROUP BY ALL) g
GROUP BY ALL HAVING sum(n) > 1"""

# Deliveries landed on or after the initial mark, all of them (current or
# not), organised and combined.
EXTRACT_SINCE_INITIAL_MARK = f"""WITH {CURRENT_FILES},
delivered AS (SELECT source_file, service FROM landed_files
              WHERE landed_at >= TIMESTAMP '2024-03-01 00:00:00'),
ey AS (SELECT * FROM {_organised('yellow', _YELLOW_CONVERTED, "t.source_file IN (SELECT source_file FROM delivered WHERE service = 'yellow')", current=False)}),
eg AS (SELECT * FROM {_organised('green', _GREEN_CONVERTED, "t.source_file IN (SELECT source_file FROM delivered WHERE service = 'green')", current=False)})
SELECT {_COMBINED_COLUMNS} FROM eg UNION ALL SELECT {_COMBINED_COLUMNS} FROM ey"""

# Every landed yellow row, organised (the file stream appends all deliveries).
INGEST_YELLOW_FILES = f"""WITH {CURRENT_FILES}
SELECT * EXCLUDE (data_month) FROM {_organised('yellow', _YELLOW_CONVERTED, current=False)}"""


HOURLY_ZONE_DEMAND = f"""{_FACT_CTES}
SELECT service_type, pickup_zone, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(count(*) AS BIGINT) AS trips,
  CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue_total_amount,
  CAST(avg(total_amount) AS DOUBLE) AS avg_total_amount,
  CAST(avg(trip_distance) AS DOUBLE) AS avg_trip_distance
FROM fact GROUP BY ALL"""

TRIP_ANOMALIES = f"""{_ORGANISED_CTES},
combined AS (SELECT {_COMBINED_COLUMNS}, f.data_month FROM (SELECT * FROM og) JOIN landed_files f USING (source_file)
  UNION ALL SELECT {_COMBINED_COLUMNS}, f.data_month FROM (SELECT * FROM oy) JOIN landed_files f USING (source_file))
SELECT service_type, pickup_month, CAST(count(*) AS BIGINT) AS trips,
  CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_total,
  CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT) AS zero_distance,
  CAST(count(*) FILTER (WHERE trip_distance > 500) AS BIGINT) AS implausible_distance,
  CAST(count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS BIGINT) AS dropoff_before_pickup,
  CAST(count(*) FILTER (WHERE date_diff('second', pickup_datetime, dropoff_datetime) > 86400) AS BIGINT)
    AS over_one_day,
  CAST(count(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) AS missing_pickup,
  CAST(count(*) FILTER (WHERE pickup_datetime < data_month - INTERVAL 2 MONTH OR pickup_datetime >= data_month + INTERVAL 3 MONTH) AS BIGINT)
    AS clock_fault
FROM combined GROUP BY ALL"""


def all_queries() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        "current_deliveries": CURRENT_DELIVERIES,
        "stray_pickup_days": STRAY_PICKUP_DAYS,
        "organise_yellow_month": ORGANISE_YELLOW_DECEMBER,
        "organise_green_month": ORGANISE_GREEN_DECEMBER,
        "yellow_trip_table": YELLOW_TRIP_TABLE,
        "green_trip_table": GREEN_TRIP_TABLE,
        "combined_trip_records": COMBINED_TRIP_RECORDS,
        "load_zone_lookup": ZONE_TABLE,
        "daily_zone_revenue": DAILY_ZONE_REVENUE,
        "load_month": DAILY_ZONE_REVENUE_DECEMBER_LOAD,
        "backfill_months": DAILY_ZONE_REVENUE,
        "stream_daily_zone_revenue": DAILY_ZONE_REVENUE,
        "monthly_service_revenue": MONTHLY_SERVICE_REVENUE,
        "service_revenue_change": SERVICE_REVENUE_CHANGE,
        "dim_zones": DIM_ZONES,
        "stg_yellow_tripdata": STG_YELLOW_TRIPDATA,
        "stg_green_tripdata": STG_GREEN_TRIPDATA,
        "fact_trips": FACT_TRIPS,
        "refresh_fact_days": FACT_TRIPS,
        "stream_fact_trips": FACT_TRIPS,
        "trips_for_days": FACT_TRIPS_DECEMBER,
        "monthly_zone_revenue": MONTHLY_ZONE_REVENUE,
        "zone_revenue_change": ZONE_REVENUE_CHANGE,
        "check_mart_total_not_null": CHECK_MART_TOTAL_NOT_NULL,
        "check_unique_tripid": CHECK_UNIQUE_TRIPID,
        "check_zone_relationships": CHECK_ZONE_RELATIONSHIPS,
        "check_accepted_payment_types": CHECK_ACCEPTED_PAYMENT_TYPES,
        "quality_report": QUALITY_REPORT,
        "green_dedup_collisions": GREEN_DEDUP_COLLISIONS,
        "extract_delta": EXTRACT_SINCE_INITIAL_MARK,
        "ingest_new_files": INGEST_YELLOW_FILES,
        "hourly_zone_demand": HOURLY_ZONE_DEMAND,
        "trip_anomalies": TRIP_ANOMALIES,
    }
