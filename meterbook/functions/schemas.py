"""Declared schemas and column lists of the trip data model.

Raw files ship codes as doubles or bigints; the loads declare them as ints.
The organised forms below are the declared types, in the order the month
folders store them.
"""

from __future__ import annotations

from pyspark.sql import types as T

SERVICES = ("green", "yellow")

# Timestamp column prefix of each service's raw feed.
TIMESTAMP_PREFIX = {"green": "lpep_", "yellow": "tpep_"}

DECIMAL = T.DecimalType(38, 9)
DECIMAL_SQL = "decimal(38,9)"

_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()

# Organised green trips (before the three derived columns), declared types.
GREEN_ORGANISED = T.StructType([
    T.StructField("VendorID", _I),
    T.StructField("pickup_datetime", _TS),
    T.StructField("dropoff_datetime", _TS),
    T.StructField("store_and_fwd_flag", _S),
    T.StructField("RatecodeID", _I),
    T.StructField("PULocationID", _I),
    T.StructField("DOLocationID", _I),
    T.StructField("passenger_count", _I),
    T.StructField("trip_distance", _D),
    T.StructField("fare_amount", _D),
    T.StructField("extra", _D),
    T.StructField("mta_tax", _D),
    T.StructField("tip_amount", _D),
    T.StructField("tolls_amount", _D),
    T.StructField("ehail_fee", _D),
    T.StructField("improvement_surcharge", _D),
    T.StructField("total_amount", _D),
    T.StructField("payment_type", _I),
    T.StructField("trip_type", _I),
    T.StructField("congestion_surcharge", _D),
    T.StructField("source_file", _S),
])

# Organised yellow trips (before the three derived columns), declared types.
YELLOW_ORGANISED = T.StructType([
    T.StructField("VendorID", _I),
    T.StructField("pickup_datetime", _TS),
    T.StructField("dropoff_datetime", _TS),
    T.StructField("passenger_count", _I),
    T.StructField("trip_distance", _D),
    T.StructField("RatecodeID", _I),
    T.StructField("store_and_fwd_flag", _S),
    T.StructField("PULocationID", _I),
    T.StructField("DOLocationID", _I),
    T.StructField("payment_type", _I),
    T.StructField("fare_amount", _D),
    T.StructField("extra", _D),
    T.StructField("mta_tax", _D),
    T.StructField("tip_amount", _D),
    T.StructField("tolls_amount", _D),
    T.StructField("improvement_surcharge", _D),
    T.StructField("total_amount", _D),
    T.StructField("congestion_surcharge", _D),
    T.StructField("airport_fee", _D),
    T.StructField("source_file", _S),
])

ORGANISED = {"green": GREEN_ORGANISED, "yellow": YELLOW_ORGANISED}

# Columns appended by the organise step, in order.
DERIVED_COLUMNS = ("service_type", "pickup_month", "unique_row_id")


def raw_schema(service: str) -> T.StructType:
    """The fixed schema of a service's landed raw files, as the feeds ship them.

    Codes are doubles or bigints and times carry the service prefix.  This is
    the declared schema a file stream reads new files with.
    """
    prefix = TIMESTAMP_PREFIX[service]
    as_shipped = {
        "VendorID": T.LongType(), "PULocationID": T.LongType(),
        "DOLocationID": T.LongType(), "RatecodeID": _D,
        "passenger_count": _D,
        "payment_type": T.LongType() if service == "yellow" else _D,
        "trip_type": _D,
    }
    fields = []
    for f in ORGANISED[service].fields:
        name = f.name
        if name in ("pickup_datetime", "dropoff_datetime"):
            name = prefix + name
        fields.append(T.StructField(name, as_shipped.get(f.name, f.dataType)))
    return T.StructType(fields)


# Code columns that the organise step converts to int.
CODE_COLUMNS = {
    "green": ("VendorID", "RatecodeID", "PULocationID", "DOLocationID",
              "passenger_count", "payment_type", "trip_type"),
    "yellow": ("VendorID", "RatecodeID", "PULocationID", "DOLocationID",
               "passenger_count", "payment_type"),
}

MONEY_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount", "congestion_surcharge")

# Staged column order of each service.
STG_YELLOW_COLUMNS = (
    "tripid", "vendorid", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "ratecodeid", "store_and_fwd_flag", "pulocationid",
    "dolocationid", "payment_type_descripted", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge", "airport_fee", "service_type",
    "pickup_month", "unique_row_id",
)
STG_GREEN_COLUMNS = (
    "tripid", "vendorid", "pickup_datetime", "dropoff_datetime",
    "store_and_fwd_flag", "ratecodeid", "pulocationid", "dolocationid",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
    "total_amount", "payment_type", "payment_type_descripted",
    "congestion_surcharge", "service_type", "pickup_month", "unique_row_id",
)

# The 21 staged columns both services contribute to the fact table, in order.
FACT_TRIP_COLUMNS = (
    "tripid", "vendorid", "pickup_datetime", "dropoff_datetime",
    "store_and_fwd_flag", "ratecodeid", "pulocationid", "dolocationid",
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "payment_type", "payment_type_descripted",
)
FACT_COLUMNS = ("service_type",) + FACT_TRIP_COLUMNS + ("pickup_zone", "dropoff_zone")

ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", _I),
    T.StructField("Borough", _S),
    T.StructField("Zone", _S),
    T.StructField("service_zone", _S),
])

# Missing-value tokens that the zone CSV conversion turns into NULL: the
# default NA strings of the pandas CSV reader, matched against whole values.
PANDAS_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Payment codes the staging data test accepts.
ACCEPTED_PAYMENT_TYPES = (0, 1, 2, 3, 4, 5)

DAILY_REVENUE_COLUMNS = (
    "revenue_zoneId", "pickup_date", "service_type", "revenue_daily_fare",
    "revenue_daily_extra", "revenue_daily_mta_tax", "revenue_daily_tip_amount",
    "revenue_daily_tolls_amount", "revenue_daily_improvement_surcharge",
    "revenue_daily_total_amount", "revenue_daily_congestion_surcharge",
    "daily_trip_distance", "daily_passenger_cnt", "daily_trips_cnt",
    "avg_daily_passenger_cnt", "avg_daily_trip_distance", "pickup_zone", "Borough",
)
