"""The trip models: organised trips, staging, zone dimension and fact table.

All models are lazy DataFrames; the jobs in ``loads`` decide which of them
are written as tables and which are only named as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.columns import (
    payment_type_description, pickup_month, relabel_service_zone, safe_bigint,
    surrogate_key, to_numeric, unique_row_id,
)
from meterbook.functions.schemas import (
    FACT_COLUMNS, FACT_TRIP_COLUMNS, MONEY_COLUMNS, ORGANISED, STG_GREEN_COLUMNS,
    STG_YELLOW_COLUMNS,
)
from meterbook.operators.conform import (
    conform_schema, filter_known_vendor, project_common_columns, rename_timestamps,
    tag_service,
)
from meterbook.operators.dedup import dedup_trips, limit_test_run
from meterbook.operators.joins import join_trip_zones

# Inputs of the row digest, in order.
ROW_DIGEST_COLUMNS = ("VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID",
                      "DOLocationID", "fare_amount", "trip_distance")
# Inputs of the trip surrogate key, in order.
TRIP_KEY_COLUMNS = ("VendorID", "pickup_datetime", "dropoff_datetime", "trip_distance",
                    "fare_amount")


def organise_trips(raw: DataFrame, service: str) -> DataFrame:
    """Organise raw trips of one service: rename the times, conform codes to
    the declared int types, tag the service, add the pickup month and the
    row digest.  Every row and column is kept; it is a single projection
    with no shuffle."""
    renamed = rename_timestamps(raw, service)
    conformed = conform_schema(renamed, ORGANISED[service])
    tagged = tag_service(conformed, service)
    return (tagged
            .withColumn("pickup_month", pickup_month("pickup_datetime"))
            .withColumn("unique_row_id", unique_row_id(*ROW_DIGEST_COLUMNS)))


def _staged_columns(df: DataFrame) -> dict:
    """Typed, keyed staging expressions shared by both services."""
    exprs = {
        "tripid": surrogate_key(*TRIP_KEY_COLUMNS),
        "vendorid": safe_bigint("VendorID"),
        "pickup_datetime": F.col("pickup_datetime"),
        "dropoff_datetime": F.col("dropoff_datetime"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "ratecodeid": safe_bigint("RatecodeID"),
        "pulocationid": safe_bigint("PULocationID"),
        "dolocationid": safe_bigint("DOLocationID"),
        "passenger_count": safe_bigint("passenger_count"),
        "trip_distance": to_numeric("trip_distance"),
        "payment_type": safe_bigint("payment_type"),
        "payment_type_descripted": payment_type_description(safe_bigint("payment_type")),
        "service_type": F.col("service_type"),
        "pickup_month": F.col("pickup_month"),
        "unique_row_id": F.col("unique_row_id"),
    }
    for m in MONEY_COLUMNS:
        exprs[m] = to_numeric(m)
    for extra in ("airport_fee", "ehail_fee"):
        if extra in df.columns:
            exprs[extra] = to_numeric(extra)
    if "trip_type" in df.columns:
        exprs["trip_type"] = safe_bigint("trip_type")
    return exprs


def stg_yellow_tripdata(organised: DataFrame) -> DataFrame:
    """Yellow staging: every organised yellow row typed and keyed, with no
    filter, deduplication or cap."""
    exprs = _staged_columns(organised)
    return organised.select(*[exprs[c].alias(c) for c in STG_YELLOW_COLUMNS])


def stg_green_tripdata(organised: DataFrame, is_test_run: bool = False) -> DataFrame:
    """Green staging: drop unknown vendors, keep one row per (vendor, pickup
    time), then type and key each trip as yellow staging does.

    With ``is_test_run`` at most 100 rows are kept, for quick builds.
    """
    known = filter_known_vendor(organised, "VendorID")
    deduped = dedup_trips(known, ["VendorID", "pickup_datetime"])
    exprs = _staged_columns(deduped)
    staged = deduped.select(*[exprs[c].alias(c) for c in STG_GREEN_COLUMNS])
    return limit_test_run(staged, is_test_run)


def dim_zones(seed: DataFrame) -> DataFrame:
    """Zone dimension from the seed: ids, boroughs and zones unchanged, and
    'Boro' relabelled 'Green' in the service zone."""
    return seed.select(F.col("LocationID").alias("locationid"),
                       F.col("Borough").alias("borough"),
                       F.col("Zone").alias("zone"),
                       relabel_service_zone("service_zone").alias("service_zone"))


def union_staged(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Both staged services over the shared fact columns, labelled 'Green'
    and 'Yellow', repeats kept."""
    cols = [F.col(c) for c in FACT_TRIP_COLUMNS]
    g = green.select(F.lit("Green").alias("service_type"), *cols)
    y = yellow.select(F.lit("Yellow").alias("service_type"), *cols)
    return g.unionByName(y)


def fact_trips(stg_green: DataFrame, stg_yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact table: staged trips of both services with pickup and dropoff
    borough; one row per staged row, unmatched zones giving NULL."""
    return join_trip_zones(union_staged(stg_green, stg_yellow), zones).select(*FACT_COLUMNS)


def combined_trip_records(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Organised green and yellow rows over the columns both have (green
    order, case-sensitive names), tagged by service, repeats kept.

    Raw input works too: both sides are renamed and tagged first.
    """
    g = tag_service(rename_timestamps(green, "green"), "green")
    y = tag_service(rename_timestamps(yellow, "yellow"), "yellow")
    g, y = project_common_columns(g, y)
    return g.unionByName(y)
