"""Zone joins.  Spark broadcasts the zones if their size in bytes allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def filter_known_borough(zones: DataFrame) -> DataFrame:
    """Zones whose borough is known: drops 'Unknown' and NULL boroughs.

    This filter must run before the trip join; applied after a left join it
    would drop trips instead of zone names.
    """
    return zones.where(F.col("borough") != "Unknown")


def join_trip_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach the pickup and dropoff borough of each trip.

    ``zones`` is the zone dimension (``locationid``, ``borough``); it is
    filtered to known boroughs and joined twice with left joins, so trips
    with unknown or missing zones keep NULL boroughs.
    """
    known = filter_known_borough(zones).select("locationid", "borough")
    pu = known.select(F.col("locationid").alias("_pu_id"),
                      F.col("borough").alias("pickup_zone"))
    do = known.select(F.col("locationid").alias("_do_id"),
                      F.col("borough").alias("dropoff_zone"))
    return (trips
            .join(pu, trips["pulocationid"] == pu["_pu_id"], "left")
            .join(do, trips["dolocationid"] == do["_do_id"], "left")
            .drop("_pu_id", "_do_id"))


def join_revenue_zones(daily: DataFrame, zones: DataFrame) -> DataFrame:
    """Name aggregated revenue rows by zone: ``Zone`` as ``pickup_zone`` and
    ``Borough``, from the unfiltered zone table, NULL when unmatched."""
    names = zones.select(F.col("LocationID").alias("_zone_id"), F.col("Zone").alias("pickup_zone"), F.col("Borough"))
    return (daily.join(names, daily["revenue_zoneId"] == names["_zone_id"], "left")
            .drop("_zone_id"))
