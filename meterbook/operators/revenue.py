"""Revenue aggregates: monthly per borough, daily per zone, monthly per
service, and month-over-month change.

Sums of money are accumulated as decimal(38,9), so they do not depend on row
order; the double-valued reports convert only the final sum.  Every report
aggregates first and joins names afterwards, and Spark's partial aggregation
collapses hot zones before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.columns import exact_avg, exact_sum, pickup_date, revenue_month
from meterbook.functions.schemas import DECIMAL_SQL
from meterbook.operators.joins import join_revenue_zones

_MONTHLY_SUMS = (
    ("revenue_monthly_fare", "fare_amount"),
    ("revenue_monthly_extra", "extra"),
    ("revenue_monthly_mta_tax", "mta_tax"),
    ("revenue_monthly_tip_amount", "tip_amount"),
    ("revenue_monthly_tolls_amount", "tolls_amount"),
    ("revenue_monthly_improvement_surcharge", "improvement_surcharge"),
    ("revenue_monthly_total_amount", "total_amount"),
)

_DAILY_SUMS = (
    ("revenue_daily_fare", "fare_amount"),
    ("revenue_daily_extra", "extra"),
    ("revenue_daily_mta_tax", "mta_tax"),
    ("revenue_daily_tip_amount", "tip_amount"),
    ("revenue_daily_tolls_amount", "tolls_amount"),
    ("revenue_daily_improvement_surcharge", "improvement_surcharge"),
    ("revenue_daily_total_amount", "total_amount"),
    ("revenue_daily_congestion_surcharge", "congestion_surcharge"),
    ("daily_trip_distance", "trip_distance"),
)


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup borough and service over the fact table.

    Inputs are decimals, so the seven sums are exact decimal(38,9) values;
    ``total_monthly_trips`` counts rows with a trip key; the averages are
    means of non-NULL values.
    """
    aggs = [F.sum(src).cast(DECIMAL_SQL).alias(name) for name, src in _MONTHLY_SUMS]
    aggs += [F.count("tripid").alias("total_monthly_trips"),
             F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
             F.avg("trip_distance").cast("double").alias("avg_monthly_trip_distance")]
    return (fact.groupBy(F.col("pickup_zone").alias("revenue_zone"),
                         revenue_month("pickup_datetime").alias("revenue_month"),
                         "service_type")
            .agg(*aggs))


def daily_zone_aggregate(trips: DataFrame) -> DataFrame:
    """Daily revenue per pickup zone and service, before zone names."""
    aggs = [exact_sum(src).alias(name) for name, src in _DAILY_SUMS]
    aggs += [F.count("passenger_count").alias("daily_passenger_cnt"),
             F.count(F.lit(1)).alias("daily_trips_cnt"),
             F.avg("passenger_count").cast("double").alias("avg_daily_passenger_cnt"),
             exact_avg("trip_distance").alias("avg_daily_trip_distance")]
    return (trips.groupBy(F.col("PULocationID").alias("revenue_zoneId"),
                          pickup_date("pickup_datetime").alias("pickup_date"),
                          "service_type")
            .agg(*aggs))


def daily_zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily revenue per pickup zone, date and service, named by the zone
    table (``Zone`` as ``pickup_zone``, ``Borough``).  The aggregate runs
    before the join, so the join sees one row per group."""
    return join_revenue_zones(daily_zone_aggregate(trips), zones)


def monthly_service_revenue(trips: DataFrame) -> DataFrame:
    """Monthly revenue sums and averages per service over combined trips.
    No filter and no deduplication: repeated rows count each time."""
    aggs = [exact_sum(src).alias(name) for name, src in _MONTHLY_SUMS]
    aggs += [F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
             exact_avg("trip_distance").alias("avg_monthly_trip_distance")]
    return (trips.groupBy(revenue_month("pickup_datetime").alias("revenue_month"),
                          "service_type")
            .agg(*aggs))


def revenue_change(monthly: DataFrame, keys: Sequence[str],
                   total: str = "revenue_monthly_total_amount",
                   month: str = "revenue_month") -> DataFrame:
    """Change of the monthly total from the previous calendar month.

    The previous total is that of the same keys (NULL matching NULL) exactly
    one calendar month earlier; a gap month gives NULL even when older
    months exist.  Each key's months form one window partition, a few dozen
    rows at most, so the single shuffle stays balanced.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(month).asc_nulls_first())
    prev_month = F.lag(month).over(w)
    prev_total = F.lag(total).over(w)
    is_decimal = dict(monthly.dtypes)[total].startswith("decimal")
    expected = F.add_months(F.col(month), -1).cast(dict(monthly.dtypes)[month])
    previous = F.when(prev_month == expected, prev_total)
    out = monthly.select(*keys, month, total, previous.alias("previous_total_amount"))
    if is_decimal:
        narrow = "decimal(37,9)"
        change = (F.col(total).cast(narrow) - F.col("previous_total_amount").cast(narrow)
                  ).cast(DECIMAL_SQL)
    else:
        change = F.col(total) - F.col("previous_total_amount")
    prev_d = F.col("previous_total_amount").cast("double")
    pct = F.when(prev_d != 0, F.lit(100.0) * F.col("revenue_change").cast("double") / prev_d)
    return (out.withColumn("revenue_change", change)
            .withColumn("revenue_change_pct", pct))


def hourly_zone_demand(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup borough, service and hour of day over the
    fact table, showing when demand peaks.  ``pickup_hour`` is NULL for trips
    without a pickup time; sums are exact decimals."""
    return (fact.groupBy("service_type", "pickup_zone",
                         F.hour("pickup_datetime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").cast(DECIMAL_SQL).alias("revenue_total_amount"),
                 F.avg("total_amount").cast("double").alias("avg_total_amount"),
                 F.avg("trip_distance").cast("double").alias("avg_trip_distance")))


def zone_pair_flows(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Trips, revenue, mean distance and median duration per service, month
    and pickup/dropoff borough pair over the fact table.

    The median is ``percentile_approx``: its sketch per group has bounded
    size, so a borough pair holding a large share of the trips costs a fixed
    amount of memory, and partial sketches merge before the shuffle.
    """
    minutes = F.timestamp_diff("SECOND", F.col("pickup_datetime"),
                               F.col("dropoff_datetime")) / F.lit(60.0)
    return (fact.groupBy("service_type", revenue_month("pickup_datetime").alias("revenue_month"),
                         "pickup_zone", "dropoff_zone")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").cast(DECIMAL_SQL).alias("revenue_total_amount"),
                 F.avg("trip_distance").cast("double").alias("avg_trip_distance"),
                 F.percentile_approx(minutes, 0.5, accuracy).alias("median_duration_minutes")))
