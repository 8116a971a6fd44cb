"""The two dashboard pages, as tables built on the monthly revenue mart.

Page one is an overview per month and service: revenue, trips, revenue per
trip and the change from the previous calendar month.  Page two details each
month and service by pickup borough: revenue components, the borough's share
of the month's revenue and its rank.  The mart has one row per borough,
month and service, so both pages are small aggregates of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.schemas import DECIMAL_SQL
from meterbook.operators.revenue import revenue_change

_COMPONENTS = ("revenue_monthly_fare", "revenue_monthly_extra", "revenue_monthly_mta_tax",
               "revenue_monthly_tip_amount", "revenue_monthly_tolls_amount",
               "revenue_monthly_improvement_surcharge", "revenue_monthly_total_amount")


def revenue_overview(mart: DataFrame) -> DataFrame:
    """Monthly revenue per service with trips, revenue per trip and change
    from the previous calendar month."""
    monthly = mart.groupBy("revenue_month", "service_type").agg(
        *[F.sum(c).cast(DECIMAL_SQL).alias(c) for c in _COMPONENTS],
        F.sum("total_monthly_trips").cast("bigint").alias("total_monthly_trips"),
        F.count(F.lit(1)).alias("pickup_boroughs"))
    per_trip = F.when(F.col("total_monthly_trips") > 0,
                      F.col("revenue_monthly_total_amount").cast("double")
                      / F.col("total_monthly_trips"))
    change = revenue_change(monthly, ["service_type"]).select(
        "service_type", "revenue_month", "previous_total_amount", "revenue_change",
        "revenue_change_pct")
    return (monthly.withColumn("revenue_per_trip", per_trip)
            .join(change, ["service_type", "revenue_month"], "left")
            .select("revenue_month", "service_type", *_COMPONENTS, "total_monthly_trips",
                    "pickup_boroughs", "revenue_per_trip", "previous_total_amount",
                    "revenue_change", "revenue_change_pct"))


def revenue_detail(mart: DataFrame) -> DataFrame:
    """Per month, service and pickup borough: revenue components, trips,
    averages, share of the month's revenue and rank by revenue."""
    month = Window.partitionBy("revenue_month", "service_type")
    total = F.col("revenue_monthly_total_amount").cast("double")
    month_total = F.sum(total).over(month)
    share = F.when(month_total != 0, F.lit(100.0) * total / month_total)
    rank = F.dense_rank().over(month.orderBy(F.col("revenue_monthly_total_amount")
                                             .desc_nulls_last()))
    return mart.select("revenue_month", "service_type", "revenue_zone", *_COMPONENTS,
                       "total_monthly_trips", "avg_monthly_passenger_count",
                       "avg_monthly_trip_distance", share.alias("share_of_month_pct"),
                       rank.alias("revenue_rank"))
