"""What each trip should have cost, learned from earlier trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trips of more miles or minutes say nothing about the tariff.
MOST_MILES, MOST_MINUTES = 100.0, 300.0
#: A tariff is fitted to so many trips at least.
LEAST_TRIPS = 30


def expected_fares(trips: DataFrame, start: dt.date) -> DataFrame:
    """The trips of the month that begins at ``start`` with ``expected_fare``, in whole cents.

    For every service and rate code, earlier trips give a tariff: a base fare, a price per mile and one per
    minute, fitted by least squares from their means, variances and covariances.  Trips with missing or
    absurd miles or times, and rate codes with too few earlier trips, get the median earlier fare of
    their service and rate code or else of their service; without any earlier fare it is 0.
    """
    minutes = F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")) / F.lit(60.0)
    usable = F.col("trip_distance").between(0.01, MOST_MILES) & F.col("_minutes").between(0.01, MOST_MINUTES)
    timed = trips.withColumn("_minutes", minutes).withColumn("_usable", F.coalesce(usable, F.lit(False)))
    first = F.lit(start).cast("timestamp_ntz")
    fare = F.when(~F.isnan("fare_amount"), F.col("fare_amount"))
    history = timed.where((F.col("pickup_datetime") < first) & fare.isNotNull())

    mile, minute, paid = (F.when(F.col("_usable") & (F.col("fare_amount") > 0), F.col(c)) for c in ("trip_distance", "_minutes", "fare_amount"))
    tariffs = history.groupBy("service_type", F.col("RatecodeID").alias("_code")).agg(
        F.median("fare_amount").alias("_median"), F.count(paid).alias("n"), F.avg(mile).alias("x"), F.avg(minute).alias("y"), F.avg(paid).alias("z"),
        F.var_pop(mile).alias("xx"), F.var_pop(minute).alias("yy"), F.covar_pop(mile, minute).alias("xy"), F.covar_pop(mile, paid).alias("xz"), F.covar_pop(minute, paid).alias("yz"))
    scale = F.when(F.col("n") >= LEAST_TRIPS, F.expr("xx * yy - xy * xy"))
    # Rounding takes off what the order of the sums adds.
    tariffs = (tariffs.withColumn("_per_mile", F.round(F.try_divide(F.expr("xz * yy - yz * xy"), scale), 6))
               .withColumn("_per_minute", F.round(F.try_divide(F.expr("yz * xx - xz * xy"), scale), 6))
               .withColumn("_base", F.round(F.expr("z - _per_mile * x - _per_minute * y"), 6))
               .select("service_type", "_code", "_median", "_base", "_per_mile", "_per_minute"))
    usual = history.groupBy("service_type").agg(F.median("fare_amount").alias("_usual"))

    month = timed.where((F.col("pickup_datetime") >= first) & (F.col("pickup_datetime") < F.add_months(F.lit(start), 1).cast("timestamp_ntz")))
    metered = F.when(F.col("_usable"), F.expr("_base + _per_mile * trip_distance + _per_minute * _minutes"))
    # There is a row per service and rate code only; sent to the trips, they leave these where they are, however many a service has.
    priced = month.join(F.broadcast(tariffs.withColumnRenamed("service_type", "_service")), (F.col("service_type") == F.col("_service")) & F.col("RatecodeID").eqNullSafe(F.col("_code")), "left")
    return priced.join(F.broadcast(usual), "service_type", "left").select(
        *trips.columns, F.round(F.coalesce(metered, "_median", "_usual", F.lit(0.0)), 2).alias("expected_fare"))
