"""What revenue was to be expected: a forecast of daily revenue per zone, fitted to earlier days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.columns import exact_sum
from meterbook.operators.joins import join_revenue_zones

#: Days that a level or a weekday's pattern is taken from: four weeks, so that each weekday counts alike.
SEASON_DAYS = 28
KEYS = ("revenue_zoneId", "service_type")


def _weekday_means(history: DataFrame, start: dt.date) -> DataFrame:
    """For every zone and service with history and every weekday, the mean revenue of the last
    four weeks before ``start`` (``late``) and of the four before those (``early``), absent days as 0."""
    days = F.date_diff(F.lit(start), F.col("pickup_date"))
    late, early = days <= SEASON_DAYS, days > SEASON_DAYS
    recent = (history.where(days <= 2 * SEASON_DAYS).groupBy(*KEYS, F.weekday("pickup_date").alias("weekday"))
              .agg(*((F.coalesce(exact_sum(F.when(part, F.col("revenue_daily_total_amount"))), F.lit(0)) * 7 / SEASON_DAYS)
                     .cast("decimal(38,9)").alias(name) for name, part in (("late", late), ("early", early)))))
    every = history.select(*KEYS).distinct().withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    return every.join(recent, [*KEYS, "weekday"], "left").fillna(0, ["late", "early"])


def _shared(mean: str) -> Column:
    """A zone's mean over all weekdays, spread over them as the whole service's revenue is."""
    total = lambda *keys: F.sum(mean).over(Window.partitionBy(*keys)).cast("double")
    return F.coalesce(total(*KEYS) * total("service_type", "weekday") / F.nullif(total("service_type"), F.lit(0.0)), F.lit(0.0))


def forecast_zone_revenue(daily: DataFrame, zones: DataFrame, start: dt.date) -> DataFrame:
    """Expected and actual revenue for every day of the month that begins at ``start``, by zone and service.

    ``daily`` is daily revenue per zone.  The forecast lies between two estimates from the last four weeks: the
    zone's own mean for the weekday, which knows the zone but is noisy, and the zone's level spread
    over the week as its whole service's revenue is.  How far it leans to the first is fitted by least squares: with
    estimates from the four weeks before, which weight would have met the last four weeks best?

    Only days before ``start`` shape the forecast.  Zones with any such day are listed, those without
    recent revenue with 0; trips without a zone are left out.
    """
    known = daily.where(F.col("revenue_zoneId").isNotNull())
    history = known.where(F.col("pickup_date") < F.lit(start))
    # One row per zone, service and weekday: small, whatever the number of trips.
    cells = _weekday_means(history, start).withColumns({"shared": _shared("late"), "shared_early": _shared("early")})
    own, met = F.col("early").cast("double") - F.col("shared_early"), F.col("late").cast("double") - F.col("shared_early")
    fitted = cells.agg(F.try_divide(exact_sum(own * met), exact_sum(own * own))).first()[0]
    weight = round(min(1.0, max(0.0, fitted or 0.0)), 6)

    month = F.sequence(F.lit(start), F.last_day(F.lit(start)))
    expected = cells.select(*KEYS, F.round(weight * F.col("late").cast("double") + (1 - weight) * F.col("shared"), 2).alias("forecast_amount"),
                            F.explode(F.filter(month, lambda day: F.weekday(day) == F.col("weekday"))).alias("pickup_date"))
    actual = known.select(*KEYS, "pickup_date", F.col("revenue_daily_total_amount").alias("actual_amount"))
    both = expected.join(actual, [*KEYS, "pickup_date"], "left").fillna(0.0, ["actual_amount"])
    return join_revenue_zones(both.select(*KEYS, "pickup_date", "forecast_amount", "actual_amount"), zones)
