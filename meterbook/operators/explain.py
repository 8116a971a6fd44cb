"""Why revenue figures differ: from one month to the next, and between the two monthly reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.columns import revenue_month, to_numeric
from meterbook.functions.schemas import DECIMAL_SQL
from meterbook.operators.dedup import survivor_order
from meterbook.operators.joins import join_revenue_zones


def _amount(value: str = "total_amount") -> Column:
    return F.coalesce(to_numeric(value), F.lit(0).cast(DECIMAL_SQL))


def _difference(a: str, b: str) -> Column:
    """Exact difference of two amounts; one digit less leaves room for the result's."""
    return (F.col(a).cast("decimal(37,9)") - F.col(b).cast("decimal(37,9)")).cast(DECIMAL_SQL)


def _volume_effect(trips: str, previous_trips: str, previous_amount: str) -> Column:
    """What the change in trips is worth at the previous month's revenue per trip, in whole cents.

    The quotient is rounded once, halves away from zero, from an exact numerator: ``div`` cuts
    the amount plus half a cent a trip, divided by one cent a trip.  It holds for up to 10^10 trips
    and 10^17 dollars.
    """
    change = F.expr(f"cast({trips} - {previous_trips} AS decimal(10,0)) * cast({previous_amount} AS decimal(26,9))")
    cents = F.expr(f"(abs(cast({trips} - {previous_trips} AS decimal(10,0)) * cast({previous_amount} AS decimal(26,9)))"
                   f" + cast({previous_trips} AS decimal(10,0)) * 0.005BD) div (cast({previous_trips} AS decimal(10,0)) * 0.01BD)")
    return (F.signum(change).cast("bigint") * cents).cast("decimal(20,0)") * F.expr("0.01BD")


def revenue_change_drivers(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each service's change in revenue from the month before, by pickup zone, split into two effects.

    ``volume_effect`` is what more or fewer trips are worth at the previous revenue per trip,
    ``rate_effect`` the rest.  A zone without trips in the month before is all volume.  Trips without a
    pickup time belong to no month; those without a zone form one.  Months are listed where the service also has
    trips in the month before, with every zone that has trips in either, so that their
    changes add up to the whole one.

    Trips are added up per zone and month first; each sum then counts for its own month and as the
    previous one of the next, without a join.
    """
    none, nothing = F.lit(0).cast("bigint"), F.lit(0).cast(DECIMAL_SQL)
    sums = (trips.where(F.col("pickup_datetime").isNotNull())
            .groupBy(F.col("PULocationID").alias("revenue_zoneId"), "service_type", revenue_month("pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(_amount()).cast(DECIMAL_SQL).alias("amount")))

    def side(month: Column, n: Column, previous_n: Column, amount: Column, previous: Column, change: Column) -> Column:
        names = ("revenue_month", "trips", "previous_trips", "total_amount", "previous_total_amount", "revenue_change")
        return F.struct(*(c.alias(name) for c, name in zip((month, n, previous_n, amount, previous, change.cast(DECIMAL_SQL)), names)))

    n, amount = F.col("n"), F.col("amount")
    own = side(F.col("month"), n, none, amount, nothing, amount)
    following = side(F.add_months("month", 1).cast("timestamp_ntz"), none, n, nothing, amount, -amount)
    keys = ("revenue_zoneId", "service_type", "revenue_month")
    both = (sums.select("revenue_zoneId", "service_type", F.inline(F.array(own, following))).groupBy(*keys)
            .agg(*(F.sum(c).cast("bigint").alias(c) for c in ("trips", "previous_trips")),
                 *(F.sum(c).cast(DECIMAL_SQL).alias(c) for c in ("total_amount", "previous_total_amount", "revenue_change"))))
    month = Window.partitionBy("service_type", "revenue_month")
    compared = (both.withColumns({"_own": F.sum("trips").over(month), "_previous": F.sum("previous_trips").over(month)})
                .where("_own > 0 AND _previous > 0").drop("_own", "_previous"))
    volume = F.when(F.col("previous_trips") == 0, F.col("revenue_change")).otherwise(
        _volume_effect("trips", "nullif(previous_trips, 0)", "previous_total_amount").cast(DECIMAL_SQL))
    split = compared.withColumn("volume_effect", volume).withColumn("rate_effect", _difference("revenue_change", "volume_effect"))
    return join_revenue_zones(split, zones)


RECONCILED_TRIPS = ("report_trips", "unknown_vendor_trips", "repeated_trips", "merged_trips", "mart_trips")
RECONCILED_AMOUNTS = ("report_total_amount", "unknown_vendor_amount", "deduplicated_amount", "mart_total_amount")


def revenue_reconciliation(green: DataFrame, yellow: DataFrame, mart: DataFrame) -> DataFrame:
    """Where the trips and revenue of the service report go that the zone mart doesn't show.

    ``green`` and ``yellow`` are the organised trips that the report adds up, ``mart`` is the monthly zone
    revenue.  Green staging drops trips of unknown vendors, then repeats of a row, then all but one of
    the different rows that share vendor and pickup time.  The counts come from the trips
    and the mart's figures from the mart, so that they only add up if both reports are right.
    """
    month = revenue_month("pickup_datetime").alias("revenue_month")

    def counted(df: DataFrame, **figures: Column) -> DataFrame:
        """Sums of the given figures per service and month; the others are 0."""
        sums = df.groupBy("service_type", "revenue_month").agg(*(F.sum(v).alias(k) for k, v in figures.items()))
        return sums.select("service_type", "revenue_month",
                           *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in figures else F.lit(0).cast("bigint").alias(c) for c in RECONCILED_TRIPS),
                           *((F.col(c) if c in figures else F.lit(0)).cast(DECIMAL_SQL).alias(c) for c in RECONCILED_AMOUNTS))

    columns = ("service_type", "VendorID", month, _amount().alias("amount"))
    trips = green.select(*columns).unionByName(yellow.select(*columns))
    is_green, unknown = F.col("service_type") == "green", F.col("VendorID").isNull()
    amount_if = lambda test: F.when(test, F.col("amount")).otherwise(F.lit(0).cast(DECIMAL_SQL))
    report = counted(trips, report_trips=F.lit(1), unknown_vendor_trips=(is_green & unknown).cast("int"), report_total_amount=F.col("amount"),
                     unknown_vendor_amount=amount_if(is_green & unknown), deduplicated_amount=amount_if(is_green & ~unknown))

    # The rows are made distinct first, so that neither repeats nor a busy vendor's seconds pile up in one task.
    keys = ("VendorID", "pickup_datetime")
    distinct = green.where(~unknown).groupBy(*green.columns).agg(F.count(F.lit(1)).alias("_rows"))
    pairs = distinct.groupBy(*keys).agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("distinct"),
                                        F.min(F.struct(*survivor_order(green.columns, keys))).alias("survivor"))
    removed = counted(pairs.select(F.lit("green").alias("service_type"), month, "rows", "distinct", _amount("survivor.total_amount").alias("amount")),
                      repeated_trips=F.col("rows") - F.col("distinct"), merged_trips=F.col("distinct") - 1, deduplicated_amount=-F.col("amount"))
    shown = counted(mart.select(F.lower("service_type").alias("service_type"), "revenue_month", "total_monthly_trips", "revenue_monthly_total_amount"),
                    mart_trips=F.col("total_monthly_trips"), mart_total_amount=F.coalesce("revenue_monthly_total_amount", F.lit(0)))
    every = reduce(DataFrame.unionByName, (report, removed, shown))
    return every.groupBy("service_type", "revenue_month").agg(
        *(F.sum(c).cast("bigint").alias(c) for c in RECONCILED_TRIPS), *(F.sum(c).cast(DECIMAL_SQL).alias(c) for c in RECONCILED_AMOUNTS))
