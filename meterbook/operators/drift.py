"""How the values of a feed's columns shift from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stretch(value: Column) -> Column:
    """A whole number that never falls as the value grows: single units up to 1000, then ever longer stretches."""
    far = F.signum(value) * (1000 + F.floor(F.least(F.log2(F.abs(value) / 1000) * 100, F.lit(1e6))))
    return F.when(F.abs(value) < 1000, F.floor(value)).otherwise(far.cast("bigint"))


def feed_drift(trips: DataFrame) -> DataFrame:
    """Each numeric column of every month compared with the month before.

    ``trips`` are one service's rows with ``service_type`` and their file's ``data_month``.
    ``distribution_shift`` is the largest difference between the two months' shares of values up to any number.
    It and ``previous_null_share`` are NULL without a month before; the shift also where either month has no values.
    NaN counts as missing.

    Values are counted first, so that later steps see each different value of a month once.  Running
    sums are taken within short stretches of values, on top of the sums of the stretches before.
    """
    numeric = [f.name for f in trips.schema.fields if f.dataType.typeName() in ("integer", "double")]
    value = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    values = trips.select("service_type", "data_month", F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in numeric))))
    counts = values.groupBy("service_type", "data_month", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    column = ["service_type", "data_month", "column_name"]
    totals = counts.groupBy(*column).agg(F.sum("n").alias("trips"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"))
    before = totals.select("service_type", F.add_months("data_month", 1).alias("data_month"), "column_name",
                           F.col("trips").alias("previous_trips"), F.col("filled").alias("previous_filled"))
    months = totals.join(before, column, "left")

    # Every count stands for its own month and for the one that follows.
    side = lambda month, n, previous: F.struct(month.alias("data_month"), n.alias("n"), previous.alias("previous_n"))
    none, n = F.lit(0).cast("bigint"), F.col("n")
    both = (counts.where("value is not null")
            .select("service_type", "column_name", "value", _stretch(F.col("value")).alias("stretch"),
                    F.inline(F.array(side(F.col("data_month"), n, none), side(F.add_months("data_month", 1), none, n))))
            .groupBy(*column, "stretch", "value").agg(F.sum("n").alias("n"), F.sum("previous_n").alias("previous_n")))
    earlier = Window.partitionBy(*column).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = both.groupBy(*column, "stretch").agg(F.sum("n").alias("a"), F.sum("previous_n").alias("b")).select(
        *column, "stretch", F.coalesce(F.sum("a").over(earlier), none).alias("a"), F.coalesce(F.sum("b").over(earlier), none).alias("b"))
    within = Window.partitionBy(*column, "stretch").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    sums = (both.withColumns({"n": F.sum("n").over(within), "previous_n": F.sum("previous_n").over(within)})
            .join(starts, [*column, "stretch"]).join(months.where("filled > 0 and previous_filled > 0").select(*column, "filled", "previous_filled"), column))
    shifts = sums.groupBy(*column).agg(F.max(F.abs((F.col("a") + F.col("n")) / F.col("filled") - (F.col("b") + F.col("previous_n")) / F.col("previous_filled"))).alias("distribution_shift"))
    return months.join(shifts, column, "left").select(
        *column, "trips", (1 - F.col("filled") / F.col("trips")).alias("null_share"),
        (1 - F.col("previous_filled") / F.col("previous_trips")).alias("previous_null_share"), "distribution_shift")
