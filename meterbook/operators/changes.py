"""What redelivered files changed: single trips between two states of the records, and
the revenue of each month, delivery by delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.columns import revenue_month, to_numeric
from meterbook.functions.schemas import DECIMAL_SQL
from meterbook.operators.deliveries import current_files, with_file_name


def replaced_files(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landing paths that are current only in the first manifest, and only in the second."""
    old, new = (current_files(m).select("source_file", "service") for m in (before, after))
    return old.join(new, "source_file", "left_anti"), new.join(old, "source_file", "left_anti")


def row_changes(removed: DataFrame, added: DataFrame) -> DataFrame:
    """The signed difference of two tables with the same columns, repeats counted.

    One row per distinct row that both hold in different numbers, with
    ``copies_change``: the copies in ``added`` minus those in ``removed``.  NULL equals NULL and NaN
    equals NaN.  Each task adds up its own rows before they are shuffled, so a row that repeats
    often costs no more than others.
    """
    signed = (added.withColumn("copies_change", F.lit(1).cast("bigint"))
              .unionByName(removed.withColumn("copies_change", F.lit(-1).cast("bigint"))))
    return signed.groupBy(*added.columns).agg(F.sum("copies_change").alias("copies_change")).where("copies_change != 0")


def apply_changes(rows: DataFrame, *changes: DataFrame) -> DataFrame:
    """The rows after the changes: what `row_changes` gives between two states takes the first to the second."""
    counted = rows.withColumn("copies_change", F.lit(1).cast("bigint"))
    for change in changes:
        counted = counted.unionByName(change)
    left = counted.groupBy(*rows.columns).agg(F.sum("copies_change").alias("_copies")).where("_copies > 0")
    return left.select(*rows.columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")).alias("_copy")).drop("_copy")


def revenue_revisions(trips: DataFrame, manifest: DataFrame) -> DataFrame:
    """How each delivery changed the monthly revenue of its service, and what that was afterwards.

    ``trips`` are the rows of all deliveries, superseded ones included, with ``source_file``,
    ``pickup_datetime`` and ``total_amount``.  Deliveries apply in landing order, and each takes back the
    rows of the one before it with the same file name.  There is a row for every month in which the
    delivery or the one it replaces has trips; those without a pickup time make a month of their own.

    Trips are added up per file and month first.  All later steps work on these few
    rows: every sum counts for its own delivery and against the next one of its file name.
    """
    order = ("landed_at", "source_file")
    same_name = Window.partitionBy("service", "file_name").orderBy(*order)
    deliveries = with_file_name(manifest).select(
        "file_id", "service", "landed_at", "source_file",
        F.lag("file_id").over(same_name).isNotNull().alias("restatement"),
        F.lead(F.struct("file_id", "landed_at", "source_file")).over(same_name).alias("next"))
    sums = (trips.groupBy("source_file", revenue_month("pickup_datetime").alias("revenue_month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum(to_numeric("total_amount")), F.lit(0)).cast(DECIMAL_SQL).alias("amount")))
    own = F.struct("file_id", "landed_at", "source_file", "restatement", "trips", "amount")
    replacing = F.struct("next.file_id", "next.landed_at", "next.source_file", F.lit(True).alias("restatement"),
                         (-F.col("trips")).alias("trips"), (-F.col("amount")).cast(DECIMAL_SQL).alias("amount"))
    effects = (sums.join(deliveries, "source_file")
               .select("service", "revenue_month", F.explode(F.array(own, F.when(F.col("next").isNotNull(), replacing))).alias("effect"))
               .where("effect is not null").select("service", "revenue_month", "effect.*"))
    changes = (effects.groupBy("file_id", "service", "revenue_month", "landed_at", "source_file", "restatement")
               .agg(F.sum("trips").alias("trips_change"), F.sum("amount").cast(DECIMAL_SQL).alias("amount_change")))
    so_far = Window.partitionBy("service", "revenue_month").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "file_id", F.col("service").alias("service_type"), "revenue_month", "landed_at", "restatement", "trips_change", "amount_change",
        F.sum("trips_change").over(so_far).alias("published_trips"), F.sum("amount_change").over(so_far).cast(DECIMAL_SQL).alias("published_total_amount"))
