"""Splitting trips into those that pass the declared tests for single trips and those that don't."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.columns import surrogate_key
from meterbook.functions.schemas import ACCEPTED_PAYMENT_TYPES
from meterbook.plans.models import TRIP_KEY_COLUMNS
from meterbook.sources.shared import checkpointed, written

#: So many hashes of shared keys are sent to the trips at most, some 100 MB; for more of them the trips are shuffled.
SENT_HASHES = 4_000_000


def _row_digest(columns: list[str]) -> Column:
    """A digest of a whole row that tells missing values from others and where they are."""
    return F.md5(F.to_json(F.struct(*columns)))


def repeated_keys(trips: DataFrame) -> DataFrame:
    """The trips with ``_repeats``: whether their trip key fails to be unique.

    Of identical trips one passes; if trips that differ share a key, all of them fail.  Only short
    hashes of the keys are counted over all trips.  Trips whose hash is held once have a key of their own and
    stay where they are.  The others are stored apart and counted by their whole keys with a digest of their
    rows, and identical trips are counted, not gathered.
    """
    columns = trips.columns
    keyed = trips.withColumn("_hash", F.xxhash64(surrogate_key(*TRIP_KEY_COLUMNS)))
    shared = checkpointed(keyed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))
    if shared.count() <= SENT_HASHES:
        shared = F.broadcast(shared)
    alone = keyed.join(shared, "_hash", "left_anti").select(*columns, F.lit(False).alias("_repeats"))

    suspects = written(keyed.join(shared, "_hash", "left_semi").select(*columns), "shared-keys").withColumn("_key", surrogate_key(*TRIP_KEY_COLUMNS))
    held = (suspects.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"), F.min(_row_digest(columns)).alias("_first"), F.max(_row_digest(columns)).alias("_last"))
            .where("_n > 1").select("_key", (F.col("_first") == F.col("_last")).alias("_same")))
    marked = suspects.join(held, "_key", "left").drop("_key")
    copies = marked.where("_same").groupBy(*columns).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    counted = copies.select(*columns, F.explode(F.transform(F.sequence(F.lit(1), "_n"), lambda k: k > 1)).alias("_repeats"))
    others = marked.where("_same is null or not _same").select(*columns, F.col("_same").isNotNull().alias("_repeats"))
    return alone.unionByName(others).unionByName(counted)


def failed_tests(trips: DataFrame, zones: DataFrame, unique: bool) -> DataFrame:
    """Every trip with ``failed_tests``: the names of the tests that it fails, joined by ', ', or ''.

    Both zones have to be in the lookup and the payment type has to be an accepted one; missing values
    pass.  With ``unique`` the trip key has to be unique as well.
    """
    columns = trips.columns
    known = zones.select(F.col("LocationID").alias("_zone")).distinct()
    marked = repeated_keys(trips) if unique else trips.withColumn("_repeats", F.lit(False))
    failed = [F.when(F.col("_repeats"), "tripid unique")]
    for column in ("PULocationID", "DOLocationID"):
        marked = marked.join(known.withColumnRenamed("_zone", f"_{column}"), F.col(column) == F.col(f"_{column}"), "left")
        failed.append(F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), f"{column.lower()} relationships"))
    failed.append(F.when(~F.col("payment_type").isin(list(ACCEPTED_PAYMENT_TYPES)), "payment_type accepted_values"))
    return marked.select(*columns, F.concat_ws(", ", *failed).alias("failed_tests"))
