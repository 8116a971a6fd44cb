"""Delivery resolution over the landing manifest.

A file name can land more than once; the latest-landed delivery of each name
is current (ties go to the greater landing path).  Only current deliveries'
rows feed the loads.  The manifest has one row per landed file, so every
table here is small beside the trips; Spark broadcasts those that fit.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.columns import file_name, pickup_date

_ORDER = ("landed_at", "source_file")


def with_file_name(manifest: DataFrame) -> DataFrame:
    """Add ``file_name``: the landing path's text after its last '/'."""
    return manifest.withColumn("file_name", file_name("source_file"))


def manifest_as_of(manifest: DataFrame, landed_at, source_file: str | None = None,
                   inclusive: bool = True) -> DataFrame:
    """The manifest as it stood at a point of the landing order.

    The landing order is (landed_at, source_file).  With ``source_file`` the
    point is that exact delivery; ``inclusive`` keeps the delivery itself.
    """
    ts = F.lit(landed_at).cast("timestamp_ntz")
    if source_file is None:
        return manifest.where(F.col("landed_at") <= ts if inclusive else F.col("landed_at") < ts)
    sf = F.lit(source_file)
    before = (F.col("landed_at") < ts) | ((F.col("landed_at") == ts) & (F.col("source_file") < sf))
    if inclusive:
        before = before | ((F.col("landed_at") == ts) & (F.col("source_file") == sf))
    return manifest.where(before)


def current_deliveries(manifest: DataFrame) -> DataFrame:
    """One row per (service, file_name): the current delivery and how many
    deliveries of that name landed."""
    latest = F.max(F.struct(*[F.col(c) for c in _ORDER], F.col("file_id"),
                            F.col("data_month")))
    return (with_file_name(manifest)
            .groupBy("service", "file_name")
            .agg(latest.alias("_cur"), F.count(F.lit(1)).alias("deliveries"))
            .select("service", "file_name",
                    F.col("_cur.data_month").alias("data_month"),
                    F.col("_cur.file_id").alias("current_file_id"),
                    F.col("_cur.source_file").alias("current_source_file"),
                    F.col("_cur.landed_at").alias("current_landed_at"),
                    "deliveries"))


def current_files(manifest: DataFrame) -> DataFrame:
    """Landing paths of current deliveries with their service and month."""
    return current_deliveries(manifest).select(
        F.col("current_source_file").alias("source_file"), "service",
        "data_month", "file_name", F.col("current_file_id").alias("file_id"),
        F.col("current_landed_at").alias("landed_at"))


#: So many landing paths are pushed to a trip scan one by one; Parquet takes no longer lists.
PUSHED_PATHS = 10


def attach_files(trips: DataFrame, files: DataFrame, with_month: bool = True) -> DataFrame:
    """Keep trip rows whose ``source_file`` is among ``files``; with
    ``with_month`` the file's ``data_month`` is added.

    Landed rows are stored file by file, so Parquet statistics skip the row groups of other
    deliveries: the paths are pushed to the trip scan if they are few, as those of one month
    are, and otherwise the range from the first to the last one.
    """
    paths = [r["source_file"] for r in files.select("source_file").limit(PUSHED_PATHS + 1).collect()]
    if len(paths) <= PUSHED_PATHS:
        trips = trips.where(F.col("source_file").isin(paths))
        if not with_month:
            return trips
    else:
        first, last = files.agg(F.min("source_file"), F.max("source_file")).first()
        trips = trips.where(F.col("source_file").between(F.lit(first), F.lit(last)))
    if with_month:
        month = files.select("source_file", "data_month")
        return trips.join(month, "source_file", "inner").select(*trips.columns, "data_month")
    return trips.join(files.select("source_file"), "source_file", "left_semi")


def current_rows(trips: DataFrame, manifest: DataFrame, service: str | None = None,
                 data_month: _dt.date | str | None = None,
                 with_month: bool = False) -> DataFrame:
    """Trip rows of current deliveries, optionally of one service and one
    load month (the month the file covers, not the pickup's)."""
    files = current_files(manifest)
    if service is not None:
        files = files.where(F.col("service") == service)
    if data_month is not None:
        files = files.where(F.col("data_month") == F.lit(data_month).cast("date"))
    return attach_files(trips, files, with_month=with_month)


def delivery_report(manifest: DataFrame, *trip_tables: DataFrame) -> DataFrame:
    """Per landed file name: the current delivery, the number of deliveries,
    and how many trip rows the current delivery keeps and the others
    supersede.

    Rows are counted per landing path first (a partial aggregate, so a hot
    file costs one row per task), then mapped to names through the manifest.
    """
    paths = None
    for t in trip_tables:
        p = t.select("source_file")
        paths = p if paths is None else paths.unionByName(p)
    per_path = paths.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))
    cur = current_deliveries(manifest)
    named = with_file_name(manifest).select("service", "file_name", "source_file")
    counted = named.join(per_path, "source_file", "left")
    keyed = counted.join(cur.select("service", "file_name", "current_source_file"), ["service", "file_name"])
    is_cur = F.col("source_file") == F.col("current_source_file")
    sums = keyed.groupBy("service", "file_name").agg(
        F.coalesce(F.sum(F.when(is_cur, F.col("_n"))), F.lit(0)).cast("bigint").alias("current_rows"),
        F.coalesce(F.sum(F.when(~is_cur, F.col("_n"))), F.lit(0)).cast("bigint").alias("superseded_rows"))
    return (cur.join(sums, ["service", "file_name"], "left")
            .select("service", "file_name", "data_month", "current_file_id",
                    "current_source_file", "current_landed_at", "deliveries",
                    "current_rows", "superseded_rows"))


def stray_pickup_days(rows_with_month: DataFrame) -> DataFrame:
    """Pickup days outside each load month, with row counts.

    Input: current trip rows with ``service_type``, ``pickup_datetime`` and
    their file's ``data_month``.  A NULL pickup time counts as its own stray
    day with NULL date.
    """
    day = pickup_date("pickup_datetime")
    inside = F.trunc(day, "month") == F.col("data_month")
    return (rows_with_month
            .where(F.col("pickup_datetime").isNull() | ~inside)
            .groupBy("service_type", "data_month", day.alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips")))
