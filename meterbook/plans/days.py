"""Tables kept by pickup day, brought up to date from the files that changed.

The trip tables hold every current organised row of a service under its pickup day.  When a file is
replaced, only the days of its old and new rows are rewritten: their partitions are read without the old
rows, and the new ones are added.  Tables that derive from the trips day by day are then
computed from the same partitions.  The landed history isn't read again, however far apart
the days lie.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.columns import pickup_date
from meterbook.functions.schemas import SERVICES, raw_schema
from meterbook.operators.conform import rename_timestamps
from meterbook.operators.deliveries import attach_files
from meterbook.plans.models import dim_zones, fact_trips, organise_trips, stg_green_tripdata, stg_yellow_tripdata
from meterbook.sources.markers import list_markers, write_marker
from meterbook.sources.shared import written
from meterbook.sources.storage import Storage
from meterbook.sources.tables import by_day, empty_days, has_files, overwrite_partitions, write_partitioned_clustered

CLUSTER = ("pickup_month", "PULocationID")


def trip_table(storage: Storage, service: str) -> str:
    """The folder of a service's trip table."""
    return storage.table_dir(f"{service}_tripdata")


def days_of(rows: Iterable[DataFrame], column: str = "pickup_datetime") -> set:
    """Calendar dates of a time, None for missing ones.  There are few, whatever the number of rows."""
    days = None
    for df in rows:
        own = df.select(pickup_date(column).alias("day"))
        days = own if days is None else days.unionByName(own)
    return {r["day"] for r in days.distinct().collect()}


def rows_of_days(spark: SparkSession, storage: Storage, service: str, days: Iterable) -> DataFrame:
    """A service's current trips of the given days; other partitions aren't read."""
    days, path = list(days), trip_table(storage, service)
    if not has_files(spark, path):
        return organise_trips(spark.createDataFrame([], raw_schema(service)), service)
    table = spark.read.parquet(path)
    day = F.col("pickup_date").cast("date")
    chosen = day.isin([d for d in days if d is not None])
    return table.where(chosen | day.isNull() if None in days else chosen).drop("pickup_date")


def swap_files(spark: SparkSession, raw: Mapping[str, DataFrame], removed: DataFrame, added: DataFrame,
               storage: Storage, step: str) -> set:
    """Put the rows of the added files in the place of those of the removed ones, in both trip tables.

    ``removed`` and ``added`` list files by source_file and service.  Returns the days that had or have
    rows of them.  The new content of these days is stored apart before it replaces the old one, under the
    name of the ``step``.  A step that was stopped has to be run again before any other and goes on from
    there.  Repeating a finished one changes nothing.
    """
    steps = storage.state_dir("trip_table_steps")
    done = list_markers(spark, steps)
    turn = sum(name.startswith("finished-") for name in done)
    # Read from files, the lists have a known size, so that Spark sends short ones to the trips and leaves those in place.
    removed, added = (written(files.select("source_file", "service"), "files") for files in (removed, added))

    def swap(service: str) -> set:
        old, new = (files.where(F.col("service") == service).select("source_file") for files in (removed, added))
        leaving = rename_timestamps(attach_files(raw[service], old, with_month=False), service)
        arriving = organise_trips(attach_files(raw[service], new, with_month=False), service)
        path = trip_table(storage, service)
        if not has_files(spark, path) or f"{service}-begun" in done and f"{service}-written" not in done:
            # Nothing is there to be kept, so the table can be written at once, and again after a stop.
            write_marker(spark, steps, f"{service}-begun")
            # Trips are exchanged as they landed; what is derived from them would only add to that.
            landed = rename_timestamps(attach_files(raw[service], new, with_month=False), service)
            write_partitioned_clustered(organise_trips(by_day(landed), service), path, laid_out=True)
            write_marker(spark, steps, f"{service}-written")
            return days_of([arriving])
        before, after = days_of([leaving]), days_of([arriving])
        if not before | after:
            return set()
        staged = storage.state_dir(f"staged/{service}/{turn}-{step}")
        if f"{service}-{turn}-{step}" not in done:
            kept = rows_of_days(spark, storage, service, before | after).join(old.unionByName(new), "source_file", "left_anti")
            kept.select(*arriving.columns).unionByName(arriving).write.mode("overwrite").parquet(staged)
            write_marker(spark, steps, f"{service}-{turn}-{step}")
        rows = spark.read.parquet(staged)
        overwrite_partitions(rows, path, cluster_by=CLUSTER)
        lost = before - after
        if lost:
            empty_days(rows, path, lost - days_of([rows]))
        return before | after

    with ThreadPoolExecutor(max_workers=len(SERVICES)) as pool:
        touched = set().union(*pool.map(swap, SERVICES))
    write_marker(spark, steps, f"finished-{turn}")
    return touched


def fact_days(organised: Mapping[str, DataFrame]) -> set:
    """Pickup dates that the fact table has rows for: every yellow row is staged, green ones need a vendor."""
    return days_of([organised["yellow"], organised["green"].where(F.col("VendorID").isNotNull())])


def facts_by_day(organised: Mapping[str, DataFrame], seed: DataFrame) -> DataFrame:
    """Fact trips of organised rows that come from tables kept by day, lying together by day as well.

    Yellow trips stay where they are.  Only the green ones, which deduplication scatters, are exchanged.
    """
    return fact_trips(by_day(stg_green_tripdata(organised["green"])), stg_yellow_tripdata(organised["yellow"]), dim_zones(seed))
