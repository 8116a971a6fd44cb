"""Load jobs: zone lookup, month organise, trip tables, daily revenue, model
build, backfill and day refresh.

Jobs read landed records (DataFrames carrying ``source_file``) and the
landing manifest, write under a ``Storage`` root and register catalog
tables.  Loops on the Spark driver run only over small metadata (months, landed
files), and every step inside them is a distributed Spark job.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.columns import file_name
from meterbook.functions.schemas import SERVICES, ZONE_SCHEMA
from meterbook.operators.conform import conform_schema
from meterbook.operators.changes import replaced_files
from meterbook.operators.deliveries import current_files, current_rows, manifest_as_of
from meterbook.operators.quality import enforce, quality_report
from meterbook.operators.revenue import daily_zone_revenue, monthly_zone_revenue
from meterbook.plans.days import fact_days, facts_by_day, rows_of_days, swap_files, trip_table
from meterbook.plans.models import (
    combined_trip_records, dim_zones, fact_trips, organise_trips, stg_green_tripdata,
    stg_yellow_tripdata,
)
from meterbook.sources.landing import landed_month_files, read_files
from meterbook.sources.markers import list_markers, write_marker
from meterbook.sources.storage import Storage
from meterbook.sources.tables import (
    by_day, empty_days, has_files, materialize_table, materialize_view, open_month_files, overwrite_partitions,
    publish_partitioned, read_history, register_external, replace_file_rows,
    write_daily_partitioned, write_month, write_partitioned_clustered,
)
from meterbook.sources.zones import null_tokens, read_zone_csv

ZONE_TABLE = "taxi_zone"


def _escape(spark: SparkSession, value: str) -> str:
    """Folder-name form of a partition value, as Spark writes it."""
    utils = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return utils.escapePathName(value)


# ---------------------------------------------------------------- zones

def load_zone_lookup(spark: SparkSession, lookup: DataFrame, storage: Storage,
                     table: str = ZONE_TABLE) -> DataFrame:
    """Convert the zone lookup to one typed Parquet file, turning missing
    value tokens into NULL, register an external table over it and replace
    ``table`` with its rows.  With no converted file the existing table is
    left alone."""
    typed = null_tokens(conform_schema(lookup, ZONE_SCHEMA).select(*ZONE_SCHEMA.fieldNames()))
    converted = storage.table_dir("zone_lookup_parquet")
    typed.coalesce(1).write.mode("overwrite").parquet(converted)
    if register_external(spark, "external_taxi_zone", converted):
        materialize_table(spark, spark.table("external_taxi_zone"), table,
                          storage.table_dir(table))
    return spark.table(table)


# ---------------------------------------------------------------- withdrawals

def remaining_deliveries(spark: SparkSession, manifest: DataFrame, storage: Storage,
                         besides: str | None = None) -> DataFrame:
    """The manifest without withdrawn deliveries, of which ``besides`` isn't looked up."""
    path = storage.state_dir("withdrawn")
    if not has_files(spark, path):
        return manifest
    withdrawn = read_history(spark, path).where(~F.col("source_file").eqNullSafe(F.lit(besides)))
    return manifest.join(withdrawn, "source_file", "left_anti").select(*manifest.columns)


def withdraw_delivery(spark: SparkSession, raw: Mapping[str, DataFrame], manifest: DataFrame,
                      storage: Storage, source_file: str, zone_table: str = ZONE_TABLE,
                      daily_table: str = "trips_daily_revenue") -> DataFrame:
    """Take a loaded delivery back, as if it had never landed, and return the corrected daily revenue.

    The withdrawal is recorded first, so that later loads leave the delivery out.  If it was
    current, the delivery that it replaced is organised in its place, the trip tables change on the
    days that either has rows on, and daily revenue is computed anew for these days, stray ones
    included.  A delivery that was already replaced or never landed changes nothing.  Withdrawing
    it again, also after a stop, ends the same.
    """
    entry = manifest.where(F.col("source_file") == source_file).first()
    if entry is None:
        return spark.table(daily_table)
    name = hashlib.md5(source_file.encode()).hexdigest()
    spark.createDataFrame([(source_file,)], "source_file string").write.mode("overwrite").parquet(f"{storage.state_dir('withdrawn')}/{name}")
    before = remaining_deliveries(spark, manifest, storage, besides=source_file)
    after = before.where(F.col("source_file") != source_file)
    removed, added = replaced_files(before, after)
    if removed.isEmpty():
        return spark.table(daily_table)

    service, month = entry["service"], entry["data_month"]
    restored = current_files(after).where((F.col("service") == service) & (F.col("file_name") == file_name(F.lit(source_file)))).collect()
    if restored:
        apply_deliveries(spark, raw[service], service, month, restored, storage)
    else:
        empty_file(spark, organise_trips(raw[service], service), storage.month_dir(service, month.year, month.month), source_file)
    days = swap_files(spark, raw, removed, added, storage, f"withdraw-{name}")
    publish_partitioned(spark, f"{service}_tripdata", trip_table(storage, service), emptied=True)
    trips = combined_trip_records(*(rows_of_days(spark, storage, s, days) for s in ("green", "yellow")))
    changed = F.coalesce(F.col("pickup_date").isin([d for d in days if d is not None]), F.lit(None in days))
    corrected = spark.table(daily_table).where(~changed).unionByName(daily_zone_revenue(trips, spark.table(zone_table)))
    # The table moves to a new folder, so that readers see it either before or after the withdrawal.
    return materialize_table(spark, corrected, daily_table, storage.table_dir(f"{daily_table}-{uuid.uuid4().hex[:8]}"))


# ---------------------------------------------------------------- months

def organise_month(spark: SparkSession, raw: DataFrame, manifest: DataFrame, service: str,
                   year: int, month: int, storage: Storage) -> DataFrame:
    """Organise one load month of a service from its current deliveries and
    replace that month's folder; other months' folders are untouched."""
    rows = current_rows(raw, manifest, service=service, data_month=_dt.date(year, month, 1))
    organised = organise_trips(rows, service)
    target = storage.month_dir(service, year, month)
    write_month(organised, target)
    return read_history(spark, target) if has_files(spark, target) else organised.limit(0)


def load_months(manifest: DataFrame, service: str) -> list[_dt.date]:
    """Load months a service's current deliveries cover (small metadata)."""
    rows = (current_files(manifest).where(F.col("service") == service)
            .select("data_month").distinct().collect())
    return sorted(r["data_month"] for r in rows if r["data_month"] is not None)


def organise_history(spark: SparkSession, raw: DataFrame, manifest: DataFrame, service: str,
                     storage: Storage, parallel: int = 8) -> list[_dt.date]:
    """Organise every load month of a service into its month folder.

    Months are independent, so their jobs are submitted concurrently.
    """
    manifest = remaining_deliveries(spark, manifest, storage)
    months = load_months(manifest, service)
    with open_month_files(spark), ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(lambda m: organise_month(spark, raw, manifest, service, m.year,
                                               m.month, storage), months))
    return months


def build_trip_table(spark: SparkSession, storage: Storage, service: str) -> DataFrame:
    """Replace a service's partitioned, clustered trip table with every
    organised row of its history."""
    path = storage.table_dir(f"{service}_tripdata")
    write_partitioned_clustered(read_history(spark, storage.history_dir(service)), path)
    return publish_partitioned(spark, f"{service}_tripdata", path)


def rebuild_trip_table(spark: SparkSession, storage: Storage, service: str) -> DataFrame:
    """Register the external table over every organised month of a service
    and replace the partitioned, clustered trip table built from it."""
    external = f"external_{service}_tripdata"
    if not register_external(spark, external, storage.history_dir(service)):
        raise FileNotFoundError(f"no organised {service} files under {storage.history_dir(service)}")
    return build_trip_table(spark, storage, service)


def build_trips_records(spark: SparkSession, green: DataFrame, yellow: DataFrame,
                        storage: Storage, table: str = "trips_records") -> DataFrame:
    """Materialise the combined trip records the daily report reads."""
    return materialize_table(spark, combined_trip_records(green, yellow), table,
                             storage.table_dir(table))


def build_daily_revenue(spark: SparkSession, trips_records: DataFrame, zones: DataFrame,
                        storage: Storage, table: str = "trips_daily_revenue") -> DataFrame:
    """Materialise daily revenue per zone, date and service."""
    return materialize_table(spark, daily_zone_revenue(trips_records, zones), table,
                             storage.table_dir(table))


def rebuild_outputs(spark: SparkSession, storage: Storage,
                    zone_table: str = ZONE_TABLE) -> DataFrame:
    """Rebuild both trip tables, the combined records and the daily revenue
    table from the organised history under ``storage``.

    The trip tables are rebuilt concurrently.  The daily table follows once both
    are there, so a failed service leaves it unchanged.
    """
    for service in SERVICES:
        if not register_external(spark, f"external_{service}_tripdata",
                                 storage.history_dir(service)):
            raise FileNotFoundError(f"no organised {service} files under "
                                    f"{storage.history_dir(service)}")

    with ThreadPoolExecutor(max_workers=len(SERVICES)) as pool:
        for f in [pool.submit(build_trip_table, spark, storage, s) for s in SERVICES]:
            f.result()
    records = build_trips_records(spark, spark.table("external_green_tripdata"),
                                  spark.table("external_yellow_tripdata"), storage)
    return build_daily_revenue(spark, records, spark.table(zone_table), storage)


def load_month(spark: SparkSession, raw: Mapping[str, DataFrame], manifest: DataFrame,
               year: int, month: int, storage: Storage,
               zone_table: str = ZONE_TABLE) -> DataFrame:
    """One month's load for both services.

    Organise the month of each service (only its folders are replaced),
    register each service's history, rebuild both trip tables, then rebuild
    the combined records and the daily revenue table from every organised
    row present.  A failing service raises before the daily table is
    touched, so it is left unchanged.
    """
    manifest = remaining_deliveries(spark, manifest, storage)
    with open_month_files(spark), ThreadPoolExecutor(max_workers=len(SERVICES)) as pool:
        done = [pool.submit(organise_month, spark, raw[s], manifest, s, year, month, storage)
                for s in SERVICES]
        for f in done:
            f.result()
    return rebuild_outputs(spark, storage, zone_table)


def organise_landed_months(spark: SparkSession, folder: str, storage: Storage,
                           parallel: int = 8) -> list[tuple[str, _dt.date]]:
    """Organise every month of both services found under ``folder``, each into its month folder.

    A month takes all its files, whatever types each of them has.  Months are
    independent, so their jobs are submitted concurrently, and each reads its own files only.
    """
    def organise(found: tuple[tuple[str, _dt.date], list[str]]) -> tuple[str, _dt.date]:
        (service, month), paths = found
        parts = [organise_trips(part, service) for part in read_files(spark, paths)]
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        write_month(rows, storage.month_dir(service, month.year, month.month))
        return service, month

    with open_month_files(spark), ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(organise, landed_month_files(spark, folder).items()))


def load_landing_folder(spark: SparkSession, folder: str, storage: Storage) -> DataFrame:
    """Load a folder of raw trip files, ``SERVICE/YYYY/MM/*.parquet`` at any depth, and the
    zone CSV beside them, without a manifest.

    Every month found is organised into its month folder, then both trip tables, the
    combined records and daily revenue are rebuilt from all months under ``storage``.  Any failure before
    that leaves the daily table as it was.  Loading a folder again replaces its months.
    """
    load_zone_lookup(spark, read_zone_csv(spark, folder, tokens=None), storage)
    organise_landed_months(spark, folder, storage)
    return rebuild_outputs(spark, storage)


# ---------------------------------------------------------------- backfill

def applied_deliveries(spark: SparkSession, ledger: str) -> set[int]:
    """File ids the ledger records as finished."""
    return {int(name.split("=", 1)[1]) for name in list_markers(spark, ledger)
            if name.startswith("delivery=")}


def _record(spark: SparkSession, ledger: str, file_id: int) -> None:
    write_marker(spark, ledger, f"delivery={int(file_id)}")


def apply_deliveries(spark: SparkSession, raw: DataFrame, service: str, data_month,
                     deliveries: list, storage: Storage) -> None:
    """Apply deliveries of one service and load month, given in landing
    order: each replaces the rows of any earlier delivery of the same file
    name in the month folder.

    Only the last delivery of each file name can survive, so those are
    organised together in one job and written with a dynamic overwrite of
    their file-name sub-folders; the end state equals applying them one by
    one.  A surviving delivery without rows still empties its file name; rows are
    counted while they are written, so that the landed rows are read once.
    """
    latest = {}
    for d in deliveries:
        latest[d["source_file"].rsplit("/", 1)[-1]] = d["source_file"]
    paths = list(latest.values())
    rows = raw.where(F.col("source_file").isin(paths))
    organised = organise_trips(rows, service)
    target = storage.month_dir(service, data_month.year, data_month.month)
    written = Observation()
    counts = [F.count_if(F.col("source_file") == path).alias(f"file_{k}") for k, path in enumerate(paths)]
    replace_file_rows(organised.observe(written, *counts), target)
    for k, name in enumerate(latest):
        if not written.get.get(f"file_{k}"):
            # a delivery without rows still replaces its predecessor's rows
            empty_file(spark, organised, target, name)


def empty_file(spark: SparkSession, template: DataFrame, month_dir: str, source_file: str) -> None:
    """Leave a landed file name without rows in its month folder."""
    name = _escape(spark, source_file.rsplit("/", 1)[-1])
    template.limit(0).coalesce(1).write.mode("overwrite").parquet(f"{month_dir}/file_name={name}")


def landing_steps(manifest: DataFrame, size: int) -> Iterator[list[Row]]:
    """The manifest's deliveries in landing order, so many at a time; only one step is held at once."""
    files = manifest.select("file_id", "source_file", "service", "data_month", "landed_at")
    order = ["landed_at", "source_file", "file_id"]
    step = files.orderBy(*order).limit(size).collect()
    while step:
        yield step
        last = F.struct(*(F.lit(step[-1][c]).cast(files.schema[c].dataType).alias(c) for c in order))
        step = files.where(F.struct(*order) > last).orderBy(*order).limit(size).collect()


def backfill_months(spark: SparkSession, raw: Mapping[str, DataFrame], manifest: DataFrame,
                    storage: Storage, zone_table: str = ZONE_TABLE,
                    max_deliveries: int | None = None, batch_size: int = 64,
                    parallel: int = 8) -> DataFrame | None:
    """Load every landed delivery in landing order, resuming after a stop.

    Deliveries are taken in landing order in steps of ``batch_size``.  A
    step groups its deliveries by service and load month; each group is one
    Spark job (groups run concurrently), in which a later delivery of a file
    name replaces the earlier one's rows.  As soon as a group is finished, its
    deliveries are recorded in a ledger under the storage root, so a rerun skips recorded
    deliveries and continues with the first unfinished one, and repeating a
    step after a crash rewrites the same folders.  ``max_deliveries`` ends
    the run early (the rest is left for the next run); otherwise the trip
    tables, combined records and daily revenue are rebuilt at the end and
    the daily table is returned.
    """
    manifest = remaining_deliveries(spark, manifest, storage)
    ledger = storage.state_dir("backfill_ledger")
    done = applied_deliveries(spark, ledger)
    left, stop_early = max_deliveries, False
    for landed in landing_steps(manifest, max(1, batch_size)):
        step = [d for d in landed if d["file_id"] not in done]
        if left is not None:
            if len(step) > left:
                step, stop_early = step[:left], True
            left -= len(step)
        groups: dict[tuple, list] = {}
        for d in step:
            groups.setdefault((d["service"], d["data_month"]), []).append(d)
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            def finish(service: str, month, deliveries: list) -> None:
                apply_deliveries(spark, raw[service], service, month, deliveries, storage)
                for d in deliveries:
                    _record(spark, ledger, d["file_id"])

            for job in [pool.submit(finish, *group, ds) for group, ds in groups.items()]:
                job.result()
        if stop_early:
            return None
    return rebuild_outputs(spark, storage, zone_table)


# ---------------------------------------------------------------- models

@dataclass
class ModelBuild:
    fact: DataFrame
    mart: DataFrame
    report: DataFrame


def stage_models(spark: SparkSession, organised_green: DataFrame, organised_yellow: DataFrame,
                 seed: DataFrame, is_test_run: bool = False) -> dict[str, DataFrame]:
    """Name the seed, both staging models and the zone dimension as views."""
    return {
        "taxi_zone_lookup": materialize_view(seed, "taxi_zone_lookup"),
        "stg_green_tripdata": materialize_view(stg_green_tripdata(organised_green, is_test_run),
                                               "stg_green_tripdata"),
        "stg_yellow_tripdata": materialize_view(stg_yellow_tripdata(organised_yellow),
                                                "stg_yellow_tripdata"),
        "dim_zones": materialize_view(dim_zones(seed), "dim_zones"),
    }


def build_fact_table(spark: SparkSession, views: Mapping[str, DataFrame], storage: Storage,
                     table: str = "fact_trips", from_days: bool = False) -> DataFrame:
    """Rebuild the whole fact table, partitioned by pickup date.

    With ``from_days`` the staged trips come from trip tables kept by day.  Then yellow ones lie together
    already, and only the green ones, which deduplication scatters, are exchanged for the write.
    """
    green = views["stg_green_tripdata"]
    fact = fact_trips(by_day(green) if from_days else green, views["stg_yellow_tripdata"],
                      views["dim_zones"])
    path = storage.table_dir(table)
    write_daily_partitioned(fact, path, laid_out=from_days)
    return publish_partitioned(spark, table, path)


def build_models(spark: SparkSession, organised_green: DataFrame, organised_yellow: DataFrame,
                 seed: DataFrame, storage: Storage, run_tests: bool = True) -> ModelBuild:
    """Staging views, zone dimension, fact table and monthly mart, then the
    nine data tests; an error-level failure fails the build."""
    views = stage_models(spark, organised_green, organised_yellow, seed)
    fact = build_fact_table(spark, views, storage)
    mart = materialize_table(spark, monthly_zone_revenue(fact), "dm_monthly_zone_revenue",
                             storage.table_dir("dm_monthly_zone_revenue"))
    report = None
    if run_tests:
        models = {"stg_green_tripdata": views["stg_green_tripdata"],
                  "stg_yellow_tripdata": views["stg_yellow_tripdata"],
                  "dm_monthly_zone_revenue": mart}
        report = enforce(quality_report(models, seed))
    return ModelBuild(fact=fact, mart=mart, report=report)


# ---------------------------------------------------------------- day refresh

def refresh_fact_days(spark: SparkSession, raw: Mapping[str, DataFrame], manifest: DataFrame,
                      seed: DataFrame, storage: Storage, source_file: str) -> set:
    """Refresh the day-partitioned fact table under ``storage`` after one delivery landed.

    The trip tables take over the delivery's rows from those it replaces (the previous current delivery of
    its file name).  Only days with rows of either are recomputed, from the trip tables' partitions of these
    days, and only their partitions are overwritten; days left without rows disappear.  Where there
    are no trip tables yet, they are written first, as they stood before this delivery.  Returns
    the touched days.
    """
    entry = manifest.where(F.col("source_file") == source_file).first()
    if entry is None:
        raise ValueError(f"{source_file} is not in the landing manifest")
    before, after = (manifest_as_of(manifest, entry["landed_at"], source_file, inclusive=i) for i in (False, True))
    if not all(has_files(spark, trip_table(storage, service)) for service in SERVICES):
        swap_files(spark, raw, current_files(before).limit(0), current_files(before), storage, "start")
    days = swap_files(spark, raw, *replaced_files(before, after), storage, f"delivery-{entry['file_id']}")
    organised = {service: rows_of_days(spark, storage, service, days) for service in SERVICES}
    fact = facts_by_day(organised, seed)
    path = storage.table_dir("fact_trips")
    overwrite_partitions(fact, path, laid_out=True)
    empty_days(fact, path, days - fact_days(organised))
    return days
