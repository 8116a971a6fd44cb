"""Named jobs over a folder of source tables.

Each function takes a Spark session and a folder holding the landed trip
tables (``yellow_tripdata``, ``green_tripdata``), the landing manifest
(``landed_files``) and the zone lookup (``zone_lookup``) as Parquet, runs
one job end to end on fresh storage under the session's warehouse, and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.schemas import FACT_COLUMNS, SERVICES
from meterbook.operators.dedup import dedup_collisions
from meterbook.operators.deliveries import (
    current_files, current_rows, delivery_report, manifest_as_of, stray_pickup_days as stray_days_of,
)
from meterbook.operators.quality import (
    check_not_null, check_unique, enforce, payment_type_violations, quality_report as run_tests,
    trip_anomalies as anomaly_profile, zone_relationship_violations,
)
from meterbook.operators.revenue import (
    hourly_zone_demand as hourly_demand, monthly_service_revenue as service_report,
    monthly_zone_revenue as zone_report, revenue_change, zone_pair_flows as pair_flows,
)
from meterbook.operators.conform import rename_timestamps, tag_service
from meterbook.plans import dashboards
from meterbook.plans.days import swap_files, trip_table
from meterbook.plans.loads import (
    backfill_months as run_backfill, build_daily_revenue, build_fact_table, build_models,
    build_trips_records, load_month as run_load_month, load_zone_lookup as run_zone_load,
    organise_history, organise_month, rebuild_outputs, rebuild_trip_table,
    refresh_fact_days as run_refresh, stage_models, withdraw_delivery as run_withdrawal,
)
from meterbook.plans.models import (
    combined_trip_records as combine, dim_zones as zone_dimension, fact_trips as build_fact,
    organise_trips,
    stg_green_tripdata as stage_green, stg_yellow_tripdata as stage_yellow,
)
from meterbook.sources.landing import read_table
from meterbook.sources.storage import Storage
from meterbook.sources.tables import materialize_table, materialize_view, publish_partitioned, read_history, write_report

DEFAULT_YEAR, DEFAULT_MONTH = 2023, 12


@dataclass
class Sources:
    """The landed source tables of one data folder."""
    raw: dict
    manifest: DataFrame
    zones: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Sources:
        return cls(raw={"yellow": read_table(spark, folder, "yellow_tripdata"),
                        "green": read_table(spark, folder, "green_tripdata")},
                   manifest=read_table(spark, folder, "landed_files"),
                   zones=read_table(spark, folder, "zone_lookup"))

    def organised(self, service: str, manifest: DataFrame | None = None) -> DataFrame:
        """Every current row of a service, organised (all load months)."""
        m = self.manifest if manifest is None else manifest
        return organise_trips(current_rows(self.raw[service], m, service=service), service)


def _no_partition(df: DataFrame) -> DataFrame:
    return df.drop("pickup_date") if "pickup_date" in df.columns else df


# ---------------------------------------------------------------- deliveries

def current_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Table ``current_deliveries``: per landed file name, the current delivery,
    deliveries, kept and superseded trip rows."""
    src = Sources.read(spark, folder)
    report = delivery_report(src.manifest, src.raw["yellow"], src.raw["green"])
    storage = Storage.fresh(spark, "current_deliveries")
    return materialize_table(spark, report, "current_deliveries", storage.table_dir("current_deliveries"))


def stray_pickup_days(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup days outside each load month carried by its current files."""
    src = Sources.read(spark, folder)
    parts = []
    for service in SERVICES:
        rows = current_rows(src.raw[service], src.manifest, service=service, with_month=True)
        rows = tag_service(rename_timestamps(rows, service), service)
        parts.append(rows.select("service_type", "pickup_datetime", "data_month"))
    return stray_days_of(parts[0].unionByName(parts[1])).select(
        "service_type", "data_month", "pickup_date", "trips")


# ---------------------------------------------------------------- organise

def _organise_month(spark, folder, service, year, month):
    src = Sources.read(spark, folder)
    storage = Storage.fresh(spark, f"organise_{service}_month")
    return organise_month(spark, src.raw[service], src.manifest, service, year, month, storage)


def organise_yellow_month(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                          month: int = DEFAULT_MONTH) -> DataFrame:
    """Organise one load month of yellow trips into ``pq/yellow/YYYY/MM``."""
    return _organise_month(spark, folder, "yellow", year, month)


def organise_green_month(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                         month: int = DEFAULT_MONTH) -> DataFrame:
    """Organise one load month of green trips into ``pq/green/YYYY/MM``."""
    return _organise_month(spark, folder, "green", year, month)


def _trip_table(spark, folder, service):
    src = Sources.read(spark, folder)
    storage = Storage.fresh(spark, f"{service}_trip_table")
    organise_history(spark, src.raw[service], src.manifest, service, storage)
    return _no_partition(rebuild_trip_table(spark, storage, service))


def yellow_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """Organise every yellow month and rebuild the partitioned trip table."""
    return _trip_table(spark, folder, "yellow")


def green_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """Organise every green month and rebuild the partitioned trip table."""
    return _trip_table(spark, folder, "green")


def combined_trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise ``trips_records``: organised rows of both services over
    their shared columns."""
    src = Sources.read(spark, folder)
    storage = Storage.fresh(spark, "combined_trip_records")
    return build_trips_records(spark, src.organised("green"), src.organised("yellow"), storage)


def load_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the zone lookup and materialise ``taxi_zone``."""
    src = Sources.read(spark, folder)
    return run_zone_load(spark, src.zones, Storage.fresh(spark, "load_zone_lookup"))


def daily_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise ``trips_daily_revenue`` over all combined trip records."""
    src = Sources.read(spark, folder)
    storage = Storage.fresh(spark, "daily_zone_revenue")
    zones = run_zone_load(spark, src.zones, storage)
    records = combine(src.organised("green"), src.organised("yellow"))
    return build_daily_revenue(spark, records, zones, storage)


def load_month(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
               month: int = DEFAULT_MONTH) -> DataFrame:
    """One month's load for both services on empty storage."""
    src = Sources.read(spark, folder)
    storage = Storage.fresh(spark, "load_month")
    run_zone_load(spark, src.zones, storage)
    return run_load_month(spark, src.raw, src.manifest, year, month, storage)


def backfill_months(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply every landed delivery in landing order, then rebuild the trip
    tables and the daily revenue table.  With the same ``root``, a run goes on
    where a stopped one ended."""
    src = Sources.read(spark, folder)
    storage = Storage(root) if root else Storage.fresh(spark, "backfill_months")
    run_zone_load(spark, src.zones, storage)
    return run_backfill(spark, src.raw, src.manifest, storage)


# ---------------------------------------------------------------- reports

def monthly_service_report(spark: SparkSession, green: DataFrame, yellow: DataFrame,
                           output: str, format: str = "parquet") -> DataFrame:
    """The standalone monthly service report over two trip inputs, raw or
    organised, written once to ``output`` (an existing target is an error)."""
    write_report(service_report(combine(green, yellow)), output, format=format)
    return spark.read.format(format).load(output)


def monthly_service_revenue_job(spark: SparkSession, input_green: str, input_yellow: str,
                                output: str) -> DataFrame:
    """Entry point over paths: organised (or raw) files of each service."""
    green = read_history(spark, input_green)
    yellow = read_history(spark, input_yellow)
    if "unique_row_id" not in green.columns:
        green = organise_trips(green, "green")
    if "unique_row_id" not in yellow.columns:
        yellow = organise_trips(yellow, "yellow")
    return monthly_service_report(spark, green, yellow, output)


def monthly_service_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per service over every current organised trip."""
    src = Sources.read(spark, folder)
    storage = Storage.fresh(spark, "monthly_service_revenue")
    return monthly_service_report(spark, src.organised("green"), src.organised("yellow"),
                                  storage.output_dir("monthly_service_revenue"))


def service_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each service's monthly total from the previous month."""
    monthly = monthly_service_revenue(spark, folder)
    return revenue_change(monthly, ["service_type"]).select(
        "service_type", "revenue_month", "revenue_monthly_total_amount",
        "previous_total_amount", "revenue_change", "revenue_change_pct")


# ---------------------------------------------------------------- models

def dim_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension, a view over the seed table ``taxi_zone_lookup``."""
    src = Sources.read(spark, folder)
    storage = Storage.fresh(spark, "dim_zones")
    spark.catalog.dropTempView("taxi_zone_lookup")
    seed = materialize_table(spark, src.zones, "taxi_zone_lookup", storage.table_dir("taxi_zone_lookup"))
    return materialize_view(zone_dimension(seed), "dim_zones")


def stg_yellow_tripdata(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow staging view over every current yellow trip."""
    src = Sources.read(spark, folder)
    return materialize_view(stage_yellow(src.organised("yellow")), "stg_yellow_tripdata")


def stg_green_tripdata(spark: SparkSession, folder: str) -> DataFrame:
    """Green staging view: known vendors, one row per vendor and pickup."""
    src = Sources.read(spark, folder)
    return materialize_view(stage_green(src.organised("green")), "stg_green_tripdata")


def stg_green_test_run(spark: SparkSession, folder: str) -> DataFrame:
    """Green staging in test-run mode: at most 100 rows."""
    src = Sources.read(spark, folder)
    return stage_green(src.organised("green"), is_test_run=True)


def _fact(spark, folder, job):
    src = Sources.read(spark, folder)
    storage = Storage.fresh(spark, job)
    views = stage_models(spark, src.organised("green"), src.organised("yellow"), src.zones)
    return src, storage, build_fact_table(spark, views, storage)


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the day-partitioned fact table."""
    return _no_partition(_fact(spark, folder, "fact_trips")[2])


def trips_for_days(spark: SparkSession, folder: str,
                   from_date: _dt.date | str = "2023-12-01",
                   to_date: _dt.date | str = "2023-12-31", table: str | None = None) -> DataFrame:
    """Fact trips of an inclusive pickup-date range, read from the day
    partitions in range only.  ``table`` names a fact table that exists; without it, one is built."""
    fact = spark.table(table) if table else _fact(spark, folder, "trips_for_days")[2]
    lo, hi = F.lit(from_date).cast("date"), F.lit(to_date).cast("date")
    return fact.where((F.col("pickup_date") >= lo) & (F.col("pickup_date") <= hi)).select(
        *FACT_COLUMNS)


def monthly_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly mart computed straight from the staged models, without
    storing the fact table first."""
    src = Sources.read(spark, folder)
    fact = build_fact(stage_green(src.organised("green")), stage_yellow(src.organised("yellow")),
                      zone_dimension(src.zones))
    return zone_report(fact)


def _models(spark, folder, job, run_tests=True):
    src = Sources.read(spark, folder)
    storage = Storage.fresh(spark, job)
    return build_models(spark, src.organised("green"), src.organised("yellow"), src.zones,
                        storage, run_tests=run_tests)


def monthly_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship mart, built with staging, dimension, fact and tests."""
    return _models(spark, folder, "monthly_zone_revenue").mart


def zone_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each borough and service's monthly total."""
    return revenue_change(monthly_mart(spark, folder), ["revenue_zone", "service_type"]).select(
        "revenue_zone", "service_type", "revenue_month", "revenue_monthly_total_amount",
        "previous_total_amount", "revenue_change", "revenue_change_pct")


# ---------------------------------------------------------------- tests

def _staged(spark, folder):
    src = Sources.read(spark, folder)
    return src, {"stg_yellow_tripdata": stage_yellow(src.organised("yellow")),
                 "stg_green_tripdata": stage_green(src.organised("green"))}


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nine declared data tests with failure counts and status; a failure of
    error level raises."""
    src, staged = _staged(spark, folder)
    fact = build_fact(staged["stg_green_tripdata"], staged["stg_yellow_tripdata"],
                      zone_dimension(src.zones))
    staged["dm_monthly_zone_revenue"] = zone_report(fact)
    return enforce(run_tests(staged, src.zones))


def check_unique_tripid(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trip keys held by more than one staged row."""
    _, staged = _staged(spark, folder)
    return check_unique(staged["stg_yellow_tripdata"], "tripid")


def check_zone_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Staged zone ids missing from the zone lookup."""
    src, staged = _staged(spark, folder)
    return zone_relationship_violations(staged, src.zones)


def check_accepted_payment_types(spark: SparkSession, folder: str) -> DataFrame:
    """Staged payment codes outside 0 to 5."""
    _, staged = _staged(spark, folder)
    return payment_type_violations(staged)


def check_mart_total_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows with a NULL monthly total (the error-level test)."""
    return check_not_null(monthly_mart(spark, folder), "revenue_monthly_total_amount")


def green_dedup_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor and pickup pairs shared by several organised green rows."""
    src = Sources.read(spark, folder)
    return dedup_collisions(src.organised("green"))


# ---------------------------------------------------------------- refresh

def refresh_fact_days(spark: SparkSession, folder: str,
                      source_file: str | None = None) -> DataFrame:
    """Refresh the fact table for one delivery (by default the last landed
    one): build it as of the delivery before, then rewrite only the days the
    delivery touches."""
    src = Sources.read(spark, folder)
    if source_file is None:
        last = src.manifest.orderBy(F.col("landed_at").desc(), F.col("source_file").desc()).first()
        source_file = last["source_file"]
    entry = src.manifest.where(F.col("source_file") == source_file).first()
    before = manifest_as_of(src.manifest, entry["landed_at"], source_file, inclusive=False)
    storage = Storage.fresh(spark, "refresh_fact_days")
    files = current_files(before)
    swap_files(spark, src.raw, files.limit(0), files, storage, "start")
    trips = {s: spark.read.parquet(trip_table(storage, s)).drop("pickup_date") for s in SERVICES}
    build_fact_table(spark, stage_models(spark, trips["green"], trips["yellow"], src.zones), storage, from_days=True)
    run_refresh(spark, src.raw, src.manifest, src.zones, storage, source_file)
    return _no_partition(publish_partitioned(spark, "fact_trips", storage.table_dir("fact_trips"), emptied=True))


def withdraw_delivery(spark: SparkSession, folder: str, source_file: str | None = None) -> DataFrame:
    """Load every delivery, then withdraw one, by default the last landed one: daily revenue afterwards."""
    src = Sources.read(spark, folder)
    if source_file is None:
        source_file = src.manifest.agg(F.max(F.struct("landed_at", "source_file"))).first()[0]["source_file"]
    storage = Storage.fresh(spark, "withdraw_delivery")
    run_zone_load(spark, src.zones, storage)
    for service in SERVICES:
        organise_history(spark, src.raw[service], src.manifest, service, storage)
    rebuild_outputs(spark, storage)
    return run_withdrawal(spark, src.raw, src.manifest, storage, source_file)


# ---------------------------------------------------------------- dashboards

def dashboard_revenue_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard page one: monthly revenue overview per service."""
    return dashboards.revenue_overview(monthly_mart(spark, folder))


def dashboard_revenue_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard page two: monthly revenue detail per borough and service."""
    return dashboards.revenue_detail(monthly_mart(spark, folder))


# ---------------------------------------------------------------- profiles

def hourly_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per pickup borough, service and hour of day."""
    src = Sources.read(spark, folder)
    fact = build_fact(stage_green(src.organised("green")), stage_yellow(src.organised("yellow")),
                      zone_dimension(src.zones))
    return hourly_demand(fact)


def trip_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Suspicious trips per service and pickup month over every current
    organised trip of both services."""
    src = Sources.read(spark, folder)
    organised = [organise_trips(current_rows(src.raw[s], src.manifest, service=s, with_month=True), s)
                 for s in ("green", "yellow")]
    return anomaly_profile(combine(*organised))


def zone_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and median duration per pickup and dropoff borough
    pair, service and month."""
    src = Sources.read(spark, folder)
    fact = build_fact(stage_green(src.organised("green")), stage_yellow(src.organised("yellow")),
                      zone_dimension(src.zones))
    return pair_flows(fact)
