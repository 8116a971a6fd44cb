"""Named jobs that explain revenue: what deliveries changed, why figures differ and what was to be expected.

Like those in ``queries``, each takes a Spark session and a folder of source tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.schemas import SERVICES
from meterbook.operators import changes, explain
from meterbook.operators.conform import rename_timestamps
from meterbook.operators.deliveries import attach_files, current_rows, manifest_as_of
from meterbook.operators.drift import feed_drift as drift
from meterbook.operators.fares import expected_fares as fares
from meterbook.operators.forecast import forecast_zone_revenue as forecast
from meterbook.operators.quarantine import failed_tests
from meterbook.operators.revenue import daily_zone_aggregate
from meterbook.plans.models import combined_trip_records, organise_trips
from meterbook.plans.queries import DEFAULT_MONTH, DEFAULT_YEAR, Sources, monthly_mart
from meterbook.sources.storage import Storage
from meterbook.sources.tables import materialize_table, materialize_view
from meterbook.sources.zones import null_tokens

DEFAULT_SINCE = dt.datetime(2024, 3, 1)


def trip_change_feed(spark: SparkSession, folder: str, since: dt.datetime = DEFAULT_SINCE,
                     until: dt.datetime | None = None) -> DataFrame:
    """Trips added to and removed from the combined records by what landed from ``since`` on and
    before ``until``, by default everything.

    Only files that are current at one of the two times are read, since all others are in both states.
    """
    src = Sources.read(spark, folder)
    before = manifest_as_of(src.manifest, since, inclusive=False)
    after = src.manifest if until is None else manifest_as_of(src.manifest, until, inclusive=False)
    if until is not None and since >= until:
        after = before
    states = []
    for files in changes.replaced_files(before, after):
        organised = (organise_trips(attach_files(src.raw[s], files.where(F.col("service") == s), with_month=False), s) for s in ("green", "yellow"))
        states.append(combined_trip_records(*organised).drop("source_file"))
    return changes.row_changes(*states)


def revenue_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """What each landed delivery added to or corrected in each month's revenue, with the figures it left."""
    src = Sources.read(spark, folder)
    trips = [rename_timestamps(src.raw[s], s).select("source_file", "pickup_datetime", "total_amount") for s in SERVICES]
    return changes.revenue_revisions(reduce(DataFrame.unionByName, trips), src.manifest)


def _combined(src: Sources) -> DataFrame:
    return combined_trip_records(src.organised("green"), src.organised("yellow"))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each service's monthly revenue change by pickup zone, split into trips and revenue per trip."""
    src = Sources.read(spark, folder)
    return explain.revenue_change_drivers(_combined(src), null_tokens(src.zones))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue that lie between the monthly service report and the zone revenue mart."""
    src = Sources.read(spark, folder)
    return explain.revenue_reconciliation(src.organised("green"), src.organised("yellow"), monthly_mart(spark, folder))


def forecast_zone_revenue(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """A month's daily revenue per zone and service as earlier trips let expect it, beside the actual one."""
    src = Sources.read(spark, folder)
    storage = Storage.fresh(spark, "forecast_zone_revenue")
    daily = materialize_table(spark, daily_zone_aggregate(_combined(src)), "zone_revenue_history", storage.table_dir("zone_revenue_history"))
    return forecast(daily, null_tokens(src.zones), dt.date(year, month, 1))


def quarantine_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that fail a declared test, with the tests' names.

    Each service is written once, split by outcome.  The accepted trips become the tables
    ``accepted_green_tripdata`` and ``accepted_yellow_tripdata``, the others ``quarantined_trips``.
    """
    src = Sources.read(spark, folder)
    storage = Storage.fresh(spark, "quarantine_trips")
    failing = []
    for service in ("green", "yellow"):
        path = storage.table_dir(f"checked_{service}_tripdata")
        tested = failed_tests(src.organised(service), src.zones, unique=service == "yellow")
        tested.withColumn("accepted", F.col("failed_tests") == "").write.partitionBy("accepted").parquet(path)
        checked = spark.read.schema(tested.withColumn("accepted", F.lit(True)).schema).parquet(path)
        materialize_view(checked.where("accepted").drop("accepted", "failed_tests"), f"accepted_{service}_tripdata")
        failing.append(checked.where("not accepted").drop("accepted"))
    quarantined = combined_trip_records(*failing)
    columns = [c for c in quarantined.columns if c != "failed_tests"]
    return materialize_table(spark, quarantined.select(*columns, "failed_tests"), "quarantined_trips", storage.table_dir("quarantined_trips"))


def expected_fares(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Every trip of a month with its recorded fare and the one that earlier trips let expect."""
    trips = _combined(Sources.read(spark, folder)).select(
        "service_type", "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance",
        "RatecodeID", "passenger_count", "source_file", "fare_amount")
    return fares(trips, dt.date(year, month, 1))


def feed_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Shifts in every numeric column of both services' trip files from one month to the next."""
    src = Sources.read(spark, folder)
    return reduce(DataFrame.unionByName, (drift(organise_trips(current_rows(src.raw[s], src.manifest, service=s, with_month=True), s)) for s in SERVICES))
