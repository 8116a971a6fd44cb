"""Named incremental jobs over a folder of source tables.

The folder holds the landed trip tables, the landing manifest and the zone
lookup as Parquet files; each job runs on fresh storage under the session's
warehouse.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from meterbook.functions.schemas import DAILY_REVENUE_COLUMNS, FACT_COLUMNS
from meterbook.plans.loads import load_zone_lookup
from meterbook.plans.queries import Sources
from meterbook.sources.landing import streamed_table
from meterbook.sources.storage import Storage
from meterbook.streaming.file_ingest import ingest_new_files as run_ingest
from meterbook.streaming.incremental import (
    MarkStore, deliveries_between, extract_delta as run_extract, extract_rows,
)
from meterbook.streaming.live_tables import LiveDayTable, daily_revenue_builder, fact_builder


def extract_delta(spark: SparkSession, folder: str, until: _dt.datetime | None = None,
                  since: _dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Organised rows of deliveries landed since the stored mark (first run:
    2024-03-01) and before ``until`` (default: now); the mark then advances.

    The mark lies under ``root``; without one, every call is a first run.
    """
    src = Sources.read(spark, folder)
    storage = Storage(root) if root else Storage.fresh(spark, "extract_delta")
    marks = MarkStore(spark, storage.state_dir("extract_mark"))
    if since is not None:
        marks.initial = since
    until = until or _dt.datetime.now().replace(microsecond=0)
    out = run_extract(spark, src.raw, src.manifest, until, marks, storage.output_dir("delta"))
    if out is None:
        # skipped run: no rows, with the extract's columns
        return extract_rows(src.raw, deliveries_between(src.manifest, until, until))
    return out


def ingest_new_files(spark: SparkSession, folder: str, service: str = "yellow") -> DataFrame:
    """Stream the service's landed trip files into organised output."""
    storage = Storage.fresh(spark, f"ingest_new_{service}_files")
    return run_ingest(spark, streamed_table(folder, f"{service}_tripdata"), storage.output_dir(f"{service}_stream"),
                      storage.state_dir(f"{service}_stream_checkpoint"), service=service)


def _live(spark, folder, job, table, make_builder, ts_col):
    src = Sources.read(spark, folder)
    storage = Storage.fresh(spark, job)
    live = LiveDayTable(spark, lambda: Sources.read(spark, folder).raw, storage.table_dir(table), storage.state_dir("ledger"),
                        make_builder(src, storage), ts_col, name=table)
    live.follow(streamed_table(folder, "landed_files"), storage.state_dir("checkpoint"))
    return live.read()


def stream_daily_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Keep ``trips_daily_revenue`` current as deliveries land."""
    def builder(src, storage):
        return daily_revenue_builder(load_zone_lookup(spark, src.zones, storage))
    return _live(spark, folder, "stream_daily_zone_revenue", "trips_daily_revenue", builder,
                 "pickup_date").select(*DAILY_REVENUE_COLUMNS)


def stream_fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the fact table current as deliveries land."""
    return _live(spark, folder, "stream_fact_trips", "fact_trips",
                 lambda src, storage: fact_builder(src.zones), "pickup_datetime"
                 ).select(*FACT_COLUMNS)
