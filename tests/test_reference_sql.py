"""Compare the jobs with their DuckDB reference SQL on small folders."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from sample_data import data_folder
from meterbook.plans import queries, reference_sql
from meterbook.streaming import jobs as stream_jobs

TABLES = ("yellow_tripdata", "green_tripdata", "landed_files", "zone_lookup")

JOBS = {
    "current_deliveries": queries.current_deliveries,
    "stray_pickup_days": queries.stray_pickup_days,
    "organise_yellow_month": queries.organise_yellow_month,
    "organise_green_month": queries.organise_green_month,
    "yellow_trip_table": queries.yellow_trip_table,
    "green_trip_table": queries.green_trip_table,
    "combined_trip_records": queries.combined_trip_records,
    "load_zone_lookup": queries.load_zone_lookup,
    "daily_zone_revenue": queries.daily_zone_revenue,
    "load_month": queries.load_month,
    "backfill_months": queries.backfill_months,
    "monthly_service_revenue": queries.monthly_service_revenue,
    "service_revenue_change": queries.service_revenue_change,
    "dim_zones": queries.dim_zones,
    "stg_yellow_tripdata": queries.stg_yellow_tripdata,
    "stg_green_tripdata": queries.stg_green_tripdata,
    "fact_trips": queries.fact_trips,
    "refresh_fact_days": queries.refresh_fact_days,
    "trips_for_days": queries.trips_for_days,
    "monthly_zone_revenue": queries.monthly_zone_revenue,
    "zone_revenue_change": queries.zone_revenue_change,
    "check_mart_total_not_null": queries.check_mart_total_not_null,
    "check_unique_tripid": queries.check_unique_tripid,
    "check_zone_relationships": queries.check_zone_relationships,
    "check_accepted_payment_types": queries.check_accepted_payment_types,
    "quality_report": queries.quality_report,
    "green_dedup_collisions": queries.green_dedup_collisions,
    "extract_delta": stream_jobs.extract_delta,
    "ingest_new_files": stream_jobs.ingest_new_files,
    "stream_daily_zone_revenue": stream_jobs.stream_daily_zone_revenue,
    "stream_fact_trips": stream_jobs.stream_fact_trips,
    "hourly_zone_demand": queries.hourly_zone_demand,
    "trip_anomalies": queries.trip_anomalies,
}


def _norm(v):
    if v is None:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return f"{float(v):.12g}"
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(v)


def _bag(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(reference_sql.all_queries()))
def test_job_matches_reference_sql(spark, name):
    folder = data_folder("sf0.001")
    df = JOBS[name](spark, folder)
    got = _bag(df.collect())
    want = _bag(_duck(folder, reference_sql.all_queries()[name]))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", ["stg_green_tripdata", "daily_zone_revenue", "stray_pickup_days",
                                  "quality_report", "green_dedup_collisions", "trip_anomalies",
                                  "hourly_zone_demand"])
def test_odd_rows_match_reference_sql(spark, name):
    folder = data_folder("odd")
    got = _bag(JOBS[name](spark, folder).collect())
    want = _bag(_duck(folder, reference_sql.all_queries()[name]))
    assert got == want
