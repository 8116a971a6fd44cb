import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterbook.operators.quality import (
    DataTestError, check_accepted_values, check_not_null, check_relationships, check_unique,
    enforce, payment_type_violations, quality_report, zone_relationship_violations,
)


@pytest.fixture()
def zones(spark):
    return spark.createDataFrame([(1, "A", "z", "s"), (264, "Unknown", "NV", "N/A")],
                                 "LocationID int, Borough string, Zone string, service_zone string")


@pytest.fixture()
def yellow(spark):
    rows = [("k1", 1, 264, 0), ("k1", 1, 1, 6), ("k2", 999, 1, 7), (None, None, 1, None),
            ("k3", 1, 0, 5)]
    return spark.createDataFrame(rows, "tripid string, pulocationid bigint, "
                                       "dolocationid bigint, payment_type bigint")


def test_planted_violations_are_found(spark, yellow, zones):
    assert [tuple(r) for r in check_unique(yellow, "tripid").collect()] == [("k1", 2)]
    assert check_not_null(yellow, "tripid").count() == 1
    orphans = check_relationships(yellow, "pulocationid", zones, "LocationID")
    assert [r.pulocationid for r in orphans.collect()] == [999]
    bad = sorted(tuple(r) for r in check_accepted_values(yellow, "payment_type",
                                                          [0, 1, 2, 3, 4, 5]).collect())
    assert bad == [(6, 1), (7, 1)]
    rel = sorted(tuple(r) for r in zone_relationship_violations(
        {"stg_yellow_tripdata": yellow}, zones).collect())
    assert rel == [("stg_yellow_tripdata", "dolocationid", 0, 1),
                   ("stg_yellow_tripdata", "pulocationid", 999, 1)]
    pay = sorted(tuple(r) for r in payment_type_violations({"m": yellow}).collect())
    assert pay == [("m", 6, 1), ("m", 7, 1)]


def test_report_statuses_and_enforcement(spark, yellow, zones):
    green = yellow.where(F.col("tripid").isNotNull())
    mart_ok = spark.createDataFrame([(1.0,)], "revenue_monthly_total_amount double")
    models = {"stg_yellow_tripdata": yellow, "stg_green_tripdata": green,
              "dm_monthly_zone_revenue": mart_ok}
    report = {(r.model, r.column_name, r.check): (r.failures, r.status)
              for r in quality_report(models, zones).collect()}
    assert len(report) == 9
    assert report[("stg_yellow_tripdata", "tripid", "unique")] == (1, "warn")
    assert report[("stg_yellow_tripdata", "tripid", "not_null")] == (1, "warn")
    assert report[("stg_yellow_tripdata", "pulocationid", "relationships")] == (1, "warn")
    assert report[("stg_yellow_tripdata", "payment_type", "accepted_values")] == (2, "warn")
    assert report[("dm_monthly_zone_revenue", "revenue_monthly_total_amount", "not_null")] == (0, "pass")
    enforce(quality_report(models, zones))
    models["dm_monthly_zone_revenue"] = spark.createDataFrame(
        [(None,)], "revenue_monthly_total_amount double")
    with pytest.raises(DataTestError):
        enforce(quality_report(models, zones))


def test_all_null_group_total_fails_the_mart_test(spark):
    from meterbook.operators.revenue import monthly_zone_revenue
    fact = spark.createDataFrame(
        [("t1", "A", dt.datetime(2023, 1, 2), "Green", None, 1, None),
         ("t2", "A", dt.datetime(2023, 1, 3), "Green", None, 2, None)],
        "tripid string, pickup_zone string, pickup_datetime timestamp_ntz, service_type string, "
        "total_amount decimal(38,9), passenger_count bigint, trip_distance decimal(38,9)")
    for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
              "improvement_surcharge"):
        fact = fact.withColumn(c, F.lit(1).cast("decimal(38,9)"))
    mart = monthly_zone_revenue(fact)
    assert check_not_null(mart, "revenue_monthly_total_amount").count() == 1
    row = mart.first()
    assert row.total_monthly_trips == 2 and row.avg_monthly_passenger_count == 1.5


def test_each_model_is_scanned_once_and_again_for_the_unique_test(spark, yellow, zones, scratch_dir):
    mart = spark.createDataFrame([(1.0,)], "revenue_monthly_total_amount double")
    models = {"stg_yellow_tripdata": yellow, "stg_green_tripdata": yellow, "dm_monthly_zone_revenue": mart}
    for name, df in models.items():
        df.write.parquet(f"{scratch_dir}/{name}")
        models[name] = spark.read.parquet(f"{scratch_dir}/{name}")
    plan = quality_report(models, zones)._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert {name: sum(f"/{name}]" in line for line in scans) for name in models} == {
        "stg_yellow_tripdata": 2, "stg_green_tripdata": 1, "dm_monthly_zone_revenue": 1}
