"""Physical plan properties that matter at scale."""

from sample_data import data_folder
from meterbook.operators.revenue import daily_zone_revenue
from meterbook.plans import models, queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_joins_broadcast_zones_and_deliveries(spark):
    src = queries.Sources.read(spark, data_folder("sf0.001"))
    fact = models.fact_trips(models.stg_green_tripdata(src.organised("green")),
                             models.stg_yellow_tripdata(src.organised("yellow")),
                             models.dim_zones(src.zones))
    plan = _plan(fact)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # green deduplication: partial aggregate before its single exchange
    formatted = fact._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "partial_min" in formatted


def test_daily_revenue_aggregates_before_the_zone_join(spark):
    src = queries.Sources.read(spark, data_folder("sf0.001"))
    combined = models.combined_trip_records(src.organised("green"), src.organised("yellow"))
    plan = _plan(daily_zone_revenue(combined, src.zones))
    join_at = plan.find("BroadcastHashJoin")
    agg_at = plan.find("HashAggregate")
    assert join_at != -1 and agg_at != -1 and join_at < agg_at
    assert "LeftOuter" in plan[join_at:agg_at]
    assert "SortMergeJoin" not in plan


def test_month_scan_pushes_the_file_list(spark):
    src = queries.Sources.read(spark, data_folder("sf0.001"))
    from meterbook.operators.deliveries import current_rows
    rows = current_rows(src.raw["yellow"], src.manifest, service="yellow", data_month="2023-12-01")
    formatted = rows._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    scan = formatted[formatted.find("Scan parquet"):]
    pushed = scan[scan.find("PushedFilters"):].splitlines()[0]
    assert "source_file" in pushed
    assert any(op in pushed for op in ("EqualTo(source_file", "In(source_file", "GreaterThanOrEqual"))


def test_no_python_udf_in_any_model(spark):
    src = queries.Sources.read(spark, data_folder("sf0.001"))
    for df in (src.organised("green"), models.stg_yellow_tripdata(src.organised("yellow")),
               models.stg_green_tripdata(src.organised("green"))):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
