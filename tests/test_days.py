import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterbook.operators.deliveries import current_rows
from meterbook.operators.revenue import daily_zone_revenue
from meterbook.plans import loads
from meterbook.plans.days import rows_of_days, swap_files, trip_table
from meterbook.plans.models import organise_trips
from meterbook.plans.queries import Sources
from meterbook.sources.storage import Storage
from meterbook.streaming.live_tables import LiveDayTable, daily_revenue_builder
from sample_data import data_folder

MARCH = [dt.datetime(2023, 3, day, 9) for day in range(1, 8)]
FAULT = dt.datetime(2041, 5, 5)


@pytest.fixture()
def landed(spark):
    """Made-up trips: a redelivered yellow file that loses a day, a clock fault and a missing time, and one green file."""
    yellow = [("landing/1/yellow/a", t) for t in [*MARCH[:4], MARCH[0]]] + [("landing/2/yellow/b", t) for t in [MARCH[5], FAULT, None]]
    yellow += [("landing/3/yellow/a", t) for t in [MARCH[0], MARCH[3], MARCH[6]]] + [("landing/5/yellow/b", MARCH[5])]
    make = lambda rows, prefix: spark.createDataFrame([(f, t, t, 1, 7, 1.0) for f, t in rows], f"source_file string, {prefix}_pickup_datetime timestamp_ntz, "
                                                      f"{prefix}_dropoff_datetime timestamp_ntz, VendorID long, PULocationID long, total_amount double")
    files = ["landing/1/yellow/a", "landing/2/yellow/b", "landing/3/yellow/a", "landing/4/green/a", "landing/5/yellow/b"]
    manifest = [(k, f, f.split("/")[2], dt.date(2023, 3, 1), dt.datetime(2023, 4, k + 1)) for k, f in enumerate(files)]
    return ({"yellow": make(yellow, "tpep"), "green": make([("landing/4/green/a", MARCH[1])], "lpep")},
            spark.createDataFrame(manifest, "file_id long, source_file string, service string, data_month date, landed_at timestamp_ntz"))


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_table_follows_every_delivery(spark, landed, scratch_dir):
    raw, manifest = landed
    zones = spark.createDataFrame([(7, "A", "B")], "LocationID int, Zone string, Borough string")
    storage = Storage(scratch_dir)
    live = LiveDayTable(spark, lambda: raw, storage.table_dir("daily"), storage.state_dir("ledger"), daily_revenue_builder(zones), "pickup_date", name="daily_by_day")
    for k in range(5):
        live.apply(manifest.where(F.col("file_id") == k), k)
        so_far = manifest.where(F.col("file_id") <= k)
        current = [organise_trips(current_rows(raw[s], so_far, service=s), s) for s in ("green", "yellow")]
        expected = daily_zone_revenue(current[0].unionByName(current[1], allowMissingColumns=True), zones)
        assert rows(live.read().select(*expected.columns)) == rows(expected)
        for s, df in zip(("green", "yellow"), current):
            if k >= 3 or s == "yellow":
                assert rows(spark.read.parquet(trip_table(live.trips, s)).drop("pickup_date").select(*df.columns)) == rows(df)
    days = {f"pickup_date={d.date()}" for d in (MARCH[0], MARCH[1], MARCH[3], MARCH[5], MARCH[6])}
    assert {r.partition for r in spark.sql("SHOW PARTITIONS daily_by_day").collect()} == days  # neither the fault nor the missing time
    assert {f"pickup_date={r.pickup_date}" for r in live.read().select("pickup_date").distinct().collect()} == days


def test_only_touched_days_are_read_and_written(spark, landed, scratch_dir):
    raw, manifest = landed
    storage = Storage(scratch_dir)
    first, none = manifest.where("file_id < 2"), manifest.limit(0)
    assert swap_files(spark, raw, none, first, storage, "start") == {*(t.date() for t in MARCH[:4]), MARCH[5].date(), FAULT.date(), None}
    path = trip_table(storage, "yellow")
    before = {day: sorted(os.listdir(os.path.join(path, day))) for day in os.listdir(path) if "=" in day}
    for _ in range(2):  # a repeated step changes nothing
        touched = swap_files(spark, raw, manifest.where("file_id = 1"), manifest.where("file_id = 4"), storage, "next")
        assert touched == {MARCH[5].date(), FAULT.date(), None}
        assert spark.read.parquet(path).count() == 6
    for day, files in before.items():
        value = day.split("=")[1]
        unchanged = sorted(os.listdir(os.path.join(path, day))) == files
        assert unchanged == (value not in {str(d) for d in touched} | {"__HIVE_DEFAULT_PARTITION__"})
    plan = rows_of_days(spark, storage, "yellow", [MARCH[5].date(), FAULT.date()])._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):].split("]")[0]
    numbers = [str((d.date() - dt.date(1970, 1, 1)).days) for d in (MARCH[5], FAULT)]
    assert all(n in filters or str(d.date()) in filters for n, d in zip(numbers, (MARCH[5], FAULT))) and ">=" not in filters


def test_a_stopped_step_goes_on_from_what_it_stored(spark, landed, scratch_dir, monkeypatch):
    from meterbook.plans import days
    raw, manifest = landed
    storage = Storage(scratch_dir)
    swap_files(spark, raw, manifest.limit(0), manifest.where("file_id < 2"), storage, "start")

    def lose_days(rows, path, **_):
        """Stop after the old content of a day is gone."""
        days.empty_days(rows, path, [MARCH[0].date(), MARCH[3].date()])
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(days, "overwrite_partitions", lose_days)
        with pytest.raises(RuntimeError):
            swap_files(spark, raw, manifest.where("file_id = 0"), manifest.where("file_id = 2"), storage, "next")
    swap_files(spark, raw, manifest.where("file_id = 0"), manifest.where("file_id = 2"), storage, "next")
    expected = organise_trips(current_rows(raw["yellow"], manifest.where("file_id < 3"), service="yellow"), "yellow")
    assert rows(spark.read.parquet(trip_table(storage, "yellow")).select(*expected.columns)) == rows(expected)


def test_only_green_trips_are_exchanged_for_a_fact_table_from_days(spark, monkeypatch):
    written = []
    monkeypatch.setattr(loads, "write_daily_partitioned", lambda fact, path, laid_out: written.append((fact, laid_out)))
    monkeypatch.setattr(loads, "publish_partitioned", lambda *args: None)
    src = Sources.read(spark, data_folder("sf0.001"))
    views = loads.stage_models(spark, src.organised("green"), src.organised("yellow"), src.zones)
    loads.build_fact_table(spark, views, Storage("unused"), from_days=True)
    (fact, laid_out), = written
    assert laid_out and fact._jdf.queryExecution().optimizedPlan().toString().count("RebalancePartitions") == 1


def test_only_green_trips_are_exchanged_once_the_tables_are_kept_by_day(spark, landed, scratch_dir, monkeypatch):
    from meterbook.operators import deliveries
    from meterbook.plans import days
    raw, manifest = landed
    plan_of = lambda df: df._jdf.queryExecution().executedPlan().toString()
    plans, attach = [], days.attach_files

    def attached(*args, **options):
        plans.append(plan_of(attach(*args, **options)))
        return attach(*args, **options)

    monkeypatch.setattr(deliveries, "PUSHED_PATHS", 0)
    monkeypatch.setattr(days, "attach_files", attached)
    storage = Storage(scratch_dir)
    swap_files(spark, raw, manifest.limit(0), manifest, storage, "start")
    joins = [p for p in plans if "Join" in p]
    assert joins and all("BroadcastHashJoin" in p and "SortMergeJoin" not in p for p in joins)
    organised = {s: rows_of_days(spark, storage, s, [d.date() for d in MARCH]) for s in ("green", "yellow")}
    plan = plan_of(days.facts_by_day(organised, Sources.read(spark, data_folder("sf0.001")).zones))
    assert sum(" Exchange " in line for line in plan.splitlines()) == 2  # deduplication, and back to the days


def test_landed_months_are_written_without_a_sort(spark, scratch_dir, monkeypatch):
    from meterbook.plans import loads
    spark.sql(f"CREATE TABLE files_by_name (id LONG, file_name STRING) USING parquet PARTITIONED BY (file_name) LOCATION '{scratch_dir}/files_by_name'")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO files_by_name SELECT id, string(id) FROM range(3)").first()[0]
    plans = []
    monkeypatch.setattr(loads, "write_month", lambda rows, path: plans.append(plan()))
    spark.read.parquet(f"{data_folder('sf0.001')}/green_tripdata.parquet").limit(5).drop("source_file").write.parquet(f"{scratch_dir}/raw/green/2023/01")
    loads.organise_landed_months(spark, f"{scratch_dir}/raw", Storage(scratch_dir))
    assert len(plans) == 1 and "Sort" not in plans[0] and "Sort" in plan()
    spark.sql("DROP TABLE files_by_name")
