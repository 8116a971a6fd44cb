import pytest
from pyspark.sql import functions as F

from meterbook.operators.deliveries import current_deliveries
from meterbook.plans import loads, queries
from meterbook.sources.storage import Storage
from meterbook.sources.tables import read_history
from sample_data import data_folder


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def src(spark):
    return queries.Sources.read(spark, data_folder("sf0.001"))


def check(spark, src, storage, withdrawn, daily):
    """All tables are as if the withdrawn deliveries had never landed."""
    manifest = src.manifest.where(~F.col("source_file").isin(withdrawn))
    trips = {s: src.organised(s, manifest) for s in ("green", "yellow")}
    expected = loads.daily_zone_revenue(loads.combined_trip_records(trips["green"], trips["yellow"]), spark.table("taxi_zone"))
    assert rows(daily) == rows(expected)
    for service, organised in trips.items():
        for found in (spark.table(f"{service}_tripdata"), read_history(spark, storage.history_dir(service))):
            assert rows(found.select(*organised.columns)) == rows(organised)


def test_deliveries_are_withdrawn_one_after_another(spark, src, scratch_dir):
    storage = Storage(scratch_dir)
    loads.load_zone_lookup(spark, src.zones, storage)
    for service in ("green", "yellow"):
        loads.organise_history(spark, src.raw[service], src.manifest, service, storage)
    before = rows(loads.rebuild_outputs(spark, storage))
    withdraw = lambda source_file: loads.withdraw_delivery(spark, src.raw, src.manifest, storage, source_file)
    again = current_deliveries(src.manifest).where("deliveries > 1").orderBy("service").first()
    earlier = src.manifest.where(F.col("source_file").endswith(again.file_name) & (F.col("source_file") != again.current_source_file)).first().source_file
    only = current_deliveries(src.manifest).where("deliveries = 1").orderBy("current_landed_at").first().current_source_file
    assert rows(withdraw("landing/never/landed")) == before
    daily = withdraw(again.current_source_file)
    check(spark, src, storage, [again.current_source_file], daily)
    assert rows(withdraw(again.current_source_file)) == rows(daily)
    withdraw(only)
    check(spark, src, storage, [again.current_source_file, only, earlier], withdraw(earlier))
    # Later loads leave them out.
    for service in ("green", "yellow"):
        loads.organise_history(spark, src.raw[service], src.manifest, service, storage)
    check(spark, src, storage, [again.current_source_file, only, earlier], loads.rebuild_outputs(spark, storage))


def test_withdrawing_a_replaced_delivery_changes_nothing(spark, src):
    again = current_deliveries(src.manifest).where("deliveries > 1").first()
    earlier = src.manifest.where(F.col("source_file").endswith(again.file_name) & (F.col("source_file") != again.current_source_file)).first().source_file
    assert rows(queries.withdraw_delivery(spark, data_folder("sf0.001"), earlier)) == rows(queries.daily_zone_revenue(spark, data_folder("sf0.001")))
