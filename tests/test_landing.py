import datetime as dt
import os

import pytest

from meterbook.plans import loads
from meterbook.sources.landing import landed_month_files, read_files
from meterbook.sources.storage import Storage
from meterbook.sources.tables import read_history

TIMES = "timestamp_ntz'2023-{0:02d}-05 08:00:00' {1}_pickup_datetime, timestamp_ntz'2023-{0:02d}-05 09:00:00' {1}_dropoff_datetime"


def land(spark, folder, service, month, columns, part=""):
    """Write one file with a made-up trip."""
    times = TIMES.format(month, "lpep" if service == "green" else "tpep")
    spark.sql(f"SELECT {times}, {columns}").coalesce(1).write.parquet(os.path.join(folder, "raw", service, "2023", f"{month:02d}", part))


@pytest.fixture()
def folder(spark, scratch_dir):
    path = os.path.join(scratch_dir, "landing")
    land(spark, path, "yellow", 6, "1L VendorID, 2.0D RatecodeID, 7L PULocationID, 10.0D total_amount, 1.25D airport_fee", "a")
    land(spark, path, "yellow", 6, "1.0D VendorID, 2L RatecodeID, 7L PULocationID, 5.5D total_amount, 1.5D Airport_fee", "b")
    land(spark, path, "yellow", 7, "2L vendorid, 3L RatecodeID, 9L PULocationID, 20.0D total_amount, 2.5D AIRPORT_FEE")
    land(spark, path, "green", 7, "2L VendorID, 3L RatecodeID, 9L PULocationID, 4.0D total_amount")
    os.makedirs(os.path.join(path, "zones"))
    with open(os.path.join(path, "zones", "zones.csv"), "w") as file:
        file.write('"LocationID","Borough","Zone","service_zone"\n7,Queens,"Say ""Astoria"" ",Boro Zone\n9,NA,"Café, 5th/6th",N/A\n')
    return path


def test_months_and_files_are_found(spark, folder):
    found = landed_month_files(spark, folder)
    assert {k: len(v) for k, v in found.items()} == {("yellow", dt.date(2023, 6, 1)): 2, ("yellow", dt.date(2023, 7, 1)): 1, ("green", dt.date(2023, 7, 1)): 1}
    june = read_files(spark, found["yellow", dt.date(2023, 6, 1)])
    assert sorted(dict(part.dtypes)["VendorID"] for part in june) == ["bigint", "double"]


def test_a_folder_is_loaded_whole_and_again(spark, folder, scratch_dir):
    storage = Storage(os.path.join(scratch_dir, "store"))
    expected = {(7, dt.date(2023, 6, 5), "yellow", 15.5, 2, 'Say "Astoria" ', "Queens"),
                (9, dt.date(2023, 7, 5), "yellow", 20.0, 1, "Café, 5th/6th", None), (9, dt.date(2023, 7, 5), "green", 4.0, 1, "Café, 5th/6th", None)}
    for _ in range(2):
        daily = loads.load_landing_folder(spark, folder, storage)
        assert {(r.revenue_zoneId, r.pickup_date, r.service_type, r.revenue_daily_total_amount, r.daily_trips_cnt, r.pickup_zone, r.Borough) for r in daily.collect()} == expected
    trips = spark.table("yellow_tripdata")
    assert sorted(r.airport_fee for r in trips.collect()) == [1.25, 1.5, 2.5] and dict(trips.dtypes)["VendorID"] == "int"
    assert read_history(spark, storage.month_dir("yellow", 2023, 6)).count() == 2


def test_a_failed_service_leaves_the_daily_table(spark, folder, scratch_dir):
    storage = Storage(os.path.join(scratch_dir, "store"))
    before = loads.load_landing_folder(spark, folder, storage).collect()
    land(spark, folder, "yellow", 8, "1L VendorID, 9L PULocationID, 99.0D total_amount")
    bad = os.path.join(folder, "raw", "green", "2023", "08")
    os.makedirs(bad)
    with open(os.path.join(bad, "cut.parquet"), "wb") as file:
        file.write(b"PAR1 cut short")
    with pytest.raises(Exception):
        loads.load_landing_folder(spark, folder, storage)
    assert sorted(spark.table("trips_daily_revenue").collect(), key=str) == sorted(before, key=str)
