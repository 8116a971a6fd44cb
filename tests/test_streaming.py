import datetime as dt
import os

from pyspark.sql import functions as F

from sample_data import data_folder
from meterbook.functions.schemas import DAILY_REVENUE_COLUMNS, FACT_COLUMNS
from meterbook.plans import loads, queries
from meterbook.plans.models import organise_trips
from meterbook.sources.storage import Storage
from meterbook.streaming.file_ingest import ingest_new_files
from meterbook.streaming.incremental import MarkStore, extract_delta
from meterbook.streaming.live_tables import LiveDayTable, daily_revenue_builder, fact_builder


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_extract_delta_advances_the_mark_only_after_success(spark, scratch_dir):
    src = queries.Sources.read(spark, data_folder("sf0.001"))
    marks = MarkStore(spark, os.path.join(scratch_dir, "mark"))
    until = dt.datetime(2024, 6, 1)
    out_root = os.path.join(scratch_dir, "out")
    # an output root that is a plain file makes the write fail
    bad_root = os.path.join(scratch_dir, "blocked")
    with open(bad_root, "w") as fh:
        fh.write("x")
    try:
        extract_delta(spark, src.raw, src.manifest, until, marks, bad_root)
    except Exception:
        pass
    assert marks.read() == dt.datetime(2024, 3, 1)
    got = extract_delta(spark, src.raw, src.manifest, until, marks, out_root)
    files = [r.source_file for r in src.manifest.where(
        (F.col("landed_at") >= dt.datetime(2024, 3, 1)) & (F.col("landed_at") < until)).collect()]
    assert len(files) == 2
    want = sum(src.raw[s].where(F.col("source_file").isin(files)).count() for s in src.raw)
    assert got.count() == want
    assert set(r[0] for r in got.select("source_file").distinct().collect()) == set(files)
    assert marks.read() == until
    assert extract_delta(spark, src.raw, src.manifest, until, marks, out_root) is None




def test_ingest_resumes_without_loss_or_repeats(spark, scratch_dir):
    src = queries.Sources.read(spark, data_folder("sf0.001"))
    names = [r.source_file for r in src.manifest.where(F.col("service") == "yellow")
             .orderBy("landed_at").collect()]
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    # flat landing folder: one file per delivery
    for i, name in enumerate(names[:4]):
        tmp = os.path.join(scratch_dir, f"stage{i}")
        src.raw["yellow"].where(F.col("source_file") == name).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.link(os.path.join(tmp, part), os.path.join(landing, f"delivery{i:03d}.parquet"))
    dest, ckpt = os.path.join(scratch_dir, "dest"), os.path.join(scratch_dir, "ckpt")
    ingest_new_files(spark, landing, dest, ckpt, "yellow", max_files_per_trigger=1, max_batches=2)
    out = ingest_new_files(spark, landing, dest, ckpt, "yellow")
    want = organise_trips(src.raw["yellow"].where(F.col("source_file").isin(names[:4])), "yellow")
    assert _rows(out) == _rows(want)
    assert ingest_new_files(spark, landing, dest, ckpt, "yellow").count() == out.count()
    # a late file with old pickup times is still taken
    tmp = os.path.join(scratch_dir, "stage_late")
    src.raw["yellow"].where(F.col("source_file") == names[0]).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.link(os.path.join(tmp, part), os.path.join(landing, "late.parquet"))
    grown = ingest_new_files(spark, landing, dest, ckpt, "yellow")
    extra = src.raw["yellow"].where(F.col("source_file") == names[0]).count()
    assert grown.count() == out.count() + extra


def _manifest_in_parts(src, folder, size):
    ordered = src.manifest.orderBy("landed_at", "source_file").collect()
    schema = src.manifest.schema
    spark = src.manifest.sparkSession
    parts = []
    for i in range(0, len(ordered), size):
        path = os.path.join(folder, f"landed_{i:03d}")
        spark.createDataFrame(ordered[i:i + size], schema).coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _flat(folder, parts, upto):
    for i, p in enumerate(parts[:upto]):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        dst = os.path.join(folder, f"landed_{i:03d}.parquet")
        if not os.path.exists(dst):
            os.link(os.path.join(p, f), dst)


def test_live_daily_revenue_equals_batch_after_restart(spark, scratch_dir):
    folder = data_folder("sf0.001")
    src = queries.Sources.read(spark, folder)
    storage = Storage(scratch_dir)
    zones = loads.load_zone_lookup(spark, src.zones, storage)
    parts = _manifest_in_parts(src, os.path.join(scratch_dir, "staged"), 6)
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    live = LiveDayTable(spark, lambda: src.raw, storage.table_dir("daily"), storage.state_dir("ledger"),
                        daily_revenue_builder(zones), "pickup_date")
    _flat(feed, parts, 2)
    live.follow(feed, storage.state_dir("ckpt"), max_files_per_trigger=1)
    _flat(feed, parts, len(parts))
    live.follow(feed, storage.state_dir("ckpt"), max_files_per_trigger=1)
    got = live.read().select(*DAILY_REVENUE_COLUMNS)
    want = queries.daily_zone_revenue(spark, folder)
    assert _rows(got) == _rows(want)


def test_live_fact_equals_batch(spark, scratch_dir):
    folder = data_folder("sf0.001")
    src = queries.Sources.read(spark, folder)
    storage = Storage(scratch_dir)
    parts = _manifest_in_parts(src, os.path.join(scratch_dir, "staged"), 10)
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    _flat(feed, parts, len(parts))
    live = LiveDayTable(spark, lambda: src.raw, storage.table_dir("fact"), storage.state_dir("ledger"),
                        fact_builder(src.zones), "pickup_datetime")
    live.follow(feed, storage.state_dir("ckpt"), max_files_per_trigger=1)
    got = live.read().select(*FACT_COLUMNS)
    want = queries.fact_trips(spark, folder)
    assert _rows(got) == _rows(want)


def test_live_table_survives_a_crash_between_write_and_ledger(spark, scratch_dir):
    import pytest
    from meterbook.sources import tables as table_io

    folder = data_folder("sf0.001")
    src = queries.Sources.read(spark, folder)
    storage = Storage(scratch_dir)
    zones = loads.load_zone_lookup(spark, src.zones, storage)
    parts = _manifest_in_parts(src, os.path.join(scratch_dir, "staged"), 8)
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    _flat(feed, parts, len(parts))

    class Crash(RuntimeError):
        pass

    class CrashingTable(LiveDayTable):
        def apply(self, batch, batch_id):
            if batch_id == 1:
                # the table write of this batch happens, its ledger entry does not
                original = table_io.overwrite_partitions

                def write_then_crash(*args, **kwargs):
                    original(*args, **kwargs)
                    raise Crash("stopped after the table write")
                import meterbook.streaming.live_tables as lt
                lt.overwrite_partitions = write_then_crash
                try:
                    return super().apply(batch, batch_id)
                finally:
                    lt.overwrite_partitions = original
            return super().apply(batch, batch_id)

    args = (spark, lambda: src.raw, storage.table_dir("daily"), storage.state_dir("ledger"),
            daily_revenue_builder(zones), "pickup_date")
    with pytest.raises(Exception):
        CrashingTable(*args).follow(feed, storage.state_dir("ckpt"), max_files_per_trigger=1)
    live = LiveDayTable(*args)
    live.follow(feed, storage.state_dir("ckpt"), max_files_per_trigger=1)
    got = live.read().select(*DAILY_REVENUE_COLUMNS)
    want = queries.daily_zone_revenue(spark, folder)
    assert _rows(got) == _rows(want)


def test_extract_goes_on_from_the_mark_of_its_storage(spark, scratch_dir):
    from datetime import datetime

    from meterbook.streaming import jobs
    folder, until = data_folder("sf0.001"), datetime(2030, 1, 1)
    assert jobs.extract_delta(spark, folder, until=until, root=scratch_dir).count() > 0
    assert jobs.extract_delta(spark, folder, until=until, root=scratch_dir).count() == 0


def test_live_table_counts_trips_that_land_after_it_was_made(spark, scratch_dir):
    folder = data_folder("sf0.001")
    src = queries.Sources.read(spark, folder)
    landed = os.path.join(scratch_dir, "landed")
    first = src.manifest.orderBy("landed_at").limit(10).select("source_file")
    for service, trips in src.raw.items():
        trips.join(first, "source_file", "left_semi").select(*trips.columns).write.parquet(f"{landed}/{service}")
    storage = Storage(os.path.join(scratch_dir, "tables"))
    live = LiveDayTable(spark, lambda: {s: spark.read.parquet(f"{landed}/{s}") for s in src.raw}, storage.table_dir("daily"),
                        storage.state_dir("ledger"), daily_revenue_builder(loads.load_zone_lookup(spark, src.zones, storage)), "pickup_date")
    live.apply(src.manifest.join(first, "source_file", "left_semi"), 0)
    for service, trips in src.raw.items():
        trips.join(first, "source_file", "left_anti").select(*trips.columns).write.mode("append").parquet(f"{landed}/{service}")
    live.apply(src.manifest.join(first, "source_file", "left_anti"), 1)
    assert _rows(live.read().select(*DAILY_REVENUE_COLUMNS)) == _rows(queries.daily_zone_revenue(spark, folder))


def _tables_in_folders(spark, folder):
    """Three days of trips, every table kept as a folder of files."""
    src = data_folder("sf0.001")
    for name, time in (("yellow_tripdata", "tpep_pickup_datetime"), ("green_tripdata", "lpep_pickup_datetime"), ("landed_files", None), ("zone_lookup", None)):
        table = spark.read.parquet(f"{src}/{name}.parquet")
        if time:
            table = table.where(F.col(time).between(dt.datetime(2023, 12, 1), dt.datetime(2023, 12, 4)))
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_live_daily_revenue_takes_tables_kept_as_folders(spark, scratch_dir):
    from meterbook.streaming import jobs
    folder = _tables_in_folders(spark, scratch_dir)
    assert _rows(jobs.stream_daily_zone_revenue(spark, folder)) == _rows(queries.daily_zone_revenue(spark, folder)) != []


def test_live_fact_takes_tables_kept_as_folders(spark, scratch_dir):
    from meterbook.streaming import jobs
    folder = _tables_in_folders(spark, scratch_dir)
    assert jobs.ingest_new_files(spark, folder).count() == spark.read.parquet(f"{folder}/yellow_tripdata.parquet").count() > 0
    assert _rows(jobs.stream_fact_trips(spark, folder)) == _rows(queries.fact_trips(spark, folder)) != []
