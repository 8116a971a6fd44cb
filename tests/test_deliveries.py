import datetime as dt

import pandas as pd
from pyspark.sql import types as T

from brute import current_files, current_rows, read
from sample_data import data_folder
from meterbook.operators.deliveries import (
    current_deliveries, current_rows as spark_current_rows, delivery_report, manifest_as_of,
)
from meterbook.plans import queries

MANIFEST = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("source_file", T.StringType()),
    T.StructField("service", T.StringType()), T.StructField("data_month", T.DateType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])


def test_latest_landing_wins_and_ties_go_to_greater_path(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "landing/a/yellow/y_2023-01_c000.parquet", "yellow", dt.date(2023, 1, 1), t),
        (2, "landing/b/yellow/y_2023-01_c000.parquet", "yellow", dt.date(2023, 1, 1), t),
        (3, "landing/c/yellow/y_2023-02_c000.parquet", "yellow", dt.date(2023, 2, 1), t),
        (4, "landing/0/yellow/y_2023-02_c000.parquet", "yellow", dt.date(2023, 2, 1),
         t + dt.timedelta(seconds=1)),
        # same name, other service: its own entry
        (5, "landing/a/green/y_2023-01_c000.parquet", "green", dt.date(2023, 1, 1), t),
    ]
    m = spark.createDataFrame(rows, MANIFEST)
    got = {(r["service"], r["file_name"]): (r["current_file_id"], r["deliveries"])
           for r in current_deliveries(m).collect()}
    assert got == {("yellow", "y_2023-01_c000.parquet"): (2, 2),
                   ("yellow", "y_2023-02_c000.parquet"): (4, 2),
                   ("green", "y_2023-01_c000.parquet"): (5, 1)}
    before = manifest_as_of(m, t, rows[1][1], inclusive=False)
    assert sorted(r["file_id"] for r in before.collect()) == [1, 5]


def test_delivery_report_matches_brute_force(spark):
    folder = data_folder("odd")
    got = queries.current_deliveries(spark, folder).toPandas()
    manifest = read(folder, "landed_files")
    m, cur = current_files(manifest)
    paths = pd.concat([read(folder, "yellow_tripdata")[["source_file"]],
                       read(folder, "green_tripdata")[["source_file"]]])
    n = paths.groupby("source_file").size().rename("n").reset_index()
    m = m.merge(n, on="source_file", how="left").fillna({"n": 0})
    m = m.merge(cur[["service", "file_name", "source_file"]].rename(
        columns={"source_file": "cur"}), on=["service", "file_name"])
    m["is_cur"] = m["source_file"] == m["cur"]
    agg = m.groupby(["service", "file_name"]).apply(
        lambda g: pd.Series({"deliveries": len(g), "current_rows": int(g.loc[g.is_cur, "n"].sum()),
                             "superseded_rows": int(g.loc[~g.is_cur, "n"].sum()),
                             "current_source_file": g["cur"].iloc[0]}), include_groups=False
    ).reset_index()
    merged = agg.merge(got, on=["service", "file_name"], suffixes=("_want", ""))
    assert len(got) == len(agg) == len(merged)
    for c in ("deliveries", "current_rows", "superseded_rows", "current_source_file"):
        assert (merged[c + "_want"].astype(str) == merged[c].astype(str)).all(), c


def test_current_rows_keep_only_current_deliveries(spark):
    folder = data_folder("odd")
    src = queries.Sources.read(spark, folder)
    for service in ("yellow", "green"):
        got = spark_current_rows(src.raw[service], src.manifest, service=service).count()
        assert got == len(current_rows(folder, service))


def test_stray_pickup_days_match_brute_force(spark):
    folder = data_folder("odd")
    got = queries.stray_pickup_days(spark, folder).toPandas()
    parts = []
    for service, prefix in (("yellow", "tpep_"), ("green", "lpep_")):
        rows = current_rows(folder, service)
        pick = pd.to_datetime(rows[prefix + "pickup_datetime"])
        day = pick.dt.date
        month = pd.to_datetime(rows["data_month"]).dt.to_period("M")
        stray = pick.isna() | (pick.dt.to_period("M") != month)
        sel = pd.DataFrame({"service_type": service, "data_month": rows["data_month"][stray],
                            "pickup_date": day[stray]})
        parts.append(sel)
    want = (pd.concat(parts).groupby(["service_type", "data_month", "pickup_date"], dropna=False)
            .size().rename("trips").reset_index())
    assert len(got) == len(want)
    assert got["trips"].sum() == want["trips"].sum()
    key = lambda df: sorted(zip(df.service_type, df.data_month.astype(str),
                                df.pickup_date.astype(str), df.trips))
    assert key(got.fillna("NULL")) == key(want.fillna("NULL"))
