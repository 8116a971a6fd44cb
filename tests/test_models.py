import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brute import current_rows, md5_concat, organise
from sample_data import data_folder
from meterbook.functions.schemas import (
    FACT_COLUMNS, STG_GREEN_COLUMNS, STG_YELLOW_COLUMNS, raw_schema,
)
from meterbook.operators.dedup import dedup_collisions, dedup_trips
from meterbook.plans import models, queries


def test_organise_matches_brute_force(spark):
    folder = data_folder("odd")
    src = queries.Sources.read(spark, folder)
    for service in ("yellow", "green"):
        got = src.organised(service).select("unique_row_id", "VendorID", "passenger_count",
                                             "RatecodeID", "PULocationID", "pickup_month"
                                             ).toPandas()
        want = organise(current_rows(folder, service), service)
        assert len(got) == len(want)
        def norm(v):
            return "NULL" if pd.isna(v) else str(int(v)) if isinstance(v, (int, float)) else str(v)

        def key(df):
            return sorted(tuple(norm(v) for v in row) for row in df[list(got.columns)]
                          .astype(object).itertuples(index=False))
        assert key(got) == key(want)


def test_organised_schema_and_order(spark):
    folder = data_folder("sf0.001")
    src = queries.Sources.read(spark, folder)
    y = src.organised("yellow")
    assert y.columns[:3] == ["VendorID", "pickup_datetime", "dropoff_datetime"]
    assert y.columns[-4:] == ["source_file", "service_type", "pickup_month", "unique_row_id"]
    types = dict(y.dtypes)
    assert types["VendorID"] == "int" and types["passenger_count"] == "int"
    assert types["pickup_datetime"] == "timestamp_ntz" and types["pickup_month"] == "date"
    g = src.organised("green")
    assert dict(g.dtypes)["trip_type"] == "int" and "ehail_fee" in g.columns


def test_missing_declared_column_is_added_and_extra_kept(spark):
    raw = spark.createDataFrame([(1, 2.0, "x")], "VendorID bigint, RatecodeID double, odd string")
    out = models.organise_trips(raw, "yellow")
    assert "airport_fee" in out.columns and out.columns.index("odd") > out.columns.index("airport_fee")
    row = out.first()
    assert row["airport_fee"] is None and row["RatecodeID"] == 2 and row["odd"] == "x"


def _green_rows(spark, rows):
    schema = raw_schema("green")
    base = {f.name: None for f in schema.fields}
    data = []
    for r in rows:
        d = dict(base)
        d.update(r)
        data.append(tuple(d[f.name] for f in schema.fields))
    return models.organise_trips(spark.createDataFrame(data, schema), "green")


def test_green_staging_keeps_one_row_per_pair_whatever_the_partitioning(spark):
    t = dt.datetime(2023, 5, 1, 8)
    rows = [
        {"VendorID": 2, "lpep_pickup_datetime": t, "fare_amount": 10.0, "source_file": "f"},
        {"VendorID": 2, "lpep_pickup_datetime": t, "fare_amount": 12.0, "source_file": "f"},
        {"VendorID": None, "lpep_pickup_datetime": t, "fare_amount": 1.0, "source_file": "f"},
        {"VendorID": 1, "lpep_pickup_datetime": None, "fare_amount": 3.0, "source_file": "f"},
        {"VendorID": 1, "lpep_pickup_datetime": None, "fare_amount": 4.0, "source_file": "f"},
    ]
    org = _green_rows(spark, rows)
    a = models.stg_green_tripdata(org).collect()
    b = models.stg_green_tripdata(org.repartition(5).sortWithinPartitions(F.rand(7))).collect()
    key = lambda rs: sorted((r.vendorid, str(r.pickup_datetime), str(r.fare_amount)) for r in rs)
    assert key(a) == key(b)
    assert len(a) == 2
    assert {r.vendorid for r in a} == {1, 2}
    assert models.stg_green_tripdata(org).columns == list(STG_GREEN_COLUMNS)


def test_dedup_survivor_is_stable_under_a_hot_key(spark):
    # a third of the rows share one key
    hot = spark.range(3000).select((F.col("id") % 3 == 0).cast("int").alias("k"),
                                   F.col("id").cast("string").alias("unique_row_id"),
                                   (F.col("id") * 7 % 11).alias("v"))
    once = dedup_trips(hot, ["k"]).orderBy("k").collect()
    again = dedup_trips(hot.repartition(13), ["k"]).orderBy("k").collect()
    assert once == again
    want = hot.groupBy("k").agg(F.min("unique_row_id").alias("u")).orderBy("k").collect()
    assert [r.unique_row_id for r in once] == [r.u for r in want]


def test_yellow_staging_types_and_keys(spark):
    folder = data_folder("odd")
    src = queries.Sources.read(spark, folder)
    stg = models.stg_yellow_tripdata(src.organised("yellow"))
    assert stg.columns == list(STG_YELLOW_COLUMNS)
    types = dict(stg.dtypes)
    assert types["fare_amount"] == "decimal(38,9)" and types["vendorid"] == "bigint"
    assert stg.count() == len(current_rows(folder, "yellow"))
    sample = stg.select("tripid", "vendorid", "pickup_datetime", "dropoff_datetime",
                        "unique_row_id").limit(50).toPandas()
    org = src.organised("yellow").select("unique_row_id", "VendorID", "pickup_datetime",
                                         "dropoff_datetime", "trip_distance", "fare_amount")
    joined = org.join(stg.select("tripid", "unique_row_id", F.col("pickup_datetime").alias("p")),
                      "unique_row_id").where(F.col("p").eqNullSafe(F.col("pickup_datetime")))
    for r in joined.limit(200).collect():
        want = md5_concat([r.VendorID, r.pickup_datetime, r.dropoff_datetime, r.trip_distance,
                           r.fare_amount], sep="-", null="_dbt_utils_surrogate_key_null_")
        assert r.tripid == want
    assert len(sample) == 50


def test_fact_zone_joins_keep_unknown_and_orphan_zones(spark):
    zones = spark.createDataFrame(
        [(1, "Northbank", "A", "Boro Zone"), (264, "Unknown", "NV", "N/A"),
         (5, None, "B", "Yellow Zone")],
        "LocationID int, Borough string, Zone string, service_zone string")
    t = dt.datetime(2023, 3, 1, 9)
    green = _green_rows(spark, [
        {"VendorID": 1, "lpep_pickup_datetime": t, "PULocationID": 264, "DOLocationID": 1,
         "source_file": "g"},
        {"VendorID": 1, "lpep_pickup_datetime": t + dt.timedelta(1), "PULocationID": 999,
         "DOLocationID": 5, "source_file": "g"},
    ])
    yellow = models.organise_trips(spark.createDataFrame(
        [(2, t, 1, 1, "y"), (2, t, 1, 1, "y")],
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, PULocationID bigint, "
        "DOLocationID bigint, source_file string"), "yellow")
    fact = models.fact_trips(models.stg_green_tripdata(green), models.stg_yellow_tripdata(yellow),
                             models.dim_zones(zones))
    assert fact.columns == list(FACT_COLUMNS)
    rows = sorted((r.service_type, r.pulocationid, r.pickup_zone, r.dropoff_zone)
                  for r in fact.collect())
    assert rows == [("Green", 264, None, "Northbank"), ("Green", 999, None, None),
                    ("Yellow", 1, "Northbank", "Northbank"), ("Yellow", 1, "Northbank", "Northbank")]


def test_dim_zones_relabels_service_zone_only(spark):
    zones = spark.createDataFrame(
        [(26, "Eastmere", "Boro Hall", "Boro Zone"), (265, "Unknown", "NA", "N/A")],
        "LocationID int, Borough string, Zone string, service_zone string")
    got = [tuple(r) for r in models.dim_zones(zones).orderBy("locationid").collect()]
    assert got == [(26, "Eastmere", "Boro Hall", "Green Zone"), (265, "Unknown", "NA", "N/A")]


def test_dedup_collisions_match_brute_force(spark):
    folder = data_folder("odd")
    src = queries.Sources.read(spark, folder)
    got = dedup_collisions(src.organised("green")).toPandas()
    org = organise(current_rows(folder, "green"), "green")
    org = org[org["VendorID"].notna()]
    cols = [c for c in org.columns if c != "data_month"]
    keyed = org[cols].astype(str)
    grp = keyed.groupby(["VendorID", "pickup_datetime"])
    want = pd.DataFrame({"n_rows": grp.size(), "n_distinct": grp.apply(
        lambda g: len(g.drop_duplicates()), include_groups=False)}).reset_index()
    want = want[want.n_rows > 1]
    assert len(got) == len(want)
    assert got["n_rows"].sum() == want["n_rows"].sum()
    assert got["n_distinct_rows"].sum() == want["n_distinct"].sum()


def test_test_run_caps_at_100_rows(spark):
    rows = [{"VendorID": 1, "lpep_pickup_datetime": dt.datetime(2023, 1, 1) + dt.timedelta(minutes=i),
             "source_file": "g"} for i in range(150)]
    org = _green_rows(spark, rows)
    assert models.stg_green_tripdata(org, is_test_run=True).count() == 100
    assert models.stg_green_tripdata(org).count() == 150


def test_combined_records_columns(spark):
    src = queries.Sources.read(spark, data_folder("sf0.001"))
    combined = models.combined_trip_records(src.organised("green"), src.organised("yellow"))
    assert "ehail_fee" not in combined.columns and "airport_fee" not in combined.columns
    assert "trip_type" not in combined.columns
    assert combined.columns[-3:] == ["service_type", "pickup_month", "unique_row_id"]
    assert isinstance(combined.schema["VendorID"].dataType, T.IntegerType)
