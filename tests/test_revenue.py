import datetime as dt
import decimal

import pandas as pd
from pyspark.sql import functions as F

from brute import current_rows, organise, read
from sample_data import data_folder
from meterbook.operators.revenue import daily_zone_revenue, revenue_change
from meterbook.plans import models, queries
from meterbook.sources.zones import null_tokens

SUMS = {"revenue_daily_fare": "fare_amount", "revenue_daily_total_amount": "total_amount",
        "revenue_daily_congestion_surcharge": "congestion_surcharge",
        "daily_trip_distance": "trip_distance"}


def _exact_sum(values):
    vals = [decimal.Decimal(repr(float(v))) for v in values if not pd.isna(v)]
    return float(sum(vals)) if vals else None


def test_daily_revenue_matches_brute_force(spark):
    folder = data_folder("odd")
    src = queries.Sources.read(spark, folder)
    combined = models.combined_trip_records(src.organised("green"), src.organised("yellow"))
    got = daily_zone_revenue(combined, null_tokens(src.zones)).toPandas()
    parts = [organise(current_rows(folder, s), s) for s in ("green", "yellow")]
    trips = pd.concat(parts)
    trips["pickup_date"] = trips["pickup_datetime"].dt.date
    want = trips.groupby(["PULocationID", "service_type", "pickup_date"], dropna=False)
    assert len(got) == want.ngroups
    sample = got.sort_values("daily_trips_cnt", ascending=False).head(40)
    for _, r in sample.iterrows():
        zone = r.revenue_zoneId
        sel = trips[(trips.service_type == r.service_type)
                    & ((trips.PULocationID == zone) if not pd.isna(zone) else trips.PULocationID.isna())
                    & ((trips.pickup_date == r.pickup_date) if not pd.isna(r.pickup_date)
                       else trips.pickup_date.isna())]
        assert r.daily_trips_cnt == len(sel)
        assert r.daily_passenger_cnt == sel.passenger_count.notna().sum()
        for out, col in SUMS.items():
            want_sum = _exact_sum(sel[col])
            assert (pd.isna(r[out]) and want_sum is None) or abs(r[out] - want_sum) < 1e-9, out
    zones = read(folder, "zone_lookup").set_index("LocationID")
    named = got.dropna(subset=["revenue_zoneId"])
    for _, r in named.head(50).iterrows():
        zone = zones["Zone"].get(int(r.revenue_zoneId))
        if zone in ("NA", "N/A", None):
            assert pd.isna(r.pickup_zone)
        else:
            assert r.pickup_zone == zone


def test_daily_sums_roll_up_to_monthly_service_revenue(spark):
    folder = data_folder("sf0.001")
    src = queries.Sources.read(spark, folder)
    combined = models.combined_trip_records(src.organised("green"), src.organised("yellow"))
    daily = daily_zone_revenue(combined, src.zones)
    monthly = queries.service_report(combined)
    rolled = (daily.groupBy(F.trunc("pickup_date", "month").cast("timestamp_ntz").alias("m"),
                            "service_type")
              .agg(F.sum(F.col("revenue_daily_total_amount").cast("decimal(38,9)")).alias("t")))
    joined = rolled.join(monthly, (rolled.m.eqNullSafe(monthly.revenue_month))
                         & (rolled.service_type == monthly.service_type))
    assert joined.count() == monthly.count()
    for r in joined.collect():
        assert abs(float(r.t) - r.revenue_monthly_total_amount) < 1e-6


def test_revenue_change_uses_the_calendar_month_before(spark):
    rows = [("Yellow", dt.datetime(2023, 1, 1), decimal.Decimal("100")),
            ("Yellow", dt.datetime(2023, 2, 1), decimal.Decimal("150")),
            ("Yellow", dt.datetime(2023, 4, 1), decimal.Decimal("90")),
            ("Green", dt.datetime(2023, 1, 1), decimal.Decimal("0")),
            ("Green", dt.datetime(2023, 2, 1), decimal.Decimal("5")),
            ("Green", None, decimal.Decimal("7")),
            ("Green", dt.datetime(2023, 3, 1), None)]
    df = spark.createDataFrame(rows, "service_type string, revenue_month timestamp_ntz, "
                                     "revenue_monthly_total_amount decimal(38,9)")
    got = {(r.service_type, r.revenue_month): r for r in
           revenue_change(df, ["service_type"]).collect()}
    feb = got[("Yellow", dt.datetime(2023, 2, 1))]
    assert feb.previous_total_amount == 100 and feb.revenue_change == 50
    assert abs(feb.revenue_change_pct - 50.0) < 1e-12
    assert got[("Yellow", dt.datetime(2023, 4, 1))].previous_total_amount is None
    g_feb = got[("Green", dt.datetime(2023, 2, 1))]
    assert g_feb.revenue_change == 5 and g_feb.revenue_change_pct is None
    assert got[("Green", None)].previous_total_amount is None
    g_mar = got[("Green", dt.datetime(2023, 3, 1))]
    assert g_mar.previous_total_amount == 5 and g_mar.revenue_change is None
    assert dict(revenue_change(df, ["service_type"]).dtypes)["revenue_change"] == "decimal(38,9)"


def test_monthly_mart_adds_up_to_fact(spark, scratch_dir):
    from meterbook.plans.loads import build_models
    from meterbook.sources.storage import Storage
    src = queries.Sources.read(spark, data_folder("sf0.001"))
    build = build_models(spark, src.organised("green"), src.organised("yellow"), src.zones,
                         Storage(scratch_dir))
    mart_total = build.mart.agg(F.sum("revenue_monthly_total_amount"),
                                F.sum("total_monthly_trips")).first()
    fact_total = build.fact.agg(F.sum("total_amount"), F.count("tripid")).first()
    assert mart_total[0] == fact_total[0] and mart_total[1] == fact_total[1]
    assert build.fact.count() == (spark.table("stg_green_tripdata").count()
                                  + spark.table("stg_yellow_tripdata").count())
    assert len(build.report.collect()) == 9


def test_hourly_demand_and_anomalies_match_brute_force(spark):
    folder = data_folder("odd")
    got = queries.trip_anomalies(spark, folder).toPandas()
    trips = pd.concat([organise(current_rows(folder, s), s) for s in ("green", "yellow")])
    assert got["trips"].sum() == len(trips)
    assert got["negative_total"].sum() == (trips["total_amount"] < 0).sum()
    assert got["zero_distance"].sum() == (trips["trip_distance"] == 0).sum()
    assert got["implausible_distance"].sum() == (trips["trip_distance"] > 500).sum()
    assert got["missing_pickup"].sum() == trips["pickup_datetime"].isna().sum()
    before = trips["dropoff_datetime"] < trips["pickup_datetime"]
    assert got["dropoff_before_pickup"].sum() == before.fillna(False).sum()
    month = pd.to_datetime(trips["source_file"].str.extract(r"tripdata_(\d{4}-\d{2})")[0])
    apart = (trips["pickup_datetime"].dt.year - month.dt.year) * 12 + trips["pickup_datetime"].dt.month - month.dt.month
    assert got["clock_fault"].sum() == ((apart < -2) | (apart > 2)).sum()
    demand = queries.hourly_zone_demand(spark, folder)
    fact = queries.fact_trips(spark, folder)
    assert demand.agg(F.sum("trips")).first()[0] == fact.count()
    hours = {r[0] for r in demand.select("pickup_hour").distinct().collect()}
    assert hours - {None} <= set(range(24))


def test_clock_faults_are_far_from_the_month_of_the_file(spark):
    from datetime import date, datetime

    from meterbook.operators.quality import trip_anomalies
    pickups = [datetime(2002, 12, 31), datetime(2041, 5, 5), datetime(2023, 11, 30), datetime(2023, 12, 9), None]
    rows = [("yellow", date(2023, 12, 1), date(2023, 12, 1), p, p, 1.0, 1.0) for p in pickups]
    trips = spark.createDataFrame(rows, "service_type string, pickup_month date, data_month date, pickup_datetime timestamp_ntz, "
                                        "dropoff_datetime timestamp_ntz, total_amount double, trip_distance double")
    assert trip_anomalies(trips).first()["clock_fault"] == 2
