import datetime as dt

from pyspark.sql import functions as F

from meterbook.operators.forecast import forecast_zone_revenue
from meterbook.plans import analysis
from sample_data import data_folder

DAILY = "revenue_zoneId int, pickup_date date, service_type string, revenue_daily_total_amount double"
START = dt.date(2023, 6, 1)


def forecast(spark, rows):
    zones = spark.createDataFrame([(1, "A", "B")], "LocationID int, Zone string, Borough string")
    return forecast_zone_revenue(spark.createDataFrame(rows, DAILY), zones, START).collect()


def test_forecast_beats_repeating_the_last_week(spark):
    rows = analysis.forecast_zone_revenue(spark, data_folder("sf0.01")).collect()
    history = {(r.revenue_zoneId, r.service_type, r.pickup_date): r.revenue_daily_total_amount or 0.0 for r in spark.table("zone_revenue_history").collect()}
    start = dt.date(2023, 12, 1)
    keys = {k[:2] for k in history if k[0] is not None and k[2] is not None and k[2] < start}
    assert len(rows) == 31 * len(keys) and {(r.revenue_zoneId, r.service_type) for r in rows} == keys
    error = naive = 0.0
    for r in rows:
        assert r.actual_amount == history.get((r.revenue_zoneId, r.service_type, r.pickup_date), 0.0)
        week_before = start - dt.timedelta(days=7 - (r.pickup_date - start).days % 7)
        error += (r.forecast_amount - r.actual_amount) ** 2
        naive += (history.get((r.revenue_zoneId, r.service_type, week_before), 0.0) - r.actual_amount) ** 2
    assert error < 0.8 * naive
    assert abs(sum(r.forecast_amount for r in rows) / sum(r.actual_amount for r in rows) - 1) < 0.25


def test_a_steady_week_is_repeated(spark):
    days = [START - dt.timedelta(days=k) for k in range(1, 57)]
    rows = forecast(spark, [(z, d, "green", z * (10.0 + d.weekday())) for z in (1, 2) for d in days])
    assert len(rows) == 60
    assert all(abs(r.forecast_amount - r.revenue_zoneId * (10 + r.pickup_date.weekday())) < 0.01 and r.actual_amount == 0 for r in rows)
    assert {(r.revenue_zoneId, r.pickup_zone, r.Borough) for r in rows} == {(1, "A", "B"), (2, None, None)}


def test_only_the_history_counts(spark):
    history = [(1, START - dt.timedelta(days=k), "green", float(k % 5)) for k in range(1, 40)] + [(7, dt.date(2002, 1, 1), "yellow", 9.0), (8, START - dt.timedelta(days=1), "green", None)]
    later = [(1, START, "green", 1e6), (5, START, "green", 3.0), (None, START - dt.timedelta(days=2), "green", 5.0), (1, None, "green", 5.0), (8, START, "green", None)]
    plain, changed = ({(r.revenue_zoneId, r.service_type, r.pickup_date): r for r in forecast(spark, rows)} for rows in (history, history + later))
    assert plain.keys() == changed.keys() and len(plain) == 90
    assert all(plain[k].forecast_amount == changed[k].forecast_amount for k in plain)
    assert changed[1, "green", START].actual_amount == 1e6 and changed[8, "green", START].actual_amount == 0
    assert all(r.forecast_amount == 0 for k, r in plain.items() if k[0] in (7, 8))
    assert forecast(spark, []) == []
