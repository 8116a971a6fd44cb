import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from meterbook.operators.explain import revenue_change_drivers, revenue_reconciliation
from meterbook.operators.revenue import monthly_zone_revenue
from meterbook.plans import analysis, models
from meterbook.plans.queries import Sources
from sample_data import data_folder


def month_of(time):
    return time and time.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def money(value):
    return Decimal(0) if value is None or value != value else Decimal(repr(value)).quantize(Decimal("1e-9"), ROUND_HALF_UP)


def cents(value):
    """A fraction in whole cents, halves away from zero."""
    whole = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(whole if value > 0 else -whole) / 100


def drivers(trips):
    sums = defaultdict(lambda: [0, Decimal(0)])
    for service, zone, pickup, amount in trips:
        if pickup:
            sums[service, month_of(pickup), zone][0] += 1
            sums[service, month_of(pickup), zone][1] += money(amount)
    months, out = {k[:2] for k in sums}, {}
    for service, month in months:
        before = month_of(month - dt.timedelta(days=1))
        if (service, before) in months:
            for zone in {k[2] for k in sums if k[0] == service and k[1] in (month, before)}:
                (n, own), (m, old) = (sums.get((service, t, zone), (0, Decimal(0))) for t in (month, before))
                volume = cents(Fraction(n - m) * Fraction(old) / m) if m else own - old
                out[service, month, zone] = (n, m, own, old, own - old, volume, own - old - volume)
    return out


def check_drivers(spark, rows, trips, zones):
    expected = drivers(trips)
    assert len(rows) == len(expected)
    for r in rows:
        assert expected[r.service_type, r.revenue_month, r.revenue_zoneId] == (
            r.trips, r.previous_trips, r.total_amount, r.previous_total_amount, r.revenue_change, r.volume_effect, r.rate_effect)
        assert (r.pickup_zone, r.Borough) == zones.get(r.revenue_zoneId, (None, None))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_drivers_equal_exact_fractions(spark, name):
    src = Sources.read(spark, data_folder(name))
    columns = ("service_type", "PULocationID", "pickup_datetime", "total_amount")
    trips = [tuple(r) for s in ("green", "yellow") for r in src.organised(s).select(*columns).collect()]
    zones = {r.LocationID: tuple(None if v in ("NA", "N/A") else v for v in (r.Zone, r.Borough)) for r in src.zones.collect()}
    check_drivers(spark, analysis.revenue_change_drivers(spark, data_folder(name)).collect(), trips, zones)


def test_halves_of_a_cent_and_gaps(spark):
    at = lambda month: dt.datetime(2023, month, 5)
    trips = ([("green", 1, at(1), 0.01)] + [("green", 1, at(1), 0.0)] + [("green", 1, at(2), 5.0)] * 3  # 1.5 cents for 3 trips
             + [("green", 2, at(1), -0.05)] * 2 + [("green", 3, at(2), None), ("green", None, at(1), 0.125), ("green", None, at(2), float("nan"))]
             + [("green", 1, at(4), 9.0), ("yellow", 1, at(3), 1e9), ("yellow", 1, at(4), 123456789.123456)] + [("yellow", 1, at(3), 0.07)] * 6 + [("yellow", 9, None, 1.0)])
    df = spark.createDataFrame(trips, "service_type string, PULocationID int, pickup_datetime timestamp_ntz, total_amount double")
    zones = spark.createDataFrame([(1, "A", "B")], "LocationID int, Zone string, Borough string")
    check_drivers(spark, revenue_change_drivers(df, zones).collect(), trips, {1: ("A", "B")})


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_trip_between_the_reports_is_accounted_for(spark, name):
    src = Sources.read(spark, data_folder(name))
    counts = defaultdict(lambda: [0, 0, 0, 0, 0, Decimal(0), Decimal(0)])
    seen = set()
    for service in ("yellow", "green"):
        for r in src.organised(service).collect():
            own = counts[service, month_of(r.pickup_datetime)]
            pair = (r.VendorID, r.pickup_datetime)
            kind = 4 if service == "yellow" else 1 if r.VendorID is None else 2 if str(r) in seen else 3 if pair in seen else 4
            seen |= {str(r), pair} if service == "green" else set()
            own[0] += 1
            own[kind] += 1
            own[5] += money(r.total_amount)
            own[6] += money(r.total_amount) if kind == 1 else 0
    rows = analysis.revenue_reconciliation(spark, data_folder(name)).collect()
    assert len(rows) == len(counts) and sum(r.repeated_trips for r in rows)
    for r in rows:
        assert counts[r.service_type, r.revenue_month] == [r.report_trips, r.unknown_vendor_trips, r.repeated_trips, r.merged_trips, r.mart_trips,
                                                           r.report_total_amount, r.unknown_vendor_amount]
        assert r.report_total_amount == r.unknown_vendor_amount + r.deduplicated_amount + r.mart_total_amount


def test_months_that_the_mart_lacks(spark):
    raw = spark.createDataFrame([(None, dt.datetime(2023, 1, 5), 7.5), (1, dt.datetime(2023, 2, 5), 1.0), (1, dt.datetime(2023, 2, 5), 2.0), (1, dt.datetime(2023, 2, 5), 2.0)],
                                "VendorID long, lpep_pickup_datetime timestamp_ntz, total_amount double")
    green = models.organise_trips(raw, "green")
    yellow = models.organise_trips(raw.withColumnRenamed("lpep_pickup_datetime", "tpep_pickup_datetime").limit(0), "yellow")
    zones = spark.createDataFrame([], "locationid int, borough string")
    mart = monthly_zone_revenue(models.fact_trips(models.stg_green_tripdata(green), models.stg_yellow_tripdata(yellow), zones))
    rows = sorted(revenue_reconciliation(green, yellow, mart).collect(), key=lambda r: r.revenue_month)
    assert [tuple(r)[2:7] for r in rows] == [(1, 1, 0, 0, 0), (3, 0, 1, 1, 1)]
    assert rows[1].deduplicated_amount + rows[1].mart_total_amount == 5 and rows[0].mart_total_amount == 0
