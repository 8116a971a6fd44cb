import datetime as dt
from collections import defaultdict
from math import isclose, isnan
from statistics import median

import pytest
from pyspark.sql import functions as F

from meterbook.operators.deliveries import current_rows
from meterbook.operators.drift import feed_drift
from meterbook.operators.fares import expected_fares
from meterbook.plans import analysis, models
from meterbook.plans.queries import Sources
from sample_data import data_folder

START = dt.date(2023, 12, 1)


def fare_inputs(spark, name):
    src = Sources.read(spark, data_folder(name))
    return models.combined_trip_records(src.organised("green"), src.organised("yellow"))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_expected_fares_of_a_month_not_learned_from(spark, name):
    rows = analysis.expected_fares(spark, data_folder(name)).collect()
    trips = fare_inputs(spark, name).select("service_type", "pickup_datetime", "fare_amount").where("pickup_datetime is not null").collect()
    assert len(rows) == sum(t.pickup_datetime.strftime("%Y-%m") == "2023-12" for t in trips)
    assert all(r.expected_fare is not None and abs(r.expected_fare) < 1e6 for r in rows)
    for service in ("green", "yellow"):
        known = [t.fare_amount for t in trips if t.service_type == service and t.pickup_datetime.date() < START and t.fare_amount is not None and not isnan(t.fare_amount)]
        fares = [(r.fare_amount, r.expected_fare) for r in rows if r.service_type == service and r.fare_amount is not None and not isnan(r.fare_amount)]
        assert median(abs(a - b) for a, b in fares) <= median(abs(a - median(known)) for a, _ in fares) / 3


def test_later_fares_teach_nothing(spark):
    trips = fare_inputs(spark, "sf0.001").drop("source_file")
    changed = trips.withColumn("fare_amount", F.when(F.col("pickup_datetime") >= F.lit(START), F.lit(1e5)).otherwise(F.col("fare_amount")))
    plain, other = (sorted(str((r.unique_row_id, r.expected_fare)) for r in expected_fares(t, START).collect()) for t in (trips, changed))
    assert plain and plain == other


def test_trips_are_not_gathered_by_service(spark):
    trips = fare_inputs(spark, "sf0.001")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if there were too many trips and tariffs to tell
    try:
        shuffled = expected_fares(trips.localCheckpoint(), START)
        assert "SortMergeJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_odd_trips_get_a_usual_fare(spark):
    at = lambda day, hour=0: dt.datetime(2023, 11, day, hour)
    kind = "service_type string, RatecodeID int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double"
    history = [("green", 1, at(1), at(1) + dt.timedelta(minutes=k), float(k * k % 17 + 1), 3 + 2.0 * (k * k % 17 + 1) + 0.5 * k) for k in range(1, 60)]
    month = [(1, 5, 20.0), (1, 0, 20.0), (1, 5, None), (1, 5, 1e5), (9, 5, 20.0), (None, 5, 2.0)]
    later = [("green", code, dt.datetime(2023, 12, 2), dt.datetime(2023, 12, 2, 0, minutes), miles, None) for code, minutes, miles in month]
    later += [("yellow", 1, dt.datetime(2023, 12, 2), None, float("nan"), 5.0)]
    usual = median(h[-1] for h in history)
    found = [r.expected_fare for r in expected_fares(spark.createDataFrame(history + later, kind).coalesce(1), START).collect()]
    assert sorted(found) == sorted([45.5, *[usual] * 5, 0.0])


def shifts(rows, columns):
    """Drift by comparing shares at every value."""
    held = defaultdict(lambda: defaultdict(list))
    for r in rows:
        for c in columns:
            held[r.data_month][c].append(None if r[c] is None or r[c] != r[c] else r[c])
    out = {}
    for month, own in held.items():
        before = held.get((month - dt.timedelta(days=1)).replace(day=1))
        for c, values in own.items():
            old = before[c] if before else []
            a, b = (sorted(v for v in x if v is not None) for x in (values, old))
            shift = None
            if a and b:
                points, i, j, shift = sorted({*a, *b}), 0, 0, 0.0
                for v in points:
                    while i < len(a) and a[i] <= v:
                        i += 1
                    while j < len(b) and b[j] <= v:
                        j += 1
                    shift = max(shift, abs(i / len(a) - j / len(b)))
            out[month, c] = (len(values), 1 - len(a) / len(values), 1 - len(b) / len(old) if old else None, shift)
    return out


def check_drift(found, rows, columns):
    expected = shifts(rows, columns)
    assert len(found) == len(expected)
    for r in found:
        own = expected[r.data_month, r.column_name]
        assert all(x is y if x is None or y is None else isclose(x, y, abs_tol=1e-12) for x, y in zip((r.trips, r.null_share, r.previous_null_share, r.distribution_shift), own))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_drift_equals_that_at_every_value(spark, name):
    src = Sources.read(spark, data_folder(name))
    found = analysis.feed_drift(spark, data_folder(name)).collect()
    for service in ("green", "yellow"):
        trips = models.organise_trips(current_rows(src.raw[service], src.manifest, service=service, with_month=True), service)
        columns = [c for c, kind in trips.dtypes if kind in ("int", "double")]
        check_drift([r for r in found if r.service_type == service], trips.collect(), columns)


def test_drift_of_far_values_and_gaps(spark):
    values = {1: [0.0, -5e9, 3.5, 1e12, float("inf"), -999.5, -1000.0, 999.9, 1000.0], 2: [None, float("nan")], 3: [1.0, 2.0], 4: [-1e7, 1e7, 1.5, -1000.5], 6: [1.0]}
    trips = spark.createDataFrame([("green", dt.date(2023, m, 1), v) for m, vs in values.items() for v in vs], "service_type string, data_month date, x double")
    check_drift(feed_drift(trips).collect(), trips.collect(), ["x"])
    both = spark.createDataFrame([("green", dt.date(2023, m, 1), v * k) for m, k in ((1, 1), (2, 3)) for v in values[1] + values[4] if v], "service_type string, data_month date, x double")
    check_drift(feed_drift(both).collect(), both.collect(), ["x"])
