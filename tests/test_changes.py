import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from meterbook.operators import changes
from meterbook.operators.deliveries import manifest_as_of
from meterbook.plans import analysis
from meterbook.plans.models import combined_trip_records
from meterbook.plans.queries import Sources
from sample_data import data_folder

TIMES = [dt.datetime(2023, 4, 1), dt.datetime(2024, 3, 1), None]


def state(src, until):
    manifest = src.manifest if until is None else manifest_as_of(src.manifest, until, inclusive=False)
    return combined_trip_records(src.organised("green", manifest), src.organised("yellow", manifest)).drop("source_file")


def counted(df):
    return Counter(str(tuple(r)) for r in df.collect())


def signed(df):
    return {str(tuple(r)[:-1]): r.copies_change for r in df.collect()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_changes_are_the_difference_of_two_states(spark, name):
    src = Sources.read(spark, data_folder(name))
    states = [counted(state(src, t)) for t in TIMES]
    feeds = [analysis.trip_change_feed(spark, data_folder(name), a, b) for a, b in zip(TIMES, TIMES[1:])]
    for before, after, feed in zip(states, states[1:], feeds):
        assert signed(feed) == {k: after[k] - before[k] for k in before | after if after[k] != before[k]}
    whole = signed(analysis.trip_change_feed(spark, data_folder(name), TIMES[0], None))
    added = Counter(signed(feeds[0]))
    added.update(signed(feeds[1]))
    assert whole == {k: n for k, n in added.items() if n}
    assert counted(changes.apply_changes(state(src, TIMES[0]), *feeds)) == states[2]


def test_an_empty_window_has_no_changes(spark):
    late = dt.datetime(2024, 6, 1)
    assert analysis.trip_change_feed(spark, data_folder("sf0.001"), late, late).count() == 0
    assert analysis.trip_change_feed(spark, data_folder("sf0.001"), late, TIMES[0]).count() == 0


def test_equal_rows_cancel_whatever_they_lack(spark):
    schema = "a int, b double, c string"
    old = spark.createDataFrame([(None, float("nan"), "x"), (1, 2.0, "x "), (1, 2.0, "x")] + [(7, 7.0, None)] * 3, schema)
    new = spark.createDataFrame([(None, float("nan"), "x"), (1, 2.0, "x")] + [(7, 7.0, None)] * 5, schema)
    assert sorted(tuple(r) for r in changes.row_changes(old, new).collect()) == [(1, 2.0, "x ", -1), (7, 7.0, None, 2)]


def money(value):
    """A stored amount as the decimal that staging makes of it."""
    if value is None or value != value:
        return Decimal(0)
    return Decimal(repr(value)).quantize(Decimal("1e-9"), ROUND_HALF_UP)


def revisions(manifest, trips):
    """Replays the deliveries one by one and takes the current rows' sums after each."""
    rows = defaultdict(lambda: defaultdict(lambda: [0, Decimal(0)]))
    for source_file, pickup, amount in trips:
        month = pickup and pickup.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        rows[source_file][month][0] += 1
        rows[source_file][month][1] += money(amount)
    current, out = {}, {}
    for d in sorted(manifest, key=lambda d: (d.landed_at, d.source_file)):
        name = d.service, d.source_file.rsplit("/", 1)[-1]
        old = current.get(name)
        current[name] = d.source_file
        for month in rows[d.source_file].keys() | (rows[old].keys() if old else set()):
            own, replaced = (rows[f][month] if f and month in rows[f] else (0, Decimal(0)) for f in (d.source_file, old))
            published = [rows[f][month] for (service, _), f in current.items() if service == d.service and month in rows[f]]
            out[d.file_id, month] = (d.service, d.landed_at, old is not None, own[0] - replaced[0], own[1] - replaced[1],
                                     sum(p[0] for p in published), sum(p[1] for p in published))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_revisions_equal_a_replay_of_all_deliveries(spark, name):
    src = Sources.read(spark, data_folder(name))
    trips = [tuple(r) for s, p in (("green", "lpep"), ("yellow", "tpep"))
             for r in src.raw[s].select("source_file", f"{p}_pickup_datetime", "total_amount").collect()]
    found = analysis.revenue_revisions(spark, data_folder(name)).collect()
    expected = revisions(src.manifest.collect(), trips)
    assert any(r.restatement for r in found) and len(found) == len(expected)
    for r in found:
        assert expected[r.file_id, r.revenue_month] == (
            r.service_type, r.landed_at, r.restatement, r.trips_change, r.amount_change, r.published_trips, r.published_total_amount)


def test_a_redelivery_without_rows_takes_back_all(spark):
    manifest = spark.createDataFrame(
        [(1, "landing/1/green/a", "green", dt.datetime(2023, 2, 1)), (2, "landing/2/green/a", "green", dt.datetime(2023, 2, 1)),
         (3, "landing/3/green/b", "green", dt.datetime(2023, 3, 1))], "file_id long, source_file string, service string, landed_at timestamp_ntz")
    trips = spark.createDataFrame([("landing/1/green/a", None, 2.5), ("landing/1/green/a", None, None), ("landing/3/green/b", None, float("nan"))],
                                  "source_file string, pickup_datetime timestamp_ntz, total_amount double")
    rows = sorted(changes.revenue_revisions(trips, manifest).select(
        "file_id", "restatement", "trips_change", F.col("amount_change").cast("double"), "published_trips").collect())
    assert [tuple(r) for r in rows] == [(1, False, 2, 2.5, 2), (2, True, -2, -2.5, 0), (3, False, 1, 0.0, 1)]
