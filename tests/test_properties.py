"""Randomised checks of deduplication and month-over-month change."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterbook.operators.dedup import dedup_trips
from meterbook.operators.revenue import revenue_change

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(st.tuples(st.sampled_from([None, 1, 2]),
                          st.sampled_from([None, "a", "b", "c"]),
                          st.sampled_from([None, "x", "y"]),
                          st.one_of(st.none(), st.integers(-20, 20).map(lambda i: i / 4))),
                min_size=1, max_size=40)


def _key(v):
    return (v is not None, v)


@SETTINGS
@given(rows, st.integers(1, 6))
def test_dedup_keeps_the_smallest_row_per_key(spark, data, parts):
    df = spark.createDataFrame(data, "k int, unique_row_id string, b string, c double")
    got = sorted(repr(tuple(r)) for r in dedup_trips(df.repartition(parts), ["k"]).collect())
    best = {}
    for r in data:
        order = (_key(r[1]), _key(r[2]), _key(r[3]))
        if r[0] not in best or order < best[r[0]][0]:
            best[r[0]] = (order, r)
    want = sorted(repr(v[1]) for v in best.values())
    assert got == want


months = st.lists(st.tuples(st.sampled_from(["Green", "Yellow"]),
                            st.integers(0, 7),
                            st.one_of(st.none(), st.integers(-50, 50))),
                  min_size=1, max_size=20, unique_by=lambda t: (t[0], t[1]))


@SETTINGS
@given(months)
def test_change_only_uses_the_calendar_month_before(spark, data):
    rows_ = [(s, dt.datetime(2023, 1 + m, 1), None if v is None else decimal.Decimal(v))
             for s, m, v in data]
    df = spark.createDataFrame(rows_, "service_type string, revenue_month timestamp_ntz, "
                                      "revenue_monthly_total_amount decimal(38,9)")
    got = {(r.service_type, r.revenue_month): r for r in
           revenue_change(df, ["service_type"]).collect()}
    index = {(s, m): v for s, m, v in rows_}
    for (s, m), r in got.items():
        prev_month = dt.datetime(m.year, m.month - 1, 1) if m.month > 1 else None
        prev = index.get((s, prev_month))
        assert r.previous_total_amount == prev
        cur = index[(s, m)]
        if prev is None or cur is None:
            assert r.revenue_change is None and r.revenue_change_pct is None
        else:
            assert r.revenue_change == cur - prev
            if prev == 0:
                assert r.revenue_change_pct is None
            else:
                assert abs(r.revenue_change_pct - float(100 * (cur - prev) / prev)) < 1e-9
