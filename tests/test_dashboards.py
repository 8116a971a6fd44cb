from pyspark.sql import functions as F

from sample_data import data_folder
from meterbook.plans import dashboards, queries


def _mart(spark):
    return queries.monthly_mart(spark, data_folder("sf0.001"))


def test_overview_totals_equal_the_mart(spark):
    mart = _mart(spark)
    overview = dashboards.revenue_overview(mart)
    by_month = {(r.revenue_month, r.service_type): r for r in overview.collect()}
    sums = (mart.groupBy("revenue_month", "service_type")
            .agg(F.sum("revenue_monthly_total_amount").alias("t"),
                 F.sum("total_monthly_trips").alias("n"), F.count(F.lit(1)).alias("z"))
            .collect())
    assert len(sums) == len(by_month)
    for s in sums:
        r = by_month[(s.revenue_month, s.service_type)]
        assert r.revenue_monthly_total_amount == s.t and r.total_monthly_trips == s.n
        assert r.pickup_boroughs == s.z
        if s.n:
            assert abs(r.revenue_per_trip - float(s.t) / s.n) < 1e-9


def test_detail_shares_sum_to_one_hundred(spark):
    detail = dashboards.revenue_detail(_mart(spark))
    shares = (detail.groupBy("revenue_month", "service_type")
              .agg(F.sum("share_of_month_pct").alias("s"), F.min("revenue_rank").alias("r"))
              .collect())
    for row in shares:
        if row.s is not None:
            assert abs(row.s - 100.0) < 1e-6
        assert row.r == 1


def test_zone_pair_flows_match_brute_force(spark):
    import math
    fact = queries.fact_trips(spark, data_folder("sf0.001"))
    flows = queries.zone_pair_flows(spark, data_folder("sf0.001")).collect()
    assert sum(r.trips for r in flows) == fact.count()
    rows = fact.select("service_type", "pickup_zone", "dropoff_zone", "pickup_datetime",
                       "dropoff_datetime").collect()
    groups = {}
    for r in rows:
        month = None if r.pickup_datetime is None else r.pickup_datetime.replace(
            day=1, hour=0, minute=0, second=0, microsecond=0)
        groups.setdefault((r.service_type, month, r.pickup_zone, r.dropoff_zone), []).append(
            None if r.pickup_datetime is None or r.dropoff_datetime is None else
            (r.dropoff_datetime - r.pickup_datetime).total_seconds() / 60.0)
    for f in flows:
        values = sorted(v for v in groups[(f.service_type, f.revenue_month, f.pickup_zone,
                                           f.dropoff_zone)] if v is not None)
        if not values:
            assert f.median_duration_minutes is None
            continue
        # exact at this size: the smallest value whose rank reaches half the group
        assert f.median_duration_minutes == values[max(0, math.ceil(0.5 * len(values)) - 1)]
