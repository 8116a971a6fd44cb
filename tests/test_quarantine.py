from collections import Counter, defaultdict

import pytest

from meterbook.functions.schemas import ACCEPTED_PAYMENT_TYPES
from meterbook.operators.quality import check_unique, payment_type_violations, zone_relationship_violations
from meterbook.plans import analysis, models
from meterbook.plans.queries import Sources
from sample_data import data_folder

KEY = ("VendorID", "pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount")


def expected(src):
    zones = {r.LocationID for r in src.zones.collect()}
    out = Counter()
    for service in ("green", "yellow"):
        trips = src.organised(service).collect()
        held = defaultdict(list)
        for r in trips:
            held[str([r[c] for c in KEY])].append(str(r))
        seen = set()
        for r in trips:
            same = held[str([r[c] for c in KEY])]
            failed = ["tripid unique"] if service == "yellow" and (len(set(same)) > 1 or str(r) in seen) else []
            seen.add(str(r))
            failed += [f"{c.lower()} relationships" for c in ("PULocationID", "DOLocationID") if r[c] is not None and r[c] not in zones]
            failed += ["payment_type accepted_values"] if r.payment_type is not None and r.payment_type not in ACCEPTED_PAYMENT_TYPES else []
            if failed:
                out[str([r[c] for c in ("source_file", "unique_row_id", "PULocationID", "total_amount", "payment_type")]), ", ".join(failed)] += 1
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_failing_trips_are_set_apart(spark, name):
    src = Sources.read(spark, data_folder(name))
    found = analysis.quarantine_trips(spark, data_folder(name))
    rows = Counter((str([r[c] for c in ("source_file", "unique_row_id", "PULocationID", "total_amount", "payment_type")]), r.failed_tests) for r in found.collect())
    assert rows and rows == expected(src)
    accepted = {s: spark.table(f"accepted_{s}_tripdata") for s in ("green", "yellow")}
    for service, trips in accepted.items():
        kept = Counter(map(str, trips.collect()))
        assert kept <= Counter(map(str, src.organised(service).collect()))
    assert sum(t.count() for t in accepted.values()) + found.count() == sum(src.organised(s).count() for s in accepted)
    staged = {"yellow": models.stg_yellow_tripdata(accepted["yellow"]), "green": models.stg_green_tripdata(accepted["green"])}
    assert check_unique(staged["yellow"], "tripid").isEmpty()
    assert payment_type_violations(staged).isEmpty() and zone_relationship_violations(staged, src.zones).isEmpty()


def test_missing_values_and_repeats(spark):
    raw = spark.createDataFrame([(None, 1.0, None)] * 3 + [(2, float("nan"), 7), (2, float("nan"), 8), (3, 1.0, 9)], "VendorID long, fare_amount double, PULocationID long")
    zones = spark.createDataFrame([(7,), (8,)], "LocationID int")
    trips = models.organise_trips(raw.selectExpr("*", "cast(null as timestamp_ntz) tpep_pickup_datetime"), "yellow")
    found = Counter((r.VendorID, r.failed_tests) for r in analysis.failed_tests(trips, zones, unique=True).collect())
    assert found == {(None, ""): 1, (None, "tripid unique"): 2, (2, "tripid unique"): 2, (3, "pulocationid relationships"): 1}


@pytest.mark.parametrize("sent", [0, 1000])
def test_trips_with_keys_of_their_own_stay_in_place(spark, monkeypatch, sent):
    from meterbook.operators import quarantine
    monkeypatch.setattr(quarantine, "SENT_HASHES", sent)
    raw = spark.createDataFrame([(k // 2 if k < 8 else k, float(k % 3 == 0)) for k in range(100)], "VendorID long, fare_amount double")
    trips = models.organise_trips(raw.selectExpr("*", "cast(null as timestamp_ntz) tpep_pickup_datetime"), "yellow")
    marked = quarantine.repeated_keys(trips)
    keys = Counter((k // 2 if k < 8 else k, k % 3 == 0) for k in range(100))
    assert Counter(r.VendorID for r in marked.collect() if r._repeats) == Counter({k: n - 1 for (k, _), n in keys.items() if n > 1})
    plan = quarantine.repeated_keys(trips)._jdf.queryExecution().optimizedPlan().toString()
    assert ("LeftAnti" in plan) and (("broadcast" in plan) == (sent > 0))
