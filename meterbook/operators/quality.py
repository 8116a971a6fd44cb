"""Data tests over staging and the mart.

Each check returns its violations; no rows means a pass.  ``quality_report``
runs the project's nine declared tests and summarises failures per test, and
``enforce`` fails a load when an error-level test fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbook.functions.schemas import ACCEPTED_PAYMENT_TYPES


class DataTestError(RuntimeError):
    """An error-level data test failed."""


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with ``n_records``."""
    c = F.col(column)
    return (df.where(c.isNotNull()).groupBy(c.alias(column))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL, unchanged."""
    return df.where(F.col(column).isNull())


def check_relationships(df: DataFrame, column: str, parent: DataFrame,
                        field: str) -> DataFrame:
    """Rows whose non-NULL value matches no ``parent.field`` value."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return (df.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def check_accepted_values(df: DataFrame, column: str,
                          values: Sequence) -> DataFrame:
    """Non-NULL values outside ``values``, with ``n_records``."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("n_records")))


def zone_relationship_violations(models: dict[str, DataFrame], zones: DataFrame,
                                 columns: Sequence[str] = ("pulocationid", "dolocationid")
                                 ) -> DataFrame:
    """Staged zone ids that have no zone lookup row, per model and column.

    Both columns of a model are unpivoted into one pass, anti-joined against
    the broadcast lookup ids and counted with a partial aggregate.
    """
    ids = (zones.select(F.col("LocationID").cast("bigint").alias("_zone_id"))
                             .distinct())
    parts = []
    for model, df in models.items():
        stacked = df.select(
            F.lit(model).alias("model"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("bigint").alias("value"))
                                for c in columns])).alias("_kv"))
        parts.append(stacked.select("model", "_kv.column_name", "_kv.value"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (stacked.where(F.col("value").isNotNull())
            .join(ids, F.col("value") == F.col("_zone_id"), "left_anti")
            .groupBy("model", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("n_records")))


def payment_type_violations(models: dict[str, DataFrame],
                            accepted: Sequence[int] = ACCEPTED_PAYMENT_TYPES) -> DataFrame:
    """Staged payment codes outside the accepted set, per model, with counts."""
    parts = [check_accepted_values(df.select("payment_type"), "payment_type", accepted)
             .select(F.lit(model).alias("model"), "payment_type", "n_records")
             for model, df in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class DataTest:
    model: str
    column_name: str
    check: str
    severity: str


# The nine declared tests: model, column, check and severity.
DECLARED_TESTS = (
    DataTest("stg_yellow_tripdata", "tripid", "unique", "warn"),
    DataTest("stg_yellow_tripdata", "tripid", "not_null", "warn"),
    DataTest("stg_yellow_tripdata", "pulocationid", "relationships", "warn"),
    DataTest("stg_yellow_tripdata", "dolocationid", "relationships", "warn"),
    DataTest("stg_yellow_tripdata", "payment_type", "accepted_values", "warn"),
    DataTest("stg_green_tripdata", "pulocationid", "relationships", "warn"),
    DataTest("stg_green_tripdata", "dolocationid", "relationships", "warn"),
    DataTest("stg_green_tripdata", "payment_type", "accepted_values", "warn"),
    DataTest("dm_monthly_zone_revenue", "revenue_monthly_total_amount", "not_null", "error"),
)

REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


def _model_failures(df: DataFrame, tests: Sequence[DataTest], zones: DataFrame) -> DataFrame:
    """Failure counts of every test on one model, one row per test.

    Row-level checks (not_null, relationships, accepted_values) share one
    aggregate over the model: zone ids are matched through broadcast left
    joins that only flag rows, and accepted_values counts distinct bad
    values.  Each unique check is one more aggregate keyed by its column, with
    partial aggregation before the shuffle.
    """
    ids = (zones.select(F.col("LocationID").cast("bigint").alias("_id"))
           .where(F.col("_id").isNotNull()).distinct())
    flagged = df
    metrics = []
    for i, t in enumerate(tests):
        c = F.col(t.column_name)
        if t.check == "not_null":
            metrics.append(F.count_if(c.isNull()).alias(f"_m{i}"))
        elif t.check == "accepted_values":
            bad = F.when(c.isNotNull() & ~c.isin(list(ACCEPTED_PAYMENT_TYPES)), c)
            metrics.append(F.count_distinct(bad).alias(f"_m{i}"))
        elif t.check == "relationships":
            hit = ids.select(F.col("_id").alias(f"_hit{i}"))
            flagged = flagged.join(hit, c.cast("bigint") == F.col(f"_hit{i}"), "left")
            metrics.append(F.count_if(c.isNotNull() & F.col(f"_hit{i}").isNull()).alias(f"_m{i}"))
        elif t.check != "unique":
            raise ValueError(f"unknown check {t.check}")
    names = [f"_m{i}" for i, t in enumerate(tests) if t.check != "unique"]
    parts = []
    if metrics:
        # All counts come from one row, so that its aggregate is planned and run once.
        tested = [t for t in tests if t.check != "unique"]
        counts = [F.struct(*_labels(t), F.col(m).cast("bigint").alias("failures")) for t, m in zip(tested, names)]
        parts.append(flagged.agg(*metrics).select(F.inline(F.array(*counts))))
    for t in tests:
        if t.check == "unique":
            failing = check_unique(df.select(t.column_name), t.column_name)
            parts.append(failing.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                         .select(*_labels(t), "failures"))
    return reduce(DataFrame.unionByName, parts)


def _labels(t: DataTest):
    return (F.lit(t.model).alias("model"), F.lit(t.column_name).alias("column_name"),
            F.lit(t.check).alias("check"), F.lit(t.severity).alias("severity"))


def quality_report(models: dict[str, DataFrame], zones: DataFrame,
                   tests: Sequence[DataTest] = DECLARED_TESTS) -> DataFrame:
    """Run data tests and report (model, column_name, check, severity,
    failures, status); status is 'pass' with no failures, else the
    severity.  Tests of one model share a pass over it, so each model is
    read once (twice with a unique check) however many tests it has."""
    by_model: dict[str, list[DataTest]] = {}
    for t in tests:
        by_model.setdefault(t.model, []).append(t)
    rows = None
    for model, model_tests in by_model.items():
        counted = _model_failures(models[model], model_tests, zones)
        rows = counted if rows is None else rows.unionByName(counted)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return rows.withColumn("status", status)


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``DataTestError`` when an error-level test failed; warn-level
    failures only report.  Returns the collected report (nine rows) as a
    DataFrame so callers can publish it."""
    rows = report.collect()
    failed = [r for r in rows if r["severity"] == "error" and r["failures"] > 0]
    if failed:
        names = ", ".join(f"{r['model']}.{r['column_name']} {r['check']}" for r in failed)
        raise DataTestError(f"error-level data tests failed: {names}")
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# Distance in miles beyond which a trip counts as implausible.
IMPLAUSIBLE_MILES = 500.0


def trip_anomalies(trips: DataFrame, max_miles: float = IMPLAUSIBLE_MILES) -> DataFrame:
    """Count suspicious trips per service and pickup month.

    Over organised trips: refunds (negative total), zero distance,
    implausible distance, dropoff before pickup, trips over a day, missing
    pickup time, and pickups more than two months away from the month that their
    file covers (``data_month``; clock faults).  Each count is a
    conditional sum in one aggregate, so the profile costs one pass.
    """
    pick, drop = F.col("pickup_datetime"), F.col("dropoff_datetime")
    seconds = F.timestamp_diff("SECOND", pick, drop)
    month = F.col("data_month")
    return (trips.groupBy("service_type", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distance"),
        F.count_if(F.col("trip_distance") > max_miles).alias("implausible_distance"),
        F.count_if(drop < pick).alias("dropoff_before_pickup"),
        F.count_if(seconds > 86400).alias("over_one_day"),
        F.count_if(pick.isNull()).alias("missing_pickup"),
        F.count_if((pick < F.add_months(month, -2)) | (pick >= F.add_months(month, 3))).alias("clock_fault")))
