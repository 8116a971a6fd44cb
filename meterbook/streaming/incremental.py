"""Mark-based incremental extract of landed deliveries.

The stored mark is the landing time up to which deliveries were extracted.
A run extracts every delivery landed in [mark, until), writes it, and only
then stores ``until`` as the new mark, so a failed run is simply repeated
and a repeated successful run finds nothing new.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbook.operators.deliveries import attach_files
from meterbook.plans.models import combined_trip_records, organise_trips
from meterbook.sources.tables import has_files, read_history

DEFAULT_MARK = _dt.datetime(2024, 3, 1)

_MARK_SCHEMA = T.StructType([T.StructField("mark", T.TimestampNTZType()),
                             T.StructField("stored_at", T.TimestampNTZType())])


class MarkStore:
    """An append-only log of marks under ``path``; the current mark is the
    latest one stored, or ``initial`` before the first run."""

    def __init__(self, spark: SparkSession, path: str, initial: _dt.datetime = DEFAULT_MARK):
        self.spark, self.path, self.initial = spark, path, initial

    def read(self) -> _dt.datetime:
        if not has_files(self.spark, self.path):
            return self.initial
        row = read_history(self.spark, self.path).agg(F.max("mark").alias("m")).first()
        return row["m"] if row["m"] is not None else self.initial

    def write(self, mark: _dt.datetime) -> None:
        row = [(mark, _dt.datetime.now())]
        folder = f"{self.path}/mark={mark.strftime('%Y%m%dT%H%M%S%f')}"
        self.spark.createDataFrame(row, _MARK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)


def deliveries_between(manifest: DataFrame, since: _dt.datetime, until: _dt.datetime) -> DataFrame:
    """Manifest rows landed in [since, until)."""
    lo = F.lit(since).cast("timestamp_ntz")
    hi = F.lit(until).cast("timestamp_ntz")
    return manifest.where((F.col("landed_at") >= lo) & (F.col("landed_at") < hi))


def extract_rows(raw: Mapping[str, DataFrame], files: DataFrame) -> DataFrame:
    """Every row of the given deliveries (current or superseded), organised
    and combined over the services' shared columns."""
    organised = {}
    for service, df in raw.items():
        mine = files.where(F.col("service") == service)
        organised[service] = organise_trips(attach_files(df, mine, with_month=False), service)
    return combined_trip_records(organised["green"], organised["yellow"])


def extract_delta(spark: SparkSession, raw: Mapping[str, DataFrame], manifest: DataFrame,
                  until: _dt.datetime, marks: MarkStore, output_root: str) -> DataFrame | None:
    """Extract deliveries landed since the stored mark and before ``until``.

    When the mark is not before ``until`` the run is skipped and ``None`` is
    returned.  Otherwise the rows are written under ``output_root`` and the
    mark advances to ``until`` only after the write succeeded.
    """
    since = marks.read()
    if since >= until:
        return None
    rows = extract_rows(raw, deliveries_between(manifest, since, until))
    target = (f"{output_root}/since={since.strftime('%Y%m%dT%H%M%S')}"
              f"_until={until.strftime('%Y%m%dT%H%M%S')}")
    rows.write.mode("overwrite").parquet(target)
    marks.write(until)
    return spark.read.parquet(target)
