"""Tables kept current as deliveries land.

The landing manifest is read as a stream: each micro-batch is a set of newly
landed deliveries.  For every file name in the batch, its new current
delivery replaces the previous one.  Only the pickup days touched by the
replaced and the replacing rows are recomputed, from trip tables that are kept by
pickup day as well, and only those day partitions are read and overwritten; days left
without rows disappear.  Applied deliveries are kept in a ledger whose
entries are written per micro-batch after the table write, and Spark's
checkpoint records consumed manifest files, so a stop at any point resumes
where it left off and rerunning a batch rewrites the same days.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterbook.functions.schemas import SERVICES
from meterbook.operators.changes import replaced_files
from meterbook.plans.days import days_of, fact_days, facts_by_day, rows_of_days, swap_files
from meterbook.plans.models import combined_trip_records
from meterbook.operators.revenue import daily_zone_revenue
from meterbook.sources.storage import Storage
from meterbook.sources.tables import (
    empty_days, has_files, overwrite_partitions, publish_partitioned, read_history,
)

MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("data_month", T.DateType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

class DayBuilder:
    """Builds the rows of a day-partitioned table from organised current rows
    of both services restricted to the touched days, and names the days the
    built table has rows for without building it.  With ``laid_out`` the built
    rows lie together by day already."""

    def __init__(self, build: Callable[[Mapping[str, DataFrame]], DataFrame],
                 days: Callable[[Mapping[str, DataFrame]], set], laid_out: bool = False):
        self.build, self.days, self.laid_out = build, days, laid_out

    def __call__(self, organised: Mapping[str, DataFrame]) -> DataFrame:
        return self.build(organised)


def daily_revenue_builder(zones: DataFrame) -> DayBuilder:
    """Daily zone revenue over organised rows, named by ``zones``; every
    organised row's day has a revenue row."""
    def build(organised: Mapping[str, DataFrame]) -> DataFrame:
        return daily_zone_revenue(combined_trip_records(organised["green"],
                                                        organised["yellow"]), zones)
    return DayBuilder(build, lambda organised: days_of(organised.values()))


def fact_builder(seed: DataFrame) -> DayBuilder:
    """Fact trips over organised rows: stage, deduplicate green, join
    boroughs.  The dedup key holds the pickup time, so a day's survivors
    depend on that day's rows only."""
    return DayBuilder(lambda organised: facts_by_day(organised, seed), fact_days, laid_out=True)


class LiveDayTable:
    """A day-partitioned table maintained from landed deliveries.

    Beside the ledger lie the trip tables that the days are computed from.

    ``read_raw`` returns the landed trips of both services.  It is called for every
    batch, since a DataFrame knows only the files present when it was made.
    """

    def __init__(self, spark: SparkSession, read_raw: Callable[[], Mapping[str, DataFrame]], path: str,
                 ledger: str, build: DayBuilder, ts_col: str, name: str | None = None):
        self.spark, self.read_raw, self.path, self.ledger = spark, read_raw, path, ledger
        self.build, self.ts_col, self.name = build, ts_col, name
        self.trips = Storage(f"{ledger}-trips")

    def applied(self) -> DataFrame:
        if not has_files(self.spark, self.ledger):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return read_history(self.spark, self.ledger).select(*MANIFEST_SCHEMA.fieldNames())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch of newly landed manifest rows."""
        new = batch.select(*MANIFEST_SCHEMA.fieldNames())
        if new.limit(1).count() == 0:
            return
        before = self.applied()
        step = f"batch-{int(batch_id)}-after-{before.count()}"
        after = before.unionByName(new).dropDuplicates(["file_id"])
        days = swap_files(self.spark, self.read_raw(), *replaced_files(before, after), self.trips, step)
        if days:
            organised = {s: rows_of_days(self.spark, self.trips, s, days) for s in SERVICES}
            rows = self.build(organised)
            overwrite_partitions(rows, self.path, self.ts_col, laid_out=self.build.laid_out)
            empty_days(rows, self.path, days - self.build.days(organised))
        new.write.mode("overwrite").parquet(f"{self.ledger}/{step}")
        if self.name and has_files(self.spark, self.path):
            publish_partitioned(self.spark, self.name, self.path, emptied=True)

    def follow(self, manifest_dir: str, checkpoint: str, manifest_glob: str = "*.parquet",
               max_files_per_trigger: int | None = 100) -> None:
        """Apply every manifest file landed in ``manifest_dir`` not yet seen,
        at most ``max_files_per_trigger`` manifest files per micro-batch."""
        reader = (self.spark.readStream.schema(MANIFEST_SCHEMA)
                  .option("pathGlobFilter", manifest_glob))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        stream = reader.parquet(manifest_dir)
        query = (stream.writeStream.foreachBatch(self.apply)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def read(self) -> DataFrame:
        """The table's rows; the day partition column is dropped unless it is
        one of the table's own columns."""
        df = self.spark.read.parquet(self.path)
        return df if self.ts_col == "pickup_date" else df.drop("pickup_date")
