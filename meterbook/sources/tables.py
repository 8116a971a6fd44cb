"""Sinks and catalog entries: month folders, external tables, day-partitioned
tables, materialised tables, views and reports.

Tables are unmanaged: their files live under a path the job chooses and the
catalog entry only points at it, so replacing a table is a rewrite of its
folder followed by re-pointing the name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.columns import file_name, pickup_date

HISTORY_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}


@contextmanager
def open_month_files(spark: SparkSession, most: int = 16) -> Iterator[None]:
    """Lets the tasks that write month folders keep a file open for each of a few landed files.

    Otherwise Spark sorts a task's rows by their file first and holds all of them in memory for that.
    Tasks with rows of more files than ``most`` still sort.  The session's setting comes back at the end.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_month(df: DataFrame, month_dir: str) -> None:
    """Replace one load month's folder and leave every other month alone.

    Rows are stored under one sub-folder per landed file name, so a later
    delivery of one file can replace just that file's rows.  Writing the
    same month again replaces it, so a reload never doubles rows.
    """
    (df.withColumn("file_name", file_name("source_file"))
     .write.mode("overwrite").partitionBy("file_name").parquet(month_dir))


def replace_file_rows(df: DataFrame, month_dir: str) -> None:
    """Replace only the rows of the landed file names present in ``df``
    inside a month folder (dynamic partition overwrite)."""
    (df.withColumn("file_name", file_name("source_file"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").parquet(month_dir))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every organised row under ``path``; sub-folder names are not columns."""
    return spark.read.options(**HISTORY_OPTIONS).parquet(path)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether any Parquet file lies under ``path``."""
    try:
        spark.read.options(**HISTORY_OPTIONS).parquet(path).schema
        return True
    except AnalysisException:
        return False


def register_external(spark: SparkSession, name: str, path: str) -> bool:
    """Create or replace table ``name`` over the Parquet files under ``path``
    (a folder at any depth, or one file).  With no files found the existing
    table is left alone and ``False`` is returned."""
    if not has_files(spark, path):
        return False
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", **HISTORY_OPTIONS)
    return True


def _point_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> DataFrame:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def materialize_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace table ``name`` with the rows of ``df``, stored at ``path``."""
    df.write.mode("overwrite").parquet(path)
    return _point_table(spark, name, path)


def with_pickup_date(df: DataFrame, ts_col: str = "pickup_datetime") -> DataFrame:
    return df.withColumn("pickup_date", pickup_date(ts_col))


def write_day_partitioned(df: DataFrame, path: str, ts_col: str = "pickup_datetime",
                          cluster_by: Sequence[str] = (), mode: str = "overwrite",
                          dynamic: bool = False, laid_out: bool = False) -> None:
    """Write ``df`` partitioned by the calendar date of ``ts_col``.

    Rows are rebalanced on the date before the write: a hash exchange by day
    that adaptive execution splits where a day is large and merges where
    days are small, so a busy day is spread over several tasks, each task
    writes few days, and no sampling pass is needed.  Sorting within tasks
    stores rows clustered by ``cluster_by`` inside every day's files.
    Rows that lie together by day already, ``laid_out``, aren't exchanged again.
    The files are compressed with zstd, which halves the room that the hexadecimal keys of trips take.
    """
    keys = ["pickup_date", *cluster_by]
    dated = with_pickup_date(df, ts_col) if "pickup_date" not in df.columns else df
    rows = dated if laid_out else dated.hint("rebalance", "pickup_date")
    writer = rows.sortWithinPartitions(*keys).write.mode(mode).option("compression", "zstd")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("pickup_date").parquet(path)


def by_day(df: DataFrame, ts_col: str = "pickup_datetime") -> DataFrame:
    """The rows, lying together by the calendar date of ``ts_col``, large days spread over several tasks."""
    return with_pickup_date(df, ts_col).hint("rebalance", "pickup_date").drop("pickup_date")


def write_partitioned_clustered(df: DataFrame, path: str, laid_out: bool = False) -> None:
    """Trip table layout: partitioned by pickup date, clustered by pickup
    month then pickup zone within each day."""
    write_day_partitioned(df, path, cluster_by=("pickup_month", "PULocationID"), laid_out=laid_out)


def write_daily_partitioned(df: DataFrame, path: str, laid_out: bool = False) -> None:
    """Rebuild a whole table partitioned by the day of ``pickup_datetime``."""
    write_day_partitioned(df, path, laid_out=laid_out)


def publish_partitioned(spark: SparkSession, name: str, path: str, emptied: bool = False) -> DataFrame:
    """Point table ``name`` at a day-partitioned folder and register its
    day partitions.

    With ``emptied``, folders of days that lost all their rows may be left, and only days with
    files are registered.  Files are listed for that, not read.
    """
    table = _point_table(spark, name, path, partitioned=True)
    if emptied:
        listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
        days = {_day_value(r[0]) for r in listed.select(F.col("pickup_date").cast("date")).distinct().collect()}
        for r in spark.sql(f"SHOW PARTITIONS {name}").collect():
            if r.partition.split("=", 1)[1] not in days:
                drop_day(spark, name, r.partition.split("=", 1)[1])
        table = spark.table(name)
    return table


def _day_value(day) -> str:
    """A pickup date as it stands in folder names."""
    return "__HIVE_DEFAULT_PARTITION__" if day is None else str(day)


def drop_day(spark: SparkSession, name: str, value: str) -> None:
    """Take a day out of the catalog's list of a table's partitions."""
    day = "null" if value == _day_value(None) else f"'{value}'"
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (pickup_date={day})")


def overwrite_partitions(df: DataFrame, path: str, ts_col: str = "pickup_datetime",
                         cluster_by: Sequence[str] = (), laid_out: bool = False) -> None:
    """Replace only the days present in ``df``; other days keep their files."""
    write_day_partitioned(df, path, ts_col, cluster_by, dynamic=True, laid_out=laid_out)


def empty_days(template: DataFrame, path: str, days: Iterable) -> None:
    """Leave each given day without files, so that readers of the folder no longer find the day.

    The day is overwritten with no rows, dealt out to sub-folders, of which none comes about.
    """
    nothing = template.limit(0).drop("pickup_date").withColumn("_none", F.lit(0))
    for day in days:
        (nothing.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("_none").parquet(f"{path}/pickup_date={_day_value(day)}"))


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_report(df: DataFrame, target: str, format: str = "parquet",
                 mode: str = "errorifexists", **options) -> None:
    """Write a report to a target; by default an existing target is an error
    and nothing is written."""
    df.write.format(format).options(**options).mode(mode).save(target)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A named table or view."""
    return spark.table(name)
