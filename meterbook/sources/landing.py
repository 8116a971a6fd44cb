"""Reading landed trip data.

Landed records carry ``source_file``, the landing path of the file they
arrived in.  Files read straight from a landing folder get it from Spark's
file metadata column, so tables of landed records and landing folders feed
the same jobs.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_source_file(df: DataFrame) -> DataFrame:
    """Add ``source_file`` from the file each row was read from, unless the
    rows already carry it."""
    if "source_file" in df.columns:
        return df
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table ``name`` kept as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def streamed_table(folder: str, name: str) -> str:
    """Where a file stream finds the table ``name``, whether ``folder/name.parquet`` is a file or a
    folder of files.  Streams take single files only by a pattern, so this is one that fits the name alone."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def scan_month(spark: SparkSession, root: str, service: str, year: int,
               month: int) -> DataFrame:
    """Read one service's raw monthly files,
    ``root/SERVICE/YYYY/MM/*.parquet``, with the files' own schema."""
    path = f"{root.rstrip('/')}/{service}/{int(year):04d}/{int(month):02d}"
    return with_source_file(spark.read.option("pathGlobFilter", "*.parquet").parquet(path))


def scan_history(spark: SparkSession, path: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read every ``.parquet`` file under ``path``, at any depth, as one
    table.  Hive-style folder names are not turned into columns."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# A landed file's place below its landing folder: service, year and month, then any sub-folders.
MONTH_FILE = r"^.*/(green|yellow)/([0-9]{4})/(0[1-9]|1[0-2])/"


def landed_month_files(spark: SparkSession, root: str) -> dict[tuple[str, dt.date], list[str]]:
    """The Parquet files of every service and month under ``root``, which holds them as
    ``SERVICE/YYYY/MM/*.parquet``.  Only names are listed; no file is read."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").load(root).select("path"))
    parts = [F.regexp_extract("path", MONTH_FILE, k) for k in (1, 2, 3)]
    months = defaultdict(list)
    for path, service, year, month in listed.select("path", *parts).orderBy("path").collect():
        if service:
            months[service, dt.date(int(year), int(month), 1)].append(path)
    return dict(months)


def read_files(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """All rows of the files with the files' own types, as one table for files whose types agree.

    Spark merges the files' schemas, whatever the case of their column names.  Where a column has
    different types, the files are halved until each half agrees, so that files which changed
    once between two months come as two tables.
    """
    try:
        return [with_source_file(spark.read.option("mergeSchema", "true").parquet(*paths))]
    except (PySparkException, Py4JJavaError) as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    half = len(paths) // 2
    return read_files(spark, paths[:half]) + read_files(spark, paths[half:])
