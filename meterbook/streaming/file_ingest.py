"""Stream newly landed trip files of one service into organised output.

The landing folder is read as a file stream with the service's fixed raw
schema; Spark's checkpoint records which files were processed, so every
file is organised exactly once, a stop loses nothing and a rerun with no new
files adds nothing.  A new file is taken whatever its pickup times, because
files, not event times, drive the stream: no watermark is involved.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbook.functions.schemas import raw_schema
from meterbook.plans.models import organise_trips

# Files per micro-batch, so a large backlog is worked through in bounded steps.
DEFAULT_FILES_PER_BATCH = 1000


def organised_file_stream(spark: SparkSession, source_dir: str, service: str,
                          file_glob: str = "*.parquet",
                          schema: T.StructType | None = None,
                          max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH
                          ) -> DataFrame:
    """A streaming DataFrame of organised rows of files landing in
    ``source_dir``; rows without ``source_file`` get their file's path.
    A backlog is taken at most ``max_files_per_trigger`` files per batch."""
    reader = (spark.readStream.schema(schema or raw_schema(service))
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    landed = reader.parquet(source_dir)
    landed = landed.withColumn("source_file",
                               F.coalesce(F.col("source_file"), F.col("_metadata.file_path")))
    return organise_trips(landed, service)


def ingest_new_files(spark: SparkSession, source_dir: str, dest: str, checkpoint: str,
                     service: str = "yellow", file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
                     max_batches: int | None = None) -> DataFrame:
    """Organise every file not yet processed and append it to ``dest``.

    Runs until the files present at start are processed
    (``availableNow``); with ``max_batches`` it stops after that many
    micro-batches, as an interrupted run would, and the next run resumes
    from the checkpoint.  Returns the destination's rows.
    """
    stream = organised_file_stream(spark, source_dir, service, file_glob,
                                   max_files_per_trigger=max_files_per_trigger)
    query = (stream.writeStream.format("parquet").option("path", dest)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and _batches_with_rows(query) < max_batches:
            time.sleep(0.1)
        query.stop()
    return spark.read.schema(stream.schema).parquet(dest)


def _batches_with_rows(query) -> int:
    return sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)
