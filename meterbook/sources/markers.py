"""Small durable marker files on the cluster's file system.

Jobs record finished steps (a backfilled delivery) as empty marker files
named after the step, written through the Hadoop file system of the session,
so recording a step costs a file create rather than a Spark job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def write_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create ``folder/name`` (and the folder) if it does not exist yet."""
    fs, jpath = _fs(spark, f"{folder.rstrip('/')}/{name}")
    if not fs.exists(jpath):
        fs.create(jpath, False).close()


def list_markers(spark: SparkSession, folder: str) -> set[str]:
    """Names of the markers under ``folder``; empty when it does not exist."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return set()
    return {st.getPath().getName() for st in fs.listStatus(jpath)
            if not st.getPath().getName().startswith((".", "_"))}
