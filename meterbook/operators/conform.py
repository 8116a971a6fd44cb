"""Projections and type conformance of raw and organised trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbook.functions.columns import to_int_code, to_trip_timestamp
from meterbook.functions.schemas import TIMESTAMP_PREFIX


def rename_timestamps(df: DataFrame, service: str) -> DataFrame:
    """Drop the service prefix from both trip times: ``lpep_`` for green and
    ``tpep_`` for any other service.  Columns already renamed are left."""
    prefix = TIMESTAMP_PREFIX["green"] if service == "green" else TIMESTAMP_PREFIX["yellow"]
    mapping = {prefix + name: name for name in ("pickup_datetime", "dropoff_datetime")
               if prefix + name in df.columns}
    return df.withColumnsRenamed(mapping) if mapping else df


def tag_service(df: DataFrame, label: str) -> DataFrame:
    """Add or replace the constant ``service_type`` column."""
    return df.withColumn("service_type", F.lit(label))


def _convert(col, source: T.DataType, target: T.DataType):
    if source == target:
        return col
    if isinstance(target, T.IntegerType):
        return to_int_code(col)
    if isinstance(target, T.TimestampNTZType):
        return to_trip_timestamp(col)
    return col.try_cast(target) if isinstance(target, T.NumericType) else col.cast(target)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring a raw file to the declared types.

    Declared columns come first, in declared order, converted where their
    stored type differs (codes truncate to int, NaN and out-of-range values
    become NULL); declared columns the file lacks are added as NULL, and
    columns the declaration does not know are kept after them.  Files spell
    some names in different cases, so case does not count.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        stored = present.get(field.name.lower())
        if stored:
            cols.append(_convert(F.col(stored.name), stored.dataType, field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    declared = {name.lower() for name in schema.fieldNames()}
    cols += [F.col(c) for c in df.columns if c.lower() not in declared]
    return df.select(*cols)


def project_common_columns(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the columns both inputs have, in the left input's order; names
    are compared case-sensitively."""
    right_cols = set(right.columns)
    shared = [c for c in left.columns if c in right_cols]
    return left.select(*shared), right.select(*shared)


def project_trip_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select a fixed list of trip columns."""
    return df.select(*columns)


def filter_known_vendor(df: DataFrame, column: str = "vendorid") -> DataFrame:
    """Keep rows with a known (non-NULL) vendor."""
    return df.where(F.col(column).isNotNull())
