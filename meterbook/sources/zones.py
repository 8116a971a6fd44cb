"""The taxi zone lookup: CSV conversion with missing-value tokens and the
text-preserving seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.schemas import PANDAS_NA_TOKENS, ZONE_SCHEMA

TEXT_COLUMNS = ("Borough", "Zone", "service_zone")


def null_tokens(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS,
                tokens: Sequence[str] = PANDAS_NA_TOKENS) -> DataFrame:
    """Turn whole values equal to a token (case and spaces as written) into
    NULL; every other value is kept exactly, trailing spaces included."""
    token_list = list(tokens)
    out = df
    for c in columns:
        out = out.withColumn(c, F.when(F.col(c).isin(token_list), F.lit(None))
                             .otherwise(F.col(c)))
    return out


def read_zone_csv(spark: SparkSession, src: str,
                  tokens: Sequence[str] | None = PANDAS_NA_TOKENS) -> DataFrame:
    """Read a header CSV of zones, a file or the only one in a folder, typed (int, string,
    string, string).

    ``tokens`` lists the values that become NULL; pass ``None`` (the seed
    route) to keep every value as text.  Empty fields stay empty text unless
    '' is a token.
    """
    df = (spark.read.schema(ZONE_SCHEMA).option("header", "true")
          .option("nullValue", "\u0000").option("emptyValue", "")
          .option("escape", '"').option("multiLine", "true")
          .option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true")
          .option("mode", "FAILFAST").csv(src))
    return df if tokens is None else null_tokens(df, TEXT_COLUMNS, tokens)


def ingest_zone_csv(spark: SparkSession, src: str, dest: str) -> DataFrame:
    """Convert the zone CSV to one typed Parquet file at ``dest``."""
    zones = read_zone_csv(spark, src)
    zones.coalesce(1).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def load_zone_seed(spark: SparkSession, src: str, view: str = "taxi_zone_lookup") -> DataFrame:
    """Load the checked-in zone CSV as the seed, keeping tokens as text, and
    name it as a view."""
    seed = read_zone_csv(spark, src, tokens=None)
    seed.createOrReplaceTempView(view)
    return spark.table(view)
