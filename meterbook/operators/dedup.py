"""First-row-per-key deduplication, the test-run cap and the dedup audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def survivor_order(columns: Sequence[str], keys: Sequence[str],
                   order_by: Sequence[str] = ("unique_row_id",)) -> list[str]:
    """All columns but the keys, in the order in which they decide which row of a key survives."""
    rest = [c for c in columns if c not in keys]
    first = [c for c in order_by if c in rest]
    return first + sorted(c for c in rest if c not in first)


def dedup_trips(df: DataFrame, keys: Sequence[str],
                order_by: Sequence[str] = ("unique_row_id",)) -> DataFrame:
    """Keep exactly one row per key; NULL key values form their own group.

    The survivor is the smallest row by ``order_by`` and then every other
    column by name, ascending with NULLs first, so the result never depends
    on partitioning or task order.  It is computed as ``min(struct(...))``
    per key: a partial aggregate reduces every key to one candidate per task
    before the shuffle, so a key holding a large share of the rows costs no
    more than any other.
    """
    order = survivor_order(df.columns, keys, order_by)
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in order])
            .select(*df.columns))


def limit_test_run(df: DataFrame, is_test_run: bool, n: int = 100,
                   order_by: Sequence[str] = ("tripid",)) -> DataFrame:
    """In test-run mode keep at most ``n`` rows, the first by ``order_by``;
    otherwise return every row.  The cap is a top-n: each task keeps its own
    first ``n`` rows and only those are merged."""
    if not is_test_run:
        return df
    return df.orderBy(*order_by).limit(n)


def dedup_collisions(organised: DataFrame, vendor: str = "VendorID",
                     pickup: str = "pickup_datetime") -> DataFrame:
    """Vendor and pickup-time pairs held by several rows of known vendors.

    ``n_rows`` counts the pair's rows, repeats included; ``n_distinct_rows``
    counts distinct rows over every column, NULLs equal.  Rows are first
    collapsed to distinct rows with their multiplicity, so a pair with many
    repeats shuffles one row per distinct value, not one per repeat.
    """
    known = organised.where(F.col(vendor).isNotNull())
    distinct_rows = known.groupBy(*known.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows
            .groupBy(F.col(vendor).alias("vendorid"), F.col(pickup).alias("pickup_datetime"))
            .agg(F.sum("_n").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct_rows"))
            .where(F.col("n_rows") > 1))
