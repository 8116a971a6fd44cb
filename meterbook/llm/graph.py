"""Connected components of a link table, by rounds of joins that cut their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.storage import checkpointed


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b): the smallest node that links reach.

    Each round hangs the larger neighbours of every node on its smallest one, then
    does the same with the smaller neighbours, so that long chains halve and stars
    stay.  Every step is an aggregate and a join; the neighbours of one node are
    never gathered.  Links may repeat and name their ends in any order; null ends
    and links of a node to itself are ignored.
    """
    links = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == seen:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = checkpointed(larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
            .select("x.*").where("a != b").distinct())
