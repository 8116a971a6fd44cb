"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source is cut into shards, and every shard into blocks of nearly equal
numbers of words.  Blocks are the seats: sources get theirs by the highest
quotients of their targets, then the shards of a source by those of their
sizes, in groups first where there are many.  A shard's quota is laid evenly round the ring of its blocks from a
seeded place on, over documents in a seeded order, so that no block is taken
more than once above any other, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.llm.storage import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
SHARD_WORDS = 1 << 20
#: Shards of a source that get their blocks together, so that no task has to rank all shards of a large source.
GROUP = 2000
#: Most words of a block, and the least number of blocks that an average source should have.
BLOCK_WORDS, BLOCKS_A_SOURCE = 2048, 500


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to rows (source, size), one per source.

    Sources in code point order, null last, weigh ``weights``, repeating.  Targets
    add up to ``share`` of all sizes, in proportion to the weights, but none is
    above ``most`` times its source's size: they rise together, and a source
    that reaches its limit stays there.
    """
    every = Window.orderBy(F.lit(0))
    order = Window.orderBy(F.col("source").isNull(), "source")
    rising = Window.orderBy("full_at", "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    sources = (sizes.withColumn("place", F.row_number().over(order) - 1).withColumn("weight", weight)
               .withColumn("limit", most * F.col("size")).withColumn("full_at", F.col("limit") / F.col("weight")))
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = (sources.withColumn("total", share * F.sum("size").over(whole))
               .withColumn("limits_before", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
               .withColumn("weight_left", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
               .withColumn("full", F.col("limits_before") + F.col("full_at") * F.col("weight_left") <= F.col("total")))
    free = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(whole), F.lit(0.0))
    return sources.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(rest * F.col("weight") / free)).select("source", "size", "target")


def apportion(parties: DataFrame, seats: Column, limit: Column, within: list[str], party: list[str]) -> DataFrame:
    """Adds the integer ``quota`` of each party: ``seats`` by the highest quotients of ``votes``.

    ``votes`` are exact shares of the seats.  A party's quotients are its votes over 1,
    3, 5 and so on, and a seat goes to the highest one left.  Quotients are ranked
    only from two seats below a party's share to three above it, so that no
    party strays further from its share; ``limit`` is the most that it may get.
    """
    group = Window.partitionBy(*within)
    least = F.greatest(F.floor("votes") - 2, F.lit(0))
    ranked = (parties.withColumns({"least": least, "seats": seats, "limit": limit})
              .withColumn("open", F.col("seats") - F.sum("least").over(group))
              .withColumn("seat", F.explode_outer(F.when(F.col("limit") > F.col("least"), F.sequence("least", F.least(F.col("limit"), F.col("least") + 6) - 1))))
              .withColumn("quotient", F.col("votes") / (2 * F.col("seat") + 1))
              .withColumn("rank", F.row_number().over(group.orderBy(F.col("quotient").desc_nulls_last(), *party, "seat"))))
    won = F.sum(F.when(F.col("seat").isNotNull() & (F.col("rank") <= F.col("open")), 1).otherwise(0))
    return ranked.groupBy(*parties.columns).agg((F.first("least") + won).alias("quota"))


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", *, weights: tuple[int, ...] = (5, 2, 1),
        share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """One row per document: id, source, size, source_size, target, taken.

    ``size`` is the number of words parted by white space, 0 for null texts, and
    ``taken`` how many words the mix takes from the document, repeats counted; it is at
    most ``most`` (a whole number) times its size.  See `source_targets` for ``target``.
    Null sources are one source.  Rows with null or equal ids, equal rows
    included, are documents of their own.  If no text has words, nothing is taken.
    """
    sized = checkpointed(docs.select(
        F.col(id).alias("id"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("size")), weights, share, most)
    sources = sources.withColumnRenamed("size", "source_size").withColumn("shards", F.ceil(F.col("source_size") / SHARD_WORDS))
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = checkpointed(sources.withColumn("block", F.greatest(F.lit(1), F.least(
        F.lit(BLOCK_WORDS), F.floor(F.sum("source_size").over(every) / F.count("*").over(every) / BLOCKS_A_SOURCE)))))

    shard = F.when(F.col("shards") > 1, F.pmod(F.xxhash64(F.lit(seed), "id", "size"), "shards")).otherwise(0)
    placed = (sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"]).withColumn("shard", shard)
              .withColumn("source", F.struct("source")))
    shards = (placed.where("size > 0").groupBy("source", "shard", "source_size", "target", "block").agg(F.sum("size").alias("length"))
              .withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("length") / F.col("block")).cast("long"))))
    by_source = shards.groupBy("source", "source_size", "target").agg(F.sum("blocks").alias("all_blocks"))
    by_source = by_source.withColumn("votes", F.col("target") * F.col("all_blocks") / F.col("source_size")).withColumn("one", F.lit(1))
    seats = F.round(F.sum("votes").over(Window.partitionBy("one"))).cast("long")
    by_source = apportion(by_source, seats, (F.col("all_blocks") * int(most)), ["one"], ["source"])
    shards = shards.withColumn("group", F.floor(F.col("shard") / GROUP))
    groups = (shards.groupBy("source", "group").agg(F.sum("blocks").alias("group_blocks"))
              .join(by_source.select("source", "all_blocks", F.col("quota").alias("source_quota")), "source")
              .withColumn("votes", F.col("source_quota") * F.col("group_blocks") / F.col("all_blocks")))
    groups = apportion(groups, F.col("source_quota"), F.col("group_blocks") * int(most), ["source"], ["group"])
    shards = (shards.join(groups.select("source", "group", "group_blocks", F.col("quota").alias("group_quota")), ["source", "group"])
              .withColumn("votes", F.col("group_quota") * F.col("blocks") / F.col("group_blocks")))
    quotas = apportion(shards, F.col("group_quota"), F.col("blocks") * int(most), ["source", "group"], ["shard"]).select(
        "source", "shard", "length", "blocks", "quota", F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), "blocks").alias("turn"))

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    spread = placed.select("id", "source", "size", "source_size", "target", "shard", end.alias("end")).join(quotas, ["source", "shard"], "left")
    taken = F.when(F.col("size") > 0, _taken_before("end") - _taken_before("(end - size)")).otherwise(0)
    return spread.select(F.col("id").alias(id), F.col("source.source").alias(source), "size", "source_size", "target", taken.cast("long").alias("taken"))


def _taken_before(word: str) -> Column:
    """Words taken from a shard before a place in it, repeats counted, as blocks share its length and quota evenly."""
    block = f"({word} * blocks div length)"
    dealt = f"(({block} + turn) * quota div blocks)"
    here = f"(({block} + turn + 1) * quota div blocks - {dealt})"
    return F.expr(f"(2 * (({dealt} - turn * quota div blocks) * length + {word} * blocks % length * {here}) + blocks) div (2 * blocks)")
