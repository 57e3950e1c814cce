"""Turn candidate groups into links, and links into connected components, at any group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagedex.session import store

#: Members that a task compares at once. Larger groups are compared block by block.
BLOCK_MEMBERS = 1000


def comparison_blocks(members: DataFrame, size: int = BLOCK_MEMBERS) -> DataFrame:
    """Deal candidate groups into blocks in which every two members of a group meet.

    ``members`` has ``group`` and ``member``. Groups with the same members
    count once, and groups of one are left out. A group larger than ``size``
    is cut into parts, and each pair of parts forms a block, so no task ever
    holds more than two parts. Returns ``block, member``.
    """
    members = store(members.distinct())
    mark = F.xxhash64("member")
    groups = members.groupBy("group").agg(F.count("*").alias("n"), F.sum(mark.cast("decimal(38,0)")).alias("mark"), F.min("member").alias("least"))
    groups = groups.where("n > 1").groupBy("n", "mark", "least").agg(F.min("group").alias("group")).select("group", F.ceil(F.col("n") / size).cast("int").alias("parts"))
    dealt = members.join(groups, "group").withColumn("part", F.pmod(F.xxhash64("member", F.lit(1)), F.col("parts")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return dealt.select("group", "member", "part", others).select(
        F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "member"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member that each linked one can reach: ``member, component``.

    ``links`` has ``a`` and ``b``. Rounds of two steps make every member point
    at the smallest one it knows of, until nothing changes; their number grows
    with the logarithm of the longest chain. Links stay spread over the
    cluster, and a member with very many is pre-aggregated by each task.
    """
    edges = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = store(larger.where("a != b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").unionByName(least.select("a", F.col("low").alias("b")))
        edges = store(smaller.distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("component"))
        state = now
