"""Items that occur together in groups, such as products in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import cut_lineage

#: Items of a group that one join key holds at most, on average.
BLOCK = 512


def items_together(lines: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """One row per pair of different items that share a group: item_a (the lesser), item_b,
    together (groups with both), groups_a, groups_b, and lift (how much more often they meet
    than if items were spread by chance).

    An item counts once per group. Rows without a group or an item are left out. The items
    of a large group are dealt to blocks, and each pair of blocks is a join key of its own,
    so that its pairs, which grow with the square of its size, are made by many tasks.
    """
    held = cut_lineage(lines.select(F.col(group).alias("g"), F.col(item).alias("x")).dropna().distinct())
    large = cut_lineage(held.groupBy("g").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("k")).filter("k > 1"))
    dealt = held.join(large, "g", "left").withColumn("k", F.coalesce("k", F.lit(1))).withColumn("own", F.pmod(F.xxhash64("x"), "k").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("k") - 1))
    first = dealt.select("g", F.col("x").alias("item_a"), F.col("own").alias("i"), others.alias("j"))
    second = dealt.select("g", F.col("x").alias("item_b"), others.alias("i"), F.col("own").alias("j"))
    met = first.join(second, ["g", "i", "j"]).filter("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))
    each = cut_lineage(held.groupBy("x").agg(F.count(F.lit(1)).alias("n")))
    groups = held.select("g").distinct().count()
    lift = F.col("together") * F.lit(float(groups)) / (F.col("groups_a").cast("double") * F.col("groups_b"))
    return (
        met.join(each.select(F.col("x").alias("item_a"), F.col("n").alias("groups_a")), "item_a")
        .join(each.select(F.col("x").alias("item_b"), F.col("n").alias("groups_b")), "item_b")
        .select("item_a", "item_b", "together", "groups_a", "groups_b", lift.alias("lift"))
    )
