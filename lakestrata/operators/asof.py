"""Finding the version of a key that held at a row's time, without a range join.

A join on the key alone meets every version with every row of the key, which for a key
with a large share of both is their product. Here rows and versions are united, sorted by
key and time in sampled ranges, and each row takes the last version before it. A busy key
spreads over many ranges; its last version is carried on across their edges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.session import cut_lineage


def with_latest_version(
    rows: DataFrame,
    versions: DataFrame,
    on: Mapping[str, str],
    at: str,
    since: str,
    columns: Sequence[str],
    target: str,
    partitions: int | None = None,
) -> DataFrame:
    """`rows` with the struct column `target`: `columns` of the last version of their key
    whose `since` is not after the row's `at`; NULL where there is none.

    `on` maps the rows' key columns to those of the versions. A version with a NULL `since`
    counts as the first of its key. Rows with a NULL key or time have no version. All rows
    stay, repeated ones too. Versions of a key that begin at the same time have no order.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [f"__key{i}" for i in range(len(on))]
    timed = F.col(at).isNotNull()
    for ours in on:
        timed = timed & F.col(ours).isNotNull()
    version = F.struct(*columns)
    kind = versions.select(version.alias("v")).schema["v"].dataType
    events = versions.dropna(subset=list(on.values())).select(
        *[F.col(theirs).alias(k) for k, theirs in zip(keys, on.values())],
        F.col(since).alias("__time"),
        F.lit(0.0).alias("__place"),
        version.alias("__version"),
        F.lit(None).cast(rows.select(F.struct("*").alias("r")).schema["r"].dataType).alias("__row"),
    )
    # A random place among rows of the same key and time lets a range end between them.
    asked = rows.filter(timed).select(
        *[F.col(ours).alias(k) for k, ours in zip(keys, on)],
        F.col(at).alias("__time"),
        (F.rand(11) + 1).alias("__place"),
        F.lit(None).cast(kind).alias("__version"),
        F.struct("*").alias("__row"),
    )
    order = [*map(F.col, keys), F.col("__time").asc_nulls_first(), F.col("__place")]
    ranged = events.union(asked).repartitionByRange(n, *order).withColumn("__range", F.spark_partition_id())
    placed = cut_lineage(ranged)  # range bounds are sampled: all steps below must see the same ones

    # Only a key that fills the end of one range goes on in the next, so that fewer keys than
    # ranges do, and they take up fewer than twice as many (key, range) pairs as there are ranges.
    split = placed.groupBy(*keys).agg(F.min("__range").alias("a"), F.max("__range").alias("b")).filter("a < b")
    last = (
        placed.filter(F.col("__version").isNotNull())
        .join(F.broadcast(split.select(*keys)), keys)
        .groupBy(*keys, "__range")
        .agg(F.max_by("__version", F.struct(F.col("__time").isNotNull(), "__time")).alias("__last"))
    )
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        split.select(*keys, F.explode(F.sequence("a", "b")).alias("__range"))
        .join(last, [*keys, "__range"], "left")
        .select(*keys, "__range", F.last("__last", ignorenulls=True).over(earlier).alias("__carried"))
    )
    run = Window.partitionBy("__range", *keys).orderBy(*order[len(keys) :]).rowsBetween(Window.unboundedPreceding, 0)
    found = (
        placed.withColumn("__version", F.last("__version", ignorenulls=True).over(run))
        .filter(F.col("__row").isNotNull())
        .join(F.broadcast(carried), [*keys, "__range"], "left")
        .select("__row.*", F.coalesce("__version", "__carried").alias(target))
    )
    return found.unionByName(rows.filter(~timed).withColumn(target, F.lit(None).cast(kind)))
