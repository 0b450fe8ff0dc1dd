"""Previous and next rows within a key's ordered sequence, safe for hot keys.

`lag`/`lead` over `Window.partitionBy(key)` put every row of a key into one task; a key
holding a large share of the data (a reseller account, a bulk-loaded product) then
becomes one straggler task that sorts and buffers all of it. Here the rows are instead
range-partitioned on (key, ordering), so Spark's sampled range bounds split a hot key
over many partitions. Neighbours are taken inside each (partition, key) run with an
ordinary window, whose groups are now bounded by the partition size, and the first (or
last) row of each run is then patched from the adjacent run of the same key: one edge
row per run, so that join is small and evenly spread.

The ordering must be total (add tie-breakers). The numbered rows are written once to
the shared checkpoint folder, so all steps read the same runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.operators.rules import keep_latest
from lakestrata.session import cut_lineage


def with_neighbours(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    direction: str = "prev",
    prefix: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add `<prefix><column>` holding each column's value on the previous (`prev`) or
    next (`next`) row of the same key in `order` (ascending, NULL first), plus
    `<prefix>exists` telling whether there is such a row.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    prefix = prefix or f"{direction}_"
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = list(key)
    sort_cols = keys + list(order)
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in sort_cols]).sortWithinPartitions(
        *[F.col(c).asc_nulls_first() for c in sort_cols]
    )
    # Range bounds come from sampling; the numbered rows are materialised once so that
    # every branch below sees the same runs (and a lost executor cannot renumber them).
    seq = cut_lineage(
        ranged.withColumn("__pid", F.spark_partition_id()).withColumn("__seq", F.monotonically_increasing_id())
    )
    run = Window.partitionBy("__pid", *keys).orderBy("__seq")
    offset = F.lag if direction == "prev" else F.lead
    carried = list(columns)
    inner = seq.select(
        "*",
        *[offset(F.col(c)).over(run).alias(f"{prefix}{c}") for c in carried],
        offset(F.lit(True)).over(run).isNotNull().alias(f"{prefix}exists"),
        (F.lead(F.lit(1)).over(run).isNull()).alias("__last"),
        (F.lag(F.lit(1)).over(run).isNull()).alias("__first"),
    )
    # The row at the open end of each run takes its neighbour from the adjacent run of the
    # same key. A key has at most one run per partition, so a window over runs stays small.
    open_end, near_end = ("__first", "__last") if direction == "prev" else ("__last", "__first")
    runs = Window.partitionBy(*keys).orderBy("__pid")
    given = inner.filter(near_end).select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        F.col("__pid").alias("__p"),
        offset(F.struct(F.lit(True).alias("exists"), *carried)).over(runs).alias("__near"),
    )
    on = [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys] + [F.col("__pid") == F.col("__p")]
    joined = inner.filter(open_end).join(given, on, "left")
    patched = joined.select(
        *df.columns,
        *[F.col(f"__near.{c}").alias(f"{prefix}{c}") for c in carried],
        F.col("__near").isNotNull().alias(f"{prefix}exists"),
    )
    return inner.filter(~F.col(open_end)).select(*patched.columns).unionByName(patched)


def is_greatest_in_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], target: str
) -> DataFrame:
    """Flag (1/0) the one row per key that comes first in `order` (greatest first, NULL
    last), without sorting whole keys.

    The greatest ordering struct per key is a map-side-combined aggregate, joined back on
    the key (a hot key's rows are split by adaptive skew-join handling). Rows equal to
    their key's best are exact ties on the ordering; only those few are ranked, so
    exactly one row per key is flagged.
    """
    keys = list(key)
    tagged = df.withColumn("__ord", F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]))
    best = tagged.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(F.max("__ord").alias("__best"))
    joined = tagged.join(best, [tagged[k].eqNullSafe(F.col(f"__k_{k}")) for k in keys], "left")
    top = F.col("__ord").eqNullSafe(F.col("__best"))
    others = joined.filter(~top).select(*df.columns, F.lit(0).alias(target))
    tied = joined.filter(top)
    first = F.row_number().over(Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.lit(1)))
    winners = tied.select(*df.columns, (first == 1).cast("int").alias(target))
    return others.unionByName(winners)
