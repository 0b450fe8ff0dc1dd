"""Streaming the customer change feed.

The feed arrives as files in arrival order. Redelivered changes are exact copies with
the same change_id and the same arrival time, so a micro-batch only has to be compared
with what was written for its own arrival months. The merge is order-independent and idempotent
(see `lakestrata.operators.changes`), so applying micro-batches of any size, late
changes and replays included, converges to the same table as one batch merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakestrata.functions.dates import month_start, utc_date
from lakestrata.operators import changes as C
from lakestrata.sources.catalog import Layers, replace_table


def change_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*schema.fieldNames())


def dedupe_change_feed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write each change once to an append-only folder, partitioned by `arrival_month`.

    A micro-batch drops the changes that the folder already holds for the same arrival
    months, its own from an interrupted attempt included, so neither files out of order nor
    a replay lose or repeat a change. No streaming state is kept.
    """
    dated = T.StructType([*schema.fields, T.StructField("arrival_month", T.DateType())])
    spark.createDataFrame([], dated).write.mode("append").partitionBy("arrival_month").parquet(out_path)

    def append_new(batch: DataFrame, epoch: int) -> None:
        fresh = batch.dropDuplicates(["change_id"]).withColumn("arrival_month", month_start(utc_date("arrived_at")))
        months = [r.arrival_month for r in fresh.select("arrival_month").distinct().collect()]
        held = batch.sparkSession.read.schema(dated).parquet(out_path).filter(F.col("arrival_month").isin(months)).select("arrival_month", "change_id")
        same = [fresh[c].eqNullSafe(held[c]) for c in ("arrival_month", "change_id")]
        fresh.join(held, same, "left_anti").write.mode("append").partitionBy("arrival_month").parquet(out_path)

    w = change_stream(spark, path, schema, max_files_per_trigger).writeStream.foreachBatch(append_new)
    w = w.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def _with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])


def stream_merge_changes(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    changes_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the deciding change per key of each micro-batch to a folder, by `epoch`.

    A micro-batch writes no more rows than it has keys, however large the table is.
    `merged_state` gives the table with these changes applied, `fold_changes` works them
    into it for good. A replayed micro-batch appends the same changes again, which the
    merge counts once.
    """
    spark.createDataFrame([], _with_epoch(schema)).write.mode("append").partitionBy("epoch").parquet(changes_path)

    def append_latest(batch: DataFrame, epoch: int) -> None:
        latest = C.latest_change(C.normalize_feed(batch)).withColumn("epoch", F.lit(epoch).cast("long"))
        latest.write.mode("append").partitionBy("epoch").parquet(changes_path)

    w = change_stream(spark, path, schema, max_files_per_trigger).writeStream.foreachBatch(append_latest)
    w = w.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def merged_state(
    spark: SparkSession, state_table: str, schema: T.StructType, changes_path: str, folded: int = -1
) -> DataFrame:
    """The merge state in `state_table` with the streamed changes applied.

    Deleted keys stay as tombstones, so that an older change arriving later cannot bring a
    key back; `changes.merged_table` gives the visible table. Micro-batches up to `folded`,
    which the state already holds, are not read.
    """
    changes = spark.read.schema(_with_epoch(schema)).parquet(changes_path).filter(F.col("epoch") > folded)
    return C.merge_changes(spark.table(state_table), changes)


def fold_changes(
    spark: SparkSession, state_table: str, schema: T.StructType, changes_path: str, layers: Layers, folded: int = -1
) -> int:
    """Replace `state_table` by its state with the streamed changes applied; returns the
    last micro-batch that readers may skip from now on (see `merged_state`).

    The newest micro-batch may still be written or replayed, so it is never skipped.
    """
    newest = spark.read.schema(_with_epoch(schema)).parquet(changes_path).agg(F.max("epoch")).first()[0]
    replace_table(merged_state(spark, state_table, schema, changes_path, folded), state_table, layers)
    return folded if newest is None else max(folded, newest - 1)
