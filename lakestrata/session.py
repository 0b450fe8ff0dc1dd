"""Locations and settings a job reads from the caller's session.

Jobs never invent machine-local folders: tables go under the session's warehouse
directory (`spark.sql.warehouse.dir`) and lineage cuts and streaming checkpoints under
the cluster's checkpoint directory (`spark.checkpoint.dir`). Both are shared storage on
a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakestrata.sources.catalog import Layers


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (`spark.checkpoint.dir`, else
    the SparkContext's checkpoint directory); when the session names none, a folder under
    its warehouse directory, which is shared storage as well."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return d.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate data."""
    return f"{checkpoint_root(spark)}/lakestrata/{purpose}-{uuid.uuid4().hex}"


def warehouse_layers(spark: SparkSession, run: str | None = None) -> Layers:
    """Layers stored under the session's warehouse directory.

    With `run`, each call gets its own subfolder, so concurrent runs never write to the
    same version folders.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{base}/lakestrata" if run is None else f"{base}/lakestrata/{run}-{uuid.uuid4().hex[:12]}"
    return Layers(root=root)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write `df` once to a fresh folder under the shared checkpoint directory and return
    it read back, with a plan that starts at that folder.

    Used where later steps must all see exactly the same rows (sampled range bounds,
    numbering) and by iterative jobs, so that each round's plan does not grow with the
    number of rounds. The data is computed once (an eager RDD checkpoint would compute
    it twice) and survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, "lineage")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def source_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A source table stored as `<base>/<name>.parquet`."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
