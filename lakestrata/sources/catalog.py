"""Layer databases and table writes.

A warehouse has four layer databases: monitoring (load audit), bronze (raw loads with
lineage), silver (refined tables) and gold (star schema). Their data lives under one
shared root folder given by the caller.

Replacing a table must never leave readers without one, and a job may read the table it
replaces. Plain Parquet tables cannot promise either (an overwrite that fails part way
leaves no table, and overwriting a table being read is refused), so `replace_table`
writes each version to a fresh folder and, only once the write has succeeded, points a
catalog view at it with `CREATE OR REPLACE VIEW`. Readers see the old or the new version,
never a mix. Appends (the audit table, append-only bronze) go to real Parquet tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Layers:
    """Names and storage root of the layer databases."""

    root: str
    monitoring: str = "monitoring_db"
    bronze: str = "bronze_db"
    silver: str = "silver_db"
    gold: str = "gold_db"
    audit_table: str = "load_audit"
    rule_counts_table: str = "rule_row_counts"

    @property
    def audit_name(self) -> str:
        return f"{self.monitoring}.{self.audit_table}"

    @property
    def rule_counts_name(self) -> str:
        return f"{self.monitoring}.{self.rule_counts_table}"

    def databases(self) -> list[tuple[str, str]]:
        return [
            (self.monitoring, "Load audit and pipeline monitoring"),
            (self.bronze, "Raw source loads with lineage columns"),
            (self.silver, "Cleaned, standardised and enriched tables"),
            (self.gold, "Star schema: dimensions and facts"),
        ]

    def location(self, database: str, table: str | None = None) -> str:
        base = f"{self.root.rstrip('/')}/{database}.db"
        return base if table is None else f"{base}/{table}"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_layers(spark: SparkSession, layers: Layers) -> DataFrame:
    """Create the four layer databases if they do not exist; returns SHOW DATABASES."""
    for name, comment in layers.databases():
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(name)} COMMENT {_sql_text(comment)} "
            f"LOCATION {_sql_text(layers.location(name))}"
        )
    return list_databases(spark)


def list_databases(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW DATABASES")


def list_layer_tables(spark: SparkSession, database: str) -> DataFrame:
    return spark.sql(f"SHOW TABLES IN {_quote(database)}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def _split(name: str) -> tuple[str, str]:
    if "." not in name:
        raise ValueError(f"table name must be qualified as database.table: {name}")
    db, table = name.split(".", 1)
    return db, table


def write_version(
    df: DataFrame, name: str, layers: Layers, partition_by: Sequence[str] | None = None, measures: Mapping[str, Column] | None = None
) -> tuple[str, dict[str, int]]:
    """Write `df` as a new version of table `name` that readers do not see yet.

    Returns its folder and `measures`, aggregates taken on the write itself (no second scan).
    """
    db, table = _split(name)
    path = f"{layers.location(db, table)}/v-{uuid.uuid4().hex}"
    obs = Observation(f"measures_{uuid.uuid4().hex}")
    if measures:
        df = df.observe(obs, *[column.alias(measure) for measure, column in measures.items()])
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path, dict(obs.get) if measures else {}


def publish_version(spark: SparkSession, name: str, path: str) -> None:
    """Let readers of table `name` see the version in folder `path`, in one step."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT * FROM parquet.`{path}`")


def replace_table(
    df: DataFrame,
    name: str,
    layers: Layers,
    partition_by: Sequence[str] | None = None,
    count_rows: bool = False,
) -> tuple[str, int | None]:
    """Replace table `name` (rows and schema) with `df` in one step.

    With `count_rows`, the rows written are counted on the write. Returns (version folder,
    rows or None).
    """
    path, found = write_version(df, name, layers, partition_by, {"rows": F.count(F.lit(1))} if count_rows else None)
    publish_version(df.sparkSession, name, path)
    return path, found.get("rows")


def create_table(spark: SparkSession, name: str, schema: T.StructType, layers: Layers) -> None:
    """Create an empty Parquet table if it does not exist (for append-only tables)."""
    db, table = _split(name)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING parquet "
        f"LOCATION {_sql_text(layers.location(db, table))}"
    )


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by name.

    Column order in `df` does not matter; a column the table lacks is an error, and
    earlier rows are never rewritten.
    """
    spark = df.sparkSession
    target = spark.table(name).columns
    extra = [c for c in df.columns if c not in target]
    if extra:
        raise ValueError(f"columns not in {name}: {extra}")
    df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in target]).write.insertInto(
        name, overwrite=False
    )
