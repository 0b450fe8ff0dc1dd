"""Grouping records that probably describe one real-world entity.

Records link when they share a match key (for customers: name plus birth date, or name
plus country plus create date). Clusters are the connected components of these links.
Rather than emitting
every pair of records that share a key (quadratic in the group size), each record is
linked to the least record with that key, one map-side-combined minimum per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.functions.text import strip_spaces
from lakestrata.operators.components import connected_components
from lakestrata.session import cut_lineage


def numeric_order(c: Column) -> Column:
    """Sort key comparing numeric text as numbers (non-numbers after, by text)."""
    num = c.try_cast("decimal(38,0)")
    return F.struct(num.isNull().alias("nn"), num.alias("num"), c.alias("txt"))


def resolve_duplicates(records: DataFrame, match_keys: Sequence[Column], id_col: str = "cst_id") -> DataFrame:
    """Clusters of two or more records linked by any of `match_keys` (NULL keys link
    nothing). Returns (id, cluster_id, cluster_size), cluster_id the least id as a number."""
    keys = F.array(*[F.struct(F.lit(i).alias("i"), k.cast("string").alias("k")) for i, k in enumerate(match_keys)])
    keyed = records.select(numeric_order(F.col(id_col)).alias("a"), F.explode(keys).alias("key")).filter("key.k IS NOT NULL")
    least = keyed.groupBy("key").agg(F.min("a").alias("b"))
    comp = cut_lineage(connected_components(keyed.join(least, "key").select("a", "b")))
    sized = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comp.join(sized, "component")
        .filter(F.col("cluster_size") > 1)
        .select(F.col("node.txt").alias(id_col), F.col("component.txt").alias("cluster_id"), F.col("cluster_size").cast("bigint"))
    )


def customer_match_keys(dim: DataFrame) -> list[Column]:
    """Name with birth date, and name with country and create date, as JSON text."""
    name = F.concat_ws(" ", F.lower(strip_spaces("first_name")), F.lower(strip_spaces("last_name")))
    named = F.trim(name) != ""
    by_birth = F.when(named & F.col("birth_date").isNotNull(), F.to_json(F.struct(name.alias("n"), F.col("birth_date").alias("b"))))
    by_place = F.when(
        named & F.col("country").isNotNull() & F.col("create_date").isNotNull(),
        F.to_json(F.struct(name.alias("n"), F.col("country").alias("c"), F.col("create_date").alias("d"))),
    )
    return [by_birth, by_place]


def resolve_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Clusters of conformed customers (one row per cst_id, without the unknown member)."""
    real = customers.filter(F.col("cst_id").isNotNull())
    return resolve_duplicates(real, customer_match_keys(real), "cst_id")


def masters_of(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """(cst_id, master_id) of every customer: its cluster's id, or its own if it has no double."""
    placed = customers.select("cst_id").join(clusters.select("cst_id", "cluster_id"), "cst_id", "left")
    return placed.select("cst_id", F.coalesce("cluster_id", "cst_id").alias("master_id"))


def golden_customers(members: DataFrame) -> DataFrame:
    """One customer per master_id from its members' conformed rows.

    Names are those of the newest member; gender, birth date and country each come from the
    newest member that has one. The newest has the latest create date (none is oldest), ties
    going to the lesser cst_id. Aggregates of fixed size do this, however many doubles there are.
    """
    age = F.struct(F.col("create_date").isNull(), -F.unix_date("create_date"), "cst_id")

    def newest(column: str, known: Column) -> Column:
        return F.min_by(column, F.when(known, age)).alias(column)

    anyone = F.lit(True)
    return members.groupBy("master_id").agg(
        F.count(F.lit(1)).alias("members"),
        newest("first_name", anyone),
        newest("last_name", anyone),
        F.coalesce(newest("gender", F.col("gender") != "N/A"), F.lit("N/A")).alias("gender"),
        newest("birth_date", F.col("birth_date").isNotNull()),
        newest("country", F.col("country").isNotNull()),
    )
