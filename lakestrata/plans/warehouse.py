"""Whole-warehouse plans: setup, bronze to silver to gold, and their checks.

These plans write real tables through the layer catalog: bronze by ingestion, silver by
the refinement engine and gold by the star-schema build, which reads the silver tables
back from the catalog. Each step is one or a few distributed writes; the driver only
sequences them and keeps the small per-table results (row counts, audit records).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions.text import SIGNED_INTEGER, parse_integer
from lakestrata.operators import star
from lakestrata.operators.audit import AUDIT_SCHEMA, AuditLog
from lakestrata.plans.ingest import IngestRun, SourceFile, ingest_sources
from lakestrata.plans.refine import Gate, Refiner
from lakestrata.plans.silver import silver_config, silver_registry
from lakestrata.sources.catalog import Layers, create_layers, replace_table

SILVER_ORDER = ["cust_info", "prd_info", "sales_details", "cust_az12", "loc_a101", "px_cat_g1v2"]


def setup_layers(spark: SparkSession, layers: Layers) -> DataFrame:
    """Create the layer databases and the audit table; safe to repeat."""
    dbs = create_layers(spark, layers)
    AuditLog(spark, layers).ensure()
    return dbs


#: What each silver table must meet before readers see a new version.
SILVER_GATES = {
    "cust_info": Gate("cst_create_date IS NOT NULL", 0.05),
    "prd_info": Gate("prd_cost IS NOT NULL", 0.05),
    "sales_details": Gate("sls_order_dt IS NOT NULL", 0.05),
    "cust_az12": Gate("birth_date IS NOT NULL", 0.05),
    "loc_a101": Gate("country IS NOT NULL", 0.05),
    "px_cat_g1v2": Gate("maintenance IS NOT NULL", 0.05),
}


def refiner(spark: SparkSession, layers: Layers, tables: Sequence[str] | None = None) -> Refiner:
    return Refiner(spark, silver_config(layers, list(tables) if tables else None), layers, silver_registry())


def customer_profile_counts(silver_customers: DataFrame) -> DataFrame:
    """Customers and active customers per (gender, marital status) of silver customers."""
    return silver_customers.groupBy("cst_gender", "cst_marital_status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("is_active").cast("bigint").alias("active_customers"),
    )


def gold_tables(spark: SparkSession, layers: Layers) -> dict[str, DataFrame]:
    """Gold dimensions and fact (lazy) from the silver tables in the catalog."""
    def s(name: str) -> DataFrame:
        return spark.table(f"{layers.silver}.{name}")

    dim_c = star.build_dim_customers(s("cust_info"), s("cust_az12"), s("loc_a101"))
    dim_p = star.build_dim_products(s("prd_info"), s("px_cat_g1v2"))
    dim_d = star.build_date_dimension(s("sales_details"))
    return {"dim_customers": dim_c, "dim_products": dim_p, "dim_date": dim_d}


def build_star_schema(spark: SparkSession, layers: Layers) -> DataFrame:
    """Write the three dimensions, then the sales fact resolved against the written
    dimensions. Returns (table_name, rows) per written table."""
    counts = []
    for name, df in gold_tables(spark, layers).items():
        _, rows = replace_table(df, f"{layers.gold}.{name}", layers, count_rows=True)
        counts.append((f"{layers.gold}.{name}", rows))
    fact = star.build_fact_sales(
        spark.table(f"{layers.silver}.sales_details"),
        spark.table(f"{layers.gold}.dim_customers"),
        spark.table(f"{layers.gold}.dim_products"),
    )
    _, rows = replace_table(fact, f"{layers.gold}.fact_sales", layers, count_rows=True)
    counts.append((f"{layers.gold}.fact_sales", rows))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def unresolved_fact_keys(spark: SparkSession, layers: Layers) -> DataFrame:
    """Fact rows whose customer or product key is missing from its dimension."""
    fact = spark.table(f"{layers.gold}.fact_sales")
    dc = spark.table(f"{layers.gold}.dim_customers").select("customer_key")
    dp = spark.table(f"{layers.gold}.dim_products").select("product_key")
    return fact.join(dc, "customer_key", "left_anti").unionByName(fact.join(dp, "product_key", "left_anti"))


def end_to_end_run(spark: SparkSession, manifest: Sequence[SourceFile], layers: Layers) -> tuple[DataFrame, IngestRun]:
    """Setup, audited bronze ingestion, silver refinement of all six tables and the
    gold star schema. Returns (database_name, table_name, rows) per written table and
    the ingestion run. A source that failed to load makes the steps that need it fail
    with an error naming it."""
    setup_layers(spark, layers)
    run = ingest_sources(spark, manifest, layers)
    failed = [r.audit["table_name"] for r in run.results if r.audit["load_status"] != "SUCCESS"]
    out: list[tuple[str, str, int]] = []
    for r in run.results:
        if r.audit["load_status"] == "SUCCESS":
            db, t = r.audit["table_name"].split(".", 1)
            out.append((db, t, int(r.audit["row_loaded"])))
    if failed:
        raise RuntimeError(f"bronze load failed for {', '.join(failed)}; silver and gold not built")
    ref = refiner(spark, layers)
    for res in ref.run_all():
        db, t = res.target_table.split(".", 1)
        out.append((db, t, int(res.rows_written or 0)))
    for row in build_star_schema(spark, layers).collect():
        db, t = row["table_name"].split(".", 1)
        out.append((db, t, int(row["rows"])))
    batch_ids = [r.audit["batch_id"] for r in run.results]
    audit_rows = (
        spark.table(layers.audit_name).filter(F.col("batch_id").isin(batch_ids)).count()
    )
    out.append((layers.monitoring, layers.audit_table, audit_rows))
    return spark.createDataFrame(out, "database_name string, table_name string, rows bigint"), run


def sales_totals(df: DataFrame, layer: str, column: str, typed: bool) -> DataFrame:
    amount = F.col(column) if typed else parse_integer(column, "bigint", SIGNED_INTEGER)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).cast("bigint").alias("sales_total")).select(
        F.lit(layer).alias("layer"), "rows", "sales_total"
    )


def layer_reconciliation(spark: SparkSession, source: DataFrame, layers: Layers) -> DataFrame:
    """Sales row counts and totals per layer: source, bronze, silver and gold."""
    parts = [
        sales_totals(source, "source", "sls_sales", False),
        sales_totals(spark.table(f"{layers.bronze}.sales_details"), "bronze", "sls_sales", False),
        sales_totals(spark.table(f"{layers.silver}.sales_details"), "silver", "sls_sales", True),
        sales_totals(spark.table(f"{layers.gold}.fact_sales"), "gold", "sales_amount", True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_rows_of(spark: SparkSession, run: IngestRun) -> DataFrame:
    return run.audit_rows(spark).select(*[f.name for f in AUDIT_SCHEMA.fields])
