"""Ready-to-run jobs over a folder of source tables stored as `<name>.parquet`.

Each job takes (spark, source_dir) and returns a DataFrame. Jobs that maintain tables
write them through the layer catalog under the session's warehouse directory and return
what they wrote, read back from the catalog.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions.dates import utc_date
from lakestrata.functions.keys import crm_customer_key, erp_location_key, erp_reference_key
from lakestrata.functions.text import strip_spaces
from lakestrata.operators import audit as A
from lakestrata.operators import baskets as B
from lakestrata.operators import bus as BM
from lakestrata.operators import changes as C
from lakestrata.operators import landing as L
from lakestrata.operators import matching as M
from lakestrata.operators import quality as Q
from lakestrata.operators import reports as RP
from lakestrata.operators import rules as R
from lakestrata.operators import sketches as SK
from lakestrata.operators import snapshots as SN
from lakestrata.operators import star as ST
from lakestrata.plans import incremental as I
from lakestrata.plans import repair as RE
from lakestrata.plans import stars as SB
from lakestrata.plans import warehouse as W
from lakestrata.plans.refine import CLEANSING, TableSpec, default_registry, plan_table
from lakestrata.plans.silver import refined
from lakestrata.session import cut_lineage, source_table, warehouse_layers
from lakestrata.sources.catalog import Layers, append_table, create_layers, create_table, replace_table
from lakestrata.sources.versions import write_buckets

# Instant separating the old and new customer snapshots compared by `detect_changes`.
SNAPSHOT_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
# Instant at which `point_in_time_customers` reconstructs the customer table.
POINT_IN_TIME = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)
# From this instant on `merge_changes_bucketed` merges the changes of each arrival day by themselves.
DAILY_MERGES_FROM = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
# From this instant on `incremental_warehouse_run` makes one run per quarter.
QUARTERLY_RUNS_FROM = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# First and last month of `customer_month_snapshot`.
SNAPSHOT_MONTHS = dt.date(2019, 1, 1), dt.date(2026, 12, 1)
# First month that `demand_forecast` forecasts; it uses only sales before it.
FORECAST_FROM = dt.date(2026, 9, 1)


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return source_table(spark, d, name)


def _layers(spark: SparkSession, run: str) -> Layers:
    layers = warehouse_layers(spark, run)
    create_layers(spark, layers)
    return layers


def _write(df: DataFrame, name: str, layers: Layers) -> DataFrame:
    replace_table(df, name, layers)
    return df.sparkSession.table(name)


# ---- single rules over the customer master -------------------------------------------

def keep_latest(spark: SparkSession, d: str) -> DataFrame:
    return R.keep_latest(_t(spark, d, "cust_updates"), ["cst_id"], ["changed_at", "change_id"])


def require_keys(spark: SparkSession, d: str) -> DataFrame:
    return R.require_keys(_t(spark, d, "cust_info"), ["cst_id"])


def normalize_strings(spark: SparkSession, d: str) -> DataFrame:
    return R.normalize_strings(_t(spark, d, "cust_info"))


def parse_dates(spark: SparkSession, d: str) -> DataFrame:
    return R.parse_dates(_t(spark, d, "cust_info"), ["cst_create_date"])


def map_marital_status(spark: SparkSession, d: str) -> DataFrame:
    return R.map_marital_status(_t(spark, d, "cust_info"))


def map_gender(spark: SparkSession, d: str) -> DataFrame:
    return R.map_gender(_t(spark, d, "cust_info"))


def full_name(spark: SparkSession, d: str) -> DataFrame:
    return R.full_name(_t(spark, d, "cust_info"))


def flag_active(spark: SparkSession, d: str) -> DataFrame:
    return R.flag_active(_t(spark, d, "cust_info"))


def flag_current(spark: SparkSession, d: str) -> DataFrame:
    return R.flag_current(_t(spark, d, "cust_info"))


def tag_source_layer(spark: SparkSession, d: str) -> DataFrame:
    return R.tag_source_layer(_t(spark, d, "cust_info"))


def dedupe_exact_rows(spark: SparkSession, d: str) -> DataFrame:
    return R.dedupe_exact_rows(_t(spark, d, "sales_details"))


def custom_rule(spark: SparkSession, d: str) -> DataFrame:
    """A caller-registered rule (drop rows whose names are all blank) run by the engine."""
    registry = default_registry().register(CLEANSING, "drop_blank_names", R.drop_blank)
    spec = TableSpec.of(
        "cust_info",
        {
            "source_table": "cust_info",
            "target_table": "cust_info",
            "stages": [(CLEANSING, [{"name": "drop_blank_names", "params": {"columns": ["first_name", "last_name"]}}])],
        },
    )
    return plan_table(spark, spec, registry, source=_t(spark, d, "cust_info"))


# ---- silver tables --------------------------------------------------------------------

def _refine_job(spark: SparkSession, d: str, table: str) -> DataFrame:
    layers = _layers(spark, f"silver-{table}")
    return _write(refined(_t(spark, d, table), table), f"{layers.silver}.{table}", layers)


def refine_prd_info(spark: SparkSession, d: str) -> DataFrame:
    return _refine_job(spark, d, "prd_info")


def refine_sales_details(spark: SparkSession, d: str) -> DataFrame:
    return _refine_job(spark, d, "sales_details")


def refine_cust_az12(spark: SparkSession, d: str) -> DataFrame:
    return _refine_job(spark, d, "cust_az12")


def refine_loc_a101(spark: SparkSession, d: str) -> DataFrame:
    return _refine_job(spark, d, "loc_a101")


def refine_px_cat_g1v2(spark: SparkSession, d: str) -> DataFrame:
    return _refine_job(spark, d, "px_cat_g1v2")


# ---- gold -----------------------------------------------------------------------------

def _silver(spark: SparkSession, d: str, table: str) -> DataFrame:
    return refined(_t(spark, d, table), table)


def dim_customers_frame(spark: SparkSession, d: str) -> DataFrame:
    return ST.build_dim_customers(_silver(spark, d, "cust_info"), _silver(spark, d, "cust_az12"), _silver(spark, d, "loc_a101"))


def dim_products_frame(spark: SparkSession, d: str) -> DataFrame:
    return ST.build_dim_products(_silver(spark, d, "prd_info"), _silver(spark, d, "px_cat_g1v2"))


def star_frames(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(fact lines, conformed customers, current products) as one lazy plan from the
    sources, keyed by business keys; reports read them as one job with no intermediate
    tables written."""
    customers = ST.conformed_customers(_silver(spark, d, "cust_info"), _silver(spark, d, "cust_az12"), _silver(spark, d, "loc_a101"))
    products = ST.current_products(_silver(spark, d, "prd_info"), _silver(spark, d, "px_cat_g1v2"))
    return ST.sales_lines(_silver(spark, d, "sales_details")), customers, products


def build_dim_customers(spark: SparkSession, d: str) -> DataFrame:
    layers = _layers(spark, "dim-customers")
    return _write(dim_customers_frame(spark, d), f"{layers.gold}.dim_customers", layers)


def build_dim_products(spark: SparkSession, d: str) -> DataFrame:
    layers = _layers(spark, "dim-products")
    return _write(dim_products_frame(spark, d), f"{layers.gold}.dim_products", layers)


def build_date_dimension(spark: SparkSession, d: str) -> DataFrame:
    layers = _layers(spark, "dim-date")
    return _write(ST.build_date_dimension(_silver(spark, d, "sales_details")), f"{layers.gold}.dim_date", layers)


def build_fact_sales(spark: SparkSession, d: str) -> DataFrame:
    """Write the customer and product dimensions, then the fact resolved against them."""
    layers = _layers(spark, "fact-sales")
    replace_table(dim_customers_frame(spark, d), f"{layers.gold}.dim_customers", layers)
    replace_table(dim_products_frame(spark, d), f"{layers.gold}.dim_products", layers)
    fact = ST.build_fact_sales(
        _silver(spark, d, "sales_details"),
        spark.table(f"{layers.gold}.dim_customers"),
        spark.table(f"{layers.gold}.dim_products"),
    )
    return _write(fact, f"{layers.gold}.fact_sales", layers)


def build_star_schema(spark: SparkSession, d: str) -> DataFrame:
    layers = _layers(spark, "star")
    for table in W.SILVER_ORDER:
        replace_table(_silver(spark, d, table), f"{layers.silver}.{table}", layers)
    return W.build_star_schema(spark, layers)


def sales_by_country_month(spark: SparkSession, d: str) -> DataFrame:
    fact, dc, _ = star_frames(spark, d)
    return RP.sales_by_country_month(fact, dc)


def sales_rollup(spark: SparkSession, d: str) -> DataFrame:
    fact, _, dp = star_frames(spark, d)
    return RP.sales_rollup(fact, dp)


def top_products_per_category(spark: SparkSession, d: str) -> DataFrame:
    fact, _, dp = star_frames(spark, d)
    return RP.top_products_per_category(fact, dp)


def _no_amount(column: str) -> str:
    """SQL condition: the column is no finite number above 0."""
    return f"NOT coalesce({column} > 0 AND {column} < double('Infinity'), false)"


#: Order lines by customer and part.
ORDER_STAR = SB.Star(
    dimensions=[
        SB.Dimension(
            "buyer",
            SB.Source("customer", [SB.Lookup("nation", {"c_nationkey": "n_nationkey"}, ["n_name", "n_regionkey"]), SB.Lookup("region", {"n_regionkey": "r_regionkey"}, ["r_name"])]),
            key=["c_custkey"],
            columns=["c_name", "n_name", "r_name"],
        ),
        SB.Dimension("part", SB.Source("part"), key=["p_partkey"], columns=["p_name", "p_brand"]),
    ],
    fact=SB.Fact(
        "order_lines",
        SB.Source("lineitem", [SB.Lookup("orders", {"l_orderkey": "o_orderkey"}, ["o_custkey", "o_orderdate"])]),
        dimensions={"buyer": ["o_custkey"], "part": ["l_partkey"]},
        columns=["l_orderkey", "o_orderdate", "l_quantity", "l_extendedprice"],
        checks={"bad_quantity": _no_amount("l_quantity"), "bad_price": _no_amount("l_extendedprice")},
    ),
)


def star_schema_from_config(spark: SparkSession, d: str) -> DataFrame:
    """Build the star of order lines from its description; report it by region, brand and year."""
    layers = _layers(spark, "order-star")
    tables = {name: _t(spark, d, name) for name in ("lineitem", "orders", "customer", "part", "nation", "region")}
    star = SB.build_star(ORDER_STAR, tables, layers)
    per = star["order_lines"].groupBy("buyer_key", "part_key", F.year("o_orderdate").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("l_quantity").alias("quantity"), F.sum("l_extendedprice").alias("amount")
    )
    regions = star["buyer"].filter(F.col("buyer_key") != ST.UNKNOWN_KEY).select("buyer_key", F.col("r_name").alias("region"))
    brands = star["part"].filter(F.col("part_key") != ST.UNKNOWN_KEY).select("part_key", F.col("p_brand").alias("brand"))
    return (
        per.join(regions, "buyer_key", "left")
        .join(brands, "part_key", "left")
        .groupBy("region", "brand", "year")
        .agg(*[F.sum(c).cast(kind).alias(c) for c, kind in (("lines", "bigint"), ("quantity", "double"), ("amount", "double"))])
    )


def products_bought_together(spark: SparkSession, d: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance they meet."""
    sales = _t(spark, d, "sales_details").select(strip_spaces("sls_ord_num").alias("order"), strip_spaces("sls_prd_key").alias("product"))
    names = ["prd_code_a", "prd_code_b", "orders_together", "orders_a", "orders_b", "lift"]
    return B.items_together(sales, "order", "product").toDF(*names)


def drill_across(spark: SparkSession, d: str) -> DataFrame:
    fact, dc, _ = star_frames(spark, d)
    return RP.drill_across(fact, dc, _t(spark, d, "cust_updates"))


def customer_order_summary(spark: SparkSession, d: str) -> DataFrame:
    return RP.customer_order_summary(_silver(spark, d, "sales_details"))


def sales_ship_lead_time(spark: SparkSession, d: str) -> DataFrame:
    return RP.ship_lead_time(_silver(spark, d, "sales_details"))


def customer_cohorts(spark: SparkSession, d: str) -> DataFrame:
    return RP.customer_cohorts(_t(spark, d, "sales_details"))


def conform_customer_keys(spark: SparkSession, d: str) -> DataFrame:
    """One row per conformed customer key from the CRM master and both ERP tables."""
    crm = _t(spark, d, "cust_info").select(
        crm_customer_key("cst_key").alias("cst_key"), strip_spaces("cst_id").alias("cst_id"),
        F.lit(1).alias("s"),
    )
    ref = _t(spark, d, "cust_az12").select(erp_reference_key("cid").alias("cst_key"), F.lit(None).cast("string").alias("cst_id"), F.lit(2).alias("s"))
    loc = _t(spark, d, "loc_a101").select(erp_location_key("cid").alias("cst_key"), F.lit(None).cast("string").alias("cst_id"), F.lit(4).alias("s"))
    allk = crm.unionByName(ref).unionByName(loc).filter(F.col("cst_key").isNotNull())
    return allk.groupBy("cst_key").agg(
        F.max("cst_id").alias("cst_id"),
        F.max((F.col("s") == 1).cast("int")).cast("boolean").alias("in_crm"),
        F.max((F.col("s") == 2).cast("int")).cast("boolean").alias("in_erp_ref"),
        F.max((F.col("s") == 4).cast("int")).cast("boolean").alias("in_erp_loc"),
    )


def resolve_duplicate_customers(spark: SparkSession, d: str) -> DataFrame:
    customers = ST.conformed_customers(_silver(spark, d, "cust_info"), _silver(spark, d, "cust_az12"), _silver(spark, d, "loc_a101"))
    return M.resolve_duplicate_customers(customers)


def merge_duplicate_customers(spark: SparkSession, d: str) -> DataFrame:
    """Merge customers registered more than once into golden customers, and give every sales
    line the golden customer it belongs to; the last row counts the lines of nobody known."""
    layers = _layers(spark, "golden-customers")
    customers = cut_lineage(
        ST.conformed_customers(_silver(spark, d, "cust_info"), _silver(spark, d, "cust_az12"), _silver(spark, d, "loc_a101"))
    )
    masters = _write(M.masters_of(customers, M.resolve_duplicate_customers(customers)), f"{layers.gold}.customer_masters", layers)
    golden = _write(M.golden_customers(customers.join(masters, "cst_id")), f"{layers.gold}.golden_customers", layers)
    lines = ST.sales_lines(_silver(spark, d, "sales_details")).join(masters, "cst_id", "left")
    fact = _write(lines, f"{layers.gold}.fact_sales_golden", layers)
    sold = fact.groupBy(F.col("master_id").alias("sold_to")).agg(F.count(F.lit(1)).alias("n"), F.sum("sales_amount").alias("amount"))
    nobody = spark.createDataFrame([(None, 0)], "master_id string, members bigint")
    everyone = golden.unionByName(nobody, allowMissingColumns=True)
    return everyone.join(sold, F.col("master_id").eqNullSafe(F.col("sold_to")), "left").select(
        *golden.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for c, name in (("n", "order_lines"), ("amount", "sales_amount"))]
    )


def customer_month_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Each customer's orders and revenue in every month and to date, stored by month."""
    layers = _layers(spark, "customer-months")
    sales, name = _silver(spark, d, "sales_details"), f"{layers.gold}.fact_customer_months"
    months = SN.monthly_snapshot(sales, "sls_cust_id", "sls_order_dt", "sls_ord_num", "sls_sales", *SNAPSHOT_MONTHS)
    rows = months.withColumnRenamed("sls_cust_id", "cst_id")
    replace_table(rows.hint("rebalance", F.col("month")), name, layers, partition_by=["month"])
    return spark.table(name).select(*rows.columns)


def demand_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Expected units of each product in each of the next three months."""
    sales = _silver(spark, d, "sales_details")
    return SN.forecast_monthly(sales, "sls_prd_key", "sls_order_dt", "sls_quantity", FORECAST_FROM).withColumnRenamed("sls_prd_key", "prd_code")


def bus_matrix(spark: SparkSession, d: str) -> DataFrame:
    """How many rows of sales, landed sales and customer changes find their customer, product and date."""
    sales, customers, products = _silver(spark, d, "sales_details"), _silver(spark, d, "cust_info"), _silver(spark, d, "prd_info")
    sold = {"customer": F.col("sls_cust_id"), "product": F.col("sls_prd_key"), "date": F.col("sls_order_dt")}
    changed = {"customer": strip_spaces("cst_id"), "date": utc_date("changed_at")}
    processes = {
        "sales": BM.Process(sales, sold),
        "landed_sales": BM.Process(RE.sales_by_position(RE.first_deliveries(_t(spark, d, "landing_lines"))), sold),
        "customer_changes": BM.Process(_t(spark, d, "cust_updates").dropDuplicates(), changed),
    }
    current = products.filter(F.col("is_current") == 1)
    dates = ST.build_date_dimension(sales)
    return BM.bus_matrix(processes, {"customer": (customers, "cst_id"), "product": (current, "prd_code"), "date": (dates, "calendar_date")})


# ---- sketches -------------------------------------------------------------------------

def approx_distinct_customers(spark: SparkSession, d: str) -> DataFrame:
    return SK.approx_distinct_customers(_t(spark, d, "sales_details"))


def approx_sales_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return SK.approx_sales_quantiles(_t(spark, d, "sales_details"))


def approx_top_customers(spark: SparkSession, d: str) -> DataFrame:
    return SK.top_customers(_t(spark, d, "sales_details"))


# ---- quality --------------------------------------------------------------------------

def quality_report(spark: SparkSession, d: str) -> DataFrame:
    return Q.quality_report(_t(spark, d, "cust_info"), _t(spark, d, "sales_details"))


def enforce_schema(spark: SparkSession, d: str) -> DataFrame:
    return Q.enforce_schema(_t(spark, d, "sales_details"))


def quarantine_rows(spark: SparkSession, d: str) -> DataFrame:
    """Split sales into accepted rows (silver) and rejected rows with reasons (quarantine)."""
    layers = _layers(spark, "quarantine")
    marked = Q.quarantine_rows(_t(spark, d, "sales_details"), _t(spark, d, "cust_info"), _t(spark, d, "prd_info"))
    checked = Q.write_quarantine(marked, layers, f"{layers.silver}.sales_details")
    return checked


def check_grain(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_grain(
        _t(spark, d, "sales_details"),
        [strip_spaces("sls_ord_num"), strip_spaces("sls_prd_key")],
        ["sls_ord_num", "sls_prd_key"],
    )


def orphan_sales(spark: SparkSession, d: str) -> DataFrame:
    return Q.orphan_sales(_t(spark, d, "sales_details"), _t(spark, d, "cust_info"), _t(spark, d, "prd_info"))


def sales_date_violations(spark: SparkSession, d: str) -> DataFrame:
    return Q.sales_date_violations(_t(spark, d, "sales_details"))


def product_history_overlaps(spark: SparkSession, d: str) -> DataFrame:
    return Q.product_history_overlaps(_t(spark, d, "prd_info"))


def customer_key_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return Q.customer_key_conflicts(_t(spark, d, "cust_az12"), erp_reference_key("cid"))


PROFILED_TABLES = [
    "cust_info", "prd_info", "sales_details", "cust_az12", "loc_a101", "px_cat_g1v2",
    "cust_updates", "landing_lines", "audit_history",
]


def profile_columns(spark: SparkSession, d: str) -> DataFrame:
    return Q.profile_tables({t: _t(spark, d, t) for t in PROFILED_TABLES})


# ---- change data ----------------------------------------------------------------------

def _feed(spark: SparkSession, d: str) -> DataFrame:
    return C.normalize_feed(_t(spark, d, "cust_updates"))


def detect_changes(spark: SparkSession, d: str) -> DataFrame:
    feed = _feed(spark, d)
    return C.detect_changes(C.snapshot(feed, F.lit(SNAPSHOT_CUTOFF)), C.snapshot(feed))


def merge_changes(spark: SparkSession, d: str) -> DataFrame:
    """Upsert the change feed into the silver customer table (deletes kept as tombstones)."""
    layers = _layers(spark, "merge")
    name = f"{layers.silver}.cust_info_state"
    replace_table(C.initial_state(_t(spark, d, "cust_info")), name, layers)
    state = C.merge_changes(spark.table(name), _feed(spark, d))
    replace_table(state, name, layers)
    return C.merged_table(spark.table(name))


def merge_changes_bucketed(spark: SparkSession, d: str) -> DataFrame:
    """Merge the change feed day by day into customers stored in buckets of their ids.

    `rewritten_on` is the last day whose changes touched a customer's bucket.
    """
    layers = _layers(spark, "merge-buckets")
    name, feed = f"{layers.silver}.cust_info_buckets", _t(spark, d, "cust_updates")
    never = F.lit(None).cast("date")
    start = C.initial_state(_t(spark, d, "cust_info")).withColumn("rewritten_on", never)
    write_buckets(start, name, layers, I.key_suffix())
    first = F.col("arrived_at") < F.lit(DAILY_MERGES_FROM)
    I.merge_into_buckets(spark, name, layers, C.normalize_feed(feed.filter(first)), {"rewritten_on": never})
    daily = feed.filter(~first)
    for day in sorted(r.day for r in daily.select(utc_date("arrived_at").alias("day")).distinct().collect()):
        opened = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        arrived = (F.col("arrived_at") >= F.lit(opened)) & (F.col("arrived_at") < F.lit(opened + dt.timedelta(days=1)))
        I.merge_into_buckets(spark, name, layers, C.normalize_feed(daily.filter(arrived)), {"rewritten_on": F.lit(day)})
    live = spark.table(name).filter(~F.col("is_deleted"))
    return live.select("cst_id", *C.ATTRIBUTES, "last_change_id", I.key_suffix().alias("bucket"), "rewritten_on")


def incremental_warehouse_run(spark: SparkSession, d: str) -> DataFrame:
    """Load landed sales and customer changes run by run as they arrived; then report lines
    and revenue per month and gender from gold."""
    layers = _layers(spark, "incremental")
    lines, feed = _t(spark, d, "landing_lines"), _t(spark, d, "cust_updates")
    I.start_customers(spark, _t(spark, d, "cust_info"), layers)
    arrivals = lines.select("arrived_at").unionByName(feed.select("arrived_at"))
    quarter = F.trunc(utc_date("arrived_at"), "quarter").alias("quarter")
    later = arrivals.filter(F.col("arrived_at") >= F.lit(QUARTERLY_RUNS_FROM)).select(quarter).distinct().collect()
    opened = [dt.datetime.combine(r.quarter, dt.time(), dt.timezone.utc) for r in sorted(later)]
    edges = [dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc), *opened, dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)]
    for run, (start, end) in enumerate(zip(edges, edges[1:])):
        arrived = (F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(end))
        I.warehouse_run(spark, layers, run, lines.filter(arrived), C.normalize_feed(feed.filter(arrived)))
    return I.sales_by_month_and_gender(spark, layers)


def dim_customers_history(spark: SparkSession, d: str) -> DataFrame:
    """The customer dimension as type 2 history, with the sales lines of each version.

    A line belongs to the version that held at the end of its order date.
    """
    layers = _layers(spark, "customer-versions")
    versions = ST.build_dimension(C.version_history(_feed(spark, d)), ["cst_id", "change_id"], "customer_key")
    dimension = _write(versions, f"{layers.gold}.dim_customers_history", layers)
    end_of_day = F.timestamp_micros((F.unix_date("order_date") + 1).cast("bigint") * 86_400_000_000 - 1)
    lines = ST.sales_lines(_silver(spark, d, "sales_details")).withColumn("ordered_by", end_of_day)
    lookup = ST.DimensionLookup(dimension, "customer_key", {"cst_id": "cst_id"}, at="ordered_by")
    fact = _write(ST.build_fact(lines, [lookup]).drop("ordered_by"), f"{layers.gold}.fact_sales_history", layers)
    sold = fact.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"), F.sum("sales_amount").alias("amount"))
    return dimension.join(sold, "customer_key", "left").select(
        *dimension.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for c, name in (("n", "order_lines"), ("amount", "sales_amount"))]
    )


def version_history(spark: SparkSession, d: str) -> DataFrame:
    return C.version_history(_feed(spark, d))


def customer_history(spark: SparkSession, d: str) -> DataFrame:
    return C.customer_history(_t(spark, d, "cust_info"))


def product_price_history(spark: SparkSession, d: str) -> DataFrame:
    return C.product_price_history(_t(spark, d, "prd_info"))


def point_in_time_customers(spark: SparkSession, d: str) -> DataFrame:
    return C.point_in_time(_feed(spark, d), F.lit(POINT_IN_TIME))


def late_change_report(spark: SparkSession, d: str) -> DataFrame:
    return C.late_change_report(_t(spark, d, "cust_updates"))


# ---- audit ----------------------------------------------------------------------------

def _fresh_audit(spark: SparkSession, run: str) -> A.AuditLog:
    layers = _layers(spark, run)
    log = A.AuditLog(spark, layers, f"{layers.monitoring}.load_audit_{run}_{uuid.uuid4().hex[:12]}")
    log.ensure()
    return log


def audit_success(spark: SparkSession, d: str) -> DataFrame:
    log = _fresh_audit(spark, "success")
    calls = _t(spark, d, "audit_history").filter(F.col("load_status") == A.SUCCESS)
    log.append(A.success_records(calls))
    return log.records()


def audit_failure(spark: SparkSession, d: str) -> DataFrame:
    log = _fresh_audit(spark, "failure")
    calls = _t(spark, d, "audit_history").filter(F.col("load_status") == A.FAILED)
    log.append(A.failure_records(calls))
    return log.records()


def load_freshness(spark: SparkSession, d: str) -> DataFrame:
    return A.load_freshness(_t(spark, d, "audit_history"))


def load_status_history(spark: SparkSession, d: str) -> DataFrame:
    """Per table, the periods in which its loads kept succeeding or kept failing."""
    records = _t(spark, d, "audit_history").dropDuplicates().dropna(subset=["load_end_time", "load_status"])
    return C.value_periods(records, ["table_name"], ["load_end_time", "batch_id"], ["load_status"], count="loads")


def audit_summary(spark: SparkSession, d: str) -> DataFrame:
    return A.audit_summary(_t(spark, d, "audit_history"))


# ---- table writes ---------------------------------------------------------------------

def table_append(spark: SparkSession, d: str) -> DataFrame:
    """Append the audit history in two parts (the second with reversed column order) to
    an empty table with its schema; returns the table read back."""
    layers = _layers(spark, "append")
    hist = _t(spark, d, "audit_history")
    name = f"{layers.monitoring}.appended_history_{uuid.uuid4().hex[:12]}"
    create_table(spark, name, hist.schema, layers)
    ok = F.coalesce(F.col("load_status") == A.SUCCESS, F.lit(False))
    append_table(hist.filter(ok), name)
    rest = hist.filter(~ok)
    append_table(rest.select(*reversed(rest.columns)), name)
    return spark.table(name)


def table_replace(spark: SparkSession, d: str) -> DataFrame:
    """Write the customer master as bronze.t, then replace it with the product table."""
    layers = _layers(spark, "replace")
    name = f"{layers.bronze}.t"
    replace_table(_t(spark, d, "cust_info"), name, layers)
    replace_table(_t(spark, d, "prd_info"), name, layers)
    return spark.table(name)


# ---- landed files as lines -------------------------------------------------------------

def parse_landing_files(spark: SparkSession, d: str) -> DataFrame:
    return L.parse_landed_lines(_t(spark, d, "landing_lines"))


def repair_landed_sales(spark: SparkSession, d: str) -> DataFrame:
    """Load landed sales as they came, put faulty files right, and compare the order months."""
    layers = _layers(spark, "repair")
    lines, name = _t(spark, d, "landing_lines"), f"{layers.silver}.{RE.SALES}"
    before = write_buckets(RE.sales_by_position(RE.first_deliveries(lines)), name, layers, RE.order_month())
    RE.repair_landed_sales(spark, lines, layers)
    return RE.compare_months(before.read(before.folders), spark.table(name))


def schema_drift_report(spark: SparkSession, d: str) -> DataFrame:
    return L.schema_drift(_t(spark, d, "landing_lines"))
