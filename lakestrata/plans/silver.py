"""Silver refinements of the six CRM and ERP sources, as rule configs.

The customer master is refined by the generic rules in a fixed order. The other five
tables each get one table-specific rule, registered in the same registry, so the one
config-driven engine refines every table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.functions.dates import parse_compact_date, parse_iso_date
from lakestrata.functions.keys import erp_location_key, erp_reference_key, product_category_id, product_code
from lakestrata.functions.text import MINUS_INTEGER, SIGNED_INTEGER, parse_integer, strip_spaces
from lakestrata.operators.rules import LINEAGE_COLUMNS, dedupe_exact_rows
from lakestrata.operators.sequences import is_greatest_in_key
from lakestrata.plans.refine import (
    CLEANSING,
    ENRICHMENT,
    STANDARDISATION,
    RuleRegistry,
    TableSpec,
    apply_rules,
    default_registry,
)
from lakestrata.sources.catalog import Layers

# Tie-breaking order for customer versions once the create date is a DATE.
CUSTOMER_VERSION_ORDER = [
    "cst_create_date",
    "cst_key",
    "first_name",
    "last_name",
    "cst_marital_status",
    "cst_gender",
]

# Country codes and spellings mapped to one name, compared ignoring case.
COUNTRY_NAMES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "UK": "United Kingdom",
    "FR": "France",
}

# Latest plausible birth date; later ones are data errors.
MAX_BIRTH_DATE = "2026-12-31"


def customer_rules() -> list[tuple[str, list]]:
    """Stages of the customer-master refinement, in order."""
    return [
        (
            CLEANSING,
            [
                {"name": "parse_dates", "params": {"date_columns": ["cst_create_date"]}},
                "normalize_strings",
                {"name": "require_keys", "params": {"columns": ["cst_id"]}},
                {"name": "keep_latest", "params": {"key": ["cst_id"], "order_by": CUSTOMER_VERSION_ORDER}},
            ],
        ),
        (STANDARDISATION, ["map_marital_status", "map_gender"]),
        (ENRICHMENT, ["full_name", "flag_active", "flag_current", "tag_source_layer"]),
    ]


def refine_products(df: DataFrame) -> DataFrame:
    """Product versions: split the key, type cost and dates, flag the current version.

    The current version of a product code is the one with the greatest start date
    (ties: greater prd_id). End dates are kept as given, even before the start.
    """
    typed = df.select(
        parse_integer("prd_id", "bigint").alias("prd_id"),
        product_category_id("prd_key").alias("cat_id"),
        product_code("prd_key").alias("prd_code"),
        strip_spaces("prd_nm").alias("prd_nm"),
        parse_integer("prd_cost", "int", MINUS_INTEGER).alias("prd_cost"),
        F.upper(strip_spaces("prd_line")).alias("prd_line"),
        parse_iso_date("prd_start_dt").alias("prd_start_dt"),
        parse_iso_date("prd_end_dt").alias("prd_end_dt"),
    ).withColumn("prd_line", F.when(F.col("prd_line") != "", F.col("prd_line")))
    return is_greatest_in_key(typed, ["prd_code"], [F.col("prd_start_dt"), F.col("prd_id")], "is_current")


def refine_sales(df: DataFrame) -> DataFrame:
    """Sales lines: drop exact repeats, trim keys, type dates and amounts.

    Rows that only differ in their lineage, as a line delivered in two files, are repeats. No
    value is corrected; text that is not a date or an integer becomes NULL.
    """
    return dedupe_exact_rows(df.drop(*LINEAGE_COLUMNS)).select(
        strip_spaces("sls_ord_num").alias("sls_ord_num"),
        strip_spaces("sls_prd_key").alias("sls_prd_key"),
        strip_spaces("sls_cust_id").alias("sls_cust_id"),
        parse_compact_date("sls_order_dt").alias("sls_order_dt"),
        parse_compact_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_compact_date("sls_due_dt").alias("sls_due_dt"),
        parse_integer("sls_sales", "bigint", SIGNED_INTEGER).alias("sls_sales"),
        parse_integer("sls_quantity", "int", SIGNED_INTEGER).alias("sls_quantity"),
        parse_integer("sls_price", "bigint", SIGNED_INTEGER).alias("sls_price"),
    )


def standard_gender(c) -> F.Column:
    g = F.lower(strip_spaces(c))
    return F.when(g.isin("m", "male"), "Male").when(g.isin("f", "female"), "Female").otherwise("N/A")


def refine_customer_reference(df: DataFrame, max_birth_date: str = MAX_BIRTH_DATE) -> DataFrame:
    """ERP reference rows: CRM-form key, typed birth date, standard gender; distinct rows."""
    bdate = parse_iso_date("bdate")
    return df.select(
        erp_reference_key("cid").alias("cst_key"),
        F.when(bdate <= F.lit(max_birth_date).cast("date"), bdate).alias("birth_date"),
        standard_gender("gen").alias("gender"),
    ).dropDuplicates()


def conform_country(c) -> F.Column:
    t = strip_spaces(c)
    up = F.upper(t)
    expr = F.when(t == "", F.lit(None).cast("string"))
    for code, name in COUNTRY_NAMES.items():
        expr = expr.when(up == code, F.lit(name))
    return expr.otherwise(t)


def refine_locations(df: DataFrame) -> DataFrame:
    """ERP locations: CRM-form key and one name per country; distinct rows."""
    return df.select(
        erp_location_key("cid").alias("cst_key"),
        conform_country("cntry").alias("country"),
    ).dropDuplicates()


def refine_categories(df: DataFrame) -> DataFrame:
    """Product categories: every text column trimmed of U+0020 spaces, case kept."""
    return df.select(*[strip_spaces(c).alias(c) for c in ("id", "cat", "subcat", "maintenance")])


def silver_registry() -> RuleRegistry:
    reg = default_registry()
    reg.register(CLEANSING, "refine_products", refine_products)
    reg.register(CLEANSING, "refine_sales", refine_sales)
    reg.register(CLEANSING, "refine_customer_reference", refine_customer_reference)
    reg.register(CLEANSING, "refine_locations", refine_locations)
    reg.register(CLEANSING, "refine_categories", refine_categories)
    return reg


SOURCE_RULES = {
    "prd_info": "refine_products",
    "sales_details": "refine_sales",
    "cust_az12": "refine_customer_reference",
    "loc_a101": "refine_locations",
    "px_cat_g1v2": "refine_categories",
}


def silver_config(layers: Layers, tables: list[str] | None = None) -> dict[str, TableSpec]:
    """Refinement specs reading bronze and writing silver, in the usual order."""
    names = tables or ["cust_info", "prd_info", "sales_details", "cust_az12", "loc_a101", "px_cat_g1v2"]
    out: dict[str, TableSpec] = {}
    for name in names:
        if name == "cust_info":
            stages = customer_rules()
            pk = ("cst_id",)
        elif name in SOURCE_RULES:
            stages = [(CLEANSING, [SOURCE_RULES[name]])]
            pk = ()
        else:
            known = ["cust_info", *sorted(SOURCE_RULES)]
            raise ValueError(f"there are no silver rules for {name!r}; tables with rules: {known}")
        out[name] = TableSpec.of(
            name,
            {
                "source_table": f"{layers.bronze}.{name}",
                "target_table": f"{layers.silver}.{name}",
                "stages": stages,
                "primary_key": pk,
            },
        )
    return out


def refine_customers(df: DataFrame) -> DataFrame:
    """The customer-master refinement applied directly to a DataFrame."""
    reg = default_registry()
    for stage, calls in customer_rules():
        df = apply_rules(df, stage, calls, reg)
    return df


def refined(df: DataFrame, table: str) -> DataFrame:
    """Silver form of a raw source DataFrame, without reading or writing any table."""
    if table == "cust_info":
        return refine_customers(df)
    fn = {
        "prd_info": refine_products,
        "sales_details": refine_sales,
        "cust_az12": refine_customer_reference,
        "loc_a101": refine_locations,
        "px_cat_g1v2": refine_categories,
    }[table]
    return fn(df)
