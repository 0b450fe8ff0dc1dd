"""Gold star schema: conformed dimensions, the sales fact and the date dimension.

Dimensions get a surrogate BIGINT key derived from the business key by hashing, so a
member keeps its key across reruns and as other members come and go, and no global
sort or single-task numbering is needed. Each dimension has an unknown member (-1)
that facts point to when a business key does not resolve, so fact joins keep every row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.functions.keys import crm_customer_key, surrogate_key
from lakestrata.operators.asof import with_latest_version

UNKNOWN_KEY = -1
UNKNOWN_TEXT = "n/a"


def assign_surrogate_keys(df: DataFrame, business_key: Sequence[str], target: str) -> DataFrame:
    """Add a non-negative BIGINT key hashed from `business_key`, unique per business key.

    The rare business keys whose hashes collide are re-keyed by hashing again with
    their rank among the colliding keys. Both the collision count and the rank are
    windows over the hash, so the dimension is shuffled once and read once; hash values
    are spread evenly, so no window partition is large.
    """
    keyed = df.withColumn(target, surrogate_key(*business_key))
    by_key = Window.partitionBy(target)
    ranked = Window.partitionBy(target).orderBy(*[F.col(c).asc_nulls_first() for c in business_key])
    rekey = surrogate_key(*business_key, F.lit("rekey"), F.row_number().over(ranked).cast("string"))
    return keyed.withColumn(
        target, F.when(F.count(F.lit(1)).over(by_key) > 1, rekey).otherwise(F.col(target))
    )


def conformed_customers(customers: DataFrame, reference: DataFrame, locations: DataFrame) -> DataFrame:
    """One conformed row per silver customer (no surrogate key).

    `customers` is the silver customer table; `reference` and `locations` the silver
    ERP tables (cst_key, birth_date, gender) and (cst_key, country). ERP attributes are
    reduced to one row per key before the join (greatest birth date, greatest country,
    greatest known gender), so the join never multiplies customers.
    """
    ref = reference.groupBy("cst_key").agg(
        F.max("birth_date").alias("erp_birth_date"),
        F.max(F.when(F.col("gender") != "N/A", F.col("gender"))).alias("erp_gender"),
    )
    loc = locations.groupBy("cst_key").agg(F.max("country").alias("erp_country"))
    base = customers.select(
        "cst_id",
        crm_customer_key("cst_key").alias("cst_key"),
        "first_name",
        "last_name",
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gender").alias("crm_gender"),
        F.col("cst_create_date").alias("create_date"),
    )
    joined = base.join(ref, "cst_key", "left").join(loc, "cst_key", "left")
    return joined.select(
        "cst_id",
        "cst_key",
        "first_name",
        "last_name",
        "marital_status",
        F.when(F.col("crm_gender") != "N/A", F.col("crm_gender"))
        .otherwise(F.coalesce(F.col("erp_gender"), F.lit("N/A")))
        .alias("gender"),
        F.col("erp_birth_date").alias("birth_date"),
        F.col("erp_country").alias("country"),
        "create_date",
    )


def build_dimension(members: DataFrame, business_key: Sequence[str], key: str) -> DataFrame:
    """A dimension of `members`, one row per business key: surrogate key `key` first, then
    the columns of `members`, and the unknown member (-1), whose texts are 'n/a' and whose
    business key and other values are NULL."""
    keyed = assign_surrogate_keys(members, business_key, key).select(key, *members.columns)

    def unknown(field: T.StructField) -> Column:
        named = isinstance(field.dataType, T.StringType) and field.name not in business_key
        return F.lit(UNKNOWN_TEXT if named else None).cast(field.dataType).alias(field.name)

    one = members.sparkSession.range(1)
    return keyed.unionByName(one.select(F.lit(UNKNOWN_KEY).cast("bigint").alias(key), *map(unknown, members.schema)))


def build_dim_customers(customers: DataFrame, reference: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension: conformed customers with a surrogate key, plus the
    unknown member (-1)."""
    return build_dimension(conformed_customers(customers, reference, locations), ["cst_id"], "customer_key")


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes (no surrogate key).

    `products` is the silver product table (is_current flags one version per code);
    `categories` the silver category table, one row per id.
    """
    cur = products.filter(F.col("is_current") == 1)
    cat = categories.select(
        F.col("id").alias("cat_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
    )
    return cur.join(cat, "cat_id", "left").select(
        "prd_id",
        "prd_code",
        F.col("prd_nm").alias("product_name"),
        "cat_id",
        "category",
        "subcategory",
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension: current products with a surrogate key, plus the unknown
    member (-1)."""
    return build_dimension(current_products(products, categories), ["prd_code"], "product_key")


def sales_lines(sales: DataFrame) -> DataFrame:
    """Refined sales lines under the fact's column names, without surrogate keys."""
    return sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_cust_id").alias("cst_id"),
        F.col("sls_prd_key").alias("prd_code"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


@dataclass(frozen=True)
class DimensionLookup:
    """How fact rows find their member of a dimension.

    `on` maps fact columns to the dimension's business key columns. For a dimension with
    several versions per business key, `at` names the fact column whose time must lie in
    the version's [valid_from, valid_to); a NULL end is open. Such versions must not overlap.
    """

    dimension: DataFrame
    key: str
    on: Mapping[str, str]
    at: str | None = None
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"


def build_fact(rows: DataFrame, lookups: Sequence[DimensionLookup]) -> DataFrame:
    """`rows` with the surrogate key of each looked-up dimension; unresolved keys are -1.

    Left joins against members that are unique per business key keep the row count. Skewed
    members (one account can hold a large share of lines) are split by adaptive execution's
    skew-join handling, or avoided entirely when the dimension is small enough to broadcast,
    which Spark decides from its measured size. Dated versions are found without a join of
    all versions with all rows of a key (`with_latest_version`).
    """
    unknown = F.lit(UNKNOWN_KEY).cast("bigint")
    for look in lookups:
        if look.at:
            start, end = F.col(look.valid_from), F.col(look.valid_to)
            lasting = look.dimension.filter(start.isNull() | end.isNull() | (end > start))
            dated = with_latest_version(rows, lasting, look.on, look.at, look.valid_from, [look.key, look.valid_to], "__found")
            until = F.col("__found")[look.valid_to]
            holds = F.col("__found").isNotNull() & (until.isNull() | (F.col(look.at) < until))
            rows = dated.select(*rows.columns, F.when(holds, F.col("__found")[look.key]).otherwise(unknown).alias(look.key))
            continue
        members = look.dimension.dropna(subset=list(look.on.values())).select(
            *[F.col(c).alias(f"__{c}") for c in look.on.values()], F.col(look.key).alias("__key")
        )
        found = F.lit(True)
        for ours, theirs in look.on.items():
            found = found & (F.col(ours) == F.col(f"__{theirs}"))
        rows = rows.join(members, found, "left").select(*rows.columns, F.coalesce("__key", unknown).alias(look.key))
    return rows


def build_fact_sales(sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales lines with the keys of their customer and product."""
    lines = sales_lines(sales)
    found = build_fact(
        lines,
        [
            DimensionLookup(dim_customers, "customer_key", {"cst_id": "cst_id"}),
            DimensionLookup(dim_products, "product_key", {"prd_code": "prd_code"}),
        ],
    )
    business, rest = lines.columns[:3], lines.columns[3:]
    return found.select(*business, "customer_key", "product_key", *rest)


def date_rows(dates: Column) -> list[Column]:
    d = dates
    dow = (F.weekday(d) + 1).cast("int")
    return [
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    ]


def build_date_dimension(order_dates: DataFrame, column: str = "sls_order_dt") -> DataFrame:
    """Every day from the earliest to the latest non-NULL date in `column`, once each.

    The bounds come from one global aggregate (one row), and the days between them are
    generated from it: the output is bounded by the calendar, not by the data volume.
    """
    bounds = order_dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("d")
    )
    return days.select(*date_rows(F.col("d")))
