"""Row rules used to refine bronze tables into silver.

Each rule is a function `DataFrame -> DataFrame` with keyword parameters, so it can be
chained with `DataFrame.transform` and registered by name in a refinement stage. Column
names that the customer master uses are the defaults; every one is a parameter.

All rules are built-in expressions (no Python UDFs). The only rules that shuffle are
`keep_latest` and `flag_current` (one hash exchange on the key each) and
`dedupe_exact_rows` (hashes of the rows, and the rows that may have copies).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.functions.dates import parse_loose_date, strict_loose_date
from lakestrata.functions.text import strip_spaces
from lakestrata.session import cut_lineage

LINEAGE_COLUMNS = ("batch_id", "source_system", "source_file", "ingestion_ts")
#: Most hashes of repeated rows that `dedupe_exact_rows` sends to every executor, 8 bytes each.
MOST_HASHES = 4_000_000


def _as_list(cols: str | Sequence[str] | None) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def helper_name(df: DataFrame, stem: str) -> str:
    """A column name that does not collide with any column of `df`."""
    name = f"__{stem}_{uuid.uuid4().hex[:8]}"
    while name in df.columns:
        name = f"__{stem}_{uuid.uuid4().hex[:8]}"
    return name


def _ordering(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_last() if descending else col.asc_nulls_last())
    return out


def latest_rank(keys: Sequence[str], order_by: Sequence[str | Column], descending: bool = True) -> Column:
    """row_number() over the key, greatest (or least) ordering values first, NULL last."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*_ordering(order_by, descending))
    return F.row_number().over(w)


def keep_latest(
    df: DataFrame,
    key: str | Sequence[str] = "cst_id",
    order_by: str | Sequence[str | Column] = "cst_create_date",
    descending: bool = True,
) -> DataFrame:
    """Keep one row per key: the row whose ordering values come first.

    Ordering is greatest first when `descending` (least first otherwise), NULL last.
    Later ordering columns break ties; rows equal on every ordering column are
    interchangeable, so pass enough columns for a total order when it matters. NULL
    keys form one group. Spark plans this as a top-1 window limit on both sides of one
    hash exchange, so a hot key sends at most one row per map task through the shuffle.
    """
    keys = _as_list(key)
    order = order_by if not isinstance(order_by, str) else [order_by]
    rn = helper_name(df, "rank")
    return df.withColumn(rn, latest_rank(keys, order, descending)).filter(F.col(rn) == 1).drop(rn)


def require_keys(df: DataFrame, columns: str | Sequence[str] = "cst_id") -> DataFrame:
    """Drop rows where any of `columns` is NULL; blank and padded values stay."""
    cond = F.lit(True)
    for c in _as_list(columns):
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def normalize_strings(
    df: DataFrame,
    exclude: Sequence[str] = LINEAGE_COLUMNS,
    lower: bool = True,
) -> DataFrame:
    """Trim (U+0020 only) and lower-case every text column except `exclude`.

    Non-text columns are untouched. Lower-casing follows Unicode case mapping. Applying
    it twice gives the same result.
    """
    targets = {
        f.name: (F.lower(strip_spaces(f.name)) if lower else strip_spaces(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in set(exclude)
    }
    return df.withColumns(targets) if targets else df


def parse_dates(df: DataFrame, date_columns: Sequence[str] | None = None, strict: bool = False) -> DataFrame:
    """Convert the listed text columns to DATE in place; no columns, no change.

    A text is a date when, after removing surrounding white space, it is a four-digit
    year, a dash, a one- or two-digit month, a dash and a one- or two-digit day naming a
    real day, alone or followed by a space or T and anything; anything else is NULL. In
    `strict` mode the first text that is not a date fails the job instead.
    """
    cols = _as_list(date_columns)
    if not cols:
        return df
    conv = strict_loose_date if strict else parse_loose_date
    return df.withColumns({c: conv(c) for c in cols})


def map_values(
    df: DataFrame, column: str, mapping: dict[str, Sequence[str]], default: str, target: str | None = None
) -> DataFrame:
    """Replace `column` by the label whose codes contain its lower-cased value.

    Codes are compared exactly after lower-casing (no trimming); anything else, NULL
    included, gets `default`.
    """
    low = F.lower(F.col(column))
    expr = None
    for label, codes in mapping.items():
        cond = low.isin(*[c.lower() for c in codes])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(target or column, expr)


# Marital status codes and their labels.
MARITAL_STATUS_CODES = {"Married": ("m", "married"), "Single": ("s", "single")}
# Gender codes and their labels.
GENDER_CODES = {"Male": ("m", "male"), "Female": ("f", "female")}


def map_marital_status(df: DataFrame, column: str = "cst_marital_status") -> DataFrame:
    """'m'/'married' to Married, 's'/'single' to Single, anything else Unknown."""
    return map_values(df, column, MARITAL_STATUS_CODES, "Unknown")


def map_gender(df: DataFrame, column: str = "cst_gender") -> DataFrame:
    """'m'/'male' to Male, 'f'/'female' to Female, anything else N/A."""
    return map_values(df, column, GENDER_CODES, "N/A")


def full_name(
    df: DataFrame, parts: Sequence[str] = ("first_name", "last_name"), target: str = "full_name", sep: str = " "
) -> DataFrame:
    """Join the parts with `sep`, skipping NULL parts; all NULL gives ''."""
    return df.withColumn(target, F.concat_ws(sep, *[F.col(p) for p in parts]))


def flag_active(df: DataFrame, date_column: str = "cst_create_date", target: str = "is_active") -> DataFrame:
    """1 when `date_column` holds a date (a DATE value, or text that parses as one)."""
    c = F.col(date_column)
    dtype = df.schema[date_column].dataType
    parsed = c if isinstance(dtype, T.DateType) else parse_loose_date(c)
    return df.withColumn(target, parsed.isNotNull().cast("int"))


def flag_current(
    df: DataFrame,
    key: str | Sequence[str] = "cst_id",
    order_by: Sequence[str | Column] | None = None,
    target: str = "is_current",
) -> DataFrame:
    """1 on the row that `keep_latest` would keep per key, 0 on the others; no row is removed.

    The default ordering is the customer master's: create date (parsed when text),
    then cst_key, first_name, last_name, marital status, gender and the create date text,
    greatest first, NULL last. The newest row per key is found by an aggregate and joined
    back, so a key with very many rows is never sorted as one group.
    """
    from lakestrata.operators.sequences import is_greatest_in_key

    keys = _as_list(key)
    if order_by is None:
        order_by = customer_version_order(df)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return is_greatest_in_key(df, keys, order, target)


def customer_version_order(df: DataFrame) -> list[Column]:
    """Ordering of customer-master versions: newest create date first, then the other
    source columns in order as tie-breakers."""
    date = F.col("cst_create_date")
    if not isinstance(df.schema["cst_create_date"].dataType, T.DateType):
        date = parse_loose_date(date)
    order: list[Column] = [date]
    for c in ("cst_key", "first_name", "last_name", "cst_marital_status", "cst_gender"):
        if c in df.columns:
            order.append(F.col(c))
    if not isinstance(df.schema["cst_create_date"].dataType, T.DateType):
        order.append(F.col("cst_create_date"))
    for c in ("cst_id", "source_file"):
        if c in df.columns:
            order.append(F.col(c))
    return order


def tag_source_layer(df: DataFrame, layer: str = "bronze", target: str = "source_layer") -> DataFrame:
    """Record the layer a row was refined from; `target='source_system'` overwrites that."""
    return df.withColumn(target, F.lit(layer))


def _quote(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def dedupe_exact_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (all columns, NULL equal to NULL, text exact).

    Only rows whose hash occurs more than once can have a copy. Those hashes are found first,
    from 8 bytes a row, written out and counted. Up to `MOST_HASHES` of them are sent to every
    executor, and all other rows are neither shuffled nor held in memory; if there are more,
    every row is shuffled once. `df` must give the same rows each time it is read.
    """
    if df.isStreaming:
        return df.dropDuplicates()
    digest = helper_name(df, "digest")
    marked = df.withColumn(digest, F.xxhash64(*map(F.col, map(_quote, df.columns))))
    second = latest_rank([digest], [digest]) == 2
    repeated = cut_lineage(marked.select(digest).withColumn("__second", second).filter("__second").select(digest))
    if repeated.count() > MOST_HASHES:
        return marked.repartition(digest).dropDuplicates().drop(digest)
    few = F.broadcast(repeated)
    copies = marked.join(few, digest, "left_semi").repartition(digest).dropDuplicates()
    return marked.join(few, digest, "left_anti").unionByName(copies).drop(digest)


def drop_blank(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which every listed column is NULL or only U+0020 spaces."""
    blank = F.lit(True)
    for c in columns:
        blank = blank & F.coalesce(strip_spaces(c) == "", F.lit(True))
    return df.filter(~blank)
