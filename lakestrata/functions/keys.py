"""Business-key conformation.

The CRM and ERP systems spell the same customer key three ways: `CU000000012345` in the
CRM master, `ERPCU000000012345` in the ERP reference table and `CU-000000012345` in the
ERP location table. These expressions map each spelling to the CRM form, upper case.
Product keys in the CRM carry a five-character category id in front of the product code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestrata.functions.text import col_of, strip_spaces


def crm_customer_key(c: str | Column) -> Column:
    return F.upper(strip_spaces(c))


def erp_reference_key(c: str | Column) -> Column:
    """Upper-cased, with one leading `ERP` removed."""
    return F.regexp_replace(F.upper(strip_spaces(c)), "^ERP", "")


def erp_location_key(c: str | Column) -> Column:
    """Upper-cased, with every dash removed."""
    return F.regexp_replace(F.upper(strip_spaces(c)), "-", "")


def product_category_id(prd_key: str | Column) -> Column:
    """First five characters of the trimmed product key, `-` replaced by `_`."""
    return F.regexp_replace(F.substring(strip_spaces(prd_key), 1, 5), "-", "_")


def product_code(prd_key: str | Column) -> Column:
    """Text after the sixth character of the trimmed product key."""
    return F.substr(strip_spaces(prd_key), F.lit(7))


def surrogate_key(*parts: str | Column) -> Column:
    """A stable BIGINT surrogate key from business-key parts.

    The parts are encoded NULL-safely (a NULL part differs from any text) and hashed with
    xxhash64, masked to a non-negative value so that negative numbers stay free for
    special members such as the unknown member (-1).
    """
    encoded = [F.coalesce(F.concat(F.lit("v"), col_of(p).cast("string")), F.lit("n")) for p in parts]
    return F.xxhash64(*encoded).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
