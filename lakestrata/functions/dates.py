"""Date and time expressions.

Source systems deliver dates as text. Three shapes occur, each with its own parser:

* compact `yyyyMMdd` (sales order, ship and due dates);
* ISO `yyyy-MM-dd` (product start and end dates, birth dates);
* loose ISO, `yyyy-M-d` optionally followed by a space or `T` and a time part
  (customer create dates), the shape Spark's own string-to-date cast accepts.

Each gives NULL for text that does not name a real calendar day, never an error,
so a single bad value cannot fail a job running in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestrata.functions.text import col_of, strip_spaces, strip_whitespace

_LOOSE_ISO = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?\z"


def _iso_text_to_date(s: Column) -> Column:
    """`yyyy-MM-dd` text to DATE through Spark's native date cast (NULL when the day
    does not exist); cheaper than pattern-based parsing."""
    return s.try_cast("date")


def parse_compact_date(c: str | Column) -> Column:
    """`yyyyMMdd` text (U+0020 spaces trimmed) naming a real day, else NULL."""
    s = strip_spaces(c)
    iso = F.concat(F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2), F.lit("-"), F.substring(s, 7, 2))
    return F.when(s.rlike(r"^[0-9]{8}\z"), _iso_text_to_date(iso))


def parse_iso_date(c: str | Column) -> Column:
    """`yyyy-MM-dd` text (U+0020 spaces trimmed) naming a real day, else NULL."""
    s = strip_spaces(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), _iso_text_to_date(s))


def parse_loose_date(c: str | Column) -> Column:
    """A four-digit year, a dash, a one- or two-digit month, a dash and a one- or
    two-digit day naming a real day, alone or followed by a space or `T` and anything.

    Surrounding white space is removed first; a time part is dropped.
    """
    s = strip_whitespace(c)
    ok = s.rlike(_LOOSE_ISO)
    ymd = F.concat_ws(
        "-",
        F.regexp_extract(s, _LOOSE_ISO, 1),
        F.lpad(F.regexp_extract(s, _LOOSE_ISO, 2), 2, "0"),
        F.lpad(F.regexp_extract(s, _LOOSE_ISO, 3), 2, "0"),
    )
    return F.when(ok, _iso_text_to_date(ymd))


def strict_loose_date(c: str | Column) -> Column:
    """Like `parse_loose_date`, but a non-NULL text that is not a date fails the job."""
    parsed = parse_loose_date(c)
    raw = col_of(c)
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("not a date: "), raw)),
    ).otherwise(parsed)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """`end - start` in seconds as DOUBLE, fractions kept."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))) / F.lit(1_000_000.0)


def month_start(d: str | Column) -> Column:
    return F.trunc(col_of(d), "month")
