"""Building a star schema from a description of its dimensions, fact and checks.

The description names tables and columns only. It is validated as a whole before anything
is written, and all its problems are reported at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.operators.quality import mark_rows, write_quarantine
from lakestrata.operators.star import DimensionLookup, build_dimension, build_fact
from lakestrata.sources.catalog import Layers, replace_table


@dataclass(frozen=True)
class Lookup:
    """Columns taken from another table, whose key columns (values of `on`) equal ours."""

    table: str
    on: Mapping[str, str]
    columns: Sequence[str]


@dataclass(frozen=True)
class Source:
    """A table, extended by lookups in order; each may use columns of those before it."""

    table: str
    lookups: Sequence[Lookup] = ()


@dataclass(frozen=True)
class Dimension:
    """`columns` of the members of a source, one per `key`. The surrogate key is `<name>_key`."""

    name: str
    source: Source
    key: Sequence[str]
    columns: Sequence[str]


@dataclass(frozen=True)
class Fact:
    """Rows of a source that fail none of `checks` (SQL conditions of bad rows, by reason).

    `dimensions` maps a dimension's name to the source's columns that hold its key, in the
    order of the key; `columns` are kept beside the surrogate keys.
    """

    name: str
    source: Source
    dimensions: Mapping[str, Sequence[str]]
    columns: Sequence[str]
    checks: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Star:
    dimensions: Sequence[Dimension]
    fact: Fact


def _one_per_key(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key without NULL; of several, the one with the greatest columns."""
    rest = [c for c in columns if c not in key]
    best = F.max(F.struct(*rest)) if rest else F.max(F.struct(F.lit(1).alias("one")))
    found = df.dropna(subset=list(key)).groupBy(*key).agg(best.alias("best"))
    return found.select(*key, *[F.col("best")[c].alias(c) for c in rest])


def assemble(source: Source, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of a source with the columns of its lookups; rows without a match stay."""
    df = tables[source.table]
    for look in source.lookups:
        theirs = _one_per_key(tables[look.table], list(look.on.values()), look.columns)
        keys = {k: f"__{k}" for k in look.on.values()}
        shown = theirs.select(*[F.col(k).alias(v) for k, v in keys.items()], *[F.col(c).alias(f"__c_{c}") for c in look.columns])
        found = F.lit(True)
        for ours, key in look.on.items():
            found = found & (df[ours] == shown[keys[key]])
        df = df.join(shown, found, "left").select(*df.columns, *[F.col(f"__c_{c}").alias(c) for c in look.columns])
    return df


def problems(star: Star, tables: Mapping[str, DataFrame]) -> list[str]:
    """Everything that keeps the description from being built; plans are analysed, not run."""
    found: list[str] = []
    dimensions = {d.name: d for d in star.dimensions}
    names = [*[d.name for d in star.dimensions], star.fact.name]
    found += [f"the name {n!r} is used more than once" for n in sorted({n for n in names if names.count(n) > 1})]

    def analyse(what: str, source: Source, expressions: Mapping[str, str]) -> None:
        missing = {t for t in (source.table, *(x.table for x in source.lookups)) if t not in tables}
        if missing:
            found.append(f"{what}: there are no tables {sorted(missing)}; given are {sorted(tables)}")
            return
        try:
            df = assemble(source, tables)
        except AnalysisException as exc:
            found.append(f"{what}: its lookups cannot be joined: {exc.getMessage()}")
            return
        if twice := sorted({c for c in df.columns if df.columns.count(c) > 1}):
            found.append(f"{what}: columns {twice} come from more than one table")
            return
        for name, text in expressions.items():
            try:
                kind = df.select(F.expr(text).alias("x")).schema["x"].dataType.simpleString()
                if name.startswith("check ") and kind != "boolean":
                    found.append(f"{what}: {name} is no condition but {kind}")
            except Exception as exc:  # unparsable text is no AnalysisException
                found.append(f"{what}: {name} cannot be computed: {str(exc).splitlines()[0]}")

    for d in star.dimensions:
        if not d.key:
            found.append(f"dimension {d.name}: it has no key")
        analyse(f"dimension {d.name}", d.source, {f"column {c}": f"`{c}`" for c in [*d.key, *d.columns]})
    fact = star.fact
    used = {c for columns in fact.dimensions.values() for c in columns}
    checks = {f"check {name}": text for name, text in fact.checks.items()}
    analyse(f"fact {fact.name}", fact.source, {f"column {c}": f"`{c}`" for c in [*fact.columns, *sorted(used)]} | checks)
    for name, columns in fact.dimensions.items():
        if name not in dimensions:
            found.append(f"fact {fact.name}: there is no dimension {name!r}; described are {sorted(dimensions)}")
        elif len(columns) != len(dimensions[name].key):
            found.append(f"fact {fact.name}: {list(columns)} does not fit the key {list(dimensions[name].key)} of {name}")
    return found


def build_star(star: Star, tables: Mapping[str, DataFrame], layers: Layers) -> dict[str, DataFrame]:
    """Write the dimensions, each with an unknown member (-1), the rows that fail a check with
    their reasons (`<fact>_quarantine`), and the fact with surrogate keys; returns dimensions
    and fact by name. A description with problems raises ValueError and writes nothing.

    A NULL or unmatched key leads to the unknown member; no accepted row is lost.
    """
    if found := problems(star, tables):
        raise ValueError("the star schema cannot be built:\n" + "\n".join(found))
    written: dict[str, DataFrame] = {}

    def write(df: DataFrame, name: str) -> None:
        replace_table(df, f"{layers.gold}.{name}", layers)
        written[name] = df.sparkSession.table(f"{layers.gold}.{name}")

    for d in star.dimensions:
        members = _one_per_key(assemble(d.source, tables), d.key, d.columns)
        write(build_dimension(members, d.key, f"{d.name}_key"), d.name)
    fact = star.fact
    rows = assemble(fact.source, tables)
    checked = mark_rows(rows, {name: F.expr(text) for name, text in fact.checks.items()})
    write_quarantine(checked, layers, f"{layers.gold}.{fact.name}")
    accepted = rows.sparkSession.table(f"{layers.gold}.{fact.name}_accepted")
    keys = {d.name: d.key for d in star.dimensions}
    lookups = [DimensionLookup(written[n], f"{n}_key", dict(zip(columns, keys[n]))) for n, columns in fact.dimensions.items()]
    write(build_fact(accepted, lookups).select(*[f"{n}_key" for n in fact.dimensions], *fact.columns), fact.name)
    return written
