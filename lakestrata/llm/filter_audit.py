"""How filters interact: what each removes, and what others had removed before it.

A document's fate depends only on the set of filters it fails, so documents are first
counted per part and set. Which step removes a set under an order of the filters is a
min-plus product: the least position, in that order, of the filters in the set. The counts
of the sets, added up by removal step, then give every figure for every order at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.session import cut_lineage

NAMES = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Parts whose result rows are built at once.
PARTS_AT_ONCE = 64


def removal_steps(n: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of `n` filters (one a row), and the step from 1 at which each order
    removes each set of failed filters (sets x orders); n + 1 if it stays."""
    orders = np.array(list(permutations(range(n))))
    position = np.argsort(orders, axis=1).T + 1  # filters x orders
    failed = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1  # sets x filters
    cost = np.where(failed == 1, 0, n + 1)
    return orders, np.minimum((cost[:, :, None] + position[None]).min(axis=1), n + 1)


def interaction_figures(counts: np.ndarray, n: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Figures (parts x orders x steps) from the numbers of all, good and toxic documents
    by part and set of failed filters (parts x 3 x sets)."""
    orders, removed_at = removal_steps(n)
    steps = np.arange(1, n + 1)
    removed = removed_at[:, :, None] == steps  # sets x orders x steps
    fails = (np.arange(1 << n)[:, None, None] >> orders) & 1 == 1  # the filter of that step
    only = np.arange(1 << n)[:, None, None] == 1 << orders

    def total(rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        return np.tensordot(rows, chosen.astype(np.int64), 1)

    every, good, toxic = counts[:, 0], counts[:, 1], counts[:, 2]
    taken = total(every, removed)
    by_filter = np.stack([taken[:, orders == f].sum(axis=1) for f in range(n)], axis=1)
    return orders, {
        "kept": total(every, removed_at[:, :, None] > steps),
        "removed": taken,
        "redundant": total(every, fails & (removed_at[:, :, None] < steps)),
        "unique_fails": total(every, only),
        "good_lost": total(good, removed),
        "toxic_lost": total(toxic, removed),
        "shapley": by_filter[:, orders],
    }


def filter_interactions(counted: DataFrame, names: str = NAMES) -> DataFrame:
    """One row per part, order of the filters and step, with the documents kept after the
    step, removed in it, failing its filter but removed earlier (redundant), failing only
    its filter, good and toxic ones removed, and the filter's removals over all orders.

    `counted` holds part, failed (the set of failed filters as bits, the first filter
    lowest), n, good and toxic, already one row per part and set. `names` has a letter for
    each filter; the result grows with the factorial of their number.
    """
    n = len(names)

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PARTS_AT_ONCE):
                rows = batch.slice(start, PARTS_AT_ONCE).to_pylist()
                counts = np.zeros((len(rows), 3, 1 << n), np.int64)
                for i, row in enumerate(rows):
                    for s in row["sets"]:
                        counts[i, :, s["failed"]] = s["n"], s["good"], s["toxic"]
                orders, found = interaction_figures(counts, n)
                labels = np.repeat(["".join(names[f] for f in order) for order in orders], n)
                columns = {
                    "part": pa.array(np.repeat(np.array([r["part"] for r in rows], object), len(labels)), pa.string()),
                    "filter_order": pa.array(np.tile(labels, len(rows)), pa.string()),
                    "step": pa.array(np.tile(np.arange(1, n + 1), len(rows) * len(orders)), pa.int32()),
                    **{name: pa.array(values.ravel(), pa.int64()) for name, values in found.items()},
                }
                yield pa.RecordBatch.from_pydict(columns)

    sets = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    longs = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return sets.mapInArrow(figures, f"part string, filter_order string, step int, {longs}")


def failed_rules(text: Column) -> Column:
    """Bits of the rules that a text fails by itself: under 50 words, under 65% distinct
    words, over 5% capitals A-Z, any of the symbols # $ % & * |."""

    @F.arrow_udf("int")
    def check(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        out = []
        for text, length in zip(texts.to_pylist(), lengths.to_pylist()):
            words = text.split()  # of bytes: at ASCII white space only
            capitals = len(text) - len(text.translate(None, CAPITALS))
            out.append(
                (len(words) < MIN_WORDS)
                | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
                | (100 * capitals > MAX_CAPITALS_PERCENT * length) << 2
                | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
            )
        return pa.array(out, pa.int32())

    return check(text.cast("binary"), F.char_length(text))


def audit_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """`filter_interactions` of five filters over whole texts, by part.

    A to D are the rules of `failed_rules`; E fails every document whose text one with a
    smaller id has too, in any part. NULL texts count as empty and NULL parts as the empty
    string. Of rows with the same text and the same least id one passes E; rows without an
    id come last. `labels` tells good (quality = 1) and toxic (toxic = 1) documents by
    `id_col`; others are neither. An empty table gives no rows.

    All but the first holder of a text fail E. So every document is counted as failing it,
    and the first holders, found by an aggregate that hot texts cannot skew, are moved.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    part = F.coalesce(F.col(part_col), F.lit("")).alias("part")
    read = docs.select(F.col(id_col).alias("id"), part, failed_rules(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = [F.coalesce(F.max(F.col(c) == 1), F.lit(False)).cast("int").alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    known = labels.groupBy(F.col(id_col).alias("id")).agg(*marks)
    rows = cut_lineage(read.join(known, "id", "left").fillna(0, ["good", "toxic"]))
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", "part", "failed", "good", "toxic")).alias("f")).select("f.*")
    copied = F.col("failed") + (1 << NAMES.index("E"))

    def counted(df: DataFrame, failed: Column, sign: int) -> DataFrame:
        return df.select("part", failed.alias("failed"), F.lit(sign).alias("n"), (sign * F.col("good")).alias("good"), (sign * F.col("toxic")).alias("toxic"))

    moved = counted(rows, copied, 1).unionByName(counted(first, copied, -1)).unionByName(counted(first, F.col("failed"), 1))
    return filter_interactions(moved.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]))
