"""Exact top-k inner products of a query set against all vectors.

Vectors and queries are dealt into blocks, and every pair of blocks is one task's work.
A task goes through its vectors by descending length. It first sums the leading
coordinates after an SVD rotation of the block; Cauchy-Schwarz bounds what the remaining
coordinates can add, and only vectors whose bound reaches the query's k-th best score so
far get their exact integer product. A query is done when even its length times the
next vector's length falls short. Blocks return k rows a query, which are merged.

Blocks hold vectors of similar length. All queries first meet a block of the longest; after
that a query goes only to blocks whose longest vector can still reach its k-th best score, and
starts there from that score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.session import cut_lineage

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 4096
STRIDE = 512
EXACT = 2.0**53
#: Vectors are told apart by length into this many bands at most, each of one or more blocks.
BANDS = 64
#: In place of a score that a query has to beat, as long as it has none.
NO_FLOOR = -(2**63)


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products, as Python integers where doubles would round."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < EXACT:
        return a @ b.T
    whole = np.vectorize(int, otypes=[object])
    return whole(a) @ whole(b).T


def top_products(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, floors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids (one row of k a query, missing ones at the end) of the largest
    products with vectors of another id that exceed the query's floor, ties to the smaller
    id. A missing one has the floor as its score, or -inf without one."""
    length = np.sqrt((vectors**2).sum(axis=1))
    order = np.argsort(-length, kind="stable")
    vectors, ids, length = vectors[order], ids[order], length[order]
    scale = max(np.abs(vectors).max(initial=0), 1.0)
    rotation = np.linalg.eigh((vectors / scale).T @ (vectors / scale))[1][:, ::-1]  # right singular vectors
    lead = max(1, vectors.shape[1] // 4)
    turned, asked = vectors @ rotation, queries @ rotation
    rest, asked_rest = (np.sqrt((m[:, lead:] ** 2).sum(axis=1)) for m in (turned, asked))
    asked_length = np.sqrt((queries**2).sum(axis=1))
    best = np.full((len(queries), k), -np.inf, dtype=object if _products(queries, vectors[:1]).dtype == object else float)
    held = np.flatnonzero(floors != NO_FLOOR)
    best[held] = floors[held, None]
    named = np.full((len(queries), k), np.iinfo(np.int64).max)
    for start in range(0, len(vectors), STRIDE):
        least = best[:, -1].astype(float)
        slack = 1e-9 * asked_length * length[start] + 1e-6
        active = np.flatnonzero(asked_length * length[start] + slack >= least)
        if not len(active):
            break
        part = slice(start, start + STRIDE)
        bound = asked[active, :lead] @ turned[part, :lead].T + asked_rest[active, None] * rest[None, part]
        hopeful = (bound + slack[active, None] >= least[active, None]) & (query_ids[active, None] != ids[None, part])
        columns = np.flatnonzero(hopeful.any(axis=0))
        scores = np.where(hopeful[:, columns], _products(queries[active], vectors[part][columns]), -np.inf)
        scores = np.concatenate([best[active], scores], axis=1)
        found = np.concatenate([named[active], np.broadcast_to(ids[part][columns], (len(active), len(columns)))], axis=1)
        first = np.argsort(found, axis=1, kind="stable")
        first = np.take_along_axis(first, np.argsort(-np.take_along_axis(scores, first, 1), axis=1, kind="stable"), 1)[:, :k]
        best[active], named[active] = np.take_along_axis(scores, first, 1), np.take_along_axis(found, first, 1)
    return best, named


@dataclass(frozen=True)
class Bands:
    """Vectors in bands of descending length: the least length of each band but the last,
    and each band's greatest length and number of its first block."""

    edges: list[float]
    longest: list[float]
    firsts: list[int]

    def band(self) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, self.edges)), lambda e: F.col("length") < e)) if self.edges else F.lit(0)

    def block(self) -> Column:
        first, end = (F.element_at(F.array(*map(F.lit, x)), self.band() + 1) for x in (self.firsts[:-1], self.firsts[1:]))
        return (first + F.pmod(F.xxhash64("id", "v"), end - first)).cast("int")

    def reached(self) -> Column:
        """How many blocks, from the first, may hold a product above `floor` for a query."""
        most = F.array(*map(F.lit, self.longest))
        hopeful = F.filter(most, lambda m: F.col("length") * m * (1 + 1e-9) + 1e-6 >= F.col("floor"))
        return F.element_at(F.array(*map(F.lit, self.firsts)), F.size(hopeful) + 1)


def length_bands(stored: DataFrame, block: int) -> Bands:
    """Bands for vectors with a `length`; only figures of at most 64 bands reach the driver."""
    wanted = min(BANDS, math.ceil(stored.count() / block))
    cuts = [i / wanted for i in range(1, wanted)]
    edges = sorted(set(stored.agg(F.percentile_approx("length", cuts, 10_000)).first()[0]), reverse=True) if cuts else []
    found = Bands(edges, [], [])
    sizes = {r.band: r for r in stored.groupBy(found.band().alias("band")).agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("most")).collect()}
    firsts, longest = [0], []
    for band in range(len(edges) + 1):
        row = sizes.get(band)
        firsts.append(firsts[-1] + max(1, math.ceil(row.n / block) if row else 1))
        longest.append(row.most if row else edges[band - 1] if band else 0.0)
    return Bands(edges, longest, firsts)


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 256.0
) -> DataFrame:
    """(query_id, rank, id, score): the k largest inner products of each query with vectors
    of another id, after every component x became floor(scale * x).

    Ties go to the smaller id; a query with fewer candidates returns all. Vectors that are
    NULL, or hold NULL or non-finite components, take no part, and neither do rows without
    an id. Missing trailing components count as zero. Repeated candidate rows are separate
    candidates; a repeated query is asked once. Scores beyond a long are clipped to it.
    """

    def whole(df: DataFrame) -> DataFrame:
        value = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
        infinite = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
        taken = df.filter(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & ~infinite)
        return taken.select(F.col(id_col).cast("long").alias("id"), value.alias("v")).withColumn(
            "length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
        )

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        width = max(1, asked["v"].map(len).max(), stored["v"].map(len).max())
        ids, floors = asked["id"].to_numpy(), asked["floor"].to_numpy()
        best, named = top_products(_matrix(asked["v"], width), ids, _matrix(stored["v"], width), stored["id"].to_numpy(), k, floors)
        row, at = np.nonzero(best > np.where(floors == NO_FLOOR, -np.inf, floors)[:, None])
        low, high = -(2**63), 2**63 - 1
        return pd.DataFrame(
            {"query_id": ids[row], "vec_id": named[row, at], "score": np.array([min(max(int(x), low), high) for x in best[row, at]], np.int64)}
        )

    asked = cut_lineage(whole(queries).dropDuplicates(["id"]))
    stored = cut_lineage(whole(vectors))
    bands = length_bands(stored, BLOCK_VECTORS)
    sides = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    placed = stored.withColumn("lane", bands.block())
    side = F.pmod(F.xxhash64("id"), F.lit(sides)).cast("int")

    def searched(asked: DataFrame, placed: DataFrame) -> DataFrame:
        copied = placed.withColumn("side", F.explode(F.sequence(F.lit(0), F.lit(sides - 1))))
        groups = asked.withColumn("side", side).groupBy("lane", "side").cogroup(copied.groupBy("lane", "side"))
        return groups.applyInPandas(search, "query_id long, vec_id long, score long")

    fresh = asked.withColumn("floor", F.lit(NO_FLOOR).cast("long"))
    found = searched(fresh.withColumn("lane", F.lit(0)), placed.filter("lane = 0"))
    if bands.firsts[-1] > 1:
        found = cut_lineage(found)
        full = found.groupBy(F.col("query_id").alias("id")).agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
        known = full.filter((F.col("n") >= k) & (F.col("least") > NO_FLOOR + 1)).select("id", F.col("least") - 1)
        further = further_blocks(asked.join(known.toDF("id", "least"), "id", "left").withColumn("floor", F.coalesce("least", F.lit(NO_FLOOR).cast("long"))), bands)
        found = found.unionByName(searched(further, placed.filter("lane > 0")))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("vec_id").alias(id_col), "score")
    )


def further_blocks(asked: DataFrame, bands: Bands) -> DataFrame:
    """Queries with a `floor` once for each block (`lane`) after the first that they have to search."""
    lanes = F.sequence(F.lit(1), F.greatest(bands.reached() - 1, F.lit(1)))
    return asked.filter(bands.reached() > 1).withColumn("lane", F.explode(lanes))
