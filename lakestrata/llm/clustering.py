"""K-means over integer vectors with an exact, pruned search for the nearest centroid.

Centroids are sorted by the mean of their components. A vector looks at them outward from
its own mean and stops when the difference of the means alone makes every further centroid
too far (equal-average inequality). Among those in reach it skips the ones that the
difference of the standard deviations rules out (equal-variance inequality), and computes
the exact integer distance to the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import cut_lineage

LONG = 2**63 - 1


def _summable(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices, as Python's own integers where sums of squares could pass 64 bits."""
    largest = max(int(np.abs(m).max(initial=0)) for m in matrices)
    wide = (largest * matrices[0].shape[1]) ** 2 >= LONG // 4
    return [m.astype(object) if wide else m for m in matrices]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smaller one on ties), and the
    squared distance."""
    vectors, centroids = _summable(vectors, centroids)
    width = vectors.shape[1]

    def moments(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the components, and width times their standard deviation."""
        total = m.sum(axis=1)
        spread = width * (m**2).sum(axis=1) - total**2
        return total.astype(float), np.sqrt(spread.astype(float))

    sums, spreads = moments(vectors)
    of_centroid, of_spread = moments(centroids)
    order = np.argsort(of_centroid, kind="stable")
    ranked = np.concatenate([[-np.inf], of_centroid[order], [np.inf]])
    above = np.searchsorted(ranked, sums)
    below = above - 1
    number = np.full(len(vectors), len(centroids))
    distance = np.zeros(len(vectors), vectors.dtype)
    reach = np.full(len(vectors), np.inf)  # width times the best squared distance, rounded up
    rows = np.arange(len(vectors))
    for _ in range(len(centroids)):
        up = ranked[above[rows]] - sums[rows] < sums[rows] - ranked[below[rows]]
        at = np.where(up, above[rows], below[rows])
        gap = (ranked[at] - sums[rows]) ** 2
        near = gap <= reach[rows]
        rows, at, gap, up = rows[near], at[near], gap[near], up[near]
        if not len(rows):
            break
        above[rows] += up
        below[rows] -= ~up
        candidate = order[at - 1]
        hopeful = gap + (spreads[rows] - of_spread[candidate]) ** 2 <= reach[rows]
        tried, candidate = rows[hopeful], candidate[hopeful]
        exact = ((vectors[tried] - centroids[candidate]) ** 2).sum(axis=1)
        better = (number[tried] == len(centroids)) | (exact < distance[tried]) | ((exact == distance[tried]) & (candidate < number[tried]))
        won = tried[better]
        number[won], distance[won] = candidate[better], exact[better]
        size = sums[won] ** 2 + spreads[won] ** 2
        reach[won] = width * exact[better].astype(float) * (1 + 1e-9) + 1e-9 * size + 1e-3
    return number, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    width: int = 64,
    scale: float = 1024.0,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster of every vector after `rounds` rounds of k-means on the integers
    floor(scale * x): id, cluster, distance (squared, to its centroid), cluster_inertia and
    inertia (distances summed over the cluster and over all), and centroid_sha256 (digest of
    the centroid's components, joined by commas).

    The first centroids are the vectors with the least SHA-256 of `<seed>:<id>`, so equal
    tables give equal clusters however they are stored; with fewer vectors than `clusters`
    each starts one. Vectors that are NULL, of another width, or hold NULL or non-finite
    components take no part. Rows without an id are clustered but start no centroid (if no
    row has one, the result is empty). Repeated rows count as often as they occur.
    Components and sums beyond a 64-bit integer are clipped to it. Only centroids and their
    sums, a fixed number of values, pass through the driver.
    """
    odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    value = F.transform(vector_col, lambda x: F.greatest(F.lit(-9.2e18), F.least(F.lit(9.2e18), F.lit(scale) * x.cast("double"))))
    kept = vectors.filter((F.size(vector_col) == width) & ~odd).select(
        F.col(id_col).alias("id"), F.transform(value, lambda x: F.floor(x).cast("long")).alias("v")
    )
    stored = cut_lineage(kept)
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = stored.filter("id IS NOT NULL").orderBy(start, "v").limit(clusters).select("v").collect()
    centroids = np.array([r.v for r in first], np.int64).reshape(-1, width)
    kind = stored.schema["id"].dataType.simpleString()
    if not len(centroids):
        stored = stored.limit(0)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(cluster, place, total, n) of a task's vectors; place is that of the component."""
        count = np.zeros(len(centroids), np.int64)
        total = np.zeros((len(centroids), width), object)
        for batch in batches:
            rows = _matrix(batch.column("v"), width)
            number, _ = nearest_centroids(rows, centroids)
            (exact,) = _summable(rows)
            for c in np.unique(number):
                total[c] += exact[number == c].sum(axis=0)
                count[c] += (number == c).sum()
        at = np.repeat(np.arange(len(centroids)), width)
        columns = [at, np.tile(np.arange(width), len(centroids)), [str(t) for t in total.ravel()], count[at]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "total", "n"])

    for _ in range(rounds if len(centroids) else 0):
        parts = stored.select("v").mapInArrow(sums, "cluster long, place long, total string, n long")
        found = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        moved = centroids.copy()
        for r in found.filter("n > 0").collect():
            moved[r.cluster, r.place] = int(r.total) // r.n
        if (moved == centroids).all():
            break  # further rounds change nothing
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest_centroids(_matrix(batch.column("v"), width), centroids)
            clipped = np.minimum(distance, LONG).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(number.astype(np.int32)), pa.array(clipped)], ["id", "cluster", "distance"])

    assigned = cut_lineage(stored.mapInArrow(assign, f"id {kind}, cluster int, distance long"))
    spread = {r.cluster: int(r.s) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, min(s, LONG), min(sum(spread.values()), LONG), digests[c]) for c, s in spread.items()]
    of_cluster = stored.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
