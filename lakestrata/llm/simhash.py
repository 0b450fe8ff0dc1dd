"""Near-duplicate detection by SimHash fingerprints within a Hamming distance.

Candidates come from meet-in-the-middle ball hashing. Two 64-bit fingerprints at most k
bits apart agree to within k // 2 bits in one of their 32-bit halves, so they share a
variant that lies within half of that distance of both. Every distinct fingerprint emits
these variants of each half, the variants are shuffled, and fingerprints that meet are
verified on all 64 bits. A bucket gives a spanning forest of its verified links, never
all its pairs.

A bucket that outgrows `bucket_limit` is not compared in memory. Its members emit the
full ball of 64-bit variants within half the distance instead: two fingerprints that
share such a variant are within the distance by construction, so they link to the least
of their (geometrically bounded) group without any comparison. Both ways find the same
links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.operators.components import connected_components
from lakestrata.session import cut_lineage

HASH_SEED = 42
BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased, words are runs without ASCII white space, and every occurrence
    of a shingle votes with its XXH64. A text of fewer words than a shingle is one
    shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        digests = xxhash.xxh64_digest(b" ".join(words), HASH_SEED)
    else:
        windows = zip(*(words[i:] for i in range(shingle)))
        digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, windows), repeat(HASH_SEED)))
    votes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    values = np.bincount((votes + np.arange(0, 2048, 256)).ravel(), minlength=2048).reshape(8, 256)
    ones = (values @ BITS_OF_BYTE)[::-1].ravel()  # digests are big-endian
    bits = np.packbits(2 * ones > len(votes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a text column as a signed long (see `simhash`; NULL counts as empty)."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of_texts(text)


def _masks(bits: int, radius: int) -> list[int]:
    """All bit patterns with at most `radius` ones."""
    return [sum(1 << i for i in c) for r in range(radius + 1) for c in combinations(range(bits), r)]


def _half_variants(fp: Column, distance: int) -> Column:
    """Keys of both halves of a fingerprint: side in bit 32, variant of the half below."""
    masks = F.array(*[F.lit(m).cast("long") for m in _masks(32, (distance // 2 + 1) // 2)])
    low, high = fp.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(fp, 32).bitwiseOR(F.lit(1 << 32))
    return F.concat(F.transform(masks, lambda m: low.bitwiseXOR(m)), F.transform(masks, lambda m: high.bitwiseXOR(m)))


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits (counted unsigned: for signed values numpy counts those of
    the absolute value)."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _forest(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Star links (member, first member) of each group of linked fingerprints."""
    links, rest = [], members
    while len(rest) > 1:
        seed, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            near = (_differing(front[:, None], rest[None, :]) <= distance).any(axis=0)
            front, rest = rest[near], rest[~near]
            links.extend(zip(front.tolist(), repeat(int(seed))))
    return links


def _links_of_buckets(distance: int, bucket_limit: int):
    """Partition function: rows sorted by key in, verified links out. A member of a bucket
    above the limit comes out with a NULL partner. Memory is bounded by one batch and one
    bucket of `bucket_limit` members."""

    def settle(key: np.ndarray, fp: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.append(starts, len(key)))
        pair = starts[sizes == 2]
        pair = pair[_differing(fp[pair], fp[pair + 1]) <= distance]
        a, b = [fp[pair]], [fp[pair + 1]]
        more: list[tuple[int, int]] = []
        for s, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            if n <= bucket_limit:
                more += _forest(fp[s : s + n], distance)
        if more:
            found = np.array(more, dtype=np.int64)
            a, b = [*a, found[:, 0]], [*b, found[:, 1]]
        out = pd.DataFrame({"a": np.concatenate(a), "b": pd.array(np.concatenate(b), dtype="Int64")})
        large = [fp[s : s + n] for s, n in zip(starts.tolist(), sizes.tolist()) if n > bucket_limit]
        return pd.concat([out, _unpaired(np.concatenate(large))]) if large else out

    def _unpaired(fp: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"a": fp, "b": pd.array([None] * len(fp), dtype="Int64")})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = fp = np.empty(0, np.int64)
        overfull = None
        for batch in batches:
            k, f = batch["key"].to_numpy(), batch["fp"].to_numpy()
            if overfull is not None:
                same = int(np.searchsorted(k, overfull, "right"))
                if same:
                    yield _unpaired(f[:same])
                k, f = k[same:], f[same:]
                if not len(k):
                    continue
                overfull = None
            key, fp = np.concatenate([key, k]), np.concatenate([fp, f])
            if not len(key):
                continue
            last = int(np.searchsorted(key, key[-1], "left"))  # its bucket may go on in the next batch
            if last:
                yield settle(key[:last], fp[:last])
            key, fp = key[last:], fp[last:]
            if len(key) > bucket_limit:
                yield _unpaired(fp)
                overfull, key, fp = key[0], key[:0], fp[:0]
        if len(key):
            yield settle(key, fp)

    return run


def fingerprint_links(fingerprints: DataFrame, distance: int, bucket_limit: int = 1024) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column `fp`) at most `distance`
    bits apart, directly or through others."""
    variants = fingerprints.select("fp", F.explode(_half_variants(F.col("fp"), distance)).alias("key"))
    met = cut_lineage(
        variants.repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(_links_of_buckets(distance, bucket_limit), "a long, b long")
        .distinct()
    )
    ball = np.array(_masks(64, distance // 2), dtype=np.uint64).view(np.int64)

    def surround(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fps in np.array_split(batch["a"].to_numpy(), len(batch) // 256 + 1):
                yield pd.DataFrame({"a": np.repeat(fps, len(ball)), "variant": (fps[:, None] ^ ball).ravel()})

    crowded = met.filter(F.col("b").isNull()).select("a").mapInPandas(surround, "a long, variant long")
    least = crowded.groupBy("variant").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    in_ball = crowded.join(least, "variant").filter(F.col("a") != F.col("b")).select("a", "b")
    return met.filter(F.col("b").isNotNull()).unionByName(in_ball)


def _groups(marked: DataFrame, distance: int, bucket_limit: int) -> DataFrame:
    """(fp, component, component_id) of each distinct fingerprint in (id, fp)."""
    if distance % 2:
        raise ValueError("distance must be even: both fingerprints of a pair reach half of it")
    distinct = marked.groupBy("fp").agg(F.min("id").alias("least_id"))
    linked = connected_components(fingerprint_links(distinct.select("fp"), distance, bucket_limit))
    placed = distinct.join(linked, distinct.fp == linked.node, "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component")
    )
    least = cut_lineage(placed.groupBy("component").agg(F.min("least_id").alias("component_id")))  # lets a large group be split
    return placed.join(least, "component").select("fp", "component", "component_id")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4, bucket_limit: int = 1024
) -> DataFrame:
    """One row per document: (id, fingerprint, component_id).

    `fingerprint` is 16 hexadecimal digits, `component_id` the least id in the group.
    NULL and empty texts have fingerprint zero and link like any other. Repeated rows and
    ids keep their rows; a group whose ids are all NULL has a NULL component_id. An empty
    table gives an empty result. Other columns are not read.
    """
    marked = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")))
    return marked.join(_groups(marked, distance, bucket_limit), "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4, bucket_limit: int = 1024
) -> DataFrame:
    """The document with the least id of each near-duplicate group, with all its columns.

    Where several rows share that id, one of them stays.
    """
    marked = cut_lineage(
        docs.select(
            F.struct("*").alias("doc"),
            F.col(id_col).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            fingerprint(F.col(text_col), shingle).alias("fp"),
        )
    )
    groups = _groups(marked.select("id", "fp"), distance, bucket_limit)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    of_fingerprint = marked.select("id", "row", "fp").groupBy("fp").agg(first)
    kept = of_fingerprint.join(groups, "fp").groupBy("component").agg(F.min("first").alias("first")).select("first.row")
    return marked.join(kept, "row", "left_semi").select("doc.*")
