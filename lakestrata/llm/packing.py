"""Packing documents into token sequences by vector best-fit.

A document is its token ids and an end token. Documents longer than a sequence are cut
into full pieces, with the remainder first. Pieces then go to sequences under several
capacities at once: tokens, number of documents, and attention cost (the sum of squared
piece lengths, which is what attention within documents costs).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.wordpieces import byte_level_ids
from lakestrata.session import cut_lineage

#: Pieces packed together by one task. Sequences are closed per group, so a group leaves
#: at most a few unfilled; more pieces a group would save next to nothing.
GROUP_PIECES = 4096


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold. The defaults for documents and attention cost never
    bind before the tokens do; lower them to bound padding masks or compute."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=np.float64
        )


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, tokens: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every piece of every document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = byte_level_ids(text or "", tokenizer_path) + end
                n = len(ids) // 4
                first = n % tokens or tokens
                edges = [0, *range(first, n + 1, tokens)]
                rows += [(row, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            row, piece, *rest = (list(x) for x in zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in rest)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    Longest pieces first. Among the open sequences with room in every capacity, a piece
    takes the one whose residuals, each as a share of its capacity, have the least dot
    product with the piece's own demands, weighted by how scarce each capacity is over all
    pieces; equal products go to the older sequence.
    """
    limits = capacity.limits()
    needs = np.stack([lengths, np.ones_like(lengths), lengths.astype(np.float64) ** 2], axis=1)
    if len(needs) and (needs.max(axis=0) > limits).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    scarcity = needs.sum(axis=0) / limits
    weights = scarcity / max(scarcity.max(), 1e-12)
    order = np.argsort(-lengths, kind="stable")
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((len(lengths), 3))
    opened = 0
    alive = np.empty(0, np.int64)
    smallest = needs.min(axis=0) if len(needs) else limits
    for i in order.tolist():
        need = needs[i]
        rest = left[alive]
        fits = (rest >= need).all(axis=1)
        if fits.any():
            score = ((rest[fits] / limits) * (need / limits * weights)).sum(axis=1)
            at = int(alive[fits][np.argmin(score)])
        else:
            at, opened = opened, opened + 1
            left[at] = limits
            alive = np.append(alive, at)
        where[i], offset[i] = at, limits[0] - left[at, 0]
        left[at] -= need
        if (left[at] < smallest).any():
            alive = alive[alive != at]
    return where, offset


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: Capacity = Capacity(),
    end_id: int = 0,
) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32, sequence_id and offset (its place in the sequence, without gaps).

    NULL and empty texts are just the end token. Repeated rows are packed as often as they
    occur. An empty table gives an empty result. Only the two named columns are read.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_path, id_col, text_col, capacity.tokens, end_id))
    groups = math.ceil(pieces.count() / GROUP_PIECES)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.rand(seed=5)), F.lit(max(groups, 1))))

    def pack(group: pa.Table) -> pa.Table:
        where, offset = best_fit(group["length"].to_numpy(), capacity)
        sequence = where * max(groups, 1) + group["group"][0].as_py()
        return group.drop_columns("group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    kind = pieces.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return dealt.groupBy("group").applyInArrow(pack, schema)
