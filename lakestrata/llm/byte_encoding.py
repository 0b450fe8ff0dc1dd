"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel.

A text longer than a chunk is dealt to overlapping chunks. Each chunk is cut into words by
the tokenizer's split pattern from its own start on, which may lie inside a word. Two
neighbours agree again as soon as both cut at the same place in their overlap, since the
pattern never looks back; the text is divided there, and the stretches are encoded apart
from each other. Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.session import cut_lineage

#: How tokenizers of this family cut a text into words, written so that no match is tried twice.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
#: Characters at the end of a chunk where a word may be cut differently for lack of the
#: text behind it: the longest fixed alternative of the pattern, and one looked ahead.
UNSURE_CHARS = 4
@lru_cache(maxsize=2)
def rank_file_encoding(path: str, pattern: str = WORDS) -> tiktoken.Encoding:
    """The tokenizer of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _finder(kind: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})


@lru_cache(maxsize=1 << 16)
def _stand_in(char: str) -> str:
    """The character, or one of the kind that the tokenizer takes it for: its Unicode tables
    may be older or newer than those of `regex`."""
    for kind, known in ((r"\p{L}", "\u00e9"), (r"\p{N}", "0")):
        if _finder(kind).encode_ordinary(char):
            return char if regex.match(kind, char) else known
    return "\ue000" if regex.match(r"[\p{L}\p{N}]", char) else char


def word_starts(text: str, pattern: str = WORDS) -> np.ndarray:
    """Places where a word starts behind a character that is no white space.

    A text may be divided at these without changing a word on either side; behind white
    space it may not, as the pattern looks at the character after a run of it.
    """
    other = {ord(c): s for c in set(text) if c > "\x7f" and (s := _stand_in(c)) != c}
    plain = text.translate(other) if other else text
    return np.array([m.start() for m in regex.finditer(pattern, plain) if m.start() and not plain[m.start() - 1].isspace()], np.int32)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *parts], dtype=np.int32, casting="unsafe")))


def token_ids(text: Column, ranks_path: str, pattern: str = WORDS) -> Column:
    """Ids (array<int>) of a text, without special tokens."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = rank_file_encoding(ranks_path, pattern)
        return _lists([encoding.encode_to_numpy(t.as_py(), disallowed_special=()) for t in texts])

    return encode(text)


def token_bytes(ids: Column, ranks_path: str, pattern: str = WORDS) -> Column:
    """The bytes (binary) that token ids stand for, which need not be whole characters."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        encoding = rank_file_encoding(ranks_path, pattern)
        return pa.array((encoding.decode_bytes(x.values.to_numpy().tolist()) for x in ids), pa.binary())

    return decode(ids)


def _divided(chunks: DataFrame, pattern: str, chunk_chars: int, overlap: int) -> DataFrame:
    """Per (row, chunk): `start` and `end` of its own stretch of the text; NULL where a
    chunk and the one before it cut at no common place in their overlap."""

    @F.arrow_udf("struct<head:array<int>,tail:array<int>>")
    def edges(texts: pa.Array) -> pa.Array:
        heads, tails = [], []
        for text in texts.to_pylist():
            starts = word_starts(text, pattern)
            heads.append(starts[starts < overlap])
            tails.append(starts[(starts >= chunk_chars) & (starts < len(text) - UNSURE_CHARS)] - chunk_chars)
        return pa.StructArray.from_arrays([_lists(heads), _lists(tails)], ["head", "tail"])

    order = Window.partitionBy("row").orderBy("chunk")
    found = chunks.select("row", "chunk", edges("text").alias("e")).select("row", "chunk", "e.head", "e.tail")
    common = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    place = F.col("chunk").cast("long") * chunk_chars + F.when(F.col("chunk") == 0, 0).otherwise(common)
    return found.select("row", "chunk", place.alias("start")).withColumn("end", F.lead("start", 1).over(order))


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = WORDS,
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """(id, ids) of every document: the ids that the tokenizer gives for its whole text.

    NULL counts as the empty text, which has no ids. Rows stay as they are, repeated ones
    and those without an id too; only the two named columns are read. A text with a single
    word as long as an overlap between two chunks is encoded in one piece.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    long = F.char_length("text") > chunk_chars
    whole = texts.filter(~long).select("id", token_ids(F.col("text"), ranks_path, pattern).alias("ids"))

    numbers = F.sequence(F.lit(0), F.floor((F.char_length("text") - 1) / chunk_chars).cast("int"))
    chunks = cut_lineage(
        texts.filter(long)
        .select("id", "text", F.monotonically_increasing_id().alias("row"))
        .select("id", "row", "text", F.explode(numbers).alias("chunk"))
        .withColumn("text", F.substring("text", F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars + overlap)))
    )
    places = cut_lineage(_divided(chunks, pattern, chunk_chars, overlap))
    undivided = places.filter("start IS NULL").select("row").distinct()
    from_chunk = F.col("start") - F.col("chunk") * chunk_chars + 1
    length = F.coalesce(F.col("end") - F.col("start"), F.lit(chunk_chars + overlap)).cast("int")
    stretches = (
        chunks.join(places, ["row", "chunk"])
        .join(undivided, "row", "left_anti")
        .select("id", "row", "chunk", F.substring("text", from_chunk.cast("int"), length).alias("text"))
    )
    own_text = F.struct("chunk", F.substring("text", 1, chunk_chars).alias("text"))
    rejoined = (
        chunks.join(undivided, "row", "left_semi")
        .groupBy("row")
        .agg(F.first("id").alias("id"), F.array_sort(F.collect_list(own_text)).alias("parts"))
        .select("id", "row", F.lit(0).alias("chunk"), F.array_join("parts.text", "").alias("text"))
    )
    encoded = stretches.unionByName(rejoined).select("id", "row", "chunk", token_ids(F.col("text"), ranks_path, pattern).alias("ids"))
    joined = encoded.groupBy("row").agg(F.first("id").alias("id"), F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    out = whole.unionByName(joined.select("id", F.flatten("parts.ids").alias("ids")))
    return out.withColumnRenamed("id", id_col)


def ids_digest(ids: Column) -> Column:
    """SHA-256 in lower-case hex of token ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def little_endian(ids: pa.Array) -> pa.Array:
        return pa.array([np.asarray(x.values, "<u4").tobytes() for x in ids], pa.binary())

    return F.sha2(little_endian(ids), 256)
