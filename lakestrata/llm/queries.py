"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each takes (spark, folder) and returns a DataFrame. `documents` holds doc_id, text, lang
and source, `pages` page_id, url and html, `embeddings` vec_id and embedding. Tokenizer
files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm import (
    byte_encoding,
    chunk_encoding,
    clustering,
    filter_audit,
    language,
    main_text,
    packing,
    quality,
    secrets,
    simhash,
    unigram,
    vectors,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 2048 ids."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").withColumn("held_out", language.held_out("doc_id"))
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    found = language.with_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.mixture")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_documents(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.coalesce("removed_words", F.lit(0)).cast("long").alias("removed_words"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document: counts and digest of the three basic kinds,
    and all spans as kind:start:end."""
    found = secrets.find_secrets(_table(spark, folder, "documents"), keep=["doc_id"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str):
        return F.filter("spans", lambda s: s["kind"] == kind)

    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(basic), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash over 4-word shingles."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle=4, distance=4).select(
        "doc_id", "fingerprint", "component_id"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with weights learned from pages that mark theirs."""
    pages = _table(spark, folder, "pages")
    found = main_text.extract_main_text(pages.select("page_id", "url", "html"), main_text.fit_weights(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vecs = _table(spark, folder, "embeddings")
    return vectors.top_inner_products(vecs, vecs.filter(F.col("vec_id") % 50 == 0), k=5)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens, and digests of ids and decoded text, of every document."""
    path = tokenizer_file("word_bpe_49k.json")
    return chunk_encoding.encode_texts(_table(spark, folder, "documents"), path, keep_ids=False).drop("ids")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram pieces of every document."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", unigram.token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of byte-level tokens, and digests of ids and decoded bytes, of every document."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = F.col("ids")
    return byte_encoding.encode_texts(_table(spark, folder, "documents"), path).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        byte_encoding.ids_digest(ids).alias("ids_sha256"),
        F.sha2(byte_encoding.token_bytes(ids, path), 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from each source, in every order of them."""
    return filter_audit.audit_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the vectors with 64 components, by ten rounds of k-means."""
    return clustering.cluster_vectors(_table(spark, folder, "embeddings"), clusters=8, rounds=10, width=64)
