"""Corpus preparation in five stages, from raw documents to packed token sequences.

Each stage takes (spark, docs, folder), where docs has the columns of the table
`documents`, and works on all that the stage before it kept. The last stage returns
packed pieces instead of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.llm import language, packing, quality, secrets, simhash
from lakestrata.llm.queries import tokenizer_file
from lakestrata.session import cut_lineage


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop failing and depleted documents, and the lines that their host repeats."""
    return quality.keep_good_documents(docs)


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language; fill in missing languages."""
    return language.keep_identified(docs, language.fit_language_model(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs, shingle=4, distance=4)


def secret_masking(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secrets.mask_secrets(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2048 ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("SimHash near-dedup", near_duplicates),
    ("secret scans", secret_masking),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents` of a folder; each result is written to the
    shared checkpoint folder and read again for the next."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
