"""Byte-level encoding against the tokenizer's own result for whole texts, and back."""

import os
import random

import pytest

from lakestrata.llm import byte_encoding


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_long_texts_are_divided_between_chunks(spark):
    text = "the river, and the stone. " * 400
    chunks = spark.createDataFrame([(0, i, text[i * 1000 : i * 1000 + 1100]) for i in range(10)], "row long, chunk int, text string")
    places = byte_encoding._divided(chunks, byte_encoding.WORDS, 1000, 100).orderBy("chunk").collect()
    assert all(0 <= p.start - 1000 * p.chunk < 30 for p in places)
    assert [p.end for p in places] == [p.start for p in places[1:]] + [None]
