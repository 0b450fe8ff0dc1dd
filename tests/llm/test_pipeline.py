"""The corpus pipeline as a whole: what each stage drops, and odd or missing rows."""

import random
import re

import pytest

import corpus_pipeline


@pytest.mark.parametrize("lang", [None, "en"])
def test_one_document(spark, tmp_path, lang):
    text = " ".join(f"word{i}" for i in range(80))
    spark.createDataFrame([(1, text, lang, None)], "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    assert [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] == [1]
