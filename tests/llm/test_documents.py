"""Operators over documents against plain versions, on odd rows."""

import os
import sys
from collections import Counter

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from lakestrata.llm import language, packing, quality, secrets, unigram, wordpieces
from tests.llm import plain


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def same_rows(got, expected):
    assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_repeated_lines_deplete_documents_but_not_near_copies(spark):
    notice = "This notice stands on every page of the host and says nothing new at all to anyone who reads it today"
    own = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(40)]
    rows = [(i, f"{notice}\n{notice}\n{notice}\nfoot {own[i][:20]}", "h") for i in range(30)]  # hardly anything else
    rows += [(100 + i, f"{notice}\n{own[i]}", "h") for i in range(30)]
    rows += [(200 + i, f"{own[35]}\n{own[36]}\nlast w{i}", "h") for i in range(60)]  # near copies of each other
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality.keep_good_documents(docs).collect()}
    assert set(kept) == {*range(100, 130), *range(200, 260)}
    assert kept[100] == own[0] and kept[200] == rows[60][1]


def test_pages_of_mostly_shared_text_are_depleted(spark):
    shared = "\n".join(" ".join(f"menu{i}x{j}" for j in range(16)) for i in range(10))
    pages = [(i, shared + "\n" + " ".join(f"p{i}x{j}" for j in range(40)), "h") for i in range(60)]
    notice = "This line stands below every text of the host"
    texts = [[f"t{i}x{j}" for j in range(80)] for i in range(26)]
    unrelated = [(100 + i, " ".join(t) + "\n" + notice, "g") for i, t in enumerate(texts)]
    copies = [(200 + i, " ".join([*texts[0][:i % 80], f"new{i}", *texts[0][i % 80 + 1 :]]) + "\n" + notice, "g") for i in range(100)]
    docs = spark.createDataFrame(pages + unrelated + copies, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality.keep_good_documents(docs).collect()}
    assert set(kept) == {*range(100, 126), *range(200, 300)}
    assert not any(notice in text for text in kept.values())


@pytest.mark.parametrize("footer_words", [0, 12, 42])
def test_numbered_footers_do_not_hide_shared_lines(spark, footer_words):
    shared = "\n".join(" ".join(f"s{i}x{j}" for j in range(40)) for i in range(8))
    footer = " ".join(f"foot{j}" for j in range(footer_words))
    pages = [(i, " ".join(f"p{i}x{j}" for j in range(40)) + f"\n{shared}\n{footer} page {i}", "h") for i in range(60)]
    text = [f"c{j}" for j in range(90)]
    copies = [(100 + i, " ".join([*text[:i], f"new{i}", *text[i + 1 :]]) + "\nA line below them all", "g") for i in range(60)]
    clean = [(200 + i, " ".join(f"q{i}x{j}" for j in range(60)) + "\nA line below them all", "h") for i in range(30)]
    rows = pages + copies + clean
    got = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).filter("kept").collect()
    assert {r.doc_id for r in got} == plain.texts_left(rows) == {r[0] for r in copies + clean}


def test_edited_copies_are_not_depleted(spark):
    lines = [[f"a{i}x{j}" for j in range(70)] for i in range(2)]
    rows = []
    for i in range(400):
        edited = [list(line) for line in lines]
        edited[i % 2][i // 2 % 70] = f"new{i}"
        rows.append((i, "\n".join(map(" ".join, edited)), "h"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {(r.doc_id, r.text) for r in quality.keep_good_documents(docs).collect()} == {r[:2] for r in rows}


def test_ledger_scans_only_new_blobs_and_rules(spark, tmp_path):
    first = spark.createDataFrame([("a", "deadbeefdeadbeef"), ("b", "deadbeefdeadbeef")], "path string, text string")
    ledger, rules = str(tmp_path / "ledger"), secrets.RULES
    secrets.find_secrets(first, ledger=ledger, rules=rules[1:3])
    assert spark.read.parquet(ledger).count() == 2
    more = first.unionByName(spark.createDataFrame([("c", "other")], "path string, text string"))
    secrets.find_secrets(more, ledger=ledger, rules=rules[:3])
    assert spark.read.parquet(ledger).count() == 2 + 1 + 3
    found = secrets.find_secrets(more, ledger=ledger, rules=rules[:3], keep=["path"]).collect()
    assert {r.path: len(r.spans) for r in found} == {"a": 1, "b": 1, "c": 0}


def test_packing_obeys_every_capacity():
    import numpy as np

    lengths = np.random.default_rng(1).integers(1, 500, 600)
    where, _ = packing.best_fit(lengths, packing.Capacity(2048, documents=6, attention=600_000))
    for s in range(where.max() + 1):
        held = lengths[where == s]
        assert held.sum() <= 2048 and len(held) <= 6 and (held**2).sum() <= 600_000


@pytest.mark.parametrize("phrases", [[], ["e▁t"]])
def test_unigram_counts_of_runs_of_spaces(phrases):
    pieces = ["▁", "▁▁", "▁▁▁▁", "▁the", "e", "t", "h", "▁t", ":", "\n", *phrases]
    vocabulary = [(p, -1.0 - i % 4 / 4) for i, p in enumerate(pieces)]
    reference = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary, *[(f"<0x{b:02X}>", 0.0) for b in range(256)]], 0, True))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=False)
    counter = unigram.UnigramCounter(vocabulary)
    texts = ["the:\n        the the  t\n    e", "   the", "the   ", " " * 50, "the t▁e the", "e the  x  t"]
    assert [counter.count(t) for t in texts] == [len(reference.encode(t).ids) for t in texts]


def test_pieces_of_several_spaces_are_used():
    counter = unigram.piece_file_counter(tokenizer("piece_bpe_32k.model"))
    assert counter.count("for x:\n        return") <= counter.count("for x:\n return") + 2  # not one for each space


def test_languages(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("held_out", language.held_out())
    model = language.fit_language_model(docs.filter("not held_out"))
    tested = language.with_language(docs.filter("held_out"), model).collect()
    assert sum(r.language.lang == r.lang for r in tested) >= 0.97 * len(tested)
    english, german = (max((r.text for r in docs.collect() if r.lang == x), key=len)[:4000] for x in ("en", "de"))
    assert {k: round(v, 1) for k, v in model.mixture(english + " " + german).items()} == {"en": 0.5, "de": 0.5}


def test_remembered_units_stay_within_their_size():
    store = wordpieces.UnitStore(lambda unit: unit.encode() * 4, limit=5000)
    for i in range(3000):
        unit = "\u65e5\u672c" * (i % 200) + str(i)
        assert store[unit] == unit.encode() * 4
        held = sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in store.items())
        assert held <= 25 * 5000 and max(map(len, store), default=0) <= wordpieces.LONGEST_UNIT
