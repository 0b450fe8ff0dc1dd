"""Main text of pages, inner products and licences on small built rows."""

import math
import random

import numpy as np

from lakestrata.llm import licenses, main_text, vectors

PAGE = """<html><body class="has-sidebar"><header><a href=/>Site</a><p>Tag line</p></header>
<div class="cookie-notice">We use cookies</div><div class="sidebar"><p>Popular now</p></div>
<div class="text"><h1>Title &amp; more</h1><p>First  paragraph with <a href=x>a link</a>
and more.<p>To.</p><div class="ad">buy now</div><ul><li>item one</li></ul><form>Mail<input></form>
<script>if (a < b) "</p>"</script><p>The end.</p></div>
<div id="comments"><p>Great post, thanks for all of it</p></div><footer>(c) me</footer></body></html>"""


def test_main_text():
    assert main_text.main_text(PAGE) == "Title & more\nFirst paragraph with a link and more.\nTo.\nitem one\nThe end."
    for odd in (None, "", "<p", "<!-- open", "<script>x", "<nav>a</nav>"):
        assert main_text.main_text(odd) == ""
    assert main_text.main_text("1 < 2") == "1 < 2"  # not followed by a name, it is text
    assert main_text.main_text('<p title="open>kept</p>') == "kept"
    assert main_text.main_text('<a href="' + "<" * 5000) == "<" * 5000


def test_names_of_wrappers_do_not_hide_the_text():
    text = "<p>" + "A sentence of the text. " * 20 + "</p>"
    expected = ("A sentence of the text. " * 20).strip()
    advert = '<div class="ad">buy now</div>'
    for name in ("layout has-sidebar", "no-comments", "with-ads"):
        assert main_text.main_text(f'<div class="{name}"><article>{text}{advert}</article></div>') == expected
        assert main_text.main_text(f'<nav>Home</nav><div class="{name}">{text}{advert}</div>') == expected
    comment = '<div id="comments"><article class="comment"><p>Thanks for all of it</p></article></div>'
    assert main_text.main_text(f"<article>{text}</article>{comment}") == expected


def test_long_attribute_values_stay_in_their_tag():
    drawing = "<svg><path d='" + "M1 1 " * 1000 + "'/></svg><nav>"
    assert main_text.main_text(f'<p>before <img src="data:image/svg+xml,{drawing}"> after</p>') == "before after"
    assert main_text.main_text('<p><a href="x"">one</a> two</p><p class="y">three</p>') == "one two\nthree"


def test_elements_within_a_line_keep_their_words():
    for inline in ("<a class='related' href=x>", "<span class='share'>", "<b class='notice'>"):
        tag = inline[1 : inline.find(" ")]
        page = f"<article><p>Intro.</p><p>See {inline}the note</{tag}> now.</p><p>Rest {inline}of it.</p><p>End.</p></article>"
        assert main_text.main_text(page) == "Intro.\nSee the note now.\nRest of it.\nEnd."
    assert main_text.main_text("<p>" + "word " * 30 + "</p><p><span class='ad'>Buy <span>now</span></span></p><p>End.</p>").endswith("word\nEnd.")


def test_scripts_end_where_the_page_says():
    assert main_text.main_text("<p>\u0130\u0130\u0130 one</p><SCRIPT>if (a) b</Script><p>two</p>") == "\u0130\u0130\u0130 one\ntwo"


def test_best_region_against_all_regions():
    rng = np.random.default_rng(6)
    weights = main_text.Weights({"p": 1.0, "li": -0.7}, {"div": 2.5, "td": 0.4})
    for _ in range(300):
        blocks = [
            main_text.Block(" ".join("w" * rng.integers(1, 6)), str(rng.choice(["p", "li"])), bool(rng.random() < 0.2), 0, False, [str(t) for t in rng.choice(["div", "td"], rng.integers(0, 3))])
            for _ in range(rng.integers(1, 9))
        ]
        scores = [weights.score(b) for b in blocks]
        every = [scores[i][1] + sum(map(sum, scores[i + 1 : j])) for i in range(len(blocks)) for j in range(i + 1, len(blocks) + 1)]
        assert math.isclose(main_text.best_region(blocks, weights, 0)[0], max(0.0, *every), abs_tol=1e-9)


def test_weights_from_labelled_pages(spark):
    pages = spark.createDataFrame([(f"<div>menu words here</div><article><h2>Head</h2><p>text {i}</p></article>",) for i in range(20)], "html string")
    weights = main_text.fit_weights(pages)
    got = main_text.extract_main_text(pages.limit(1), weights).first()
    assert weights.words["div"] < 0 < weights.words["article"]
    assert got.text.startswith("Head\ntext ")
    assert main_text.fit_weights(pages.limit(0)) == main_text.Weights()


def test_blocks_of_short_vectors_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 20)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 30)
    rng = random.Random(5)
    scales = [0.01, 0.02, 0.05, 0.1, 1, 10]
    rows = [(i, [rng.gauss(0, 1) * scales[i % 6] for _ in range(4)]) for i in range(600)]
    rows += [(600 + i, rows[5][1]) for i in range(150)] + [(i, [0.0] * 4) for i in range(750, 800)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    expected = {}
    for q in range(0, 800, 10):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected[q] = [(i, -score) for score, i in scored]
    asked = []
    further = vectors.further_blocks
    monkeypatch.setattr(vectors, "further_blocks", lambda queries, bands: asked.append((further(queries, bands).count(), bands.firsts[-1])) or further(queries, bands))
    got = {}
    for r in sorted(vectors.top_inner_products(df, df.filter("vec_id % 10 = 0")).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == expected
    pairs, blocks = asked[0]
    assert blocks >= 40 and pairs < 80 * blocks / 2


def test_top_inner_products(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(300, 12)) * rng.exponential(size=(300, 1))
    values[7], values[8] = values[9], 0
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [(900, None), (901, [1.0, None]), (902, [math.nan] * 12), (903, [math.inf] * 12), (None, rows[0][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(256 * values).astype(np.int64)
    expected = []
    for q in range(0, 300, 20):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)
        expected += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:5], 1)]
    got = vectors.top_inner_products(df, df.filter("vec_id % 20 = 0"))
    assert sorted(map(tuple, got.collect())) == expected
    assert vectors.top_inner_products(df.filter("vec_id < 3"), df.filter("vec_id = 0")).count() == 2
    assert vectors.top_inner_products(df.limit(0), df.limit(0)).count() == 0


def test_large_products_stay_exact():
    a = np.array([[2.0**40 + 1, 3.0]])
    scores, ids = vectors.top_products(a, np.array([1]), a, np.array([2]), 1, np.array([vectors.NO_FLOOR]))
    assert int(scores[0, 0]) == (2**40 + 1) ** 2 + 9 and ids[0, 0] == 2


def test_licence_texts_and_headers(spark):
    texts = licenses.full_texts()
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 Some One\nAll rights reserved.\n\n{t}", name) for (name, kind), t in texts.items() if kind == "text"]
    for (name, kind), text in texts.items():
        if kind == "header":
            words = text.split()
            wrapped = [" ".join(words[i : i + 9]) for i in range(0, len(words), 9)]
            rows.append((f"src/{name}.py", "#!/bin/python\n# Copyright 2020 Some One\n# " + "\n# ".join(wrapped) + "\nimport x\n", name))
            rows.append((f"src/{name}.c", "/*\n" + "\n".join(wrapped) + "\n*/\nint x;\n", name))
    rows += [("MIT/a.py", "x = 1", "MIT"), ("BSD-3-Clause/a/b.py", "x = 1", "BSD-3-Clause"), ("src/own.py", "# All rights reserved.", "Proprietary")]
    rows += [("src/plain.py", "# Checks the license of a file and the permission to use it.\nx = 1", None)]
    got = licenses.file_licences(spark.createDataFrame(rows, "path string, text string, expected string")).collect()
    assert {r.path: r.licence for r in got} == {path: name for path, _, name in rows}


def test_source_files_are_no_licence_files(spark):
    notice = "# Released under the MIT License."
    rows = [("r/LICENSE", "Licensed under the Apache License, Version 2.0."), ("r/a/license_check.py", notice), ("r/a/x.py", "x = 1"), ("r/b/LICENSE-MIT.txt", notice), ("r/b/x.py", "x = 1")]
    got = {r.path: r.licence for r in licenses.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert (got["r/a/x.py"], got["r/b/x.py"]) == ("Apache-2.0", "MIT")


def test_file_licences(spark):
    rows = [
        ("r/LICENSE", "Licensed under the Apache License, Version 2.0."),
        ("r/a/COPYING", "x\nReleased under the MIT licence. Released under the MIT License."),
        ("r/a/b/c.py", "import x"),
        ("r/d.py", "print(1)"),
        ("r/e.py", "# Licensed under CC BY-NC 4.0.\ncode"),
        ("other.py", None),
        (None, ""),
    ]
    got = {r.path: (r.licence, r.origin) for r in licenses.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got["r/LICENSE"] == ("Apache-2.0", "notice") and got["r/a/b/c.py"] == ("MIT", "inherited")
    assert got["r/d.py"] == ("Apache-2.0", "inherited") and got["r/e.py"] == ("CC-BY-NC-4.0", "notice")
    assert got["other.py"] == (None, "none") and got[""] == (None, "none")
