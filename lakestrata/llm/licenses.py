"""Licences of source files: TF-IDF cosine of notices to templates, then inheritance.

The whole text of a licence file, and the comment that another file begins with, are
compared with full licence texts and standard headers. Besides, every line of a file is a
possible notice. Texts, lines and templates are sparse vectors of words, weighted by how
rare a word is; each counts as the licence whose template it is most similar to. A file
without a notice of its own inherits from the licence file in its nearest ancestor
directory. Everything is DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping
from functools import lru_cache
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.session import cut_lineage

#: Usual one-line notices by SPDX identifier.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Released into the public domain under CC0 1.0.",
    "Proprietary": "All rights reserved.",
}
#: Says who holds the rights, beside any licence; alone it means that there is none.
RESERVED = "Proprietary"
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy of
the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
#: Standard headers of source files by SPDX identifier.
HEADERS = {
    "GPL-2.0": GNU_HEADER.format(name="General Public License", version="2"),
    "GPL-3.0": GNU_HEADER.format(name="General Public License", version="3"),
    "LGPL-2.1": GNU_HEADER.format(name="Lesser General Public License", version="2.1"),
    "LGPL-3.0": GNU_HEADER.format(name="Lesser General Public License", version="3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law
or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
#: Every full text and header holds one of these.
LEGAL = "(?i)licen[cs]|permission|warrant"
#: Words too common in prose to make a line worth comparing.
COMMON = "a all and by code for form in into is it of public source style terms the this to use v version work under subject with no".split()
#: Names such as LICENSE, COPYING.md, LICENSE-Apache-2.0 and COPYING.LESSER, but no source files.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]es?|copying|notice)([_-][a-z0-9+-]+(\.[0-9]+)*)?(\.(txt|md|rst|lesser|mit|apache|bsd|gpl|lgpl))?$"


WORD = r"([a-z0-9]+(?:[.-][a-z0-9]+)*)"


@lru_cache(maxsize=1)
def full_texts() -> dict[tuple[str, str], str]:
    """Licence texts and standard headers by (SPDX identifier, kind)."""
    folder = resources.files("lakestrata.llm") / "licence_texts"
    texts = {(f.name.removesuffix(".txt"), "text"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    return texts | {(name, "header"): text for name, text in HEADERS.items()}


def leading_comment(text: Column) -> Column:
    """The comment that a source file begins with, else the empty string."""
    start = F.regexp_replace(text, r"\A(?:#![^\n]*+)?\s*+", "")
    lines = F.split(start, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(r"^\s*+(?:#|//|--|;|%|\*)")), False).cast("int")
    found = F.when(start.startswith("/*"), F.substring_index(start, "*/", 1))
    for opening, closing in (("<!--", "-->"), ("(*", "*)"), ("{-", "-}")):
        found = found.when(start.startswith(opening), F.substring_index(start, closing, 1))
    for quotes in ('"""', "'''"):
        found = found.when(start.startswith(quotes), F.substring_index(start, quotes, 2))
    marked = start.rlike(r"\A(?:#|//|--|;|%)")
    return found.when(marked, F.array_join(F.when(code > 0, F.slice(lines, 1, code - 1)).otherwise(lines), "\n")).otherwise("")


def words_of(text: Column) -> Column:
    """Lower-case words of letters, digits and inner dots or hyphens."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD))


def score_lines(lines: DataFrame, templates: Mapping[str | tuple[str, str], str], files_with: Mapping[str, int], files: int) -> DataFrame:
    """(line, licence, similarity) with the most similar template of each distinct line in
    (line, words). `files_with` has the number of files that hold each template word. A key of
    `templates` is a licence, or a tuple that begins with it. Repeated words count by their
    logarithm, so that common ones do not rule long texts."""
    spark = lines.sparkSession

    def idf(word: str) -> float:
        return math.log((files + 1) / (files_with.get(word, 0) + 1)) + 1

    vectors = {name: {w: (1 + math.log(n)) * idf(w) for w, n in Counter(re.findall(WORD, t.lower())).items()} for name, t in templates.items()}
    lengths = {name: math.sqrt(sum(x * x for x in v.values())) for name, v in vectors.items()}
    weights = [(w, "\t".join([name] if isinstance(name, str) else name), x / lengths[name]) for name, v in vectors.items() for w, x in v.items()]
    of_templates = spark.createDataFrame(weights, "word string, licence string, share double")
    rarity = spark.createDataFrame([(w, idf(w)) for w in sorted({w for w, _, _ in weights})], "word string, idf double")
    counted = lines.select("line", F.explode("words").alias("word")).groupBy("line", "word").agg(F.count(F.lit(1)).alias("n"))
    weighted = counted.join(F.broadcast(rarity), "word", "left").select(
        "line", "word", ((1 + F.log("n")) * F.coalesce("idf", F.lit(math.log(files + 1) + 1))).alias("weight")
    )
    length = weighted.groupBy("line").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    product = weighted.join(F.broadcast(of_templates), "word").groupBy("line", "licence").agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
    similarity = F.round(F.col("product") / F.col("length"), 6)
    best = F.min(F.struct((-similarity).alias("least"), F.substring_index("licence", "\t", 1).alias("licence"))).alias("best")
    return product.join(length, "line").groupBy("line").agg(best).select("line", "best.licence", (-F.col("best.least")).alias("similarity"))


def score_texts(texts: DataFrame) -> DataFrame:
    """(line, licence, similarity) of each distinct text in (line, words) to the full licence
    texts and headers. Few texts are long or legal enough to get here, so rarity is theirs."""
    vocabulary = sorted({w for t in full_texts().values() for w in re.findall(WORD, t.lower())})
    known = F.broadcast(texts.sparkSession.createDataFrame([(w,) for w in vocabulary], "word string"))
    held = texts.select(F.explode(F.array_distinct("words")).alias("word")).join(known, "word").groupBy("word").count().collect()
    return score_lines(texts, full_texts(), {r[0]: r[1] for r in held}, texts.count())


def nearest_ancestor(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """(directory, licence, similarity) of the deepest directory in `licensed` that is the
    directory itself or contains it; the top directory is the empty string."""
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    found = directories.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(
        licensed.withColumnRenamed("directory", "above"), "above"
    )
    deepest = F.max_by(F.struct("licence", "similarity"), F.length("above")).alias("found")
    return found.groupBy("directory").agg(deepest).select("directory", "found.licence", "found.similarity")


def file_licences(
    files: DataFrame,
    path_col: str = "path",
    text_col: str = "text",
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.6,
    text_threshold: float = 0.8,
) -> DataFrame:
    """(path, licence, similarity, origin) of every file.

    `origin` is `notice` where the whole text of a licence file or the leading comment of
    another reaches `text_threshold`, or else a line of the file `threshold`, `inherited`
    with the licence of the nearest ancestor directory that has a licence file, or `none`
    with NULL licence and similarity. Equal similarities go to the licence first in order.
    NULL text is empty; a NULL path counts as the empty path. Repeated rows each get their
    result, a path with several texts the best notice of them. An empty table gives an
    empty result. Only the two named columns are read.
    """
    vocabulary = sorted({w for t in templates.values() for w in re.findall(WORD, t.lower())})
    markers = F.array(*[F.lit(w) for w in vocabulary if w not in COMMON])
    text = F.coalesce(text_col, F.lit(""))
    lines = F.filter(F.transform(F.split(text, "\n"), words_of), lambda words: F.arrays_overlap(words, markers))
    legal = F.when(F.coalesce(path_col, F.lit("")).rlike(LICENCE_FILE), text).otherwise(leading_comment(text))
    read = cut_lineage(
        files.select(
            F.coalesce(path_col, F.lit("")).alias("path"),
            F.array_intersect(words_of(text), F.array(*[F.lit(w) for w in vocabulary])).alias("held"),
            lines.alias("lines"),
            F.when(legal.rlike(LEGAL), words_of(legal)).alias("legal"),
        )
    ).withColumn("directory", F.regexp_extract("path", "^(.*)/[^/]*$", 1))
    counts = read.select(F.explode("held").alias("word")).groupBy("word").count().collect()  # at most the templates' words
    notices = read.select("path", F.explode("lines").alias("words")).withColumn("line", F.xxhash64("words"))
    scored = score_lines(
        notices.groupBy("line").agg(F.first("words").alias("words")), templates, {r[0]: r[1] for r in counts}, read.count()
    ).filter(F.col("similarity") >= threshold)
    whole = read.filter("legal IS NOT NULL").select("path", F.col("legal").alias("words")).withColumn("line", F.xxhash64("words"))
    matched = score_texts(whole.groupBy("line").agg(F.first("words").alias("words"))).filter(F.col("similarity") >= text_threshold)
    found = (
        notices.select("path", "line")
        .join(scored, "line")
        .withColumn("rank", F.when(F.col("licence") == RESERVED, 2).otherwise(1))
        .unionByName(whole.select("path", "line").join(matched, "line").withColumn("rank", F.lit(0)))
    )
    best = F.min(F.struct("rank", (-F.col("similarity")).alias("least"), "licence")).alias("best")
    own = cut_lineage(found.groupBy("path").agg(best))
    directory = F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("directory")
    licensed = own.filter(F.col("path").rlike(LICENCE_FILE)).select(directory, "best").groupBy("directory").agg(F.min("best").alias("best"))
    inherited = nearest_ancestor(
        read.select("directory").distinct(), licensed.select("directory", "best.licence", (-F.col("best.least")).alias("similarity"))
    ).withColumnsRenamed({"licence": "near_licence", "similarity": "near_similarity"})
    origin = F.when(F.col("best").isNotNull(), "notice").when(F.col("near_licence").isNotNull(), "inherited").otherwise("none")
    return (
        read.select("path", "directory")
        .join(own, "path", "left")
        .join(inherited, "directory", "left")
        .select(
            F.col("path").alias(path_col),
            F.coalesce("best.licence", "near_licence").alias("licence"),
            F.coalesce(-F.col("best.least"), F.col("near_similarity")).alias("similarity"),
            origin.alias("origin"),
        )
    )
