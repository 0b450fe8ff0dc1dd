"""Quality rules for documents: counts over the whole text, and lines that a host repeats
across its documents.

Everything is built-in Spark functions. Positions and hashes of word windows share one
long, so that repeated windows of a document are found by sorting an array of longs; no
word or window of every text becomes a row. Lines become rows of a hash and a word count only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.session import cut_lineage

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Window hashes kept of a line and of a text's own words; near copies share at least
#: `NEAR_SHARE` of a text's.
SAMPLE = 4
NEAR_SHARE = 0.75


def _with(value: Column, body) -> Column:
    """`body` of `value`, which is evaluated once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def window_repeats(words: Column, window: int = 3) -> Column:
    """The number of words that lie in a window of `window` words found twice or more in the
    array, first occurrences included.

    Windows are compared by 64-bit hashes of their words, cut by as many bits as the
    window's position needs.
    """

    def of_hashes(hashed: Column) -> Column:
        n = F.size(hashed) - (window - 1)
        bits = F.length(F.bin(n.cast("long")))
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

        def keyed(i: Column) -> Column:
            mixed = F.xxhash64(*[F.get(hashed, i + k) for k in range(window)])
            return F.call_function("shiftleft", mixed, bits).bitwiseOR(i.cast("long"))

        def starts_of_repeats(keys: Column) -> Column:
            def same(k: Column, j: Column) -> Column:
                differing = k.bitwiseXOR(F.get(keys, j))
                return F.coalesce(F.call_function("shiftrightunsigned", differing, bits) == 0, F.lit(False))

            repeats = F.filter(keys, lambda k, i: same(k, i - 1) | same(k, i + 1))
            return F.sort_array(F.transform(repeats, lambda k: k.bitwiseAND(low).cast("int")))

        def covered(starts: Column) -> Column:
            return F.aggregate(
                starts,
                F.struct(F.lit(-window).alias("last"), F.lit(0).alias("words")),
                lambda s, p: F.struct(p.alias("last"), (s["words"] + F.least(F.lit(window), p - s["last"])).alias("words")),
            )["words"]

        keys = F.sort_array(F.transform(F.sequence(F.lit(0), n - 1), keyed))
        return F.when(n < 1, 0).otherwise(_with(_with(keys, starts_of_repeats), covered))

    return _with(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def line_hash(line: Column) -> Column:
    """Hash of a normalised line: lower case, each run of white space as one space. Numbers
    stay, since lines of data may differ in nothing else."""
    return F.xxhash64(F.regexp_replace(F.lower(line), f"[{SPACE}]+", " "))


def least_hashes(hashes: Column) -> Column:
    """The `SAMPLE` least of an array of hashes. Those of a union follow from those of its parts."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SAMPLE)


def _line_entries(lines: Column, window: int = 3) -> Column:
    """(line, words, sample) of each line: its hash, its number of words and the least hashes
    of its windows of words."""

    def entry(line: Column) -> Column:
        def of_words(words: Column) -> Column:
            starts = F.sequence(F.lit(0), F.greatest(F.size(words) - window, F.lit(0)))
            hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))
            return F.struct(line_hash(line).alias("line"), F.size(words).alias("words"), least_hashes(hashes).alias("sample"))

        return _with(F.regexp_extract_all(line, F.lit(f"([^{SPACE}]+)")), of_words)

    return F.transform(lines, entry)


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: id, host, content (hash of the text), the counts n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, and lines (array of hash, words and
    sample). A NULL text has no words."""
    worded = docs.select(
        F.col(id_col).alias("id"), F.coalesce(host_col, F.lit("")).alias("host"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).select(
        "id",
        "host",
        "text",
        F.regexp_extract_all("text", F.lit(f"([^{SPACE}]+)")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
    )
    return worded.withColumn("repeats", window_repeats(F.col("words"))).select(
        "id",
        "host",
        F.xxhash64("text").alias("content"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("repeats").cast("long").alias("n_repeat_words"),
        _line_entries(F.col("lines")).alias("lines"),
    )


def frequent_lines(measures: DataFrame, occurrences: DataFrame, max_documents: int, min_own: float = 0.1) -> DataFrame:
    """(host, line) of lines that more than `max_documents` different documents of a host hold.

    Near copies share most of their lines without any of them being boilerplate, so they
    count as one document. What tells documents apart is their own words, those outside the
    lines that many texts hold: each text is compared with the first holder of each of its
    sampled windows, and is a near copy of one that shares `NEAR_SHARE` of the sample.
    Pages that share less, such as a footer with a number in it, stay apart. A text with
    less than `min_own` of its words its own is a near copy of those like it that share its
    rarest common line.
    """
    texts = occurrences.select("host", "line", "content").distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("texts"))
    common = texts.filter(F.col("texts") > max_documents)
    holders = (
        occurrences.select("host", "line", "content")
        .distinct()
        .join(common, ["host", "line"])
        .groupBy("host", "content")
        .agg(F.collect_set("line").alias("common"), F.min(F.struct("texts", "line")).alias("rarest"))
    )
    own = F.filter("lines", lambda x: ~F.array_contains("common", x["line"]))
    own_words = F.aggregate(F.col("own"), F.lit(0), lambda n, x: n + x["words"])
    few = own_words < min_own * F.col("n_words")
    marks = F.when(few, F.array("rarest.line")).otherwise(least_hashes(F.flatten(F.col("own.sample"))))
    marked = cut_lineage(
        measures.select("host", "content", "n_words", "lines")
        .join(holders, ["host", "content"])
        .withColumn("own", own)
        .select("host", "content", "common", marks.alias("marks"))
        .dropDuplicates(["host", "content"])
    )
    each = marked.select("host", "content", "marks", F.explode("marks").alias("mark"))
    first = F.min(F.struct("content", "marks")).alias("first")
    shared = cut_lineage(each.groupBy("host", "mark").agg(first, F.count(F.lit(1)).alias("n")).filter("n > 1"))
    size = F.greatest(F.size("marks"), F.size("first.marks"))
    near = F.size(F.array_intersect("marks", "first.marks")) >= NEAR_SHARE * size
    copies = each.join(shared, ["host", "mark"]).filter(near).groupBy("host", "content").agg(F.min("first.content").alias("original"))
    return (
        marked.join(copies, ["host", "content"], "left")
        .select("host", F.explode("common").alias("line"), F.coalesce("original", "content").alias("document"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("documents"))
        .filter(F.col("documents") > max_documents)
        .select("host", "line")
    )


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_documents: int = 20,
    min_left: float = 0.3,
) -> DataFrame:
    """One row per document with its measures and verdict.

    `base_failed`: fewer than 50 words, or over half of the words in repeated windows.
    `kept`: not base_failed, and at least `min_left` of its words are outside the lines
    that its host repeats (`frequent_lines`). `removed_lines` holds the hashes of such
    lines in the document, or NULL.

    NULL text counts as empty (and fails), NULL hosts count as the host ''. Repeated rows
    each get their verdict and count as one text. An empty table gives an empty result;
    columns other than the three named are not read, so their names cannot clash.
    """
    measures = cut_lineage(text_measures(docs, id_col, text_col, host_col))
    occurrences = measures.select("host", "content", F.posexplode("lines").alias("at", "entry")).select(
        "host", "content", "at", "entry.line", "entry.words"
    )
    frequent = frequent_lines(measures, occurrences, max_documents)
    removed = (
        occurrences.distinct()
        .join(frequent, ["host", "line"])
        .groupBy("host", "content")
        .agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed_lines"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (
        measures.join(removed, ["host", "content"], "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= min_left * F.col("n_words")))
        .withColumnRenamed("id", id_col)
        .drop("lines")
    )


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that `judge_documents` keeps, without the lines their host repeats.

    Columns stay as they are; text is only rewritten where a line is removed.
    """
    verdicts = (
        judge_documents(docs, id_col, text_col, host_col).filter("kept").select("host", "content", "removed_lines").distinct()
    )
    keyed = docs.select(
        F.struct("*").alias("doc"), F.coalesce(host_col, F.lit("")).alias("host"), F.xxhash64(F.col(text_col)).alias("content")
    )
    text = F.col("doc")[text_col]
    lines = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("removed_lines", line_hash(line)))
    cleaned = F.when(F.col("removed_lines").isNull(), text).otherwise(F.array_join(lines, "\n"))
    joined = keyed.join(verdicts, ["host", "content"])
    return joined.select(*[(cleaned if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
