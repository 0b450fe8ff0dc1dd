"""Secret scanning over content-addressed versions of files, with an incremental ledger.

Every version is addressed by the SHA-256 of its text. The ledger records, per blob and
rule version, the spans found. A scan takes only the pairs of blob and rule version that
the ledger lacks, appends their findings to it, and joins findings back to every path
that holds the blob. Everything is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.session import cut_lineage, scratch_path


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: leftmost non-overlapping matches of `pattern`, kept where the text
    of `group` has at least `least` characters. `version` changes whenever the rule does."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    SecretRule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("service_key", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"),
)

LEDGER = T.StructType(
    [
        T.StructField("blob", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    ]
)


def spans_of(text: Column, rule: SecretRule) -> Column:
    """Array of (start, end) of a rule's matches, in code points, end exclusive.

    The text between matches and the matches themselves alternate, so running sums of
    their lengths are the positions.
    """
    gaps, found = F.split(text, rule.pattern), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    tested = found if rule.group == 0 else F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(gaps.alias("gap"), found.alias("match"), tested.alias("tested"))
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.char_length(F.coalesce(part["match"], F.lit("")))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        hit = F.char_length(part["tested"]) >= rule.least
        return F.struct(end.alias("at"), F.when(hit, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)
    return F.when(text.rlike(rule.pattern), walked["spans"]).otherwise(empty)


def scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Ledger rows for (blob, text, kinds): one row for each blob and each rule whose kind
    is in `kinds`, with an empty array where nothing is found."""
    found = F.array(
        *[
            F.when(
                F.array_contains("kinds", r.kind),
                F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), spans_of(F.col("text"), r).alias("spans")),
            )
            for r in rules
        ]
    )
    return blobs.select("blob", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("x")).select("blob", "x.*")


def update_ledger(versions: DataFrame, ledger: str, text_col: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Scan what the ledger at folder `ledger` lacks, append it, and return the ledger's
    rows of the current rule versions. The folder is made if it does not exist."""
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    of_rules = F.array_contains(current, F.struct("kind", "version"))
    scanned = spark.read.schema(LEDGER).parquet(ledger).filter(of_rules).groupBy("blob").agg(F.collect_set("kind").alias("scanned"))
    texts = versions.select(F.coalesce(text_col, F.lit("")).alias("text")).select(blob_of(F.col("text")).alias("blob"), "text")
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    unseen = (
        texts.dropDuplicates(["blob"])
        .join(scanned, "blob", "left")
        .withColumn("kinds", F.array_except(kinds, F.coalesce("scanned", F.array().cast("array<string>"))))
        .filter(F.size("kinds") > 0)
    )
    scan_blobs(unseen, rules).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger).filter(of_rules)


def blob_of(text: Column) -> Column:
    """Content address of a text: SHA-256 of its UTF-8 bytes."""
    return F.sha2(text, 256)


def find_secrets(
    versions: DataFrame, text_col: str = "text", ledger: str | None = None, rules: Sequence[SecretRule] = RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """(the columns in `keep`, spans) for every row of `versions`; spans is an array of
    (start, rank, kind, end) by start, then by the order of `rules`.

    Without `ledger` a fresh one is kept for this run only. NULL text counts as empty.
    Repeated rows and copies are scanned once and each get the findings. An empty table
    gives an empty result.
    """
    found = update_ledger(versions, ledger or scratch_path(versions.sparkSession, "secrets"), text_col, rules)
    rank = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind")).cast("int")
    hits = (
        found.filter(F.size("spans") > 0)
        .dropDuplicates(["blob", "kind"])
        .select("blob", F.transform("spans", lambda s: F.struct(s["start"], rank.alias("rank"), F.col("kind"), s["end"])).alias("spans"))
        .groupBy("blob")
        .agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("__spans"))
    )
    keyed = versions.select(*keep, blob_of(F.coalesce(text_col, F.lit(""))).alias("__blob"))
    hits = cut_lineage(hits)  # not aggregated within the join, so that a text with many copies can be split
    joined = keyed.join(hits, keyed["__blob"] == hits["blob"], "left")
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return joined.select(*keep, F.coalesce("__spans", none).alias("spans"))


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]", rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """`docs` with every found span of `text_col` replaced by `mask`; overlapping spans
    give one mask. Columns and their order stay; rows without findings are unchanged."""
    found = find_secrets(docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text")), rules=rules, keep=["doc"])
    text = F.col("doc")[text_col]

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        apart = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["done"], gap, F.lit(mask))).otherwise(state["done"]).alias("done"),
        )

    walked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), step)
    rest = F.call_function("substring", text, walked["at"] + 1)
    masked = F.when(F.size("spans") == 0, text).otherwise(F.concat(walked["done"], rest))
    return found.select(*[(masked if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
