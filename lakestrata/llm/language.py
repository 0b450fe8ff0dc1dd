"""Language identification by multilingual mixture inference.

A document is a mixture of languages: each of its character trigrams comes from one of
them. Trigram likelihoods per language are counted from labelled texts. For a document,
expectation-maximisation estimates the proportions of the languages, and the set of
languages is the one with the best likelihood after a penalty for every language in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 16
SMOOTHING = 0.1
EM_STEPS = 12


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its own value if it is a letter, else a space's."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where([chr(p).isalpha() for p in range(0x110000)], points, 32).astype(np.uint32)


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Buckets of a text's character trigrams and how often each occurs; None without a
    letter. Letters are lower-cased, everything else counts as a space."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letters()[codes]
    inner = codes != 32
    if not inner.any():
        return None
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    mixed = (mixed ^ (mixed >> 15)) * np.uint32(0x27D4EB2F)
    counts = np.bincount((mixed[inner[1:-1]] >> 16).astype(np.int64), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass(frozen=True)
class LanguageModel:
    """`likelihood[i]` holds the trigram probabilities of `languages[i]`: a table of fixed
    width per language, whatever the size of the corpus."""

    languages: tuple[str, ...]
    likelihood: np.ndarray

    def mixture(self, text: str | None, penalty: float = 3.0) -> dict[str, float]:
        """Estimated language proportions of a text, empty without letters.

        Languages are added from the best fitting one on, as long as each gains more
        log-likelihood than `penalty` times the logarithm of the number of trigrams.
        """
        found = trigram_counts(text)
        if found is None or not self.languages:
            return {}
        buckets, counts = found
        p = self.likelihood[:, buckets].astype(np.float64)
        total = counts.sum()
        share = np.full(len(p), 1.0 / len(p))
        for _ in range(EM_STEPS):
            joint = share[:, None] * p
            share = (joint / joint.sum(axis=0)) @ counts / total
        order = np.argsort(-share, kind="stable")
        single = np.log(p) @ counts
        chosen, weights, fit = order[:1], np.ones(1), single[order[0]]
        best = int(np.argmax(single))
        if single[best] > fit:
            chosen, fit = np.array([best]), single[best]
        for k in order:
            if k in chosen or share[k] < 1e-3:
                continue
            trial = np.append(chosen, k)
            w, q = share[trial] / share[trial].sum(), p[trial]
            for _ in range(EM_STEPS):
                joint = w[:, None] * q
                w = (joint / joint.sum(axis=0)) @ counts / total
            gained = np.log(w @ q) @ counts
            if gained - fit <= penalty * np.log(total + 1):
                break
            chosen, weights, fit = trial, w, gained
        return {self.languages[i]: float(min(w, 1.0)) for i, w in zip(chosen, weights)}

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of the largest proportion and that proportion."""
        found = self.mixture(text)
        return max(found.items(), key=lambda x: x[1]) if found else (UNDETERMINED, 0.0)


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = 2000) -> LanguageModel:
    """Learn trigram likelihoods from rows with a language.

    About `sample` rows of each language are read, drawn at random with a fixed seed; a
    language with fewer gives all. Tasks count trigrams and only the sums, a
    fixed number of buckets per language, reach the driver.
    """
    rows = labelled.filter(F.col(lang_col).isNotNull()).withColumn("__draw", F.rand(seed=17))
    sizes = {r[0]: r[1] for r in labelled.filter(F.col(lang_col).isNotNull()).groupBy(lang_col).count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((0, BUCKETS), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    drawn = rows.filter(F.col("__draw") < share[F.col(lang_col)]).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if (found := trigram_counts(text)) is not None:
                    sums.setdefault(lang, np.zeros(BUCKETS))[found[0]] += np.minimum(found[1], 1 + np.log(found[1]))
        for lang, counts in sums.items():
            at = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": counts[at]})

    sums = drawn.mapInPandas(count, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(sums["lang"].unique()))
    table = np.full((len(languages), BUCKETS), SMOOTHING)
    table[np.searchsorted(languages, sums["lang"]), sums["bucket"]] += sums["n"]
    return LanguageModel(languages, (table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", out: str = "language") -> DataFrame:
    """`docs` with a struct column `out`: lang (`und` without letters), score (proportion
    of that language, 0 to 1) and mixture (map of the chosen languages to proportions).

    Each whole text is read. NULL and empty texts give `und` with score 0. An existing
    column named `out` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, mixture map<string,double>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.mixture(t) for t in texts]
        best = [max(x.items(), key=lambda y: y[1]) if x else (UNDETERMINED, 0.0) for x in found]
        return pd.DataFrame({"lang": [b[0] for b in best], "score": [b[1] for b in best], "mixture": found})

    return docs.withColumn(out, identify(F.col(text_col)))


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents whose text has a letter; a missing `lang_col` value is filled with the
    predicted one, or stays missing if the model knows no language."""
    if not model.languages:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    read = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    found = with_language(read, model).filter(F.col("language.lang") != UNDETERMINED)
    lang = F.coalesce(F.col("doc")[lang_col], F.col("language.lang"))
    return found.select(*[(lang if c == lang_col else F.col("doc")[c]).alias(c) for c in docs.columns])


def held_out(id_col: str = "doc_id") -> Column:
    """True for documents never learned from: a quarter of the ids, by CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))
