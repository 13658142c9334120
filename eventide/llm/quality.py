"""Quality rules whose cutoffs are fitted with a guarantee on false rejections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.common import SPACES, saved

SYMBOLS = "#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Scores from 0 to 1, higher for worse text, each with a cutoff per stratum.
SCORES = ["symbols", "shouts", "capitals", "long_words", "repeats", "dup_lines"]
#: Cutoffs are sought among this many even steps of a score.
STEPS = 50
STATS_TYPE = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]
                          + [T.StructField(c, T.IntegerType()) for c in SCORES])


def _repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur twice or more in the text."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    code = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    pair = code[:-1] * len(seen) + code[1:]
    if len(seen) > 1 << 20:  # keep the triple within 64 bits
        pair = np.unique(pair, return_inverse=True)[1]
    _, group, count = np.unique(pair[:-1] * len(seen) + code[2:], return_inverse=True, return_counts=True)
    twice = count[group] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(twice) + shift] |= twice
    return int(covered.sum())


def measure(text: str) -> tuple[int, ...]:
    """The counts of ``COUNTS`` and the scores of ``SCORES`` (in steps) of one
    text.  Words are what ASCII white space separates."""
    raw = text.encode()
    words = raw.split()
    n, chars = len(words), len(text) - sum(text.count(c) for c in SPACES)
    symbols = sum(text.count(c) for c in SYMBOLS)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    dup, again = len(lines) - len(set(lines)), _repeated_words(words)
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    scores = (symbols / max(n, 1) / 2, text.count("!") / max(n, 1), capitals / max(chars, 1),
              chars / max(n, 1) / 40, again / max(n, 1), dup / max(len(lines), 1))
    return n, chars, symbols, dup, again, *(min(STEPS, math.ceil(s * STEPS)) for s in scores)


def with_stats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Two columns: ``doc``, a struct of all columns of ``docs``, and ``stats``,
    what ``measure`` finds in the whole text (null: empty).  As a struct, columns
    of the input can't clash with those added here."""
    out = T.StructType([T.StructField("doc", docs.schema), T.StructField("stats", STATS_TYPE)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(0).field(text_col).to_pylist()
            found = list(zip(*(measure(t or "") for t in texts), strict=True)) or [[]] * len(STATS_TYPE)
            stats = pa.StructArray.from_arrays(
                [pa.array(v, pa.int64() if f.dataType == T.LongType() else pa.int32())
                 for v, f in zip(found, STATS_TYPE, strict=True)], STATS_TYPE.names)
            yield pa.RecordBatch.from_arrays([b.column(0), stats], ["doc", "stats"])

    return docs.select(F.struct("*").alias("doc")).mapInArrow(run, out)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), by summing down from k; exact up to
    rounding for k below the mean, which is where it is used."""
    if k >= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term
    while k and term > total * 1e-17:
        term *= k * (1 - p) / ((n - k + 1) * p)
        total, k = total + term, k - 1
    return total


def fit_cutoffs(stats: DataFrame, labels: DataFrame, stratum_col: str = "lang",
                max_false_rejection: float = 0.01, risk: float = 0.05,
                id_col: str = "doc_id") -> DataFrame:
    """One row per stratum (``stratum``, and a nullable cutoff for each of
    ``SCORES``), fitted on the rows of ``labels`` (doc_id, quality 0 or 1).

    A cutoff rejects scores above it.  It may be used if an exact binomial test
    on the labelled good documents shows that it rejects at most
    ``max_false_rejection`` of them.  The steps of a score are tested from the
    loosest on, up to the first that fails, so they need no correction among
    themselves; the tests of all strata and scores share ``risk`` (Bonferroni).  So
    with probability 1 - ``risk`` every cutoff keeps its promise.  Of the usable
    ones, the cutoff that best parts bad from good is taken, the loosest among equals.

    Strata with too few good labels to prove anything alone are pooled: they share
    cutoffs, whose promise holds for the pool as a whole.  If the pool has too few as
    well, or a score catches nothing, there is no cutoff; nor is there one for a
    stratum without labels.  Labels that are null, or repeated for a document, count
    once or not at all."""
    marks = labels.where("quality in (0, 1)").groupBy(F.col(id_col).alias("_id")).agg(
        F.min("quality").alias("good"))
    rows = (stats.select(F.col(f"doc.{id_col}").alias("_id"), F.coalesce(f"doc.{stratum_col}", F.lit("")).alias("stratum"),
                         F.explode(F.array(*[F.struct(F.lit(s).alias("score"), F.col(f"stats.{s}").alias("step"))
                                             for s in SCORES])).alias("x"))
            .join(marks, "_id").groupBy("stratum", "x.score", "x.step")
            .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")))
    rows = saved(rows, "labelled-scores")
    sizes = (rows.where(F.col("score") == SCORES[0]).groupBy("stratum").agg(F.sum("good").alias("good"))
             .orderBy(F.desc("good"), "stratum").collect())
    alone: list[str] = []
    for r in sizes:  # with the pool, and this one, there are two more groups than before
        if (1 - max_false_rejection) ** r["good"] > risk / ((len(alone) + 2) * len(SCORES)):
            break
        alone.append(r["stratum"])
    tests = (len(alone) + (len(alone) < len(sizes))) * len(SCORES)

    def choose(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        row: dict = {}
        for score in SCORES:
            own = part[part["score"] == score]
            good, bad = (np.bincount(own["step"], own[c], STEPS + 1) for c in ("good", "bad"))
            lost, caught = (x.sum() - np.cumsum(x) for x in (good, bad))  # above each cutoff
            ok = [binomial_tail(int(k), int(good.sum()), max_false_rejection) <= risk / tests for k in lost]
            gain = np.where(ok, caught / max(bad.sum(), 1) - lost / max(good.sum(), 1), 0)[:STEPS]
            best = STEPS - 1 - int(np.argmax(gain[::-1]))
            row[score] = best if gain[best] > 0 else None
        return pd.DataFrame([{"stratum": s} | row for s in part["stratum"].unique()])

    pool = F.when(F.col("stratum").isin(alone), F.col("stratum"))  # null: the pool
    return rows.groupBy(pool.alias("pool")).applyInPandas(
        choose, "stratum string, " + ", ".join(f"{s} int" for s in SCORES))


def judge(stats: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """``stats`` with ``base_failed`` (under 50 words, or over half of the words
    in repeated 3-word windows) and ``kept`` (passes that and every cutoff of its
    stratum)."""
    rules = F.struct(*[F.col(s) for s in SCORES]).alias("rules")
    over = [F.coalesce(F.col(f"stats.{s}") > F.col(f"rules.{s}"), F.lit(False)) for s in SCORES]
    failed = (F.col("stats.n_words") < 50) | (100 * F.col("stats.n_repeat_words") > 50 * F.col("stats.n_words"))
    return (stats.withColumn("_stratum", F.coalesce(f"doc.{stratum_col}", F.lit("")))
            .join(cutoffs.select(F.col("stratum").alias("_stratum"), rules), "_stratum", "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~(failed | F.greatest(*over)))
            .drop("_stratum", "rules"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    measured = with_stats(docs)
    slim = with_stats(docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi"))
    return judge(measured, fit_cutoffs(slim, labels)).where("kept").select("doc.*")


def verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the counts, ``base_failed`` and ``kept``."""
    stats = saved(with_stats(docs).select(F.struct("doc.doc_id", "doc.lang").alias("doc"), "stats"), "quality-stats")
    return judge(stats, fit_cutoffs(stats, labels)).select(
        "doc.doc_id", *[f"stats.{c}" for c in COUNTS], "base_failed", "kept")
