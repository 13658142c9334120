"""Mixing a corpus to target weights of domains with soft membership."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved

#: Labelled documents that the classifier is fitted on.
MAX_LABELLED = 20_000
#: Words and single signs: signs tell noisy text, whatever its words are.
TOKENS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"


def fit_domains(docs: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED):
    """(model, domains): a multinomial logistic regression on the words of labelled
    documents, and the names of its classes.  Without labelled documents in ``docs``
    there are no classes, and the model only finds words.

    ``labelled`` has (doc_id, domain).  At most ``max_labelled`` of its documents are
    used, chosen by a hash of the id.  Rows with a null are ignored, and a document
    labelled twice counts with its first domain."""
    sample = (labelled.dropna().groupBy("doc_id").agg(F.min("domain").alias("domain"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = saved(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id"),
                 "labelled-documents")
    domains = [r["domain"] for r in rows.select("domain").distinct().orderBy("domain").collect()]
    words = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKENS, gaps=False, toLowercase=True)
    if not domains:
        return words, domains
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    stages = [words, HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 14, binary=True),
              LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=1.0, maxIter=40)]
    return Pipeline(stages=stages).fit(rows.withColumn("label", number.cast("double"))), domains


def memberships(docs: DataFrame, model, domains: list[str], *carried: Column) -> DataFrame:
    """(doc_id, carried columns, chance, tokens, posterior): a number from 0 to 1 by a
    hash of the id, or of the text where there is no id; words and signs of the whole
    text, and the probability of each domain."""
    key = F.xxhash64(F.col("doc_id").cast("long"), F.lit("mixture"), F.when(F.col("doc_id").isNull(), F.col("text")))
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *carried,
                        (F.pmod(key, F.lit(1 << 30)) / float(1 << 30)).alias("chance"), F.coalesce("text", F.lit("")).alias("text"))
    posterior = vector_to_array("probability") if domains else F.array().cast("array<double>")
    return model.transform(whole).select(*[c for c in whole.columns if c != "text"],
                                         F.size("tokens").cast("double").alias("tokens"), posterior.alias("posterior"))


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after all gradient steps so far.  It depends on the steps and
    the document's own posterior only, so no table of rates is kept between passes."""
    rate = F.lit(1.0)
    if steps:
        rate = F.aggregate(F.array(*[F.array(*map(F.lit, s)) for s in steps]), F.lit(1.0), lambda r, s: F.greatest(
            F.lit(0.0), r - F.aggregate(F.zip_with("posterior", s, lambda p, g: p * g), F.lit(0.0), lambda a, x: a + x)))
    return rate


def fit_rates(members: DataFrame, domains: list[str], weights: dict[str, float], total: float | None = None,
              whole: str | None = None, tolerance: float = 0.001, max_steps: int = 50) -> list[list[float]]:
    """Gradient steps that lead to rates, none below 0, at which the expected tokens
    of each domain meet its share ``weights`` of ``total`` tokens.

    Projected gradient descent on the squared misses, scaled by the inverse second
    moments of the posteriors of documents whose rate is above 0, for which a step of
    length 1 is right.  Each step is one combining aggregate over all documents and
    brings a few sums for each pair of domains to the driver.  ``total`` defaults to
    what the scarcest domain allows without repeating documents.

    With ``whole``, that domain sets the size instead: all its tokens are wanted, and
    of every other domain as many as its weight asks for next to them, or all it has
    if that is less.  So a scarce domain falls short and never shrinks the others.
    If no labelled document is of that domain, every document is taken once."""
    k = len(domains)
    if whole is not None and not weights.get(whole):
        raise ValueError(f"the domain that is taken whole needs a weight: {whole}")
    if not k or whole is not None and whole not in domains:
        return []
    share = np.array([weights.get(d, 0.0) for d in domains])
    share = share / (share.sum() or 1.0)
    p = [F.col("posterior")[i] for i in range(k)]
    steps: list[list[float]] = []
    wanted = None
    while len(steps) < max_steps:
        part = F.when(F.col("rate") > 0, F.col("tokens")).otherwise(0.0)
        sums = np.array([x or 0.0 for x in members.withColumn("rate", _rate(steps)).agg(
            *[F.sum(F.col("rate") * F.col("tokens") * x) for x in p],
            *[F.sum(part * x * y) for x in p for y in p]).first()])
        have, moments = sums[:k], sums[k:].reshape(k, k)
        if not have.sum():
            break
        if wanted is None:  # every rate is 1 before the first step
            if whole is not None:
                at = domains.index(whole)
                wanted = np.minimum(have, share * (have[at] / share[at]))
            else:
                if total is None:
                    total = min((h / s for h, s in zip(have, share, strict=True) if s), default=0.0)
                wanted = share * total
        miss = have - wanted
        if np.abs(miss).max() <= tolerance * wanted.sum():
            break
        steps.append((np.linalg.pinv(moments + np.eye(k) * 1e-9 * moments.sum()) @ miss).tolist())
    return steps


def _with_copies(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], total: float | None, whole: str | None,
                 *carried: Column) -> DataFrame:
    """The columns of ``memberships``, and ``rate`` and ``copies`` as in ``mixture``."""
    model, domains = fit_domains(docs, labelled)
    members = saved(memberships(docs, model, domains, *carried), "memberships")
    return (members.withColumn("rate", _rate(fit_rates(members, domains, weights, total, whole)))
            .withColumn("copies", F.floor(F.col("rate") + F.col("chance")).cast("long")))


def mixture(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], total: float | None = None,
            whole: str | None = None) -> DataFrame:
    """(doc_id, tokens, posterior, rate, copies) per row of ``docs``.

    ``copies`` is how often the document goes into the mixture: its rate, rounded up
    or down by a hash of its id (without one, of its text) so that the expected number
    is the rate.  Null and
    empty texts have no tokens, and a rate like any other.  Repeated rows get equal
    rates.  An empty table gives an empty result.  Without labelled documents nothing
    tells domains apart, and every document is taken once.  If no domain that is
    there has a weight, no document is taken.  ``total`` and ``whole`` set the size of
    the mixture, as in ``fit_rates``."""
    return _with_copies(docs, labelled, weights, total, whole).select("doc_id", "tokens", "posterior", "rate", "copies")


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], total: float | None = None,
        whole: str | None = None) -> DataFrame:
    """``docs`` with each row as often as the mixture takes it, columns unchanged."""
    taken = _with_copies(docs, labelled, weights, total, whole, F.struct("*").alias("doc")).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
