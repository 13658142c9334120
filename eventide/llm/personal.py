"""Personal data in text: strict formats, and looser ones that boosted trees judge.

Everything but the fit of the trees is one SQL expression per row, so documents are
neither shuffled nor sent to Python."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


@dataclass(frozen=True)
class Kind:
    """``strict`` finds matches, which count if ``valid``.  All other text is searched for
    ``loose``, formats that people use too.  Texts without ``hint``, which takes less time
    to find, have neither.  Quantifiers are possessive and words start where runs do, so
    long runs take linear time."""
    hint: str
    strict: str
    loose: str
    valid: Callable[[Column], Column] = lambda text: F.lit(True)


NUMBER = r"[0-9][0-9 ()\[\]./_-]{5,}[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = {
    "email": Kind(r"@|[(\[]at[)\]]", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                  r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++(?:@| ?[(\[]at[)\]] ?)[\p{L}\p{N}-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\p{L}\p{N}-]++)++"),
    "ip": Kind(NUMBER, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
               r"(?<![\p{L}\p{N}.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\))[0-9]{1,3}){3}(?![\p{L}\p{N}])",
               lambda t: t.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    "card": Kind(NUMBER, r"[0-9](?:[ -]?[0-9])++",
                 r"(?<![\p{L}\p{N}])[0-9]{4}(?:(?:[ ./_-]?| - )[0-9]{4}){3}(?![\p{L}\p{N}])",
                 lambda t: F.length(_digits(t)).between(16, 19) & F.call_function("luhn_check", _digits(t))),
    "phone": Kind(NUMBER, r"\+[0-9][ ().0-9-]+[0-9]",
                  r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,5}\) ?[0-9]{3,4}[ -]?[0-9]{4}(?![0-9])|(?<![\p{L}\p{N}+.,])[0-9]{2,5}(?:[ ./-]{1,2}[0-9]{2,5}){1,4}(?!\.?[\p{L}\p{N}])",
                  lambda t: F.length(_digits(t)).between(8, 15)),
}
SPANS = "array<struct<kind: string, start: int, end: int, text: string, before: string, sure: boolean>>"
#: Words before personal data, in English, German, French and Spanish.
CUES = r"(?i)\b(?:e-?mail|mail|correo|courriel|contact|kontakt|tel|telefon|phone|call|fax|mobile|card|visa|karte|carte|tarjeta|ip|host)\b"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _running_totals(values: Column) -> Column:
    """The sum up to each of the numbers.  They are added in blocks of about their
    number's square root, since an array is copied whenever it grows."""
    def totals(xs: Column) -> Column:
        return F.aggregate(xs, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))

    def add(v: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(v))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.size(v) - 1, size), lambda i: totals(F.slice(v, i + 1, size)))
        return _let(blocks, lambda b: F.flatten(F.zip_with(
            b, F.slice(totals(F.transform(b, lambda x: F.element_at(x, -1))), F.lit(1), F.size(b)),
            lambda x, before: F.transform(F.slice(x, F.lit(2), F.size(x) - 1), lambda t: t + before))))
    return _let(values, add)


def _pieces(text: Column, pattern: str) -> Column:
    """The text as array<struct<gap, at, match>>: what precedes each match, where that
    starts, and the match.  The last piece has no match."""
    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    length = lambda g, m: F.length(g) + F.coalesce(F.length(m), F.lit(0))
    many = lambda p: _let(_running_totals(F.zip_with(p["gaps"], p["found"], length)), lambda ends: F.transform(
        p["gaps"], lambda g, i: F.struct(g.alias("gap"), (ends[i] - length(g, F.get(p["found"], i))).alias("at"),
                                         F.get(p["found"], i).alias("match"))))
    one = F.array(F.struct(text.alias("gap"), F.lit(0).alias("at"), F.lit(None).cast("string").alias("match")))
    return _let(parts, lambda p: F.when(F.size(p["found"]) == 0, one).otherwise(many(p)))


def candidates(text: Column) -> Column:
    """array<struct<kind, start, end, text, before, sure>>: the strict matches, ``sure`` if
    valid, and the loose ones between them.  An invalid strict match gives way to loose
    ones inside it.  Positions are code points, the end exclusive; ``before`` is some text
    before the match."""
    def candidate(kind: str, x: Column, offset: Column, sure: Column) -> Column:
        start = offset + x["at"] + F.length(x["gap"])
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(x["match"])).alias("end"),
                        x["match"].alias("text"), F.right(x["gap"], F.lit(24)).alias("before"), sure.alias("sure"))

    def matched(pieces: Column) -> Column:
        return F.filter(pieces, lambda x: x["match"].isNotNull())

    def of_kind(name: str, kind: Kind) -> Column:
        def loose(part: Column, offset: Column) -> Column:
            return F.transform(matched(_pieces(part, kind.loose)), lambda x: candidate(name, x, offset, F.lit(False)))

        def both(pieces: Column) -> Column:
            strict = F.transform(matched(pieces), lambda x: candidate(name, x, F.lit(0), kind.valid(x["match"])))
            valid, invalid = F.filter(strict, lambda c: c["sure"]), F.filter(strict, lambda c: ~c["sure"])
            inside = F.transform(invalid, lambda c: _let(loose(c["text"], c["start"]), lambda own: F.when(
                F.size(own) > 0, own).otherwise(F.array(c))))
            return F.concat(valid, F.flatten(inside), F.flatten(F.transform(pieces, lambda p: loose(p["gap"], p["at"]))))
        found = _let(_pieces(text, kind.strict), both)
        return F.when(text.rlike(kind.hint), found).otherwise(F.array().cast(SPANS))
    return F.concat(*[of_kind(name, kind) for name, kind in KINDS.items()])


def features(c: Column) -> dict[str, Column]:
    """What the trees see of a candidate: its format without the signs that make a strict
    match (a country prefix, what parts its groups), and its context."""
    text = F.regexp_replace(c["text"], r"^\+[0-9]{1,3}(?=[ (.-])", "")
    groups = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda g: g != "")
    digits = _digits(text)
    numbers = {
        "kind": reduce(lambda a, k: F.when(c["kind"] == k[1], k[0]).otherwise(a), enumerate(KINDS), F.lit(-1)),
        "digits": F.length(digits), "letters": F.length(F.regexp_replace(text, r"[^\p{L}]", "")), "groups": F.size(groups),
        "longest_group": F.array_max(F.transform(groups, F.length)), "checksum": F.call_function("luhn_check", digits),
        "cue": c["before"].rlike(CUES), "inside": c["before"].rlike(r"[\p{L}\p{N}=/#_\"'-]$")}
    return {k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in numbers.items()}


@dataclass(frozen=True)
class Judge:
    """Boosted trees, and per kind the score from which a candidate is redacted."""
    score: Callable[[Column], Column] = lambda seen: F.lit(0.0)
    cutoffs: dict[str, float] = field(default_factory=dict)

    def accepts(self, c: Column) -> Column:
        if not self.cutoffs:
            return c["sure"]
        cutoff = reduce(lambda a, k: F.when(c["kind"] == k, self.cutoffs[k]).otherwise(a), self.cutoffs, F.lit(float("inf")))
        return c["sure"] | _let(F.struct(*[v.alias(k) for k, v in features(c).items()]), lambda seen: self.score(seen) >= cutoff)


def _as_column(node, names: list[str], seen: Column) -> Column:
    """A fitted tree as an expression."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(node.prediction())
    split = node.split()
    return F.when(seen[names[split.featureIndex()]] <= split.threshold(), _as_column(node.leftChild(), names, seen)).otherwise(
        _as_column(node.rightChild(), names, seen))


#: Distinct candidates of one task while trees are fitted.
ROWS_PER_TASK = 100_000


def fit(docs: DataFrame, precision: float = 0.95, least: int = 20, text_col: str = "text") -> Judge:
    """Trees fitted on the candidates of all documents.  Strict matches that are valid are
    the examples of personal data, all other candidates the counterexamples.

    A third of the texts is held out.  There, of the candidates that score at least a
    kind's cutoff, ``precision`` are right, and there are at least ``least``; a kind for which no
    cutoff does that gets none, and only its strict matches count."""
    held_out = F.pmod(F.xxhash64(text_col), F.lit(3)) == 0
    found = docs.select(held_out.alias("held_out"), F.explode(candidates(F.col(text_col))).alias("c"))
    names = list(features(F.col("c")))
    rows = found.select("held_out", F.col("c.kind").alias("of"), F.col("c.sure").cast("double").alias("label"),
                        *[v.alias(k) for k, v in features(F.col("c")).items()])
    # Few distinct rows, each with its count, hold all that the trees can learn.
    rows = saved(rows.groupBy(*rows.columns).agg(F.count("*").cast("double").alias("weight")), "candidates")
    n = rows.count()
    rows = rows.coalesce(1 + n // ROWS_PER_TASK).persist()
    try:
        learn = rows.where("not held_out")
        if learn.select("label").distinct().count() < 2:
            return Judge()
        # With so many bins, places to split are sought among all rows, not in a part of them.
        bins = max(32, math.isqrt(n) + 1)
        model = GBTClassifier(labelCol="label", weightCol="weight", maxIter=10, maxDepth=4, maxBins=bins, seed=1).fit(
            VectorAssembler(inputCols=names, outputCol="features").transform(learn))
        trees = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees, strict=True)]

        def score(seen: Column) -> Column:
            return F.round(reduce(lambda a, b: a + b, [_as_column(t, names, seen) * w for w, t in trees]), 2)

        scored = (rows.where("held_out").withColumn("score", score(F.struct(*names))).groupBy("of", "score")
                  .agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("right")).collect())
    finally:
        rows.unpersist()
    cutoffs: dict[str, float] = {}
    for kind in KINDS:
        seen = right = 0.0
        for r in sorted((r for r in scored if r["of"] == kind), key=lambda r: -r["score"]):
            seen, right = seen + r["n"], right + r["right"]
            if seen >= least and right >= precision * seen:
                cutoffs[kind] = r["score"]
    return Judge(score, cutoffs)


def find(docs: DataFrame, judge: Judge, text_col: str = "text", out: str = "personal") -> DataFrame:
    """``docs`` with ``out``, the personal data in each text: array<struct<kind, start,
    end, text, before, sure>>, by kind and start.  Spans of one kind never overlap.  A null or
    empty text has none."""
    order = {k: i for i, k in enumerate(KINDS)}
    rank = lambda c: reduce(lambda a, k: F.when(c["kind"] == k, order[k]).otherwise(a), order, F.lit(-1))
    spans = F.filter(candidates(F.coalesce(F.col(text_col), F.lit(""))), judge.accepts)
    ranked = F.array_sort(F.transform(spans, lambda c: F.struct(rank(c).alias("rank"), c["start"].alias("start"), c.alias("c"))))
    return docs.withColumn(out, F.transform(ranked, lambda x: x["c"]))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of spans that overlap,
    the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return F.aggregate(ordered, start, lambda a, s: F.when(s["start"] < a["at"], a).otherwise(F.struct(
        s["end"].alias("at"), F.concat(a["text"], F.substr(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), s["kind"],
                                       F.lit("]")).alias("text"))), lambda a: F.concat(a["text"], F.substr(text, a["at"] + 1)))
