"""How text filters overlap: what each one removes in every order they can run in."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import SPACES, saved, utf8

COUNTS = ["words", "distinct_words", "capitals", "code_points", "symbols"]
STARTS, ENDS, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8, 16


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The transducer: the state after each byte (1 inside a word; it follows from the
    byte alone), and what it emits for each state before a byte and each byte."""
    space = np.isin(np.arange(256), list(SPACES.encode()))
    emits = np.zeros((2, 256), np.uint8)
    emits[0, ~space] |= STARTS
    emits[1, space] |= ENDS
    emits[:, ord("A"):ord("Z") + 1] |= CAPITAL
    emits[:, (np.arange(256) & 0xC0) != 0x80] |= CODE_POINT  # all but the later bytes of a character
    emits[:, list(b"#$%&*|")] |= SYMBOL
    return (~space).astype(np.uint8), emits


STATE, EMITS = _tables()


def count(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of a UTF-8 text.  The spans of its words go into a set, which
    compares the bytes of words with equal hashes."""
    data = np.frombuffer(text + b" ", np.uint8)  # the space ends the last word
    state = STATE[data]
    state[1:], state[0] = state[:-1].copy(), 0  # the state before each byte
    out = EMITS[state, data]
    starts, ends = (np.flatnonzero(out & x).tolist() for x in (STARTS, ENDS))
    distinct = {text[a:b] for a, b in zip(starts, ends, strict=True)}
    return (len(starts), len(distinct), int(np.count_nonzero(out & CAPITAL)), int(np.count_nonzero(out & CODE_POINT)) - 1,
            int(np.count_nonzero(out & SYMBOL)))


def counted(docs: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, part, sha256, and the ``COUNTS``) per row of ``docs``.  A null text
    counts as empty, a null part as the empty string; other columns aren't read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = utf8(b.column(2))
            found = np.array([count(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                 *[pa.array(c) for c in found.T]], ["doc_id", "part", "sha256", *COUNTS])

    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                      F.col(text_col).alias("text"))
    return own.mapInArrow(run, "doc_id long, part string, sha256 binary, " + ", ".join(f"{c} long" for c in COUNTS))


def text_filters() -> dict[str, Column]:
    """When a text fails each filter: too few words, too few distinct ones, too many
    capitals, any symbol of markup or code."""
    c = {name: F.col(name) for name in COUNTS}
    return {"A": c["words"] < 200, "B": 100 * c["distinct_words"] < 50 * c["words"],
            "C": 100 * c["capitals"] > 3 * c["code_points"], "D": c["symbols"] > 0}


def interactions(docs: DataFrame, labels: DataFrame, copies: str = "E", **columns: str) -> DataFrame:
    """What each filter removes, by part of the corpus, order of the filters and step.

    The filters are those of :func:`text_filters`, and ``copies``, which a document fails
    if one with a smaller id has the same text, removed or not.  Counts of documents: ``kept``
    after the step, ``removed`` in it, ``redundant`` (fail its filter but went earlier),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed in it
    and labelled quality 1 or toxic 1), and ``shapley``, what its filter removes over all orders.

    Every part has a row for every order and step; an empty table has no parts.  A row
    without an id fails no ``copies``, nor does it make others fail it; of repeated rows with
    the smallest id of their text, none fails.  Repeated labels of a document count as one."""
    filters = text_filters()
    fails = sum((F.when(bad, 1 << i).otherwise(0) for i, bad in enumerate(filters.values())), F.lit(0))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))])
    kind = ["part", "fails", "good", "toxic"]
    rows = saved(counted(docs, **columns).select("doc_id", "part", "sha256", fails.alias("fails")), "filter-failures")
    rows = (rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
            .groupBy("doc_id", "sha256", *kind).agg(F.count("*").alias("n")))
    rows = saved(rows, "filter-failures-labelled")
    # Counting the first of each text leaves the copies, so no row meets its copies.
    first = (rows.where("doc_id is not null").groupBy("sha256", "doc_id").agg(F.collect_list(F.struct(*kind, "n")).alias("k"))
             .groupBy("sha256").agg(F.min_by("k", "doc_id").alias("k")).select(F.inline("k")))
    first = first.unionByName(rows.where("doc_id is null").select(*kind, "n"))
    copy = F.lit(1 << len(filters))
    counts = (first.select(*kind, "n", F.lit(0).alias("later"))
              .unionByName(rows.select(*kind, F.lit(0).alias("n"), F.col("n").alias("later")))
              .groupBy(*kind).agg(F.sum("n").alias("n"), (F.sum("later") - F.sum("n")).alias("later")))
    counts = counts.select("part", "good", "toxic", F.inline(F.array(
        F.struct("fails", "n"), F.struct((F.col("fails") + copy).alias("fails"), F.col("later").alias("n")))))
    return _every_order(counts, [*filters, copies])


def _every_order(counts: DataFrame, names: list[str]) -> DataFrame:
    """The report from counts (part, good, toxic, fails, n), where bit i of ``fails``
    stands for the filter ``names[i]``."""
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [("".join(order), i + 1, sum(bit[x] for x in order[:i]), bit[name])
             for order in permutations(names) for i, name in enumerate(order)]
    pairs = F.array(*[F.struct(F.lit(b).alias("before"), F.lit(f).alias("filter")) for b, f in sorted({s[2:] for s in steps})])
    fails, before, own = F.col("fails"), F.col("before"), F.col("filter")
    hit, earlier = fails.bitwiseAND(own) > 0, fails.bitwiseAND(before) > 0
    total = lambda when: F.sum(F.when(when, F.col("n")).otherwise(0))
    sums = counts.select("*", F.inline(pairs)).groupBy("part", "before", "filter").agg(
        total(~hit & ~earlier).alias("kept"), total(hit & ~earlier).alias("removed"), total(hit & earlier).alias("redundant"),
        total(fails == own).alias("unique_fails"), total(hit & ~earlier & F.col("good")).alias("good_lost"),
        total(hit & ~earlier & F.col("toxic")).alias("toxic_lost"))
    plan = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    return sums.join(F.broadcast(plan), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))
