"""Personal data against plain regular expressions, and the trees on numbers in loose
formats.  All addresses and numbers here are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from eventide.llm import personal

SIMPLE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def plainly(text):
    return [(k, m.start(), m.end(), m[0]) for k, p in SIMPLE.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def with_cards(rng):
    card = [rng.randrange(10) for _ in range(15)]
    return next(c for d in range(10) if valid("card", c := "".join(map(str, [*card, d]))))


def test_strict_formats_equal_plain_expressions(spark):
    rng = random.Random(11)
    parts = ["@", ".", ".", "_", "-", "+", "a", "B7", "é", "🙂", " ", "  ", "(", ")", "0", "1", "25", "255", "256", "007", "1234", "\n",
             "x@y.z", "1.2.3.4", "+1 (017) 555-7713"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(25)))) for i in range(3000)]
    rows += [(3000 + i, f"{with_cards(rng)}{rng.choice(['', ' ', 'a', '0'])}{with_cards(rng)[:4]} {with_cards(rng)}") for i in range(100)]
    rows += [(4000, None), (4001, ""), (1, "again 1.2.3.4"), (4002, "1.2.3.4 " * 2000), (4003, "a" * 2000 + "1" * 2000), (None, "a@b.c")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kind string").repartition(8)
    got = personal.find(docs, personal.Judge()).select("text", "personal").collect()
    assert len(got) == len(rows)
    for r in got:
        assert [(s["kind"], s["start"], s["end"], s["text"]) for s in r["personal"]] == plainly(r["text"]), r["text"][:200]


def test_very_long_texts(spark):
    texts = [("a" * 1_000_000 + "1" * 1_000_000,), ("1.2.3.4 " * 50_000,)]
    got = personal.find(spark.createDataFrame(texts, "text string"), personal.Judge()).select(F.size("personal").alias("n")).collect()
    assert sorted(r["n"] for r in got) == [0, 50_000]


@pytest.fixture(scope="module")
def judge(spark):
    rng = random.Random(12)
    def phone(): return f"({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"words {i} +1 {phone()} then {with_cards(rng)} and x{i}@mail.example.com" for i in range(600)]
    texts += [f"chapter {rng.randrange(10, 99)}.{rng.randrange(10, 99)} of {rng.randrange(10**15, 10**16)} in {i}-{i + 11}" for i in range(1500)]
    return personal.fit(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))


def test_trees_accept_what_looks_like_strict_matches(spark, judge):
    rng = random.Random(13)
    a, b = with_cards(rng), with_cards(rng)
    texts = {"call (312) 555-0199 now": ["(312) 555-0199"], f"{a} {b}": [a, b], "see 12.34 and 2020-2031": [], "order 1234567812345678 of": [],
             "write to ann [at] mail [dot] example [dot] com": ["ann [at] mail [dot] example [dot] com"]}
    found = personal.find(spark.createDataFrame([(t,) for t in texts], "text string"), judge)
    assert {r["text"]: [s["text"] for s in r["personal"]] for r in found.collect()} == texts
    hidden = found.select(personal.redacted(F.col("text"), F.col("personal")).alias("t")).collect()
    assert {r["t"] for r in hidden} >= {"call [phone] now", "[card] [card]", "see 12.34 and 2020-2031"}


def test_nothing_to_learn_from(spark):
    assert personal.fit(spark.createDataFrame([], "text string")).cutoffs == {}
    assert personal.fit(spark.createDataFrame([("plain",), (None,)], "text string")).cutoffs == {}


def test_formats_that_few_documents_have_are_learnt(spark):
    rng = random.Random(14)
    rows = [f"tel +1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)} now" for _ in range(150)]
    rows += [f"chapter {rng.randrange(10, 99)}.{rng.randrange(10, 99)} in {i}-{i + 11}" for i in range(400)]
    plain = spark.range(400_000).select(F.concat(F.lit("plain "), F.col("id")).alias("text"))
    assert "phone" in personal.fit(plain.unionByName(spark.createDataFrame([(t,) for t in rows], "text string"))).cutoffs
