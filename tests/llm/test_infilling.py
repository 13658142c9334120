"""Fill-in-the-middle texts against a plain version that works on code points."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from eventide.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in infilling.MARKS) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    pre, mid, suf = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(pre), len(mid), f"<S>{suf}<P>{pre}<M>{mid}"
    return len(units), "psm", len(pre), len(mid), f"<P>{pre}<S>{suf}<M>{mid}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    parts = ["a", "word", "é", "字字", "🙂", " ", "  ", "\n", "\t\r", "\x0b", "\x0c", " ", "\x1c", "<P", ">", "\x00"]
    out = [(i, "".join(rng.choices(parts, k=rng.randrange(40)))) for i in range(400)]
    return out + [(500, None), (501, ""), (502, " "), (503, "x"), (504, "a <S> b"), (505, "long text " * 100_000), (7, "a b c"),
                  (None, "no id here"), (None, None), *out[:3]]


def test_equals_the_plain_version(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, output string, n int")
    made = infilling.fill_in_middle(docs).withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    got = sorted((str(r["doc_id"]), r["n"], r["form"], str(r["prefix_chars"]), str(r["middle_chars"]), r["output"]) for r in made)
    want = [(str(i), *map(lambda v: str(v) if v is None else v, plainly(i, t))) for i, t in rows]
    assert got == sorted((i, n, f, str(p), str(m), o) for i, n, f, p, m, o in want)
    assert sorted((str(r["doc_id"]), r["back"]) for r in made) == sorted((str(i), t or "") for i, t in rows)
    assert {"plain", "spm", "psm"} == {r["form"] for r in made}


def test_no_documents(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
