"""The filter audit against a plain version that runs every order of the filters."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from eventide.llm import interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FIELDS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plainly(docs, labels):
    """{(part, order, step): counts}, one document after the other."""
    rows = []
    for i, text, part in docs:
        t = text or ""
        words = WORD.findall(t)
        fails = {x for x, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t), "D": re.search(r"[#$%&*|]", t),
            "E": i is not None and any(j is not None and j < i and (u or "") == t for j, u, _ in docs)}.items() if bad}
        rows.append((part or "", fails, *(i is not None and any(x == i and y[k] == 1 for x, *y in labels) for k in (0, 1))))
    out = defaultdict(Counter)
    for order in permutations("ABCDE"):
        for part, fails, good, toxic in rows:
            gone = False
            for step, x in enumerate(order, 1):
                c = out[part, "".join(order), step]
                c["redundant"] += gone and x in fails
                c["unique_fails"] += fails == {x}
                if x in fails and not gone:
                    gone = True
                    c.update({"removed": 1, "good_lost": good, "toxic_lost": toxic})
                    out[part, x]["shapley"] += 1
                c["kept"] += not gone
    return {k: tuple(c[f] if f != "shapley" else out[k[0], k[1][k[2] - 1]][f] for f in FIELDS)
            for k, c in list(out.items()) if len(k) == 3}


def test_equals_running_every_order(spark):
    rng = random.Random(3)
    words = ["w%d" % i for i in range(400)] + ["é", "字", "Ab", "CAPS"]
    docs = []
    for i in range(60):
        text = " ".join(rng.choices(words[:rng.choice([20, 300, 404])], k=rng.choice([0, 30, 199, 200, 260])))
        docs.append((i, text + rng.choice(["", "", " #", "\x1c|", "\n"]), rng.choice(["en", "de", None])))
    docs += [(100 + i, docs[i % 7][1], "en") for i in range(30)]
    docs += [(200, None, "fr"), (201, "", None), (None, docs[0][1], "en"), (None, "x", "en"), docs[5], docs[100 - 40], (5, "other", "de")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in [*range(0, 120, 2), 4, 999]] + [(None, 1, 1)]
    got = interactions.interactions(
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, lang string, words int, part string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[f] for f in FIELDS) for r in got.collect()} == plainly(docs, labels)


def test_long_text_and_no_documents(spark):
    assert interactions.count("Ab é ".encode() * 500_000) == (1_000_000, 2, 500_000, 2_500_000, 0)
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert interactions.interactions(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
