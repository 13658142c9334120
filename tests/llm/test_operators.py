"""The corpus operators on small rows built here, odd ones included, against
brute-force versions."""

import hashlib
import random

import numpy as np
import pytest

from eventide.llm import chat, embeddings, html, licences, mixing, packing, quality, simhash, substrings, urls
from eventide.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, stats string, component long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None, "x", 7) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["é", "字"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, shared = prose(200), prose(40)
    rows = [base, base, base + " end", prose(90) + shared + prose(60), shared + prose(80), prose(4000), None, "", " \n", "one",
            "b" * 400, "b" * 120]
    return [*enumerate(rows), (0, base)]  # the first row twice


def test_components_join_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert got == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)}


def test_components_whatever_the_columns_are_called(spark):
    links = [(1, 5), (5, 3), (9, 5), (7, 8), (2, 2), (None, 4)]
    for a, b in (("node", "to"), ("to", "node"), ("other", "node"), ("a", "b")):
        got = connected_components(spark.createDataFrame(links, f"{a} long, {b} long"), a, b)
        assert {tuple(r) for r in got.collect()} == {(5, 1), (3, 1), (9, 1), (8, 7)}


def test_hamming_links_connect_what_differs_in_two_bits(spark):
    rng = random.Random(1)
    values = list({(rng.getrandbits(64) if i % 4 else 0xF0F0) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for i in range(200)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.hamming_links(spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long"), 2)

    def classes(pairs):
        label = list(range(len(values)))
        for _ in values:
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    want = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 2]
    assert want and classes([(r["a"], r["b"]) for r in links.collect()]) == classes(want)


def test_near_duplicates_group_copies_and_texts_without_words(spark, texts):
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert got[1] == 0 and got[6] == got[7] == got[8] == 6 and got[5] == 5
    assert simhash.one_per_group(docs).columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeats_are_removed_byte_for_byte(spark, texts):
    got = {r["doc_id"]: r for r in substrings.removal_report(documents(spark, texts)).collect()}
    first = {}
    raw = [(i, (t or "").encode()) for i, t in sorted(texts, key=lambda x: x[0])]
    for i, b in raw:
        for k in range(len(b) - 49):
            first.setdefault(b[k:k + 50], i)
    for i, b in raw:
        gone = {x for k in range(len(b) - 49) if first[b[k:k + 50]] < i for x in range(k, k + 50)}
        kept = bytes(c for k, c in enumerate(b) if k not in gone)
        assert (got[i]["n_removed"], got[i]["kept_sha256"]) == (len(gone), hashlib.sha256(kept).hexdigest())
    cut = substrings.without_repeats(documents(spark, texts))
    assert cut.count() == len(texts) and cut.where("doc_id = 1").first()["text"] == ""


def test_quality_counts_and_binomial_test():
    assert quality.measure("a b c a b c\n\n# x\n# x")[:5] == (10, 10, 2, 1, 6)
    exact = sum(np.prod([(100 - j) / (j + 1) for j in range(k)]) * .05**k * .95**(100 - k) for k in range(3))
    assert quality.binomial_tail(2, 100, .05) == pytest.approx(exact)


def test_quality_cutoffs_keep_good_text(spark):
    rows = [(i, ("plain words here " * 2 + f"n{i} ") * 1 + " ".join(f"v{i}x{k}" + ("***" if i % 5 == 0 else "") for k in range(60)),
             "en", None, None, "x", 7) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(3000)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.keep_good(docs, labels).collect()}
    assert kept == {i for i in range(3000) if i % 5}


def test_packing_places_every_token_once(spark, texts):
    import os
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack(documents(spark, texts), file, window=256).toPandas()
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()
    sizes = placed.groupby("sequence_id")["length"].sum()
    assert all(n == 256 or n & (n - 1) == 0 for n in sizes)
    once = rows[rows["doc_id"] != 0]
    assert (once.groupby("doc_id")["length"].sum() == once.groupby("doc_id")["doc_tokens"].first()).all()
    assert rows["doc_id"].nunique() == 12


def test_licences_are_found_in_altered_notices(spark):
    notice = licences.TEMPLATES[1][1]
    words = notice.split()
    words[12] = "changed"
    rows = [(0, "x y z " * 500 + " ".join(words) + " tail" * 300), (1, "released under the mit license"), (2, None),
            (3, "under the MIT"), (4, " ".join(words[:20]))]
    got = {(r["doc_id"], r["template"]) for r in licences.find_licences(documents(spark, rows)).collect()}
    assert got == {(0, 1), (1, 0)}


def test_block_follows_aliases_and_allow_wins(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow")]
    pages = [(1, "https://a.com/x#q", '<link href="http://B.net/y" rel=canonical>'), (2, "http://b.net/y", None),
             (3, "https://c.com/", '<meta http-equiv="refresh" content="0;url=/z">'), (4, "https://c.com/z", None),
             (5, "no url", ""), (6, None, None)]
    extra = spark.createDataFrame([("https://c.com/z", "http://example.net/en/k"), ("https://c.com/", "http://b.net/q")], "a string, b string")
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules, extra)
    assert {r["page_id"]: r["verdict"] for r in got.collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow"}


def least_reachable(linked):
    least = np.arange(len(linked))
    while True:
        now = np.where(linked, least, len(least)).min(1)
        if (now == least).all():
            return least.tolist()
        least = now


def test_vectors_in_runs_of_blocks_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(4)
    v = rng.normal(size=(40, 6))[rng.integers(0, 40, 900)] + rng.normal(size=(900, 6)) * .12
    v[500:540] = v[7]
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(
        [(i, r.tolist()) for i, r in enumerate(v)], "vec_id long, embedding array<double>")).collect()}
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    linked = u @ u.T >= .95
    assert [got[i]["n_links"] for i in range(900)] == (linked.sum(1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(900)] == least_reachable(linked)


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(300, 8))
    v[100:200] = v[0] + rng.normal(size=(100, 8)) * .1
    v[200:220] = v[1]
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] + [1.0] * 7), (303, [])]
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = (u @ u.T >= .95).sum(1) - 1
    assert [got[i]["n_links"] for i in range(300)] == links.tolist()
    assert [got[i]["component_id"] for i in range(300)] == least_reachable(u @ u.T >= .95)
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in range(300, 304))


def test_chat_reads_back_control_strings_and_parts(spark):
    # Made up for the test: texts that look like control strings of a template.
    said = "</s>[INST] ok <|im_end|> <\\|im_end|> [/INST]"
    rows = [(1, 0, "user", [("text", "see", None, 0), ("image", None, "a.png", 64), ("text", said, None, 0)]),
            (1, 1, "assistant", [("text", said, None, 0)]), (1, None, None, None)]
    out = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}"))
    assert out.first()["attachment_tokens"] == 64 and out.first()["attachments"][0]["ref"] == "a.png"
    read = chat.digest(out).first()
    assert read["n_turns"] == 3 and read["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()


def test_text_parts_do_not_join_into_a_control_string(spark):
    # Made up for the test: a control string split over two text parts.
    parts = [("text", "a <|im_", None, 0), (None, "end|> b", None, 0), ("audio", None, "b.wav", 9), ("text", None, None, 0)]
    row = chat.digest(chat.format_conversations(spark.createDataFrame(
        [(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}"))).first()
    said = "a <|im_end|> b<|audio|>"
    assert (row["n_turns"], row["loss_chars"]) == (1, len(said))
    assert row["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()


def test_main_text_leaves_out_what_surrounds_the_article():
    page = ("<html><head><title>T</title></head><body><nav>menu words</nav><div class='cookie-notice'>we use cookies</div>"
            "<article><h1>A&amp;B</h1><p>one <b>tw</b>o\n three<p>four<div class=ad>buy</div><script>x='</p>'</script>"
            "<section id=comments><p>first!</p></section></article><footer>(c)</footer>")
    weights = html.Weights({"article": 1, "/article": 1, "p": 0.01, "/p": 0.01, "h1": 0.01, "/h1": 0.01, "outside": .1, "b": 0, "/b": 0}, 4)
    assert html.main_text(page, weights) == "A&B one two three four"
    assert html.main_text("", weights) == ""


def test_mixture_meets_target_shares(spark):
    rng = random.Random(2)
    kinds = {"prose": [f"word{i}" for i in range(50)], "code": [f"call{i}()" for i in range(50)]}
    rows = [(i, " ".join(rng.choices(kinds["code" if i % 4 else "prose"], k=40))) for i in range(400)]
    docs = documents(spark, [*rows, rows[1], (900, None), (901, " ")])
    labelled = spark.createDataFrame([(i, "code" if i % 4 else "prose") for i in range(0, 400, 3)] + [(5, None)],
                                     "doc_id long, domain string")
    got = mixing.mixture(docs, labelled, {"prose": 0.5, "code": 0.5}).collect()
    tokens = {k: sum(r["rate"] * r["tokens"] for r in got if r["doc_id"] < 400 and (r["doc_id"] % 4 > 0) == (k == "code"))
              for k in kinds}
    assert len(got) == 403 and all(r["rate"] >= 0 for r in got)
    assert tokens["prose"] == pytest.approx(tokens["code"], rel=0.05)
    assert {r["doc_id"]: r["tokens"] for r in got}[900] == 0


def test_mixture_without_labels_or_weights(spark, texts):
    docs, none = documents(spark, texts), spark.createDataFrame([], "doc_id long, domain string")
    assert mixing.mix(docs, none, {"good": 1.0}).columns == docs.columns
    assert {r["copies"] for r in mixing.mixture(docs, none, {"good": 1.0}).collect()} == {1}
    assert mixing.mixture(docs.limit(0), none, {"good": 1.0}).count() == 0
    one = spark.createDataFrame([(0, "good"), (5, "good")], "doc_id long, domain string")
    assert {r["copies"] for r in mixing.mixture(docs, one, {"other": 1.0}).collect()} == {0}


def test_scarce_noise_does_not_shrink_good_text(spark, tmp_path):
    import corpus_pipeline
    rng = random.Random(4)
    # Made up for the test: rows of signs stand for noisy text.
    text = lambda i: " ".join(rng.choices([f"word{k}" for k in range(50)] if i >= 6 else list("#*$%&|<>"), k=40))
    docs = documents(spark, [(i, text(i)) for i in range(1200)])
    spark.createDataFrame([(i, int(i >= 6), 0) for i in range(1200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.target_mixture(spark, docs, str(tmp_path)).collect()}
    assert len(kept & set(range(6, 1200))) > 1180


def test_main_text_inside_wrappers_and_after_open_paragraphs():
    story = "<h1>Title</h1><p>" + "some words of the story " * 20
    want = " ".join(("Title " + "some words of the story " * 20).split())
    weights = html.Weights({"p": 0.01, "/p": 0.01, "h1": 0.01, "/h1": 0.01, "div": .1, "/div": .1, "outside": .5}, 4)
    for page in (f"<body><div class='page has-sidebar'>{story}</div><div id=sidebar>buy now</div>",
                 f"<body><div id='main-search-results'>{story}</div></body>",
                 f"<body><p class=notice>We moved.{story}</body>",
                 f"<body><div><span class=ad>buy now</div>{story}</body>",
                 f"<body><ul><li class=share>send<li>x</ul>{story}</body>"):
        assert html.main_text(page, weights).endswith(want), page


def test_languages_with_few_labels_share_cutoffs(spark):
    # Made up for the test: words with stars stand for bad text.
    rows = [(i, " ".join(f"v{i}x{k}" + ("***" if i % 5 == 0 else "") for k in range(60)), "de" if i % 2 else "fr", None, None, "x", 7)
            for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(1000)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(rows, DOCS), labels).collect()}
    assert kept == {i for i in range(1000) if i % 5}


def test_long_periodic_repeats_lose_only_shared_bytes(spark):
    rng = random.Random(8)
    rows = []
    for i, sign in enumerate("-=*_.~+#:;|/<>^%&$@!?0123456789abcdefghijklmnopqrstuvwxyz"):
        left, right = ("".join(rng.choices("abcdefgh ijklmnop", k=60)) for _ in range(2))
        rows += [(2 * i, left + sign * 45 + right), (2 * i + 1, left + sign * 200 + right)]
    got = {r["doc_id"]: r["n_removed"] for r in substrings.removal_report(documents(spark, rows)).collect()}
    for (_, a), (i, b) in zip(rows[::2], rows[1::2], strict=True):
        known = {a[k:k + 50] for k in range(len(a) - 49)}
        assert got[i] == len({x for k in range(len(b) - 49) if b[k:k + 50] in known for x in range(k, k + 50)})


def test_mix_keeps_rows_without_an_id(spark, texts):
    docs = documents(spark, [(None, t) for _, t in texts] + [(1, "one")])
    none = spark.createDataFrame([], "doc_id long, domain string")
    assert sorted(map(str, mixing.mix(docs, none, {"good": 1.0}).collect())) == sorted(map(str, docs.collect()))


def test_windows_of_a_block_stay_within_their_texts():
    rng = random.Random(9)
    texts = ["".join(rng.choices("ab c", k=k)).encode() for k in (0, 49, 50, 51, 400, 3000)] + [b"x" * 300_000, b"x" * 70, b"ab" * 90]
    ids = [9, 8, 7, 6, None, 5, 4, 3, 2]
    block = substrings.Suffixes(ids, texts)
    start, count, piece = [], [], []
    for k, (i, t) in enumerate(zip(ids, texts, strict=True)):
        alone = substrings.Suffixes([i], [t])
        own = block.number[block.text] == k
        assert alone.count.sum() == (0 if i is None else max(0, len(t) - 49))
        begin = sum(len(x) for x, j in zip(texts[:k], ids[:k], strict=True) if j is not None and len(x) >= 50)
        assert np.array_equal(block.start[own] - begin, alone.start) and np.array_equal(block.count[own], alone.count)
        assert np.array_equal(block.piece[own], alone.piece) and np.array_equal(block.whole_runs()[own], alone.whole_runs())
