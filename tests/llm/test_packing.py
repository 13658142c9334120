"""Token ids against the tokenizer itself, and whether packed neighbours are related."""

import os
import random
import zlib

import numpy as np

from eventide.llm import packing


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(tokenizer_file())
    # Made up for the test: a text that holds a special token.
    texts = ["one <|endoftext|> two <s></s>", "plain words", "", None, "  é 字🙂\n\n x", "It's 1,234.5", "a" * 3000]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_file(), window=64).collect()
    for i, text in enumerate(texts):
        ids = [*exact.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert sum(r["length"] for r in pieces) == len(ids) == pieces[0]["doc_tokens"]
        for r in pieces:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())


def test_runs_of_white_space_are_cut_like_the_tokenizer_does(spark):
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(tokenizer_file())
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    rng = random.Random(8)
    texts = [f"a{s}{s}b{s}{s}{s}'s{s} 7 {s}.{s}{s}" for s in spaces]
    texts += ["".join(rng.choices([*" \n\t\r\u3000\xa0", "word", "12", "'ll", "?!", "é"], k=60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in packing.tokenize(docs, tokenizer_file()).collect():
        ids = exact.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u2").tolist() == [*ids, 1], repr(texts[row["doc_id"]])


def test_related_documents_meet_across_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 20_000)
    rng = random.Random(6)
    topics = [[f"t{k}word{j}" for j in range(30)] for k in range(60)]
    rows = [(i, " ".join(rng.choices(topics[i % 60], k=40))) for i in range(1200)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file(), window=2048).toPandas()
    placed = packed.sort_values(["sequence_id", "offset"])
    topic, sequence = placed["doc_id"].to_numpy() % 60, placed["sequence_id"].to_numpy()
    inside = sequence[1:] == sequence[:-1]
    assert (packed["sequence_id"] // (1 << 40)).nunique() > 10
    # By chance one neighbour in 60 has the same topic.
    assert (topic[1:] == topic[:-1])[inside].mean() > 0.6


def test_queries_ask_for_the_heaviest_shared_terms():
    rng = np.random.default_rng(7)
    docs = [rng.integers(2, 9, size).astype("<u2") for size in (1, 2, 90, 300, 300, 40)]
    place = np.zeros(packing.CELLS, np.int32)
    seen = np.zeros(packing.CELLS, np.int64)
    for d in docs:
        cells = packing.cell(packing.terms_of(d))
        assert sorted(packing.distinct(cells, place)) == sorted(set(cells.tolist()))
        seen[np.unique(cells)] += 1
    corpus = packing.Corpus(len(docs), float(np.mean([len(d) for d in docs])), seen)
    index = packing.Index(docs, corpus)
    terms = [packing.terms_of(d).tolist() for d in docs]
    known = sorted({t for own in terms for t in own})
    for i, own in enumerate(terms):
        norm = 1.2 * (0.25 + 0.75 * len(docs[i]) / corpus.mean_tokens)
        weight = {t: corpus.idf(np.array([t]))[0] * own.count(t) * 2.2 / (own.count(t) + norm)
                  for t in set(own) if sum(t in other for other in terms) > 1}
        best = sorted(weight, key=lambda t: (-weight[t], t))[:packing.QUERY_TERMS]
        asked = [known[t] for t in index.query[index.asks[i]:index.asks[i + 1]]]
        assert sorted(round(weight[t], 9) for t in asked) == sorted(round(weight[t], 9) for t in best)
