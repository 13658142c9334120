"""Training sequences packed with lexically related documents."""

from __future__ import annotations

import json
import math
import os
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import input_bytes, saved, utf8

END_OF_DOCUMENT = 1
#: Text bytes of one shard of the index; bounds the memory of a task.
SHARD_BYTES = 8 << 20
#: A seed asks the index with this many of its most telling terms.  That bounds the work
#: of a query, not what is packed.
QUERY_TERMS = 32
#: Terms are counted over the corpus in a table of this many cells, which they share by hash.
CELLS = 1 << 18
#: Between words, the last but one character of white space.  No token goes on after it.
#: The separators 1C to 1F are white space in Python but not in the vocabulary's pattern.
RUN_END = re.compile(r"[^\S\x1c-\x1f](?=[^\S\x1c-\x1f][\S\x1c-\x1f])")
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def tokenize(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids): the token ids of each whole text and an end mark, as
    little-endian 16-bit numbers.  ``tokenizer_file`` is a ``tokenizers`` JSON
    file; its folder must exist on every executor.  The vocabulary's rank file
    beside it (``.tiktoken``) gives the same ids several times faster and is used
    where it exists."""
    def encoder() -> Callable[[str], bytes]:
        @cache
        def whole() -> Any:
            from tokenizers import Tokenizer
            return Tokenizer.from_file(tokenizer_file)

        exact = lambda text: np.array(whole().encode(text, add_special_tokens=False).ids, "<u2").tobytes()
        ranks_file = os.path.splitext(tokenizer_file)[0] + ".tiktoken"
        if not os.path.exists(ranks_file):
            return exact
        import base64

        import tiktoken
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        with open(tokenizer_file, encoding="utf-8") as f:
            special = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
        # The vocabulary's own pattern also has \s+(?!\S), which makes matching much slower.  Texts
        # cut at RUN_END don't need it.
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
        ranked = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)

        def fast(text: str) -> bytes:
            cuts = [0, *(m.end() for m in RUN_END.finditer(text)), len(text)]
            return b"".join(ranked.encode_to_numpy(text[a:z], disallowed_special=()).astype("<u2").tobytes()
                            for a, z in pairwise(cuts))

        return lambda text: exact(text) if any(t in text for t in special) else fast(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(), np.array([END_OF_DOCUMENT], "<u2").tobytes()
        for b in batches:
            ids = [encode(t.decode()) + end for t in utf8(b.column(1))]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, ids binary"))


def terms_of(ids: np.ndarray) -> np.ndarray:
    """The terms of a document: its pairs of neighbouring tokens, repeats included."""
    return ids[:-1].astype(np.int64) << 16 | ids[1:]


def cell(terms: np.ndarray) -> np.ndarray:
    """Each term's cell in the table of counts."""
    return (terms.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)


def distinct(cells: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Each of ``cells`` once, in no order.  ``place`` is any table of ``CELLS`` numbers, which
    is written over; that takes less time than sorting."""
    at = np.arange(len(cells), dtype=place.dtype)
    place[cells] = at
    return cells[place[cells] == at]


@dataclass(frozen=True)
class Corpus:
    """Statistics of all documents: their number, their mean tokens, and in how many of them
    the terms of each cell occur."""
    documents: int
    mean_tokens: float
    in_documents: np.ndarray

    def idf(self, terms: np.ndarray) -> np.ndarray:
        n = np.minimum(self.in_documents[cell(terms)], self.documents)
        return np.log1p((self.documents - n + 0.5) / (n + 0.5))

    def home(self, ids: np.ndarray, key: int, shard_tokens: int) -> int:
        """A number that documents with rare terms in common are likely to share: one of its
        terms, drawn by weight in the same way for every document.  If the term's documents
        are too many for a shard, ``key`` spreads them over several."""
        cells = cell(terms_of(ids))
        if len(cells) > 256:  # an eighth of the terms, the same ones everywhere, draws as well
            cells = cells[cells & 7 == 0]
        n = self.in_documents[cells]
        cells, n = cells[n > 1], n[n > 1]
        if not len(cells):
            return key
        draw = (cells * 0x5851F42D4C957F2D + 1442695040888963407 & (1 << 62) - 1) / (1 << 62)
        weight = np.log1p(self.documents / n) ** 4
        best = int(np.argmin(-np.log(draw + 1e-18) / weight))
        parts = math.ceil(4 * int(n[best]) * self.mean_tokens / shard_tokens)
        return int(cells[best]) << 24 | key % parts


def survey(tokens: DataFrame) -> Corpus:
    """Count documents, tokens and terms over all of ``tokens`` (doc_id, ids)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, place = np.zeros(CELLS, np.int64), np.zeros(CELLS, np.int32)
        for b in batches:
            for x in b.column(1).to_pylist():
                seen[distinct(cell(terms_of(np.frombuffer(x, "<u2"))), place)] += 1
        cells = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(seen[cells])], ["cell", "n"])

    size = tokens.agg(F.count("*").alias("n"), F.sum(F.octet_length("ids") / 2).alias("tokens")).first()
    table = np.zeros(CELLS, np.int64)
    found = tokens.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table[found["cell"].to_numpy()] = found["n"].to_numpy()
    return Corpus(size["n"], (size["tokens"] or 0) / max(size["n"], 1), table)


class Index:
    """BM25 over the terms of the documents of one shard, weighted as in the whole corpus."""

    def __init__(self, docs: list[np.ndarray], corpus: Corpus, k1: float = 1.2, b: float = 0.75):
        size = np.array([len(d) for d in docs], np.float64)
        # One sort by (term, document) finds all distinct pairs and how often each occurs.
        pairs = np.concatenate([terms_of(d).astype(np.uint64) << np.uint64(32) | np.uint64(i) for i, d in enumerate(docs)])
        pairs.sort()
        at = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)])
        times = np.diff(at, append=len(pairs)).astype(np.float64)
        owner, terms = (pairs[at] & np.uint64(0xFFFFFFFF)).astype(np.int64), (pairs[at] >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])[:len(terms)])
        in_docs = np.diff(first, append=len(terms))
        weight = np.repeat(corpus.idf(terms[first]), in_docs) * times * (k1 + 1) / (
            times + (k1 * (1 - b + b * size / corpus.mean_tokens))[owner])
        self.owner, self.weight, self.start = owner, weight, np.append(first, len(terms))
        # Each document's query: its heaviest terms that other documents have too.
        shared = np.flatnonzero(np.repeat(in_docs > 1, in_docs) & (weight > 0))
        shared = shared[np.argsort(owner[shared].astype(np.uint16 if len(docs) <= 1 << 16 else np.int64), kind="stable")]
        ends = np.searchsorted(owner[shared], np.arange(len(docs) + 1))
        best = [shared[:0]]
        for own in (shared[a:z] for a, z in zip(ends[:-1], ends[1:], strict=True)):
            if len(own) > QUERY_TERMS:
                heavy = weight[own]
                own = own[heavy >= np.partition(heavy, -QUERY_TERMS)[-QUERY_TERMS]]
                own = own[np.argsort(-weight[own], kind="stable")[:QUERY_TERMS]]
            best.append(own)
        self.query = np.repeat(np.arange(len(first)), in_docs)[np.concatenate(best)]
        self.asks = np.cumsum([len(x) for x in best])

    def neighbours(self, doc: int, used: np.ndarray) -> np.ndarray:
        """The unused documents that share terms with ``doc``, best first."""
        terms = self.query[self.asks[doc]:self.asks[doc + 1]]
        if not len(terms):
            return terms
        at = np.concatenate([np.arange(self.start[t], self.start[t + 1]) for t in terms])
        found, where = np.unique(self.owner[at], return_inverse=True)
        score = np.bincount(where, self.weight[at]) * ~used[found]
        order = np.lexsort((found, -score))
        return found[order[score[order] > 0]]


def plan_order(docs: list[np.ndarray], window: int, corpus: Corpus) -> list[int]:
    """Documents in the order they are packed: a seed, then its unused neighbours
    until they fill the window, then the next unused seed."""
    index, used, order, filled = Index(docs, corpus), np.zeros(len(docs), bool), [], 0
    for seed in range(len(docs)):
        if used[seed]:
            continue
        used[seed] = True
        order.append(seed)
        filled = (filled + len(docs[seed])) % window
        for near in index.neighbours(seed, used):
            if filled + len(docs[near]) > window + window // 4:
                continue
            used[near] = True
            order.append(int(near))
            filled += len(docs[near])
            if filled >= window:
                break
        filled %= window
    return order


def sequence_ends(total: int, window: int) -> np.ndarray:
    """Where sequences end: full windows, then the rest cut at powers of two, so
    that no sequence needs padding."""
    ends = list(range(window, total + 1, window))
    at = total - total % window
    while at < total:
        at += 1 << ((total - at).bit_length() - 1)
        ends.append(at)
    return np.array(ends, np.int64)


def pack(docs: DataFrame, tokenizer_file: str, window: int = 2048, **columns: str) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens; one row per piece.

    Documents are dealt to shards of about equal size, those with rare terms in common
    likely to the same one; a large group of copies is spread over many.  In each shard a BM25
    index, with term weights of the whole corpus, finds for every seed document unused
    neighbours that fill the rest of its window.  Documents
    are cut where a window ends and go on in the next one, so only the last tokens
    of a shard form shorter sequences, with lengths of powers of two.

    Null and empty texts are packed as their end mark.  Repeated rows are packed
    as often as they occur.  An empty table gives no rows."""
    shards = max(1, -(-input_bytes(docs, columns.get("text_col", "text")) // SHARD_BYTES))

    def fill(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "ids"], ignore_index=True)
        ids = [np.frombuffer(x, "<u2") for x in part["ids"]]
        order = plan_order(ids, window, corpus)
        size = np.array([len(ids[i]) for i in order])
        begin = np.cumsum(size) - size
        ends = sequence_ends(int(size.sum()), window)
        cuts = np.union1d(begin, np.concatenate([[0], ends]))
        lengths, cuts = np.diff(cuts), cuts[:-1]
        doc = np.searchsorted(begin, cuts, "right") - 1
        seq = np.searchsorted(ends, cuts, "right")
        start = cuts - begin[doc]
        owner = np.array(order)[doc]
        return pd.DataFrame({
            "doc_id": part["doc_id"].to_numpy()[owner], "start": start, "length": lengths,
            "ids_crc32": [zlib.crc32(ids[o][s:s + n].astype("<u4").tobytes())
                          for o, s, n in zip(owner, start, lengths)],
            "doc_tokens": size[doc], "sequence_id": (int(key[0]) << 40) + seq,
            "offset": cuts - np.concatenate([[0], ends])[seq]})

    tokens = saved(tokenize(docs, tokenizer_file, **columns), "tokens")
    corpus = survey(tokens)
    shard_tokens = max(1, int(corpus.documents * corpus.mean_tokens) // shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            homes = [corpus.home(np.frombuffer(x, "<u2"), zlib.crc32(f"{i}".encode()), shard_tokens)
                     for i, x in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True)]
            yield b.append_column("home", pa.array(homes, pa.int64()))

    dealt = tokens.mapInArrow(deal, "doc_id long, ids binary, home long").withColumn(
        "shard", F.pmod(F.xxhash64("home"), F.lit(shards))).drop("home")
    return dealt.groupBy("shard").applyInPandas(fill, PIECES)
