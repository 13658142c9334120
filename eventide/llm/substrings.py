"""Exact removal of text that repeats across documents, byte for byte."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.llm.common import free_shuffles, input_bytes, saved, utf8

#: Bytes of a repeated window, and of the piece of it that is its first digit.
DEPTH, PIECE = 50, 24
#: Text bytes that are handled at once, and whose suffixes meet in one group.  Each block
#: sends a row to each group, so both are as large as a task's memory allows.
BLOCK_BYTES, GROUP_BYTES = 4 << 20, 16 << 20
AT_ONCE = 1 << 17
ASK = "bucket long, block long, key binary, first binary, run binary, marks binary"
ANSWER = "block long, key binary, first binary, several binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Suffixes:
    """The windows of the texts of one block, in runs of neighbours that share their
    least-hashed piece (``start``, ``count``, ``piece``, and the text's number, ``text``).  Equal
    windows have equal pieces, in whatever document they stand, and a text has about one
    run for 14 bytes.  Places count from the first text's start; no window crosses texts.
    Only texts with an id (``ids``) that hold a window take part."""

    def __init__(self, ids: list[int | None], texts: list[bytes]):
        chosen = [i for i, t in enumerate(texts) if ids[i] is not None and len(t) >= DEPTH]
        raw = np.frombuffer(b"".join([texts[i] for i in chosen]), np.uint8)
        self.number, self.ids = np.array(chosen, np.int64), np.array([ids[i] for i in chosen], np.int64)
        self.end = np.cumsum([len(texts[i]) for i in chosen], dtype=np.int64)
        self.begin = np.concatenate([[0], self.end[:-1]])[:len(chosen)]
        self.words = np.zeros(max(0, len(raw) - 7), np.uint64)
        cuts = [0]
        for begin, end in zip(self.begin.tolist(), self.end.tolist(), strict=True):
            if end - cuts[-1] > AT_ONCE:
                cuts += range(begin, end, AT_ONCE)
        found = []
        for at, stop in zip(cuts, [*cuts[1:], len(raw)], strict=True):
            word = raw[at:stop + DEPTH - 1].astype(np.uint64)
            if at == stop or len(word) < DEPTH:
                continue
            for n in (1, 2, 4):  # the eight bytes from each place on
                word = word[:-n] | word[n:] << np.uint64(8 * n)
            self.words[at:at + len(word)] = word
            piece = _mix(word[:-16].copy())
            piece = _mix(piece * np.uint64(3) + word[8:-8])
            least = _mix(piece * np.uint64(5) + word[16:])
            span, width = DEPTH - PIECE + 1, 1
            while 2 * width <= span:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            if span > width:
                least = np.minimum(least[:width - span], least[span - width:])
            new = np.concatenate([[True], least[1:] != least[:-1]])
            first, last = np.searchsorted(self.begin, [at, at + len(new)])
            new[self.begin[first:last] - at] = True
            start = np.flatnonzero(new)
            found.append((start + at, np.diff(start, append=len(least)), least[start]))
        nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        start, count, piece = (np.concatenate(x) for x in zip(nothing, *found, strict=True))
        text = np.searchsorted(self.end, start, "right")
        count = np.minimum(count, self.end[text] - DEPTH + 1 - start)
        inside = count > 0
        self.start, self.count, self.piece, self.text = start[inside], count[inside], piece[inside], text[inside]

    def windows(self, start: np.ndarray) -> np.ndarray:
        """Hashes of the windows at ``start``."""
        out = np.full(len(start), DEPTH, np.uint64)
        for at in (*range(0, DEPTH - 7, 8), DEPTH - 8):
            out = _mix(out * np.uint64(7) + self.words[start + at])
        return out

    def whole_runs(self) -> np.ndarray:
        """Hashes of all bytes of each run: its length, and its first and last window, which
        cover it.  They don't cover a run of more than ``DEPTH + 1`` windows, which periodic
        text has; its hash is 0."""
        ends = _mix(self.windows(self.start) * np.uint64(3) + self.windows(self.start + self.count - 1))
        return np.where(self.count > DEPTH + 1, np.uint64(0), _mix(ends * np.uint64(5) + self.count.astype(np.uint64)))


def _groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts ``key``, and where each of its values starts in it."""
    order = np.argsort(key)
    ordered = key[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(key)])


def _questions(block: int, buckets: int, docs: np.ndarray, key: np.ndarray, run: np.ndarray | None) -> list[tuple]:
    """Rows of ``ASK`` for the suffixes of one block: for each ``key``, the least
    document that has it, its least run (if runs matter), and two marks: that several
    documents have it, and that several runs do.  Runs that no hash covers (0) count as
    several, so that their windows are compared.  However often a block has a key, it
    asks once."""
    if not len(key):
        return []
    order, at = _groups(key)
    key, docs = key[order][at], docs[order]
    first = np.minimum.reduceat(docs, at)
    marks = (np.maximum.reduceat(docs, at) > first).astype(np.uint8)
    if run is not None:
        run = run[order]
        least = np.minimum.reduceat(run, at)
        marks |= ((np.maximum.reduceat(run, at) > least) | (least == 0)).astype(np.uint8) << 1
    bucket = (key >> np.uint64(20)) % np.uint64(buckets)
    order = np.lexsort((first, bucket))  # equal ids in a row compress to almost nothing
    at = np.flatnonzero(np.diff(bucket[order])) + 1
    return [(int(bucket[own[0]]), block, key[own].tobytes(), _pack(first[own]),
             b"" if run is None else least[own].tobytes(), marks[own].tobytes()) for own in np.split(order, at)]


def _pack(docs: np.ndarray) -> bytes:
    """Document ids in 4 bytes each if all fit, else in 8."""
    return (docs.astype(np.uint32) if docs.min() >= 0 and docs.max() < 1 << 32 else docs).tobytes()


def _unpack(rows: list[bytes], sizes: list[int]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(
        np.frombuffer(r, np.uint32 if len(r) == 4 * n else np.int64).astype(np.int64) for r, n in zip(rows, sizes, strict=True))])


def _answers(part: pd.DataFrame) -> pd.DataFrame:
    """Rows of ``ANSWER``: for the keys of each block that stand in two documents or
    more, the least document, and whether their runs differ.  A block does not hear of
    keys that only its own least document has there, unless runs differ."""
    sizes = [len(k) // 8 for k in part["key"]]
    key, run = (np.frombuffer(b"".join(part[c]), np.uint64) for c in ("key", "run"))
    first, own_marks = _unpack(part["first"], sizes), np.frombuffer(b"".join(part["marks"]), np.uint8)
    order, at = _groups(key)
    size = np.diff(at, append=len(key))

    def spread(f: np.ufunc, x: np.ndarray) -> np.ndarray:
        out = np.empty_like(x)
        out[order] = np.repeat(f.reduceat(x[order], at), size)
        return out

    least, marks = spread(np.minimum, first), spread(np.bitwise_or, own_marks)
    shared = (marks & 1 > 0) | (least < spread(np.maximum, first))
    several = marks & 2 > 0
    if len(run):
        several |= spread(np.minimum, run) < spread(np.maximum, run)
    shared &= several | (first > least) | (own_marks & 1 > 0)
    ends = np.cumsum(sizes)
    rows = []
    for block, a, b in zip(part["block"], [0, *ends[:-1]], ends, strict=True):
        own = shared[a:b]
        if own.any():
            rows.append((block, key[a:b][own].tobytes(), _pack(least[a:b][own]), several[a:b][own].tobytes()))
    return pd.DataFrame(rows, columns=["block", "key", "first", "several"])


class Found:
    """The answers for one block."""

    def __init__(self, rows: list[dict] | None):
        rows = rows or []
        self.key = np.frombuffer(b"".join(r["key"] for r in rows), np.uint64)
        order = np.argsort(self.key)
        self.key = np.append(self.key[order], np.uint64(0))
        self.first = np.append(_unpack([r["first"] for r in rows], [len(r["key"]) // 8 for r in rows])[order], 0)
        self.several = np.append(np.frombuffer(b"".join(r["several"] for r in rows), bool)[order], False)

    def look_up(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(known, least document, whether runs differ) of each key."""
        at = np.searchsorted(self.key[:-1], key)
        return (self.key[at] == key) & (at < len(self.key) - 1), self.first[at], self.several[at]


def _edge_windows(block: Suffixes, pieces: Found) -> tuple[np.ndarray, np.ndarray]:
    """Starts, and numbers of the texts, of the windows whose piece is shared by documents
    with other runs."""
    known, _, several = pieces.look_up(block.piece)
    chosen = np.flatnonzero(known & several)
    count = block.count[chosen]
    return np.repeat(block.start[chosen] - np.cumsum(count) + count, count) + np.arange(count.sum()), np.repeat(block.text[chosen], count)


def _repeated(ids: list[int | None], texts: list[bytes], pieces: Found, windows: Found) -> list[list[tuple[int, int]]]:
    """For each of a block's texts, its maximal ranges that stand in a document with a
    smaller id."""
    block, spans = Suffixes(ids, texts), [[] for _ in texts]
    known, first, several = pieces.look_up(block.piece)
    whole = known & ~several & (first < block.ids[block.text])
    edge, text = _edge_windows(block, pieces)
    known, first, _ = windows.look_up(block.windows(edge))
    own = known & (first < block.ids[text])
    start = np.concatenate([block.start[whole], edge[own]])
    end = np.concatenate([block.start[whole] + block.count[whole] - 1, edge[own]]) + DEPTH
    text = np.concatenate([block.text[whole], text[own]])
    order = np.argsort(start)
    start, end, text = start[order], np.maximum.accumulate(end[order]), text[order]
    new = np.flatnonzero(np.concatenate([[True], (start[1:] > end[:-1]) | (text[1:] != text[:-1])])[:len(start)])
    start, end, text = start[new], end[np.append(new[1:], len(end))[:len(new)] - 1], text[new]
    begin = block.begin[text]
    for i, a, b in zip(block.number[text].tolist(), (start - begin).tolist(), (end - begin).tolist(), strict=True):
        spans[i].append((a, b))
    return spans


def _in_blocks(docs: DataFrame) -> DataFrame:
    """(block, docs): rows of ``docs`` with about ``BLOCK_BYTES`` of text, longer
    documents alone, as one compressed Arrow stream."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            size = np.cumsum([len(t) for t in utf8(b.column("text"))], dtype=np.int64)
            cut = np.flatnonzero(np.diff(size // BLOCK_BYTES, prepend=-1)).tolist()
            blocks = []
            for start, end in zip(cut, [*cut[1:], b.num_rows], strict=True):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, b.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(b.slice(start, end - start))
                blocks.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65 for _ in blocks], pa.int64()),
                                              pa.array(blocks, pa.binary())], ["block", "docs"])

    return docs.mapInArrow(run, "block long, docs binary")


def _read(blocks: pa.Array) -> Iterator[tuple[pa.RecordBatch, list, list[bytes]]]:
    """(rows, ids, texts) of each block."""
    for block in blocks:
        rows = pa.ipc.open_stream(block.as_buffer()).read_next_batch()
        yield rows, rows.column("doc_id").cast(pa.int64()).to_pylist(), utf8(rows.column("text"))


def remove_repeats(docs: DataFrame, finish: Callable[[pa.RecordBatch, list[list[tuple[int, int]]]], pa.RecordBatch],
                   schema: str | StructType) -> DataFrame:
    """``finish`` applied to the rows of ``docs``, in blocks, each with the maximal byte
    ranges covered by ``DEPTH``-byte strings that also start in a document with a smaller id.

    A radix sort of all suffixes, most significant digit first and no deeper than a
    window.  A digit is sorted only where the digit before left a group of two
    documents or more:

    1. The first digit is a window's least-hashed piece; most text ends here.  Inside a
       repeated passage, all documents that have the piece have the same run of windows
       around it, which settles the run.
    2. Elsewhere, which is at the ends of passages and in long periodic text, the second
       digit is all of the window.

    Blocks of documents send each key once, packed, to the group that sorts it, and get
    back the least document that has it.  So a passage that a third of all documents
    share is a few bytes for each block and is never gathered document by document."""
    buckets = max(1, input_bytes(docs) // GROUP_BYTES)
    blocks = saved(_in_blocks(docs), "blocks")
    names = [c.split()[0] for c in ASK.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64() if i < 2 else pa.binary())
                                           for i in range(len(names))], names)

    def first_digit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block, (_, ids, texts) in zip(b.column(0).to_pylist(), _read(b.column(1)), strict=True):
                own = Suffixes(ids, texts)
                if len(own.piece):
                    yield packed(_questions(block, buckets, own.ids[own.text], own.piece, own.whole_runs()))

    def second_digit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block, (_, ids, texts), known in zip(b.column(0).to_pylist(), _read(b.column(1)), b.column(2).to_pylist(),
                                                     strict=True):
                own = Suffixes(ids, texts)
                edge, text = _edge_windows(own, Found(known))
                if len(edge):
                    yield packed(_questions(block, buckets, own.ids[text], own.windows(edge), None))

    def answered(questions: DataFrame, name: str) -> DataFrame:
        out = saved(questions.groupBy("bucket").applyInPandas(_answers, ANSWER), f"{name}-by-bucket")
        free_shuffles(docs.sparkSession)
        return out.groupBy("block").agg(F.collect_list(F.struct("key", "first", "several")).alias(name))

    pieces = answered(blocks.mapInArrow(first_digit, ASK), "pieces")
    known = blocks.join(pieces, "block").select("block", "docs", "pieces")
    windows = answered(known.mapInArrow(second_digit, ASK), "windows")

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for (rows, ids, texts), p, w in zip(_read(b.column(0)), b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True):
                yield finish(rows, _repeated(ids, texts, Found(p), Found(w)))

    return (blocks.join(pieces, "block", "left").join(windows, "block", "left")
            .select("docs", "pieces", "windows").mapInArrow(last, schema))


def _remaining(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for s in spans for x in s), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _whole_characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` without the parts of characters at their ends."""
    out = []
    for start, end in spans:
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while start < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        if start < end:
            out.append((start, end))
    return out


def removal_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) per row of ``docs``: what
    removing the repeated bytes leaves.  A null text counts as empty.  Rows with one
    doc_id are one document and keep their text against each other; rows without an
    id neither lose text nor make others lose any.  An empty table gives no rows."""
    def report(rows: pa.RecordBatch, spans: list[list[tuple[int, int]]]) -> pa.RecordBatch:
        texts = utf8(rows.column("text"))
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
             pa.array([sum(e - s for s, e in x) for x in spans], pa.int64()), pa.array([len(x) for x in spans], pa.int64()),
             pa.array([hashlib.sha256(_remaining(t, x)).hexdigest() for t, x in zip(texts, spans, strict=True)])],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return remove_repeats(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), report,
                          "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated bytes cut out of ``text``, characters left whole, and
    ``n_chars``, if there is one, counted anew.  All rows and columns stay."""
    def cut(rows: pa.RecordBatch, spans: list[list[tuple[int, int]]]) -> pa.RecordBatch:
        fields = dict(zip(rows.schema.names, rows.columns, strict=True))
        texts = [_remaining(t, _whole_characters(t, x)).decode() for t, x in zip(utf8(fields["text"]), spans, strict=True)]
        if "n_chars" in fields:
            fields["n_chars"] = pa.array([len(t) for t in texts], pa.int64()).cast(fields["n_chars"].type)
        fields["text"] = pa.array([t if old.is_valid else None for t, old in zip(texts, fields["text"], strict=True)], pa.string())
        return pa.RecordBatch.from_arrays(list(fields.values()), list(fields))

    return remove_repeats(docs, cut, docs.schema)
