"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import saved, utf8
from eventide.llm.components import connected_components

SEED = 42
SEGMENT_BITS = 32


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of one text: a bit is set if it is set in over half of the
    XXH64 hashes of the word shingles, repeats included.  Words are what ASCII
    white space separates, with A-Z lower-cased.  A text with fewer words is one
    shingle; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(words) - k].tolist(), ends[k:].tolist()
    hashed, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        part = np.array([hashed(line[s:e], SEED) for s, e in
                         zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])], ">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) per row of ``docs``; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in utf8(b.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def _ball(value: Column) -> Column:
    """``value`` and every value with one bit of one segment flipped."""
    flips = [1 << (segment + bit) for segment in range(0, 64, SEGMENT_BITS) for bit in range(SEGMENT_BITS)]
    return F.array(value, *[value.bitwiseXOR(F.lit(f - (1 << 64) if f >> 63 else f)) for f in flips])


def hamming_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all ``node``s whose distinct ``fingerprint``s
    differ in at most ``max_bits`` (0 to 2) bits.

    Each fingerprint is posted in the index under itself and under every value
    in the Hamming ball of radius 1 of each of its segments.  Two fingerprints
    within two bits share a posting: the value half-way between them.  Ordinary
    multi-index hashing posts one side only and compares all pairs of a bucket;
    here a bucket holds at most 65 fingerprints, however many near copies the
    corpus has, and each is compared with one of them."""
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    me = F.struct("node", "fingerprint")
    posted = prints.select("node", "fingerprint", F.explode(_ball(F.col("fingerprint"))).alias("key"))
    centre = me if max_bits == 2 else F.when(F.col("fingerprint") == F.col("key"), me)
    return (posted.withColumn("hit", F.min(centre).over(Window.partitionBy("key")))
            .where((F.col("hit.node") != F.col("node"))
                   & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hit.fingerprint"))) <= max_bits))
            .select(F.col("node").alias("a"), F.col("hit.node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``: documents whose
    fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the least doc_id reachable by links.

    Copies collapse to one fingerprint before any link is sought.  Repeated rows
    are returned as often as they occur; rows with a null id keep a null
    component unless they share a fingerprint with others; an empty table gives
    an empty result."""
    prints = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = connected_components(hamming_links(nodes.where("node is not null"), max_bits), "a", "b")
    classes = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_fingerprint(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with the document of the least doc_id of each near-duplicate
    group; columns are kept as they are.  Of repeated rows with one doc_id, one
    stays; rows without an id are dropped only if a group holds their text."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    extra = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("extra_id")).distinct()
    return (docs.join(extra, docs["doc_id"] == extra["extra_id"], "left_anti"))
