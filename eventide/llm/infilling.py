"""Fill-in-the-middle training texts, cut at word boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Bytes of text cut at once; a longer text is cut alone.
BLOCK_BYTES = 16 << 20
#: No UTF-8 text holds this byte, so it can part units.
EDGE = b"\xff"


def cut(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The number of units n of each text, and its prefix, middle and suffix: the
    prefix ends after the smaller of ``first % (n+1)`` and ``second % (n+1)`` units, the
    middle after the larger.  A unit is a word with the white space before it; white
    space at the end of a text is a unit too."""
    parted = pc.replace_substring_regex(texts.cast(pa.large_binary()), rb"([^ \t-\r])([ \t-\r])", rb"\1" + EDGE + rb"\2")
    lists = pc.split_pattern(parted, EDGE)
    units, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    size = pc.list_value_length(lists).to_numpy().astype(np.int64)
    ordinal = np.arange(len(units)) - (np.cumsum(size) - size)[parent]
    n = np.where(pc.binary_length(texts).to_numpy() > 0, size, 0)  # an empty text is split into one empty unit
    ends = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    role = (ordinal >= ends[0][parent]).astype(int) + (ordinal >= ends[1][parent])
    pieces = []
    for r in range(3):
        own = role == r
        ends_at = np.concatenate([[0], np.cumsum(np.bincount(parent[own], minlength=len(texts)))])
        rebuilt = pa.LargeListArray.from_arrays(pa.array(ends_at, pa.int64()), units.filter(pa.array(own)))
        pieces.append(pc.binary_join(rebuilt, pa.scalar(b"", pa.large_binary())).cast(pa.large_string()))
    return n, pieces


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange ``percent`` of the texts so that a model learns to fill in their middle.

    Each text is cut at two word boundaries.  ``suffix_first`` percent of those texts
    become form ``spm`` (suffix, prefix, middle), the others ``psm`` (prefix, suffix,
    middle), each part behind its mark.  What is cut where follows from ``seed`` and the
    document's id, so a repeated task gives the same rows.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars and output,
    one row per row of ``docs``.  Null and empty texts, and texts that hold a mark, stay
    as they are (form ``plain``, null lengths).  A null id counts as an empty one;
    repeated rows give equal rows, and other columns aren't read."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i}") for i in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            ends = np.cumsum(pc.binary_length(whole.column(1)).to_numpy().astype(np.int64))
            at = 0
            while at < len(ends):
                stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_BYTES, "right")))
                yield rearrange(whole.slice(at, stop - at))
                at = stop

    def rearrange(b: pa.RecordBatch) -> pa.RecordBatch:
        texts = b.column(1).cast(pa.large_string())
        h = [b.column(2 + i).to_numpy() for i in range(4)]
        n, (prefix, middle, suffix) = cut(texts, h[0], h[1])
        marked = pc.match_substring_regex(texts, "|".join(MARKS)).to_numpy(zero_copy_only=False)
        plain = pa.array((n == 0) | marked | (h[2] % 100 >= percent))
        spm = pa.array(h[3] % 100 < suffix_first)
        p, s, m = (pa.scalar(x, pa.large_string()) for x in MARKS)
        none = pa.scalar("", pa.large_string())
        output = pc.if_else(plain, texts, pc.if_else(
            spm, pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, none),
            pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, none)))
        chars = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(x).cast(pa.int64())) for x in (prefix, middle)]
        return pa.RecordBatch.from_arrays(
            [b.column(0), pa.array(n, pa.int64()), pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")), *chars,
             output.cast(b.column(1).type)], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), *draws).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged."""
    p, s, m = MARKS
    lead = F.substr(F.substring_index(output, m, 1), F.lit(len(p) + 1))
    middle = F.substring_index(output, m, -1)
    spm = F.concat(F.substring_index(lead, p, -1), middle, F.substring_index(lead, p, 1))
    psm = F.concat(F.substring_index(lead, s, 1), middle, F.substring_index(lead, s, -1))
    return F.when(form == "plain", output).when(form == "spm", spm).otherwise(psm)
