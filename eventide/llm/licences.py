"""Licence notices in documents, found by MinHash over overlapping windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import utf8

#: Names (SPDX identifiers) and wordings of the notices that are looked for.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either version "
                         "3 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]
SHINGLE_WORDS, MIN_CONTAINMENT = 5, 0.8
#: One hash per band.  A window has the greatest power of two of shingles that the
#: template fills, and windows start at every quarter of that.  They are compared
#: with the first and the last so many shingles of the template, of which one window
#: each covers 7/8 or more.  With 80 % of the shingles kept, the Jaccard similarity is
#: 0.7 / 1.3 = 0.54, and 16 bands miss it with a chance of (1 - 0.54) ** 16 = 0.000004.
BANDS = 16
WORDS_AT_ONCE = 1 << 19
FACTORS = np.array([int(xxhash.xxh64_intdigest(b"band %d" % i)) | 1 for i in range(BANDS)], np.uint64)
EDGES = b".,;:!?()[]{}\"'*#/"


def shingles(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE_WORDS`` words, lower-cased and without
    punctuation at their ends.  ``known`` caches the hashes of words."""
    codes = np.empty(len(words), np.uint64)
    for i, w in enumerate(words):
        code = known.get(w)
        if code is None:
            code = known[w] = xxhash.xxh64_intdigest(w.lower().strip(EDGES))
        codes[i] = code
    n = len(words) - SHINGLE_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        out = (out ^ codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class Finder:
    """The band table of all templates."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [n for n, _ in templates]
        self.ordered = [shingles(t.encode().split(), {}) for _, t in templates]
        self.prints = [np.unique(p) for p in self.ordered]
        if any(not len(p) for p in self.prints):
            raise ValueError(f"a template needs {SHINGLE_WORDS} words or more")

    def windows(self, all_shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(template, starts of windows that share a band with it)."""
        by_size: dict[int, list[int]] = {}
        for t, p in enumerate(self.ordered):
            by_size.setdefault(max(1, 1 << (len(p).bit_length() - 1)), []).append(t)
        hashed = [all_shingles * f for f in FACTORS]
        for size, members in by_size.items():
            step = max(1, size // 4)
            hits = [np.zeros(0, np.int64) for _ in members]
            for band, values in enumerate(hashed[:BANDS if size > 1 else 1]):
                least = np.minimum.reduceat(values, np.arange(0, len(values), step))
                width = 1
                while width * step < size:
                    least = np.minimum(least, np.concatenate([least[width:], np.full(min(width, len(least)), least.max())]))
                    width *= 2
                for k, t in enumerate(members):
                    own = self.ordered[t] * FACTORS[band]
                    for target in {int(own[:size].min()), int(own[-size:].min())}:
                        hits[k] = np.union1d(hits[k], np.flatnonzero(least == np.uint64(target)) * step)
            yield from zip(members, hits, strict=True)

    def find(self, all_shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, float, int]]:
        """(document, template, containment, word) of each notice.  ``starts`` and
        ``ends`` are the documents' ranges of shingles."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        if not len(all_shingles):
            return []
        for t, windows in self.windows(all_shingles):
            own = self.prints[t]
            for at in windows.tolist():
                first, last = np.searchsorted(ends, [at, at + 2 * len(own)], "right")
                for doc in range(int(first), min(int(last), len(ends) - 1) + 1):
                    a, b = max(int(starts[doc]), at - len(own)), min(int(ends[doc]), at + 3 * len(own))
                    if a >= b:
                        continue
                    inside = np.isin(all_shingles[a:b], own)
                    share = len(np.unique(all_shingles[a:b][inside])) / len(own)
                    if share >= MIN_CONTAINMENT and share > best.get((doc, t), (0, 0))[0]:
                        best[doc, t] = share, a + int(inside.argmax()) - int(starts[doc])
        return [(doc, t, share, word) for (doc, t), (share, word) in sorted(best.items())]


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, licence, template, containment, word) for each document and template
    of which at least 80 % of the 5-word shingles stand together in the text.

    ``template`` is its place in ``templates`` and ``word`` the place of the first
    word found.  Whole texts are searched.  Null, empty and short texts have no
    rows; repeated rows are searched each on its own."""
    finder = Finder(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for b in batches:
            ids, texts, rows, at = b.column(0).to_pylist(), utf8(b.column(1)), [], 0
            while at < len(ids):
                first, parts, words = at, [], 0
                while at < len(ids) and words < WORDS_AT_ONCE:
                    if len(known) > 1 << 20:
                        known.clear()
                    split = texts[at].split()
                    parts.append(shingles(split, known))
                    words, at = words + len(split), at + 1
                ends = np.cumsum([len(p) for p in parts])
                rows += [(ids[first + d], finder.names[t], t, share, word) for d, t, share, word in
                         finder.find(np.concatenate(parts), ends - [len(p) for p in parts], ends)]
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             ["doc_id", "licence", "template", "containment", "word"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, licence string, template int, containment double, word long"))
