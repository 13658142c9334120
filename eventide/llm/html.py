"""Main text of web pages as the best-scoring contiguous region."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import utf8

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:script|style|noscript|template|textarea|svg)\b.*?(?:</(?:script|style|noscript|template|textarea|svg)\s*>|\Z)"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements that never hold article text.
OUTSIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "iframe", "object"}
#: Words in class, id or role that often name such elements, but also wrappers around
#: an article ("has-sidebar").
OUTSIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies",
    "consent", "gdpr", "notice", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "signup", "login",
    "comment", "comments", "disqus", "replies", "respond", "sidebar", "widget", "related", "recommended", "share",
    "sharing", "social", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager",
    "footer", "masthead", "search", "toolbar", "complementary", "contentinfo"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: A region inside an element with such a name counts for this share of its score.
DOUBT = 1 / 8
#: Elements that hold paragraphs, among them a whole article.
HOLDS_PARAGRAPHS = {"article", "main", "section", "div", "td", "center", "body"}
#: Start tags that end an open paragraph.
ENDS_P = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main",
          "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
#: Start tags that end an open element before them, and the elements they don't look beyond.
ENDS_BEFORE = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu"})), **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})), "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(["tbody", "thead", "tfoot"], ({"tbody", "thead", "tfoot", "caption"}, {"table"}))}
#: Elements of tables; an end tag inside a cell ends nothing outside it, unless it is one of these.
CELLS = {"table", "td", "th", "caption"}
TABLE = {"table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption"}
#: What a head holds; any other start tag ends it.
IN_HEAD = {"title", "meta", "link", "base", "basefont", "bgsound"}
#: Elements by which a page marks its own article: what makes it a labelled page.
MARKS = {"article", "main"}


@dataclass
class Weights:
    """A word scores 1; a tag scores minus ``scale`` times the share of its kind
    that labelled pages have outside the article."""
    outside: dict[str, float] = field(default_factory=dict)
    scale: float = 16.0

    def tag(self, name: str) -> float:
        return -self.scale * self.outside.get(name, 0.2)


class _Open:
    """The open elements of a page: (name, whether it is set apart from what is around
    it, the tokens that its text goes to, or None for text that is left out)."""

    def __init__(self, top: list):
        self.stack: list[tuple[str, bool, list | None]] = [("", False, top)]
        self.count: Counter[str] = Counter()

    def push(self, name: str, apart: bool, into: list | None) -> None:
        self.stack.append((name, apart, into))
        self.count[name] += 1

    def close(self, names: set[str], beyond: set[str], inline: bool = False) -> bool:
        """End the innermost open element of ``names`` with all that is inside it, and
        say whether it was set apart.  Elements of ``beyond`` (for inline elements, all
        blocks) hide what is around them."""
        if any(self.count[n] for n in names):
            for at in range(len(self.stack) - 1, 0, -1):
                name, apart, _ = self.stack[at]
                if name in names:
                    self.count.subtract(x[0] for x in self.stack[at:])
                    del self.stack[at:]
                    return apart
                if name in beyond or inline and name not in INLINE:
                    break
        return False


def regions(page: str) -> list[tuple[int, list[tuple[str, str]]]]:
    """(depth, tokens) of the page, and of each element whose name casts doubt on it;
    ``depth`` counts such elements around the tokens.

    Tokens are (tag, text) in page order: a tag such as ``p`` or ``/p`` with empty text,
    or an empty tag with the text between tags.  Elements that never hold article text,
    and those with tokens of their own, are the single tag ``outside``.  An element ends
    where HTML ends it: at its end tag, at a start tag that implies it, or with the
    element around it."""
    found: list[tuple[int, list[tuple[str, str]]]] = [(0, [])]
    depth_of = {id(found[0][1]): 0}
    opened, at = _Open(found[0][1]), 0
    for m in TOKEN.finditer(page):
        into = opened.stack[-1][2]
        if into is not None and m.start() > at:
            into.append(("", page[at:m.start()]))
        at = m.end()
        if m[2] is None:
            continue
        name, apart = m[2].lower(), False
        if m[1]:
            apart = opened.close({name}, {"table"} if name in TABLE else CELLS, name in INLINE)
        else:
            if name not in IN_HEAD:
                opened.close({"head"}, set())
            if name in ENDS_P:
                opened.close({"p"}, CELLS)
            if name in ENDS_BEFORE:
                opened.close(*ENDS_BEFORE[name])
        into = opened.stack[-1][2]
        if not m[1] and name not in VOID and name not in ("html", "body"):
            own = into
            if name not in MARKS and into is not None:
                words = {w for x in NAMED.findall(m[3]) for w in re.split(r"[^a-z]+", x.lower())} if "=" in m[3] else set()
                before = not any(opened.count[x] for x in MARKS)
                if name in OUTSIDE or before and name == "header":
                    apart, own = True, None
                elif not OUTSIDE_NAMES.isdisjoint(words) or before and "header" in words:
                    apart, own = True, []
                    depth_of[id(own)] = depth_of[id(into)] + 1
                    found.append((depth_of[id(own)], own))
            opened.push(name, apart, own)
            if apart:
                into.append(("outside", ""))
        if into is not None and not apart:
            into.append((m[1] + name, ""))
    into = opened.stack[-1][2]
    if into is not None and at < len(page):
        into.append(("", page[at:]))
    return found


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the greatest sum; the first and
    shortest of equals; empty if no sum is positive."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, s in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += s
        if total > best:
            best, found = total, (start, i + 1)
    return found


def enclosing(parts: list[tuple[str, str]], start: int, end: int) -> tuple[int, int]:
    """Start and end of the smallest element that holds paragraphs and all of the given
    region; the whole page if there is none."""
    opened: list[tuple[str, int]] = []
    for at, (tag, _) in enumerate(parts):
        if tag in HOLDS_PARAGRAPHS:
            opened.append((tag, at))
        elif tag[:1] == "/" and any(name == tag[1:] for name, _ in opened):
            while opened:
                name, begin = opened.pop()
                if begin <= start and end <= at + 1:
                    return begin, at + 1
                if name == tag[1:]:
                    break
    return next(((begin, len(parts)) for _, begin in reversed(opened) if begin <= start), (0, len(parts)))


def main_text(page: str, weights: Weights) -> str:
    """The text of the element around the best region, so that short blocks at its ends,
    after an advert or a list, belong to it; what never is article text stays out.  Inline tags
    vanish, other tags part blocks, character references are decoded, and white space
    becomes one space."""
    best, region = 0.0, []
    for depth, parts in regions(page):
        scores = [weights.tag(tag) if tag else float(len(text.split())) for tag, text in parts]
        start, end = best_region(scores)
        score = sum(scores[start:end]) * DOUBT ** depth
        if score > best:
            best, region = score, parts[slice(*enclosing(parts, start, end))]
    out = [("" if tag.lstrip("/") in INLINE else " ") if tag else html.unescape(text) for tag, text in region]
    return " ".join("".join(out).split())


def _labelled(page: str) -> list[tuple[str, str, bool]]:
    """Tokens with whether they are inside the page's marked article, from the first
    region that has a mark."""
    depth, out, found = 0, [], regions(page)
    for tag, text in next((parts for _, parts in found if any(tag in MARKS for tag, _ in parts)), found[0][1]):
        if tag.lstrip("/") in MARKS:
            depth += -1 if tag[0] == "/" else 1
            out.append((tag, text, False))
        else:
            out.append((tag, text, depth > 0))
    return out


def fit_weights(pages: DataFrame, max_pages: int = 2000) -> Weights:
    """Weights from pages that mark their own article (``<article>``, ``<main>``).

    At most ``max_pages`` different pages are used, chosen by a hash of their text.  The
    scale is the one whose regions agree best with the marks.  Without such pages
    the defaults of ``Weights`` hold."""
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).select(F.xxhash64("html").alias("key"), "html")
    last = marked.select("key").distinct().orderBy("key").limit(max_pages).agg(F.max("key")).first()[0]
    if last is None:
        return Weights()
    sample = marked.where(F.col("key") <= last).dropDuplicates(["key"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [(tag, 0 if inside else 1) for t in utf8(b.column(0)) for tag, _, inside in _labelled(t.decode()) if tag]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.int64())], ["tag", "out"])

    seen = (sample.select("html").mapInArrow(count, "tag string, out long").groupBy("tag")
            .agg(F.sum("out").alias("out"), F.count("*").alias("n")).collect())
    outside = {r["tag"]: (r["out"] + 0.01) / (r["n"] + 0.02) for r in seen}
    scales = [4.0, 16.0, 64.0, 256.0, 1024.0]

    def wrong(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lost = np.zeros(len(scales))
            for t in utf8(b.column(0)):
                parts = _labelled(t.decode())
                words = np.array([0 if tag else len(text.split()) for tag, text, _ in parts])
                inside = np.array([p[2] for p in parts], bool)
                for k, scale in enumerate(scales):
                    w = Weights(outside, scale)
                    start, end = best_region([w.tag(p[0]) if p[0] else float(n) for p, n in zip(parts, words, strict=True)])
                    taken = np.zeros(len(parts), bool)
                    taken[start:end] = True
                    lost[k] += words[taken != inside].sum()
            yield pa.RecordBatch.from_arrays([pa.array(range(len(scales)), pa.int32()), pa.array(lost)], ["k", "lost"])

    errors = {r["k"]: r["lost"] for r in sample.select("html").mapInArrow(wrong, "k int, lost double")
              .groupBy("k").agg(F.sum("lost").alias("lost")).collect()}
    return Weights(outside, scales[min(errors, key=lambda k: (errors[k], k))])


def extract(pages: DataFrame, weights: Weights) -> DataFrame:
    """(page_id, url, text, n_chars) per row of ``pages``; null or empty html, and
    pages without text, give an empty text.  Rows are independent of each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(t.decode(), weights) for t in utf8(b.column(2))]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return own.mapInArrow(run, "page_id long, url string, text string, n_chars long")
