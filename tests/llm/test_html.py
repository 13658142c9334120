"""Articles whose ends are short blocks after something else, and weights from marked
pages.  The pages are made up for the tests."""

import pytest

from eventide.llm import html

STORY = "some words of the story " * 40
PAGES = {f"https://a.example/{i}": (
    f"<html><body><nav>{'menu ' * 9}</nav><div class=ad>buy {i}</div><article><h1>T{i}</h1><p>{STORY}</p><p>End {i}.</p></article>"
    f"<div><p>more {i}</p></div><footer>(c)</footer>") for i in range(30)}


@pytest.fixture(scope="module")
def weights(spark):
    rows = [(i, url, page, "x") for i, (url, page) in enumerate(PAGES.items())]
    return html.fit_weights(spark.createDataFrame(rows + rows[:9] * 3, "page_id long, url string, html string, text string"))


@pytest.mark.parametrize("outer", ["<article>{}</article>", "<div class=post>{}</div>", "{}", "<table><tr><td>{}</td></tr></table>"])
@pytest.mark.parametrize("between, text", [
    ("<div class=ad>buy now</div>", ""), ("<aside>see also</aside>", ""), ("<form><input>send</form>", ""), ("<script>x()</script>", ""),
    ("<ul><li>one<li>two<li>three</ul>", "one two three"), ("<figure><img src=a><figcaption>A view</figcaption></figure>", "A view"),
    ("<table><tr><td>1<td>2<tr><td>3<td>4</table>", "1 2 3 4"), ("<section><h2>Last</h2></section>", "Last")])
def test_short_last_paragraph_belongs_to_the_article(weights, outer, between, text):
    page = "<body><nav>home</nav>" + outer.format(f"<p>{STORY}</p>{between}<p>The end.</p>") + "<footer>(c)</footer>"
    assert html.main_text(page, weights) == " ".join(f"{STORY} {text} The end.".split())


def test_extract_keeps_every_page(spark, weights):
    rows = [(1, "u", PAGES["https://a.example/3"]), (1, "u", PAGES["https://a.example/3"]), (2, None, None), (None, "v", ""), (3, "w", "<p>"),
            (4, "x", "<p>" + "long text " * 300_000)]
    pages = spark.createDataFrame([(*r, "x", 0) for r in rows], "page_id long, url string, html string, text string, n_chars int")
    got = html.extract(pages, weights).collect()
    want = " ".join(f"T3 {STORY} End 3.".split())
    assert sorted((str(r["page_id"]), r["n_chars"]) for r in got) == sorted(
        [("1", len(want)), ("1", len(want)), ("2", 0), ("None", 0), ("3", 0), ("4", 2_999_999)])
    assert {r["text"] for r in got if r["page_id"] == 1} == {want}


def test_no_marked_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert html.fit_weights(none) == html.Weights()
    assert html.extract(none, html.Weights()).count() == 0
