"""Main text of odd pages, made up here."""

from __future__ import annotations

import pytest

from weekcast.llm import wrappers


def alone(html: str) -> str:
    return wrappers.article_text(html, None)


@pytest.mark.parametrize("html,text", [
    ("<article><p>Before <a title=it's href=x>the</a> link</p><p>after, it's fine</p></article>", "Before the link after, it's fine"),
    ("<article><p>A <a title='a > b' alt=\"c > d\">b</a> c</p></article>", "A b c"),
    ("<article><p>x <a title=\"open>y</a> z</p></article>", "x y z"),
    ("<article><p>Mass energy <math><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup>"
     "<annotation encoding=tex>E=mc^2</annotation></math> holds</p></article>", "Mass energy E=mc2 holds"),
    ("<article><p>cut off <a href=", "cut off"),
])
def test_tags_and_formulas(html, text):
    assert alone(html) == text


def test_deeply_nested_elements(spark):
    deep = "<article><p>first</p>" + "<div><b>" * 10_000 + "inner <i>text</i><p>next" + "</b></div>" * 10_000 + "<p>last</p></article><nav>menu</nav>"
    pages = spark.createDataFrame([(k, "http://deep.example/", f"{deep}<p>{k}</p>") for k in range(3)], "page_id long, url string, html string")
    assert {r.article for r in wrappers.with_article(pages).collect()} == {"first inner text next last"}
    assert wrappers.with_article(pages.limit(0)).count() == 0


def test_constant_headings_stay_before_text_of_the_article(spark):
    body = lambda k: (f"<article><h1>Title {k}</h1><h2>Summary</h2><p>In short, {k} things happened today in town.</p>"
                      f"<div class=box><h3>Good to know</h3><p>We print on Mondays.</p></div>"
                      f"<h2>Sources</h2><p>Seen by {k} people who were there.</p></article>")
    pages = spark.createDataFrame([(k, f"http://news.example/{k}", body(k)) for k in range(4)], "page_id long, url string, html string")
    for r in wrappers.with_article(pages).collect():
        k = r.page_id
        assert r.article == f"Title {k} Summary In short, {k} things happened today in town. Sources Seen by {k} people who were there."
