from __future__ import annotations

import html
import math
import re

import pytest

from newsloom.llm import queries
from newsloom.llm.main_text import composite_density, extract, extract_main_text
from newsloom.session import create_small_dataframe
from tests.llm.corpora import generate_text
from tests.tables import collect_rows

# All pages in this module are synthetic.
FIRST, SECOND, THIRD = (generate_text(n, 60) for n in range(3))
BODY_HTML = f"<p>{FIRST}</p><p>{SECOND}<p>Short.</p><p>{THIRD}</p>"
EXPECTED_TEXT = f"Title {FIRST} {SECOND} Short. {THIRD}"
LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><a href='/u'>reader</a><p>{generate_text(n, 150)}</p></div>"
    for n in range(5)
)
LAYOUTS = {
    "unmarked": f"<div>{LINKS_HTML}</div><div><h1>Title</h1>{BODY_HTML}</div><div><a>Legal</a> (c) <a>Contact</a></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td><h2>Title</h2>{BODY_HTML}<tr><td><a>Imprint</a> 2025</table>",
    "line breaks": f"<div>{LINKS_HTML}</div><div>Title<br>{FIRST}<br><br>{SECOND}<br>Short.<br>{THIRD}</div>",
    "headline apart": f"<div><h1>Title</h1><div><a>Share</a><a>Mail</a></div><div>{BODY_HTML}</div></div>{LINKS_HTML}",
    "split by an advert": (
        f"<main><h1>Title</h1><div class=part><p>{FIRST}<p>{SECOND}</div><div class='top-ad'>Buy</div>"
        f"<div class=part><p>Short.</div><div class=part><p>{THIRD}</div></main>"
    ),
    "long comments": (
        f"<header><h1>Site</h1></header><div id=cookieNotice>{generate_text(9, 80)}</div>"
        f"<article><header><h1>Title</h1></header><div>{BODY_HTML}</div>{LINKS_HTML}<form>Sign up<input></form>"
        f"<section class=comments>{COMMENTS_HTML}</section><footer>Filed</footer></article><aside>{generate_text(8, 300)}</aside>"
    ),
    "meaningless names": (
        f"<div class=k1>{LINKS_HTML}</div><div class=k2>{generate_text(7, 25)} <a>Accept</a></div><div class=k3>"
        f"<div class=k4><h1>Title</h1>{BODY_HTML}<div class=k5><a href=/buy>Buy this now</a></div></div>"
        f"<div class=k6><h3>More</h3>{LINKS_HTML}<p>{generate_text(6, 20)}</div></div>"
        f"<div class=k7>{f'<div><span>reader</span><p>{generate_text(5, 30)}</p><a>Reply</a></div>' * 6}</div><div>2025</div>"
    ),
    "live blog": (
        f"<nav>{LINKS_HTML}</nav><main><h1>Title</h1><article id=a><p>{FIRST}<p>{SECOND}</article>"
        f"<article id=b><p>Short.</article><article id=c><p>{THIRD}</article></main>"
    ),
    "lead outside the article": f"<h1>Title</h1><p>{FIRST}</p><article><p>{SECOND}<p>Short.<p>{THIRD}</article>{LINKS_HTML}",
    "header outside the article": f"<main><header><h1>Title</h1></header><article>{BODY_HTML}</article></main>",
    "box in the article": f"<article><h1>Title</h1><div>{BODY_HTML}</div><div>3 votes so far <a>Vote</a></div></article>",
    "inside a form": f"<form><div class='page has-sidebar'><nav>{LINKS_HTML}</nav><div><h1>Title</h1>{BODY_HTML}</div></form>",
}


def test_composite_density_matches_published_formula():
    base = math.log(200 / 180 * 20 + 0.25 * 200 + math.e)
    assert composite_density(200, 4, 20, 2, 0.25) == pytest.approx(
        200 / 4 * math.log(200 / 20 * 4 / 2, base)
    )
    assert composite_density(50, 5, 50, 5, 0.25) == 0


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract(
            f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body>"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "menu",
    ["", f"<nav>{LINKS_HTML}</nav>", f"<div>{LINKS_HTML}</div>"],
    ids=["none", "marked", "unmarked"],
)
@pytest.mark.parametrize("n_paragraphs", [11, 40])
@pytest.mark.parametrize(
    "layout",
    [
        "<div class=intro>{}</div><div class=story>{}</div>",
        "<main><div class=intro>{}</div><div class=story>{}</div></main>",
        "<div><div class=intro>{}</div></div><div><div class=story>{}</div><div><a>Print</a></div></div>",
    ],
)
def test_extracts_full_article_split_unevenly_across_containers(
    layout, n_paragraphs, menu
):
    paragraphs = [generate_text(n, 60) for n in range(n_paragraphs)]
    parts = (
        "".join(f"<p>{text}</p>" for text in part)
        for part in (paragraphs[:3], paragraphs[3:])
    )
    assert extract(menu + layout.format(*parts)) == " ".join(paragraphs)


def test_keeps_short_siblings_of_long_article():
    entries = [[FIRST], [generate_text(n, 60) for n in range(3, 7)], [SECOND, THIRD]]
    articles = "".join(
        f"<article id=e{n}><p>{'<p>'.join(entry)}</article>"
        for n, entry in enumerate(entries)
    )
    assert extract(f"<main>{articles}</main>") == " ".join(
        text for entry in entries for text in entry
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>un<b>bro</b>ken&nbsp;&amp;amp; &#x1F642;\n &lt;p&gt; 1 < 2",
            "unbroken &amp; 🙂 <p> 1 < 2",
        ),
        (
            "<P title='a > b'>kept<SCRIPT>if (a</b>) '</p>'</script ><!-- <p>not -->, too<style>p{}",
            "kept, too",
        ),
        (
            "<p><b>left open<br><p>next</i></div><p hidden>unseen<p><a href=x>a link</a>",
            "left open next a link",
        ),
        ("﻿no markup at all", "no markup at all"),
        ("<nav>Home</nav><div class=ad>Buy now</div><footer>2025</footer>", ""),
        ("<p>&#" + "9" * 5000 + "; cut <a href='", "� cut"),
    ],
    ids=["inline", "raw text", "misnested", "plain", "only furniture", "damaged"],
)
def test_html_parsing_matches_browser_behavior(markup, text):
    assert extract(markup) == text


def test_handles_null_empty_long_and_deeply_nested_pages(spark):
    pages = [
        None,
        "",
        "<p>word" * 50_000,
        "<div><b>" * 20_000 + "deep" + "</i>" * 20_000,
    ]
    pages_df = create_small_dataframe(
        spark, list(enumerate(pages)), "page_id long, html string"
    )
    actual = [
        text
        for _, text in collect_rows(
            pages_df.select("page_id", extract_main_text("html"))
        )
    ]
    assert actual == ["", "", " ".join(["word"] * 50_000), "deep"]
    assert pages_df.limit(0).select(extract_main_text("html")).collect() == []


def test_query_returns_article_element_text_for_each_page(spark, small_data):
    expected = []
    for page_id, url, markup in collect_rows(
        queries.load_table(spark, small_data, "pages")
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_rows(queries.page_main_text(spark, small_data)) == expected
