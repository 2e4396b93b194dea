"""Article text of hand-written pages in several layouts."""

from __future__ import annotations

from time import perf_counter

import pytest
from pyspark.sql import functions as F

from matchtags.llm.html_text import extract_main_text, main_text

LONG = "The harbour was quiet that morning and the boats lay still in the cold water."
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul>"

PAGES = {
    "semantic": (
        f"<html><head><title>T</title><style>p{{}}</style></head><body><nav>{MENU}</nav><header>Site</header><article><h1>Boats &amp; tides</h1>"
        f"<p>{LONG}<br>Short <b>wo</b>rd.</p><script>var t='</p>';</script><aside>Read more</aside><p>End&nbsp;&#233;.</p></article>"
        "<section class='comments'><p>First!</p></section><footer>&copy; x</footer></body></html>",
        f"Boats & tides {LONG} Short word. End é.",
    ),
    "divisions": (
        f"<body><div id='top-menu'>{MENU}</div><div class='cookie-notice'>We use cookies.</div><div class='page'><h2>Title</h2><p>{LONG}</p>"
        f"<p>Yes.</p><p>{LONG}</p><form>Mail <input></form></div><div class='sidebar'><p>{LONG}</p></div></body>",
        f"Title {LONG} Yes. {LONG}",
    ),
    "cut off": (f"<body><nav>x</nav><article><p>{LONG}<p>Unclosed <i>text", f"{LONG} Unclosed text"),
    "text beside the main division": (
        f"<body><div>{MENU}</div><p>In short.</p><div>{f'<p>{LONG}</p>' * 9}</div><p>{LONG}</p><p>Thanks.</p></body>",
        f"Home News In short. {' '.join([LONG] * 10)} Thanks.",
    ),
    "menu beside the main division": (f"<body><div>{MENU}</div><div>{f'<p>{LONG}</p>' * 9}</div></body>", " ".join([LONG] * 9)),
    "unclosed paragraphs": ("<body>" + "".join(f"<p>{i} {LONG}" for i in range(20)), " ".join(f"{i} {LONG}" for i in range(20))),
    "unclosed items and cells": (
        f"<div><ul><li class='share'>Share<li>{LONG}<ul><li>a<li>b</ul><li>{LONG}</ul>"
        f"<table><tr><td class='ad'>Buy<td>{LONG}<tr><td>{LONG}</table><dl><dt>t<dd>{LONG}<dt>u<dd>{LONG}</dl></div>",
        f"{LONG} a b {LONG} {LONG} {LONG} t {LONG} u {LONG}",
    ),
    "wrapper that has a sidebar": (
        f"<body><p>Intro.</p><div class='content has-sidebar'><p>{LONG}</p><p>{LONG}</p></div><div class='sidebar'><p>{LONG}</p></div></body>",
        f"Intro. {LONG} {LONG}",
    ),
    "wrapper named after its banner": (
        f"<body><div class='banner-page' id='x'><p>{LONG}</p><p class='share'>Share</p><p>{LONG}</p></div><p>End.</p></body>",
        f"{LONG} {LONG} End.",
    ),
    "comments longer than the article": (
        f"<body><article><p>{LONG}</p></article><div class='comments'>{f'<p>{LONG}</p>' * 9}</div></body>",
        LONG,
    ),
    "ids made from headings": (
        f"<body><article><h2 id='related-work'>Related work</h2><p>{LONG}</p><section id='social-history'><h2>Social history</h2><p>{LONG}</p>"
        f"</section><section id='comments'><p>{LONG}</p></section></article><div class='section' id='cookie-law'><p>{LONG}</p></div></body>",
        f"Related work {LONG} Social history {LONG} {LONG}",
    ),
    "whole page in one form": (
        f"<body><form id='aspnet'><nav>{MENU}</nav><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><form><p>Your mail</p></form></form></body>",
        f"Title {LONG} {LONG}",
    ),
    "introduction before the article": (
        f"<body><h1>Title</h1><p>{LONG}</p><article>{f'<p>{LONG}</p>' * 9}</article><footer>x</footer></body>",
        f"Title {' '.join([LONG] * 10)}",
    ),
    "text split over two elements": (
        f"<body><article>{f'<p>{LONG}</p>' * 9}</article><article><p>{LONG}</p></article></body>",
        " ".join([LONG] * 10),
    ),
    "plain text": ("just  words\n here", "just words here"),
    "empty": ("", ""),
    "only markup": ("<p><!-- nothing --><br></p>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    html, text = PAGES[name]
    assert main_text(html) == text


@pytest.mark.parametrize("start", ["<div>", "<div class='comment'>", "<li><div>", "<p><span>", "<article>"])
def test_time_grows_with_length_not_with_its_square(start):
    def seconds(n: int) -> float:
        begin = perf_counter()
        main_text(f"{start}word" * n)
        return perf_counter() - begin

    assert seconds(40_000) < 20 * max(seconds(5_000), 0.05)


def test_column_with_nulls_and_long_pages(spark):
    long = "<article>" + f"<p>{LONG}</p>" * 5000 + "</article>"
    frame = spark.createDataFrame([(1, None), (2, long), (3, "<p>a</p>")], "page_id long, html string")
    got = {r.page_id: r.t for r in frame.select("page_id", extract_main_text(F.col("html")).alias("t")).collect()}
    assert got == {1: "", 2: " ".join([LONG] * 5000), 3: "a"}
