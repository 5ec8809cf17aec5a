"""Tests for main text extraction. All pages are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlens.llm.main_text import with_main_text
from tests.helpers import collect_sorted
from tests.llm.corpus import generate_prose

A, B, C, NOISE = (generate_prose(random.Random(seed), 45) for seed in range(4))
MENU_HTML = "<ul>" + '<li><a href="/x">Another page</a></li>' * 6 + "</ul>"

PAGE_CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "only a menu": (MENU_HTML, ""),
    "plain text": ("1 < 2 &amp; so on", "1 < 2 & so on"),
    "a one-word article": (
        f"<nav>{MENU_HTML}</nav><div>{NOISE}</div><article><p>Hi.</article>",
        "Hi.",
    ),
    "sectioning elements": (
        f"<header><h1>Site</h1>{NOISE}</header><main><article><header><h1>Title</h1><p>by me</header><p>{A}"
        f"<aside>{NOISE}</aside><h2>Next</h2><p>{B}<form><label>Name</label><input></form><footer>{NOISE}</footer>"
        f'</article><section id="comments"><article><p>{NOISE * 4}</article></section></main><footer>{NOISE}</footer>',
        f"Title\n{A}\nNext\n{B}",
    ),
    "named boxes": (
        f'<body class="sidebar"><div class="cookie-notice">{NOISE}</div><div class="page has-sidebar"><div><p>{A}</p>'
        f'<div class="ad_slot">{NOISE}</div><p class=promo>{NOISE}<p>Short.</p></div><div id="sidebar">{NOISE}</div>',
        f"{A}\nShort.",
    ),
    "names in camel case and capitals": (
        f'<article><p>{A}<div class="adSlot">{NOISE}</div><p>{B}<DIV ID="COMMENTS">{NOISE}</DIV>'
        f'<div class="CookieBanner">{NOISE}</div><p STYLE="DISPLAY: NONE">{NOISE}</article>',
        f"{A}\n{B}",
    ),
    "names that only tell a state": (
        f'<div class="menu-closed"><article class="post comments-open hasSidebar"><p>{A}</article></div>',
        A,
    ),
    "nameless boxes": (
        f"<div>{MENU_HTML}</div><div>We use cookies, and more.</div><div><h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p>"
        f"<p>{C}</p></div><div><h3>More</h3>{MENU_HTML}<p>{NOISE}</p></div><div>All rights reserved.</div>",
        f"Title\n{A}\nYes.\n{B}\n{C}",
    ),
    "meaningless names and long comments": (
        f'<div class="site-header"><h1>Site</h1></div><div class="c1">{NOISE}</div><div class="c2"><h1>Title</h1>'
        f'<p>Short, but the article it is.<p>And it goes on a bit.</div><div class="c3"><div><p>{NOISE}</div></div>',
        "Title\nShort, but the article it is.\nAnd it goes on a bit.",
    ),
    "an article in parts": (
        f'<div class="post-header"><h1>Title</h1>by me</div><div><div class="x"><p>{A}</div><div class="y"><p>{NOISE}'
        '</div><div class="x"><p>The end.</div></div>',
        f"Title\n{A}\nThe end.",
    ),
    "a table for layout and one for data": (
        f"<table><tr><td>{MENU_HTML}<td><p>{A}<table><tr><td>1<td>2</table><p>{B}<p>{C}</td><td><p>{NOISE}</table>",
        f"{A}\n1\n2\n{B}\n{C}",
    ),
    "a box for each paragraph": (
        f"{MENU_HTML}<div>{A}</div><div>So.</div><div>{B}</div>{MENU_HTML}",
        f"{A}\nSo.\n{B}",
    ),
    "links inside the article": (
        f'<div><p>{A} <a href="/">See</a>.</p>{MENU_HTML}<p>{B}</p></div>',
        f"{A} See.\n{B}",
    ),
    "teasers beside the article": (
        f"<article><h1>Title</h1><p>{A}</article><article><h2>Other</h2><p>{NOISE}</article>",
        f"Title\n{A}",
    ),
    "a story in a plain box beside a teaser": (
        f"<div><h1>Title</h1><p>{A}<p>{B}<p>{C}</div><article><h2>Other</h2><p>{NOISE}</article>",
        f"Title\n{A}\n{B}\n{C}",
    ),
    "a story without a headline around a teaser": (
        f"<div><p>{A}</p><article><h1>Other</h1><p>Read on.</article><p>{B}</div>",
        f"{A}\n{B}",
    ),
    "a story of one bare line after a teaser": (
        f"<article>Read on.</article><div>{A} {B} {C}</div>",
        f"{A} {B} {C}",
    ),
    "a story beside a nearly empty main": (
        f"<main>Welcome.</main><div>{A}<br>{B}</div>",
        f"{A}\n{B}",
    ),
    "an article beside a somewhat longer box": (
        f"<div><p>{NOISE} And more.</div><article><p>{A}</article>",
        A,
    ),
    "scripts, comments and attributes": (
        f'<title>T</title><STYLE>p{{}}</STYLE><script>"</p><p>{NOISE}"</script><!-- <p>{NOISE} -->'
        f'<p title="a > b">{A}<span hidden>{NOISE}</span><svg/></p><script>never closed',
        A,
    ),
    "references and white space": (
        "<article><p> caf&eacute;\n\t&#x1F600;&nbsp;un<b>bro</b>ken &amp;lt; &lt;p&gt;<br>next </article>",
        "café 😀 unbroken &lt; <p>\nnext",
    ),
    "endless references": (
        f"&#{'0' * 5000}65;&#{'9' * 5000};",
        "A\N{REPLACEMENT CHARACTER}",
    ),
    "very long": ("<article>" + f"<p><b>{A}<br>" * 5000, "\n".join([A] * 5000)),
    "very deep": ("<div>" * 20_000 + A + "</span>" * 20_000 + "<a " * 20_000, A),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = spark.createDataFrame(
        [(name, html) for name, (html, _) in PAGE_CASES.items()],
        "name string, html string",
    )
    return dict(
        collect_sorted(
            with_main_text(pages_df.withColumn("text", F.lit(0)).coalesce(2)),
            "name",
            "text",
        )
    )


@pytest.mark.parametrize("name", PAGE_CASES)
def test_extracts_only_article_text(extracted, name):
    assert extracted[name] == PAGE_CASES[name][1]
