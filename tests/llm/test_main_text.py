"""Main text of made-up pages: marked and unmarked articles, boilerplate, broken markup, odd rows."""

from __future__ import annotations

import pytest

from quotecast.llm.main_text import extract_main_text, main_text

LONG = "The first river ran through the hills for many miles before it met the sea at last."
OTHER = "Our newsletter is read by thousands of people all over the world each morning."


@pytest.mark.parametrize(
    "html, want",
    [
        # A marked article: everything in it stays, however short; all around it goes.
        (f"<header><h1>Site</h1></header><nav><a href=a>Home</a></nav><div>{OTHER}</div><article><header><h1>Rivers</h1></header>"
         f"<p>{LONG}</p><p>Be.</p><ul><li>one<li>two</ul></article><aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>",
         f"Rivers\n{LONG}\nBe.\none\ntwo"),
        # Nothing marked: the text between surge and dive.
        (f'<div><a href=a>Home</a> <a href=b>News</a></div><div id=x><h2>Rivers</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>'
         f'<div class="sidebar"><p>{OTHER}</p></div><div>Rivers Inc</div>', f"Rivers\n{LONG}\nShort.\n{LONG}"),
        # Reader comments, adverts, notices and forms inside an article.
        (f'<article><h1>A</h1><div class="cookie-notice">{OTHER}</div><p>b</p><form><label>Name</label></form><div class="ad">Buy</div>'
         f'<p>c</p><section id="comments"><article class="comment"><p>{LONG} {LONG}</p></article></section></article>', "A\nb\nc"),
        # White space, character references, line breaks, scripts with markup in them.
        ('<title>t</title><style>p{}</style><script>var a="</p><p>x";</script><main><p> a\n\t b&nbsp;&amp;&lt;c&gt;<br>d<b>e</b>f</main>', "a b &<c> d" + "ef"),
        # Elements that never end reach to the article at most.
        ("<nav><ul><li><a>x</a><article><h1>T</h1><p>Be.</article><footer>f", "T\nBe."),
        ('<div class="ad">Buy<article><p>Text</p></article>', "Text"),
        # A form around the whole page doesn't hide the article.
        ("<form><input><article><p>Text</p></article></form>", "Text"),
        ('<body class="has-sidebar"><div class="page with-sidebar"><p>Text</p></div></body>', "Text"),
        ("just text", "just text"), ("<p>broken off <b", "broken off"), ("<nav><a>x</a></nav>", ""), ("", ""), (None, ""), ("<!-- c -->", ""),
    ],
)
def test_main_text(html, want):
    assert main_text(html) == want


def test_long_articles_are_whole():
    blocks = [f"{LONG} {i}" if i % 7 else str(i) for i in range(5000)]
    assert main_text("<article>" + "".join(f"<p>{b}</p>" for b in blocks) + "</article>") == "\n".join(blocks)


def test_table_of_pages(spark):
    rows = [(1, "u", "<p>a é</p>", "x"), (1, "u", "<p>a é</p>", "x"), (None, None, None, None), (2, "v", "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = extract_main_text(pages)
    assert out.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "u", "a é", 3)] * 2 + [(2, "v", "", 0), (None, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
