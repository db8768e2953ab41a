"""Tests for main text extraction, using synthetic HTML pages."""

import pytest
from pyspark.sql.functions import lit

from ledgerscope.llm.html_extraction import extract_main_text, extract_page_text
from ledgerscope.llm.tables import TABLES
from tests.builders import create_df
from tests.compare import rows_of
from tests.llm.corpus import generate_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
OTHER = generate_text(3, 90)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>So.</p><h2>More</h2><p>{SECOND}<p>End."
EXPECTED = f"Title\n{FIRST}\nSo.\nMore\n{SECOND}\nEnd."
MENU = "<ul>" + '<li><a href="/x">A section of the site</a>' * 30 + "</ul>"
HEAD = (
    '<!DOCTYPE html><title>Site</title><style>p{x:0}</style><script>a="</p>"</script>'
)

LAYOUTS = {
    "semantic": f"""{HEAD}<header>Site</header><nav>{MENU}</nav><!-- <p>old</p> -->
        <article>{ARTICLE_HTML}</article><aside><p>{OTHER}</aside><footer>{OTHER}""",
    "named": f"""{HEAD}<body class="ad"><div class="page has-sidebar">
        <div id="cookieBanner">{OTHER}</div><div class="post">{ARTICLE_HTML}</div>
        <div class="comment-list"><div><p>{OTHER}</div><p>{OTHER}</div></div>""",
    "anonymous": f"""<div>Site</div><div>{MENU}</div><div>Buy now!</div><div>{ARTICLE_HTML}</div>
        <div>Copyright of the site.</div><form><p>{OTHER}</p></form>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td><a href=x>Imprint</a></table>",
    "furniture within": f"""<main><article><header><h1>Title</h1></header><div><p>{FIRST}</div>
        <div class="ad">{OTHER}</div><p>So.<h2>More</h2><p hidden>{OTHER}<p>{SECOND}
        <div><div><p>End.</div></div><section id="comments"><article>{OTHER}</article></section>""",
    "teaser beside": f"<article>{ARTICLE_HTML}</article><div>Read on</div><article>Other news</article>",
    "only a teaser declared": f"<div>{ARTICLE_HTML}</div><article>Other news</article>",
    "declared teaser first": f"<div role=main>Other news</div><div>{ARTICLE_HTML}</div><div>Bye</div>",
    "only a menu declared": f"<main>{MENU}</main><div>{ARTICLE_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P title='a>b'> a\n <B>b</B>c &amp;lt; &eacute;&#33;&#x3f; 1 < 2",
            "a bc &lt; é!? 1 < 2",
        ),
        ("<p>one<br>two</p></div></b><p>three", "one\ntwo\nthree"),
        (
            "<article>Hi.</article><div>Much longer than the article itself.</div>",
            "Hi.",
        ),
        (f"<nav>Home</nav>{MENU}<footer>Bye</footer>", ""),
        ("plain text", "plain text"),
        (
            "<article class='comments-open'><h1><a>Title</a></h1><p><a>Link</a>",
            "Title\nLink",
        ),
        ("<p>kept<script>never closed", "kept"),
        ("<p>kept" + "<a " * 100_000, "kept"),
        ("<div>" * 100_000 + "deep" + "</p>" * 100_000, "deep"),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(10),
)
def test_handles_markup_entities_and_malformed_html(page, text):
    assert extract_page_text(page) == text


def test_compares_text_inside_and_outside_article_tag_to_select_content():
    teaser = generate_text(4, 40)
    assert extract_page_text(
        f"<div>{ARTICLE_HTML}</div><article>{teaser}</article>"
    ).startswith(EXPECTED)
    assert (
        extract_page_text(f"<article>{ARTICLE_HTML}</article><div>{teaser}</div>")
        == EXPECTED
    )


def test_extracts_untruncated_text_for_every_row():
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (3, "u", long_page),
        (None, "u", "<p>x"),
    ]
    pages_df = create_df(TABLES["pages"], rows).withColumn("text", lit(7))
    assert rows_of(extract_main_text(pages_df)) == [
        (None, "u", "x"),
        (1, None, ""),
        (2, "u", ""),
        (2, "u", ""),
        (3, "u", "\n".join([FIRST] * 5000)),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
