"""Main text of web pages against the marked-up articles and on made-up layouts."""

import html
import re
import time

from pyspark.sql import functions as F

from tablewise.llm.main_text import extract_main_text, main_text
from tablewise.llm import queries

# Pages below are made up for the tests.
PROSE = [f"Paragraph {k} tells, at some length, what happened on that day; it ends here." for k in range(6)]


def article_text(page):
    """What stands inside the article element, a line per paragraph or heading."""
    found = re.search("<article>(.*?)(</article>|$)", page or "", re.DOTALL)
    blocks = re.split("</?(?:p|h1)>", found[1]) if found else []
    lines = (" ".join(html.unescape(re.sub("<[^>]*>", "", b.replace("<br>", " "))).split()) for b in blocks)
    return "\n".join(filter(None, lines))


def test_text_is_the_whole_article(spark, sf01, odd):
    for tables in (sf01, odd):
        pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
        rows = queries.page_texts(spark, tables).collect()
        assert len(rows) == len(pages)
        for r in rows:
            assert r["text"] == article_text(pages[r["page_id"]]), r["page_id"]
            assert r["n_chars"] == len(r["text"])


def test_page_without_article_element():
    page = (
        '<html><body><header><a href="/">Site</a> news</header><div class="page"><div id="mainMenu"><ul><li><a href="1">One</a><li><a href="2">Two</a></ul></div>'
        f'<div class="content"><h2>A  title &amp; more</h2><p>{PROSE[0]}<p>{PROSE[1]}<ul><li>short item<li>other <b>item</b></ul><h3>Next</h3>'
        f'<p>{PROSE[2]}<script>if (a < b) "</p>"</script></div><div class="sideBar"><p>{PROSE[3]}</p></div><div class="comments"><p>{PROSE[4]}</p></div>'
        "<div>Contact us</div></div><!-- > --><form><p>Your name</p></form></body>"
    )
    assert main_text(page).split("\n") == ["A title & more", PROSE[0], PROSE[1], "short item", "other item", "Next", PROSE[2]]


def test_unnamed_menus_lose_to_prose():
    menu = "".join(f'<li><a href="{k}">Section {k}</a></li>' for k in range(9))
    page = f"<body><div><ul>{menu}</ul></div><h1>Title</h1>{''.join(f'<p>{p}</p>' for p in PROSE)}<div>Imprint</div></body>"
    assert main_text(page) == "\n".join(["Title", *PROSE])


def test_comments_and_headers_around_an_article():
    page = (
        f'<header><h1>Site</h1></header><article class="post"><header><h1>Title</h1></header><p title="a > b">One</p><pre>{PROSE[0] * 9}</pre>'
        f'<aside>{PROSE[1]}</aside><section class="comments"><p>{PROSE[2]}</p></section></article><article class="comment">{PROSE[3]}</article>'
    )
    assert main_text(page).split("\n") == ["Title", "One", PROSE[0] * 9]


def test_broken_and_long_pages_end_in_time():
    start = time.time()
    for page in ("<a <b " * 200_000, "<" * 500_000, "<div>" * 50_000 + "x" + "</span></div>" * 50_000, '<a ="' * 100_001, "<!--" * 100_000):
        main_text(page)
    assert main_text("<article>" + f"<p>{PROSE[0]}</p>" * 20_000) == "\n".join([PROSE[0]] * 20_000)
    assert time.time() - start < 30


def test_odd_pages(spark):
    rows = [(1, None, 5), (1, "", 5), (2, "no markup at all", 5), (2, "no markup at all", 5), (3, "<p>&#x41;&eacute; \n b</p>", 5), (4, "<nav>x</nav>", 5)]
    pages = spark.createDataFrame(rows, "page_id long, html string, n_chars int")
    got = sorted((r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(pages).collect())
    assert got == [(1, "", 0), (1, "", 0), (2, "no markup at all", 16), (2, "no markup at all", 16), (3, "Aé b", 4), (4, "", 0)]
    assert extract_main_text(pages.filter(F.lit(False))).collect() == []
