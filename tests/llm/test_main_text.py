"""Main text of made-up pages: what belongs to the article, and markup that is broken or hostile."""

import time

import pytest

from matchflow.llm.main_text import main_text, main_text_of_pages

PROSE = "A long sentence about the river, its banks, and the people there. It goes on for a while; then it ends."
REST = ("<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies, always.</div>", "<aside>Read more, now.</aside><form>Name: <input></form>"
        "<div id=comments><p>" + PROSE + "</p></div><footer>&copy; Site</footer>")


@pytest.mark.parametrize("article, expected", [
    (f"<article><h1>Title</h1><p>{PROSE}</p><p>Short.</p></article>", f"Title {PROSE} Short."),
    (f"<div class=post><h2>Title</h2><p>{PROSE}<p>Next\n\t one<br>line</div>", f"Title {PROSE} Next one line"),
    (f"<main><p>{PROSE} caf&eacute; &amp; <b>bo</b>ld<!-- hidden --></p><script>var a = '<p>no</p>';</script></main>", f"{PROSE} café & bold"),
    (f"<article><p title=\"a > b\">{PROSE}</p><ul><li>one<li>two</ul><style>p{{}}</style>", f"{PROSE} one two"),
    (f"<ARTICLE><P data-x=don't>{PROSE}</P></ARTICLE>", PROSE),
])
def test_article_without_the_rest(article, expected):
    before, after = REST
    assert main_text(f"<!DOCTYPE html><html><head><title>T</title></head><body>{before}{article}{after}</body></html>") == (
        expected if "</" in article[-12:] else main_text(article))
    assert main_text(article) == expected


@pytest.mark.parametrize("wrapper", ["form", "div class='elementor-widget'", "div class='page no-sidebar'", "div class='no-comments'", "section id=has-footer"])
def test_article_inside_a_part_named_otherwise(wrapper):
    others = f"<div class=sidebar>Read more, now.</div><div id=comments>{f'<p>{PROSE}</p>' * 3}</div><footer>{PROSE}</footer>"
    html = f"<{wrapper}><nav><a href=/>Home</a></nav><div><h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p></div>{others}</{wrapper.split()[0]}>"
    assert main_text(f"<html><head><title>T</title><body>{html}</body></html>") == f"Title {PROSE} {PROSE}"


def test_article_split_over_widgets():
    widgets = "".join(f"<div class='part-widget part-widget-{kind}'>{text}</div>" for kind, text in (
        ("heading", "<h1>Title</h1>"), ("text", f"<p>{PROSE}</p>"), ("text", f"<p>{PROSE}</p>"), ("nav-menu", "<a href=/>Home</a>")))
    assert main_text(f"<body><div>{widgets}</div></body>") == f"Title {PROSE} {PROSE}"


@pytest.mark.parametrize("part", [
    "<h1 class=entry-header>{}</h1>", "<h2 class='section-header'>{}</h2>", "<section class=related-work><p>{}</p></section>", "<p class=share-price>{}</p>",
    "<p id='notice-period'>{}</p>", "<div class=entry-header><h1>{}</h1></div>", "<h2 id=comments>{}</h2>"])
@pytest.mark.parametrize("holder", ["article", "div"])
def test_names_that_only_contain_a_word_for_other_parts(part, holder):
    before, after = REST
    text = "What it costs today."
    html = f"<body>{before}<{holder}>{part.format(text)}<p>{PROSE}</p><p>{PROSE}</p></{holder}>{after}</body>"
    assert main_text(html) == f"{text} {PROSE} {PROSE}"


def test_header_of_the_article_stays_and_that_of_the_site_goes():
    article = f"<article><header><h1>Title</h1></header><p>{PROSE}</p></article>"
    assert main_text(f"<body><header><h1>Site</h1></header>{article}</body>") == f"Title {PROSE}"


@pytest.mark.parametrize("name", [
    "comments", "comment-list", "reader_comments", "cookie-banner", "gdpr-consent", "site-header", "relatedPosts", "related-articles", "share-buttons",
    "newsletter-signup", "ad-slot-3", "post-footer", "sidebar-right", "x x-menu"])
def test_parts_inside_the_article_that_are_named_otherwise(name):
    article = f"<h1>Title</h1><p>{PROSE}</p><div class='{name}'><p>Have your say, or read on.</p></div><p>{PROSE}</p>"
    assert main_text(f"<body><article>{article}</article></body>") == f"Title {PROSE} {PROSE}"


def test_long_comments_do_not_pass_for_the_article():
    assert main_text(f"<body><div><h1>Title</h1><p>{PROSE}</p></div><div id=comments>{f'<p>{PROSE}</p>' * 9}</div></body>") == f"Title {PROSE}"


@pytest.mark.parametrize("lead", [PROSE, "A short lead."])
def test_heading_and_lead_before_a_nested_body(lead):
    body = f"<p>{PROSE}</p>" * 9
    html = f"<body><div><a href=/>Home</a></div><div><h1>Title</h1><p>{lead}</p><div>{body}</div></div><footer>Site</footer></body>"
    assert main_text(html) == " ".join(["Title", lead] + [PROSE] * 9)


@pytest.mark.parametrize("html", ["<div class='" + "ad-" * 100_000 + "'>x", "".join(f"<div class=w{k}-ad>" for k in range(50_000)) + "x", "<div>" * 50_000 + "x" + "</b>" * 50_000, "<" * 200_000, "<p>" * 100_000, "<a b='" * 50_000, "<!--" * 50_000, "&" * 100_000])
def test_hostile_pages_take_one_pass(html):
    began = time.time()
    main_text(html)
    assert time.time() - began < 10


def test_odd_rows(spark, scratch):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain text"), (3, "u", "plain text"), (4, "u", "<p>cut sh"), (5, "u", "<nav>only a menu</nav>")]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = sorted((r.page_id, r.text, r.n_chars) for r in main_text_of_pages(spark, scratch).collect())
    assert got == [(1, "", 0), (2, "", 0), (3, "plain text", 10), (3, "plain text", 10), (4, "cut sh", 6), (5, "", 0)]
