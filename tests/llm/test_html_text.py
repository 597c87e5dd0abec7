"""Tests for main-text extraction on synthetic pages that are not in the classifier's training set."""

import html
import re

import pyarrow.parquet as pq
import pytest

from seatrack.llm import queries
from seatrack.llm.html_blocks import extract_text_blocks
from seatrack.llm.html_text import (
    Split,
    extract_main_text,
    extract_page_blocks,
    train_block_classifier,
)
from tests.llm.corpus import words
from tests.llm.layouts import generate_page
from tests.made_up import create_df

FIRST, SECOND, OTHER = (
    " ".join(words(seed, count)) for seed, count in [(1, 45), (2, 70), (3, 40)]
)
ARTICLE_HTML = f"<h1>A headline here</h1><p>{FIRST}</p><h2>Part two</h2><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"A headline here\n{FIRST}\nPart two\nShort.\n{SECOND}"
MENU_HTML = (
    "<ul><li><a href=/>Home<li><a href=/a>World news</a><li><a href=/b>Sport</a></ul>"
)


def extract(spark, pages: list, **options) -> list[str]:
    pages_df = create_df(
        spark,
        "page_id BIGINT, url STRING, html STRING",
        [(n, None, page) for n, page in enumerate(pages)],
    )
    texts_df = extract_main_text(
        pages_df.selectExpr("*", "0 AS text", "0 AS blocks", "0 AS kept"), **options
    )
    return [row.text for row in texts_df.orderBy("page_id").collect()]


def test_extracts_same_article_from_different_layouts(spark):
    boilerplate = (
        f"<div id=cookieNotice>{OTHER}</div><aside><h3>Popular</h3><p>{OTHER}</aside><div class='ad-slot'>{OTHER}</div>"
        f"<form><p>{OTHER}<input><button>Send</button></form>"
        f"<section id=comments><article><p>{OTHER}</article></section>"
    )
    layouts = [
        f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>{boilerplate}</main><footer>{OTHER}",
        f"<body class=sidebar-left><div class=has-sidebar>{MENU_HTML}<div class=entry-content>{ARTICLE_HTML}</div><p>{OTHER}",
        f"<div class=menu>{MENU_HTML}</div><div>{ARTICLE_HTML}</div>{boilerplate}",
        f"<form id=all><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML.replace('<h2>', f'<div class=ad>{OTHER}</div><h2>')}</form>",
        f"<article>{ARTICLE_HTML.replace('<h1>', '<header><h1>').replace('</h1>', '</h1><p>By someone</header>')}{MENU_HTML}",
        f"<div><p>{OTHER}</div><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><div><p>{OTHER}</div><div><p>{OTHER}",
        f"{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Imprint</a> | <a href=/>Contact</a><tr><td>© 2021 Site",
    ]
    assert extract(spark, layouts) == [ARTICLE_TEXT] * len(layouts)


def test_extracts_article_inside_wrapper_with_boilerplate_class_or_id(spark):
    sidebar = f"<div class=sidebar><p>{OTHER}</div>"
    layouts = [
        f"<nav>{MENU_HTML}</nav><div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article>{sidebar}</div>",
        f"<div id=menu-container><div class='page sidebar-right'><div class=post>{ARTICLE_HTML}</div>{sidebar}</div></div>",
        f"{MENU_HTML}<article class='post comments-open'>{ARTICLE_HTML}</article><div id=comments>{f'<p>{OTHER}' * 20}</div>",
    ]
    boilerplate_pages = [
        f"<div class=header><h1>Site</h1><p>All the news</div><div id=comments><article><p>{OTHER}</article></div>",
        f"<aside><h1>Popular</h1><p>{FIRST}<p>{SECOND}</aside>",
    ]
    modal_page = (
        f"<div class=modal><h1>Subscribe</h1><p>{OTHER}</div><div>{ARTICLE_HTML}</div>"
    )
    assert (
        extract(spark, [*layouts, modal_page, *boilerplate_pages])
        == [ARTICLE_TEXT] * 4 + [""] * 2
    )


def test_drops_link_block_before_long_paragraph_but_keeps_linked_headline(spark):
    with_teaser = ARTICLE_HTML.replace(
        f"<p>{SECOND}", f"<p><a href=/>Read this next</a><p>{SECOND}"
    )
    with_linked_headline = ARTICLE_HTML.replace("<h1>", "<h1><a href=/>").replace(
        "</h1>", "</a></h1>"
    )
    pages = [
        f"{MENU_HTML}<{tag}>{article}</{tag}>{MENU_HTML}"
        for article in (with_teaser, with_linked_headline)
        for tag in ("article", "div")
    ]
    assert extract(spark, pages) == [ARTICLE_TEXT] * 4


def test_drops_unmarked_comments_and_keeps_detached_headline(spark):
    comments = (
        "<div><h3>Replies</h3>"
        + f"<div><div><a href=/>Someone</a> wrote</div><p>{OTHER}</p></div>" * 6
        + "</div>"
    )
    short_article_page = (
        f"{MENU_HTML}<div><h1>A headline here</h1><p>{FIRST}</p></div>{comments}"
    )
    detached_headline_page = f"{MENU_HTML}<div>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></div>{MENU_HTML}"
    assert extract(spark, [short_article_page, detached_headline_page]) == [
        f"A headline here\n{FIRST}",
        ARTICLE_TEXT,
    ]


@pytest.mark.parametrize(
    ("style", "least_exact"), [("semantic", 300), ("classes", 300), ("anonymous", 291)]
)
def test_random_layouts(spark, style, least_exact):
    pages, articles = zip(*(generate_page(seed, style) for seed in range(1_000, 1_300)))
    assert (
        sum(
            text == article
            for text, article in zip(extract(spark, list(pages)), articles)
        )
        >= least_exact
    )


def test_keeps_leading_and_trailing_text_on_page_without_containers(spark):
    pages = [
        f"<h1>A rather long headline</h1><p>{FIRST}",
        f"<p>{FIRST}<p>{SECOND}",
        MENU_HTML + FIRST,
        f"<p>{FIRST}{MENU_HTML}",
    ]
    assert extract(spark, pages) == [
        f"A rather long headline\n{FIRST}",
        f"{FIRST}\n{SECOND}",
        FIRST,
        FIRST,
    ]


def test_decodes_entities_collapses_whitespace_and_skips_hidden_content():
    page = (
        "<title>T</title><style>p{}</style><p> a&amp;b\n\t&lt;i&gt; &#233;&#x1F6A2;<b>bo</b>ld<br>next"
        "<script>x='</p>'</script><!-- no --> on<p hidden>no<p><a href=x>four</a> more<![odd]>"
        "<noscript><p>no</p></noscript><select><option>no</select>"
    )
    assert extract_text_blocks(page) == [
        ("a&b <i> é🚢bold next on", 5, 0.0, 0, 0, 0),
        ("four more", 2, 0.5, 0, 0, 0),
    ]


def test_handles_empty_malformed_duplicate_and_very_long_pages(spark):
    long_page = "<article>" + "<div><b>" * 20_000 + f"<p>{FIRST}</i>" * 5_000
    pages = [
        None,
        "",
        "<",
        f"<nav>{MENU_HTML}</nav>",
        FIRST,
        FIRST,
        f"</div></p><article><p>{FIRST}<script>cut off",
        long_page,
    ]
    assert extract(spark, pages) == [
        "",
        "",
        "<",
        "",
        FIRST,
        FIRST,
        FIRST,
        "\n".join([FIRST] * 5_000),
    ]
    assert extract(spark, []) == []


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<a b='", "</", "<script>"])
def test_unterminated_markup_consumes_rest_of_page_in_one_pass(opening):
    assert [
        block.text
        for block in extract_text_blocks(f"<p>text &#{'9' * 5_000};{opening * 200_000}")
    ] == ["text \ufffd"]


def test_decision_tree_learns_from_neighbouring_block_features(spark):
    page = "<p>one<p><a href=x>link</a><p>wanted<p>two<p>three<p><a href=x>link</a><p>wanted"
    blocks_df = extract_page_blocks(create_df(spark, "html STRING", [(page,)]), keep=())
    labelled_df = blocks_df.selectExpr(
        "*", "transform(blocks, block -> block.text = 'wanted') AS is_main"
    )
    tree = train_block_classifier(labelled_df)
    assert tree == Split("previous_link_density", 0.5, False, True)
    assert extract(
        spark, ["<p><a href=x>link</a><p>this<p>not this"], classifier=tree
    ) == ["this"]


def test_page_texts_query_extracts_sample_articles(spark, sample_data):
    expected = []
    for page in pq.read_table(sample_data / "sf0.01/pages.parquet").to_pylist():
        parts = re.search("(?s)<article>(.*)</article>", page["html"])[1].split("<p>")
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        queries.page_texts(spark, str(sample_data / "sf0.01")).collect()
    ) == sorted(expected)
