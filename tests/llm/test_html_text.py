"""Test main text extraction on synthetic HTML pages with known article content."""

import html
import math
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitsplit.llm.html_text import (
    composite_density,
    extract_main_text,
    main_text,
    subtree_sizes,
)
from kitsplit.llm.html_tree import parse_page
from kitsplit.llm.queries import page_texts, read_table
from tests.llm.made_up import generate_text, table, with_conflicting_columns

PARAGRAPHS = [generate_text(seed, 45) for seed in range(4)]
ARTICLE_HTML = "".join(f"<p>{block}</p>" for block in PARAGRAPHS)
LINKS_HTML = "".join(
    f"<li><a href='/{i}'>{generate_text(i, 2)}</a></li>" for i in range(9)
)
ASIDE_TEXT = generate_text(9, 400)
# Synthetic markup fragments for fuzzing with malformed HTML.
HTML_FRAGMENTS = [
    *"< > </ <! <![ <!-- --> <? / = ' \" & &# ; 9 a p li h1 main script body".split(),
    " ",
]


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div><ul>{LINKS_HTML}</ul></div><p>© 2020</p>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{'<br>'.join(PARAGRAPHS)}<tr><td>Imprint</table>",
        f"<header>{ASIDE_TEXT}</header><main>{ARTICLE_HTML}</main><aside>{ASIDE_TEXT}</aside><footer>{ASIDE_TEXT}",
        f"<div>{ARTICLE_HTML}</div><div id='userComments'><article><p>{ASIDE_TEXT}</article></div>",
        f"<article>{ARTICLE_HTML}<div class='ad-slot'>{ASIDE_TEXT}</div><form>{ASIDE_TEXT}</form></article>",
        f"<div class='cookie-notice'>{ASIDE_TEXT}</div><div class='has-sidebar'>{ARTICLE_HTML}</div>",
        f"<p hidden>{ASIDE_TEXT}<div style='display: none'>{ASIDE_TEXT}</div><div>{ARTICLE_HTML}</div>",
        f"<title>{ASIDE_TEXT}</title><script>let a = '</p><p>{ASIDE_TEXT}'</script><!-- <p>x -->{ARTICLE_HTML}",
        f"</div></p><div>{ARTICLE_HTML.replace('</p>', '').replace('<p>', '<P><b>')}",
        "<div>" * 5000 + ARTICLE_HTML,
    ],
    ids="unnamed table tags comments inside classes hidden script broken deep".split(),
)
def test_removes_boilerplate(page):
    assert main_text(page) == "\n".join(PARAGRAPHS)


def test_density_threshold_keeps_content_in_second_container():
    first = ARTICLE_HTML.split("</p>", 2)[:2]
    second = ARTICLE_HTML.split("</p>", 2)[2]
    page = f"<div>{''.join(first)}</div><div><ul>{LINKS_HTML}</ul></div><div>{second}</div>"
    assert main_text(page) == "\n".join(PARAGRAPHS)


def test_keeps_article_headings_and_short_blocks():
    article = f"<header><h1>Title</h1></header><div>{ARTICLE_HTML}<p>Yes.</p></div>"
    page = f"<form><div class='ads-wrapper'><article>{article}</article></div></form>"
    assert main_text(page) == "\n".join(["Title", *PARAGRAPHS, "Yes."])


@pytest.mark.parametrize("tag", ["article", "main"])
def test_prefers_semantic_tags_over_long_unlabelled_comment_section(tag):
    comments_html = "".join(
        f"<div><p>{generate_text(seed, 80)}</p></div>" for seed in range(20, 60)
    )
    page = (
        f"<{tag}><h1>Title</h1>{ARTICLE_HTML}</{tag}><section>{comments_html}</section>"
    )
    assert main_text(page) == "\n".join(["Title", *PARAGRAPHS])


@pytest.mark.parametrize("tag", ["div", "article"])
@pytest.mark.parametrize("opening", [["A lead."], PARAGRAPHS], ids=["lead", "story"])
def test_keeps_content_continuing_after_article_element(tag, opening):
    rest = [generate_text(seed, 60) for seed in range(10, 16)]
    first, second = (
        "".join(f"<p>{block}</p>" for block in part) for part in (opening, rest)
    )
    page = f"<ul>{LINKS_HTML}</ul><article><h1>Title</h1>{first}</article><{tag}>{second}</{tag}>"
    assert main_text(page) == "\n".join(["Title", *opening, *rest])


def test_keeps_wrapped_paragraphs_after_lead_only_article():
    wrapped_html = "".join(f"<div><p>{block}</p></div>" for block in PARAGRAPHS)
    page = f"<article><h1>Title</h1><p>A lead.</p></article><div>{wrapped_html}</div>"
    assert main_text(page) == "\n".join(["Title", "A lead.", *PARAGRAPHS])


def test_ignores_empty_main_element():
    assert main_text(f"<main></main><div>{ARTICLE_HTML}</div>") == "\n".join(PARAGRAPHS)


def test_decodes_entities_and_collapses_whitespace():
    page = "<p> Fish &amp;amp; <i>ch</i>ips\n\t&lt;b&gt; &#233;&#x1F600; <a href=x>here</a>.</p>"
    assert main_text(page) == "Fish &amp; chips <b> é😀 here."


@pytest.mark.parametrize(
    ("markup", "shown"),
    [
        ("<![foo[ x ]]>", ""),
        ("<![ x>", ""),
        ("<!-->", ""),
        ("<?xml a?>", ""),
        ("<i title='>' lang=\"<p>\"></i>", ""),
        ("<script src='x'/>", ""),
        ("<STYLE>a<b</Style >", ""),
        ("<i HIDDEN>x</I>", ""),
        (" < 3 ", " < 3 "),
        (f"&#{'9' * 5000};", "\ufffd"),
        (f"&#{'0' * 5000}65;", "A"),
    ],
    ids=lambda value: value[:12],
)
def test_edge_case_markup_matches_browser_rendering(markup, shown):
    assert main_text(f"<p>a{markup}b</p>") == f"a{shown}b"


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_arbitrary_markup_returns_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


@pytest.mark.parametrize(
    ("opening", "first", "second"),
    [
        ("", "<a ", ""),
        ("", "<!--", ""),
        ("", "<a b='", ""),
        ("", "<div><h1></h1>", ""),
        ("<li><ul>", "<b>", "<li></li>"),
        ("<p><svg>", "<g>", "<div></div>"),
    ],
)
def test_parses_unclosed_markup_within_time_limit(opening, first, second):
    start_time = time.process_time()
    assert main_text(
        ARTICLE_HTML + opening + first * 40_000 + second * 40_000
    ) == "\n".join(PARAGRAPHS)
    assert time.process_time() - start_time < 10


def test_composite_density_matches_formula():
    nodes = parse_page(f"<div><p>{'x' * 90}</p><p><a>{'y' * 10}</a></p></div>")
    log_base = math.log(100 / 90 * 10 + 10 / 100 * 100 + math.e**math.e)
    body, div, *_ = subtree_sizes(nodes)
    assert composite_density(div, body) == pytest.approx(
        100 / 3 * math.log(100 / 10 * 3, log_base)
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(PARAGRAPHS * 3000)
    rows = [
        (1, None),
        (2, ""),
        (None, "<nav>a</nav>"),
        (3, "😀"),
        (3, "😀"),
        (4, ARTICLE_HTML * 3000),
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id long, html string"), "text", "n_chars"
    )
    actual = extract_main_text(pages_df).select("text", "n_chars").collect()
    assert [tuple(row) for row in actual] == [("", 0)] * 3 + [("😀", 1)] * 2 + [
        (long_text, len(long_text))
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_generated_pages(spark, data_root):
    data_dir = data_root / "sf0.01"
    pages_df = page_texts(spark, data_dir).join(
        read_table(spark, data_dir, "pages"), "page_id"
    )
    for page in pages_df.collect():
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        blocks = [" ".join(html.unescape(node).split()) for node in text_nodes]
        assert page.text == "\n".join(filter(None, blocks))
