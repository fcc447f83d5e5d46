"""All pages in these tests are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm.main_text import extract_main_text, extract_page_text
from pricewright.llm.queries import page_articles, read_table
from pricewright.sources.literals import create_small_dataframe
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import random_words, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST, LAST, OTHER = (" ".join(random_words(seed, 40)) for seed in range(3))
BLOCKS = ["Title", FIRST, "Short.", LAST, "End"]
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE_HTML = f"<h1>Title</h1>{BODY}"
LINKS = "".join(
    f'<li><a href="/{word}">{word} and more</a>' for word in random_words(4, 30)
)
COMMENTS_HTML = (
    f"<div><h3>Readers say</h3>{f'<div class=k><b>Kim</b><p>{OTHER}</div>' * 9}</div>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{OTHER}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{OTHER * 9}</article></section></main><aside>{OTHER}</aside>",
    "named": f'<div class="cookieNotice">{OTHER}</div><div class="post has-sidebar">{ARTICLE_HTML}</div>'
    f'<div class="comment-list"><p>{OTHER * 9}</div><div id="footer">{OTHER}</div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>{OTHER}</div><div>{ARTICLE_HTML}</div>"
    f"{COMMENTS_HTML}<div>© Us</div>",
    "thread inside": f"<div><div>{OTHER}</div>{ARTICLE_HTML}{COMMENTS_HTML}</div>",
    "text around": f"<div><p>{OTHER}<div>{ARTICLE_HTML}</div><p>© Us</div>",
    "lead apart": f"<div><h1>Title</h1><div class=a>{FIRST}</div><div class=b><p>Short.<p>{LAST}"
    f"<p>End</div>{COMMENTS_HTML}</div>",
    "own header": f'<div><div class="post-header"><h1>Title</h1>By Kim</div><div>{BODY}</div></div>',
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<td><p>{OTHER}<p>More</table><p>© Us",
    "wrapped": f'<form><div class="sidebar-layout"><div>{ARTICLE_HTML}</div><aside>{OTHER}</aside></div>',
    "interrupted": f"<article><header><h1>Title</h1><p>By Kim</p></header><p>{FIRST}</p>"
    f'<div class="ad">{OTHER}</div><form><label>Mail</label><input></form><div><div><p>Short.</div>'
    f"</div><ul>{LINKS}</ul><p>{LAST}<p hidden>x<p>End<footer>{OTHER}</footer></article>",
    "boxes": f"<div><ul>{LINKS}</ul></div><div>{''.join(f'<div>{b}</div>' for b in BLOCKS)}</div>",
    "breaks": f"<div><a href=/>Home</a></div><div>{'<br><br/>'.join(BLOCKS)}</div><div>© Us</div>",
    "title apart": f"<div class=a><h1>Title</h1></div><div class=b>{BODY}</div><div>{OTHER}</div>",
    "flat": f"<title>x</title><nav>{OTHER}</nav>{ARTICLE_HTML}<footer>{OTHER}</footer>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_handles_markup_entities_and_whitespace():
    page = """<P title="a > b">1 &lt; 2\n\t&amp;<b>bold</b>ly &#233;&#x1F600; 3 < 4</P><!-- <p>no -->
        <script>"</p>"</script><style>p{}</style><p>  &lt;i&gt;<svg><text>x</text></svg> &#%s;"""
    assert extract_page_text(page % ("9" * 5000)) == "1 < 2 &boldly é😀 3 < 4\n<i> �"


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(re.split("(?=<)|(?<=>)", '<"&' + "".join(LAYOUTS.values())))
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line and line == line.strip() for line in text.splitlines())


def test_extracts_articles_from_generated_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_rows(read_table(spark, sample_dir, "pages")):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_articles(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark):
    deeply_nested_html = "<div>" * 30_000 + f"<p>{FIRST}" * 10_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<nav>x"),
        (4, "u", deeply_nested_html),
    ]
    rows += [(None, "u", "bare")] * 2
    result = extract_main_text(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, PAGES_SCHEMA), "text"
        )
    )
    expected_texts = ["", "", "", "\n".join([FIRST] * 10_000), "bare", "bare"]
    assert_same_rows(
        result, [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )
    assert (
        extract_main_text(create_small_dataframe(spark, [], PAGES_SCHEMA)).count() == 0
    )
