"""Tests for extracting article text from HTML. All inline pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_random_text, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, table
from tillhouse.llm import queries
from tillhouse.llm.article import extract_article_blocks
from tillhouse.llm.html_blocks import parse_text_blocks
from tillhouse.llm.main_text import TemplateConfig, extract_main_text
from tillhouse.llm.numeric import lengths_to_bounds
from tillhouse.llm.suffix_array import find_shared_runs

PAGES_SCHEMA = "page_id long, url string, html string"
TAGS = "p h1 div /div li td form main article /article script".split()
FRAGMENTS = [*"<>/&\"'= x;#-!", *TAGS, *map("<{}>".format, TAGS)]
COOKIE_NOTICE = "We use biscuits to improve your stay on this site."


def extract_article_texts(page: str) -> list[str]:
    return [
        block.text
        for block in extract_article_blocks(parse_text_blocks(page), template_pages=5)
    ]


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=5),
    st.integers(1, 6),
    st.integers(1, 3),
)
def test_suffix_array_shared_runs_match_brute_force(pages, length, min_pages):
    runs_per_page = [
        {tuple(page[n : n + length]) for n in range(len(page) - length + 1)}
        for page in pages
    ]
    expected = [
        run
        for run in set().union(*runs_per_page)
        if sum(run in page_runs for page_runs in runs_per_page) >= min_pages
    ]
    tokens = np.array(sum(pages, []), np.uint64)
    starts = find_shared_runs(
        tokens, lengths_to_bounds(list(map(len, pages))), length, min_pages
    )
    assert sorted(tuple(tokens[n : n + length]) for n in starts) == sorted(expected)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "plain &amp; <b>bo</b>ld\n\t&#233;&lt;p&gt; 1 < 2",
            ["plain & bold é<p> 1 < 2"],
        ),
        (
            "<p><b>one<br><p>two</i></p><ul><li>three<li>four",
            ["one", "two", "three", "four"],
        ),
        (
            '<title>t</title><script>"</p>"</script><STYLE>p{}</STYLE><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            '<p title="a > b">kept</p><p hidden>no</p><p style="display: none">no',
            ["kept"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
        ("<p>cut off <a href='x", ["cut off"]),
        (
            "<header><h1>Site</h1></header><p>text</p><form>Name</form><footer>x",
            ["text"],
        ),
        (
            "<div class='page has-sidebar'><p>text</p><div class=topAd>Buy</div></div>",
            ["text"],
        ),
        ("<form><main><p>text</p></main>more</form>", ["text"]),
        ("<p>before <button>Press</button>after<svg/>wards</p>", ["before afterwards"]),
        (
            "<div><a href=/>Home</a> | <a href=/a>About us</a></div><div>text</div>",
            ["text"],
        ),
        (
            "<p>Hello</p><article><header><h1>Title</h1>By me</header><section><p>one</section>"
            "<aside>See</aside><div><p>two</p></div><article><p>A very long remark</article>",
            ["Title", "one", "two"],
        ),
        (
            "<div class=a><h1>Title</h1><p>one</p><div class=q>quoted</div><p>two</p></div>"
            "<div class=b><div><p>A reader's remark that is longer than the article</div></div>",
            ["Title", "one", "quoted", "two"],
        ),
        ("<table><tr><td>Menu<td><p>first</p><p>second</table>", ["first", "second"]),
        (
            "<main><section><h2>One</h2><p>a</p></section><section><h2>Two</h2><p>bc</section>",
            ["One", "a", "Two", "bc"],
        ),
        (
            "<div><h1>T</h1><div><p>a<p>b</div><div><p>c<p>d</div></div><div>e</div>",
            [*"Tabcd"],
        ),
        (
            "<div class=a><p>prices</p><table><tr><td>1<td>2</table></div><div>x",
            ["prices", *"12"],
        ),
        (
            f"<div><h1>Site</h1><p>Hi</div><div><h2>Title</h2><p>{COOKIE_NOTICE}",
            ["Title", COOKIE_NOTICE],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_article_using_markup_only(page, expected):
    assert extract_article_texts(page) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "{menu}<div class=a>{title}<p>Keep the lead</p><div class=b>{text}</div></div>{rest}",
        "{menu}<div class=a><div class=h>{title}<p>By Ann</div><div>{text}</div></div>{rest}",
        "{menu}<div class=a>{title}<div>Keep one</div><h2>Keep</h2><div>Keep it</div></div>{menu}",
        "<body>{menu}{title}{text}<ul><li>Keep the list</ul>{thread}{rest}",
        "{menu}<article>{title}{text}{thread}</article>{rest}",
        "<div class=a>{title}{text}</div><div><article><h3>Teaser</h3><p>Read on</article></div>",
        "<main><article>{title}{text}</article><section><article><p>Well said</article></section>",
        "<div class=content-sidebar><div>{title}{text}</div><div class=sidebar><p>Also</div></div>",
        "<form>{menu}<div id=content>{title}{text}</div>{rest}</form>",
        "<div class=a>{title}<div class=b>{text}</div><div class=c>{text}</div></div>{thread}",
        "<div id=top><h1>Site</h1></div><div id=a><div class=post-header>{title}</div>{text}</div>",
    ],
)
def test_extracts_article_despite_uninformative_or_misleading_element_names(layout):
    page = layout.format(
        title="<h1>Keep the title</h1>",
        text="<p>Keep this long paragraph of the article, which goes on and on.</p>"
        * 3,
        menu="<div class=m><a href=a>Home</a> <a href=b>About</a></div><div class=n><p>Hello</div>",
        thread="<div class=t><h3>Said</h3><div class=u><p>Yes</div><div class=u><p>No</div></div>",
        rest="<div class=r><h3>More</h3><p>A teaser</p></div><div class=s>All ours</div>",
    )
    assert extract_article_texts(page) == re.findall("Keep[^<]*", page)


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60))
def test_handles_arbitrary_markup(fragments):
    assert all(
        text == text.strip() != "" for text in extract_article_texts("".join(fragments))
    )


def test_removes_host_boilerplate_regardless_of_sharding(spark):
    def make_page(page_id: int) -> str:
        return (
            f"<div><p>{COOKIE_NOTICE}</p><p>{make_random_text(page_id, 30)}</p><p>Share this story</p>"
            f"<p>{make_random_text(-page_id, 20)}</p><p>All of this belongs to the Daily Example, {page_id}</p>"
        )

    rows = [(n, f"https://big.example/{n}", make_page(n)) for n in range(1, 200)]
    rows += [
        (200, "https://big.example/copy", make_page(1)),
        (201, "https://alone.example/", make_page(1)),
    ]
    expected = [
        (n, url, f"{make_random_text(n, 30)}\n{make_random_text(-n, 20)}")
        for n, url, _ in rows[:-2]
    ]
    expected += [
        (*rows[-2][:2], expected[0][2]),
        (*rows[-1][:2], "\n".join(extract_article_texts(make_page(1)))),
    ]
    assert COOKIE_NOTICE in expected[-1][2]
    for config in TemplateConfig(), TemplateConfig(shard_bytes=1):
        assert_same_rows(
            extract_main_text(table(spark, rows, PAGES_SCHEMA), config), expected
        )


def test_keeps_quotation_but_removes_equally_frequent_boilerplate(spark):
    quotation = make_random_text("quotation", 12)
    shared_html = f"<p>{quotation}</p><div class=x7>{COOKIE_NOTICE}</div>"
    rows = [
        (
            n,
            "a://b",
            f"<article><p>{make_random_text(n, 30)}</p>{shared_html * (n % 2)}",
        )
        for n in range(20)
    ]
    assert_same_rows(
        extract_main_text(table(spark, rows, PAGES_SCHEMA)),
        [
            (n, url, make_random_text(n, 30) + f"\n{quotation}" * (n % 2))
            for n, url, _ in rows
        ],
    )


def test_returns_one_row_per_edge_case_page(spark):
    long_text = make_random_text("long", 200_000)
    duplicate_html = "<p>the same page under every address</p>"
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "x", "<nav>menu"),
        (3, "a://b", f"<p>{long_text}"),
    ]
    rows += [(4, "a://c", duplicate_html)] * 7
    expected = [(1, None, ""), (2, "", ""), (None, "x", ""), (3, "a://b", long_text)]
    expected += [(4, "a://c", duplicate_html[3:-4])] * 7
    pages = with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    assert_same_rows(extract_main_text(pages), expected)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_sample_articles_in_a_single_parse(spark, sample_dir):
    def get_expected_text(page: str) -> str:
        parts = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    texts = queries.main_texts(spark, sample_dir)
    pages = queries.table(spark, sample_dir, "pages").collect()
    assert_same_rows(
        texts,
        [
            (n, url, get_expected_text(page), len(get_expected_text(page)))
            for n, url, page in pages
        ],
    )
    assert (
        get_physical_plan(texts).partition("Initial Plan")[0].count("ArrowEvalPython")
        == 1
    )
