"""Test main-text extraction on synthetic sites and pages, some deliberately malformed."""

import html
import re
import time
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from navmill.llm import html_extraction, queries
from navmill.llm.page_outline import PageOutline
from tests import builders as b
from tests.llm.corpus import CONFLICTING_COLUMNS, LONG_TEXT, prose, read_rows


def extract_main_text(page):
    outline = PageOutline(page)
    return outline.text_at(outline.best_path())


@pytest.mark.parametrize(
    "noise",
    [
        "<nav><ul><li><a href=/>Home<li>More</ul></nav>",
        "<header>Site</header><footer>&copy; Site</footer><aside><p>Also read</aside>",
        '<div class="top cookieNotice"><p>We use cookies</div><div id=ad-3>Buy</div>',
        "<form><p>Sign up<input><button>Go</button></form>",
        '<section class="comments"><article><p>First!</p></article></section>',
        '<SCRIPT>let end = "</p></article>"</SCRIPT><style>p { margin: 0 }</style>',
        "<!-- <p>Old</p> --><![endif]><div hidden>x</div><p style='display: none'>y</p>",
        '<img alt="a > b"><svg><title>Icon</title><path d="M0"/></svg>',
    ],
    ids=lambda noise: noise[:20],
)
def test_removes_boilerplate_around_and_inside_article(noise):
    page = f"<title>T</title>{noise}<article><h1>Title</h1>{noise}<p>Body.</article>{noise}"
    assert extract_main_text(page) == "Title\nBody."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp; simple", "plain & simple"),
        (
            "<p> a\n\t<b>b</b>c &lt;i&gt;&#233;&#x1F600; <p><b>d<br><p>1 < 2",
            "a bc <i>é😀\nd\n1 < 2",
        ),
        ("<p>one <svg><path/></svg>block", "one block"),
        ("<div><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></div>", "a\nb\nc\nd"),
        ("<form><div class=with-sidebar><main><p>Kept</main></div></form>", "Kept"),
        (
            "<div><h2>Title</h2><div><p>The body is long</div></div>",
            "Title\nThe body is long",
        ),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_blocks_are_decoded_trimmed_and_joined(page, text):
    assert extract_main_text(page) == text


BODY = prose(60, "body")
ARTICLE_HTML = f"<h1>Title</h1><p>{BODY}</p>"
NAV_LINKS_HTML = (
    "<a href=/>Home</a> | <a href=/a>News</a> | <a href=/b><b>Contact</b></a>"
)
COMMENTS_HTML = "".join(f"<div class=r><p>{prose(50, n)}</div>" for n in range(8))
LAYOUTS = {
    "long_unnamed_comments": f"<div class=a>{ARTICLE_HTML}</div><div class=z>{COMMENTS_HTML}</div>",
    "bare_divs": f"<div><div>Welcome</div><div>{ARTICLE_HTML}</div><div>Imprint</div></div>",
    "layout_table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "teasers": f"<article>{ARTICLE_HTML}</article><article><h2>Next</h2><p>Read on</article>",
    "link_box": f"<article>{ARTICLE_HTML}<div class=z><h3>See also</h3>{NAV_LINKS_HTML}</div></article>",
    "links_above_title": f"<body><p>{NAV_LINKS_HTML}</p>{ARTICLE_HTML}",
    "suspect_wrapper": f"<div class=sidebar-left><div class=post>{ARTICLE_HTML}</div></div>",
    "page_in_a_form": f"<form><div id=content>{ARTICLE_HTML}</div><div class=ad>Buy</div></form>",
    "site_name_as_h1": f"<div><h1>Site</h1><p>Motto</div><div><h2>Title</h2><p>{BODY}</div>",
    "title_in_the_articles_header": (
        "<header><h1>Site</h1></header><article>"
        f"<header>News<div><h1><b>Title</b></h1></div><p>By Elm</header><p>{BODY}</article>"
    ),
    "title_in_a_box_named_header": (
        "<article><div class=entry-header><h1>Title</h1><time>Today</time></div>"
        f"<div class=entry-content><p>{BODY}</div></article>"
    ),
    "headers_of_other_things": (
        f"<article>{ARTICLE_HTML}<aside><header><h1>Also</h1></header></aside>"
        "<div class=ad-header><h1>Buy</h1></div><header hidden><h1>Old</h1></header></article>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_detects_article_by_structure_when_tags_and_classes_are_ambiguous(layout):
    assert extract_main_text(LAYOUTS[layout]) == f"Title\n{BODY}"


@pytest.mark.parametrize(
    ("page", "rest"),
    [
        (
            f"<article>{ARTICLE_HTML}<p>{NAV_LINKS_HTML}</article>",
            "Home | News | Contact",
        ),
        (
            f"<article>{ARTICLE_HTML}<div>See {NAV_LINKS_HTML}</div></article>",
            "See Home | News | Contact",
        ),
        (f"<section>{ARTICLE_HTML}</section><section><p>More</section>", "More"),
        (
            f"<div class=a>{ARTICLE_HTML}</div><div class=ad>Buy</div><div class=a>More</div>",
            "More",
        ),
        (
            f"<div class=post><div class=a>{ARTICLE_HTML}</div><div class=z>More</div></div>",
            "More",
        ),
        (
            f"<div><h1>Title</h1><section>{BODY}</section><section>More</section></div>",
            "More",
        ),
    ],
    ids=[
        "links",
        "linked_sentence",
        "sections",
        "split_by_an_advert",
        "two_parts",
        "title_above",
    ],
)
def test_preserves_article_links_and_later_sections(page, rest):
    assert extract_main_text(page) == f"Title\n{BODY}\n{rest}"


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{}</div><div class=ad>Buy</div><div><p>{}</div><div>Imprint</div>",
        "<div>{}</div><div><div><p>{}</div></div><div><div>Imprint</div></div>",
        "<table><tr><td>{}<tr><td>{}<tr><td>Imprint</table>",
        "<article>{}</article><article><p>{}</article><article>Read on</article>",
    ],
    ids=["divs", "wrapped_divs", "cells", "articles"],
)
def test_extracts_full_article_split_across_containers_without_attributes(layout):
    rest = prose(800, "rest")
    assert (
        extract_main_text(layout.format(ARTICLE_HTML, rest)) == f"Title\n{BODY}\n{rest}"
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "</i>", '<a b="', "<!--", "<p><li>"]
)
def test_parses_deeply_nested_or_unclosed_markup_within_time_limit(opening):
    start_time = time.process_time()
    assert extract_main_text(f"<p>Text</p>{opening * 30_000}") == "Text"
    assert time.process_time() - start_time < 30


def create_pages_df(spark, rows):
    pages_df = b.create_df(spark, "page_id bigint, url string, html string", rows)
    return pages_df.select(
        "*", *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "text"])
    )


def test_host_consensus_selects_short_article_over_longer_boilerplate(spark):
    notice = prose(40, "note")

    def build_page(page_id, article):
        divs = (
            f'<div class="c-{page_id} x">{article}</div><div class=y><p>{notice}</div>'
        )
        return f"<body class=page-{page_id}><div id=w>{divs}</div>"

    articles = [prose(100, 0), prose(100, 1), "Short.", "Brief.", "Terse.", ""]
    rows = [
        (n, f"https://www.A.example/{n}", build_page(n, text))
        for n, text in enumerate(articles)
    ]
    rows += [
        (6, "http://a.example:80/other", "<main><p>Another template.</main>"),
        (7, "https://b.example/", build_page(7, "Short.")),
        (8, None, f"<p>{LONG_TEXT}"),
        *[(9, "https://a.example/gone", None)] * 2,
    ]
    result_df = html_extraction.extract_main_text(create_pages_df(spark, rows))
    expected_texts = [*articles, "Another template.", notice, LONG_TEXT, "", ""]
    assert b.collect_sorted_tuples(result_df, "page_id", "text", "n_chars", "host") == [
        (row[0], text, len(text), "extra") for row, text in zip(rows, expected_texts)
    ]
    assert html_extraction.extract_main_text(create_pages_df(spark, [])).isEmpty()


def test_consensus_applies_to_every_host_template(spark):
    notice = prose(40, "note")
    articles = [
        (f"t{letter}", prose(100, n)) for letter in "abcdefghijkl" for n in range(2)
    ]
    articles += [("tk", prose(100, 2)), ("tk", prose(100, 3)), ("tl", "Short.")]
    pages = [
        f"<div class={css_class}>{text}</div><div class=y>{notice}</div>"
        for css_class, text in articles
    ]
    pages.append(
        "<div class=ta>This path has fewer votes.</div><div class=tk>More.</div>"
    )
    rows = [(n, "https://a.example/", page) for n, page in enumerate(pages)]
    result_df = html_extraction.extract_main_text(
        create_pages_df(spark, [*rows, rows[-1]])
    )
    expected = [(n, text, True) for n, (_, text) in enumerate(articles)]
    expected += [(len(articles), "More.", True)] * 2
    assert (
        b.collect_sorted_tuples(result_df, "page_id", "text", "by_consensus")
        == expected
    )


def test_skewed_host_is_spread_across_partitions_without_aqe(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    urls = [
        ("//hot.example/", None, f"//s{n % 40}.example/{n}")[n % 3] for n in range(600)
    ]
    rows = [(n, url, f"<article><p>Story {n}</article>") for n, url in enumerate(urls)]
    result = html_extraction.extract_main_text(
        create_pages_df(spark, rows), pages_per_part=5
    )
    result = result.select(
        "page_id", "text", "by_consensus", spark_partition_id()
    ).collect()
    assert sorted(row[:3] for row in result) == [
        (n, f"Story {n}", bool(url)) for n, url, _ in rows
    ]
    assert max(Counter(row[3] for row in result).values()) < len(rows) / 4


def test_extracted_text_matches_article_element_on_sample_data(spark, data_dir):
    results_by_id = b.collect_by_key(queries.page_texts(spark, data_dir), "page_id")
    for page_id, page in read_rows(data_dir, "pages", "page_id", "html"):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert results_by_id[page_id].text == "\n".join(filter(None, lines))
