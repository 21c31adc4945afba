"""Tests for logo extraction and verification. Sites and pages are synthetic, and some are malformed."""

import time

import pytest

from navmill.errors import InputError
from navmill.functions.markup import extract_image_references, resolve_url
from navmill.operators import logos
from navmill.plans import logo_job
from navmill.sources import logo_files
from tests import builders as b

PAGE_URL = "https://a.example/en/p"
HEADER = "amc,domain,logo_url,status\n"


def references(html, url=PAGE_URL):
    return [reference[:2] for reference in extract_image_references(html, url)]


def test_references_are_ordered_by_kind_then_position():
    html = """
        <LINK REL="Shortcut Icon" href=f.ico><link rel=stylesheet href=icons.css><link rel=icon>
        <meta property="OG:IMAGE" content=no><meta property="og:image" content=og>
        <meta property="og:image" content=second>
        <img srcset=" s1 1x, s2 2x" data-image=d src=old SRC="a?x=1&amp;y=2" data-src>
        <img src="data:image/png;base64,AA" data-original=d />
    """
    assert references(html, url=None) == [
        ("img", "a?x=1&y=2"),
        ("img", "d"),
        ("img", "s1"),
        ("img", "d"),
        ("og", "og"),
        ("icon", "f.ico"),
    ]


@pytest.mark.parametrize(
    "noise",
    [
        "<!-- <img src=no> -->",
        "<script>write('<img src=no>')</script>",
        "<style>/* <img src=no> */</style>",
        '<img src="http://[x/logo.png">',
        "<![broken section]>",
        "<![ ]>",
        "<![endif>",
        "<![CDATA[ never closed >",
        "<![CDATA[ <img src=no><img src=no> ]]>",
        f"<p>&#{'9' * 5000};</p>",
        '<meta property="og:image"><meta property="og:image" content="no">',
    ],
    ids=lambda noise: noise[:24],
)
def test_irrelevant_or_malformed_markup_is_skipped(noise):
    assert references(f"{noise}<img src='../a b.png'><img src") == [
        ("img", "https://a.example/a b.png")
    ]


@pytest.mark.parametrize("opening", ["<a ", '<a b="', '<a b=">" ', "<!-- <img src=no>"])
def test_large_page_of_unclosed_markup_parses_within_time_limit(opening):
    start_time = time.process_time()
    assert references(f"<img src=a>{opening * 100_000}", url=None) == [("img", "a")]
    assert time.process_time() - start_time < 30


@pytest.mark.parametrize("opening", ["<![endif>", "<![CDATA[>", "<![if>"])
def test_parsing_continues_after_many_unterminated_sections(opening):
    start_time = time.process_time()
    assert references(f"{opening * 100_000}<img src=logo.png>", url=None) == [
        ("img", "logo.png")
    ]
    assert time.process_time() - start_time < 30


@pytest.mark.parametrize(
    ("reference", "expected"),
    [
        ("img//logo.png", "http://a/b/c/img//logo.png"),
        ("//c.example/a/../logo.png", "http://c.example/logo.png"),
        ("g:h", "g:h"),
        ("./g/.", "http://a/b/c/g/"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("..", "http://a/b/"),
        ("../../../g", "http://a/g"),
        ("/./g", "http://a/g"),
        ("g..", "http://a/b/c/g.."),
        ("g;x=1/../y", "http://a/b/c/y"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        (" a\n.png?", "http://a/b/c/a.png?"),
    ],
)
def test_resolve_url_follows_rfc_3986(reference, expected):
    assert resolve_url("http://a/b/c/d;p?q", reference) == expected


def test_selects_highest_scoring_logo_per_page(spark):
    expected = {
        '<img src="/i/Brand-Logo.SVG">': ("https://a.example/i/Brand-Logo.SVG", 29),
        '<meta property="og:image" content="/o"><img src=x.svg>': (
            "https://a.example/en/x.svg",
            5,
        ),
        '<img data-src="../l.png" alt="Logo logo">': ("https://a.example/l.png", 13),
        '<img srcset="//c.example/logo.png?v=2 1x, b 2x">': (
            "https://c.example/logo.png?v=2",
            10,
        ),
        '<img src="p.jpg"><link rel="icon" href="/f.ico">': (
            "https://a.example/f.ico",
            2,
        ),
        '<img src="/p" alt="site" title="-logo" class="navbar">': (
            "https://a.example/p",
            14,
        ),
    }
    pages = [
        (n, html, PAGE_URL, html)
        for n, html in enumerate([*expected, '<img src="p.jpg">'])
    ]
    best_logos = logos.best_logos(b.raw(spark, "amc_pages", pages)).collect()
    assert {row.domain: (row.logo_url, row.score) for row in best_logos} == expected


def test_normalizes_raw_domains_to_site_urls(spark):
    expected = {
        "a.example//": "https://a.example",
        "\xa0http://a.example/\t": "http://a.example",
        "HTTP://A.EXAMPLE": "https://HTTP://A.EXAMPLE",
        " \t": None,
        None: None,
    }
    mapping_df = b.create_df(spark, "domain string", [(domain,) for domain in expected])
    assert dict(logos.normalize_domains(mapping_df).collect()) == expected


def test_verifies_images_by_content_type_with_extension_fallback(spark):
    cases = {
        "https://a.example/x": ("IMAGE/PNG; q=1", (True, "image/png; q=1")),
        "https://a.example/x.JPEG?v=.txt#top": ("text/html", (True, "jpeg")),
        "https://a.example/d;p/x.svg;v=2": (None, (True, "svg")),
        "https://a.example/x?file=a.png": ("Text/HTML", (False, "text/html")),
        "https://a.example/png": (None, (False, "")),
        "https://host.png": ("", (False, "")),
    }
    responses = [
        (n, url, content_type, 404)
        for n, (url, (content_type, _)) in enumerate(cases.items(), 1)
    ]
    responses.append((0, "https://a.example/png", "image/outdated", 200))
    expected = {url: result for url, (_, result) in cases.items()} | {
        "never.png": (False, "")
    }
    urls_df = b.create_df(spark, "logo_url string", [(url,) for url in expected])
    verified_df = logos.verify_images(
        urls_df, b.raw(spark, "image_responses", responses)
    )
    assert {row[0]: row[1:] for row in verified_df.collect()} == expected


def test_progress_merge_updates_only_first_row_per_amc(spark):
    mapping_df = b.raw(
        spark,
        "logo_mapping",
        [
            (5, "A ", "d", "own", "OWN"),
            (7, "A", "d", None, None),
            (8, None, "d", "own", None),
        ],
    )
    progress_df = b.raw(
        spark,
        "logo_progress",
        [
            (1, "\tA", "x", " early ", "EARLY"),
            (2, "A", "x", " ", "LATE"),
            (3, "a", "x", "other case", "OTHER"),
            (4, None, "x", None, "NAMELESS"),
        ],
    )
    merged_df = logos.merge_previous_results(mapping_df, progress_df)
    expected = [
        (5, "A ", "d", " early ", "LATE"),
        (7, "A", "d", None, None),
        (8, None, "d", "own", "NAMELESS"),
    ]
    assert b.collect_sorted_tuples(merged_df) == expected
    assert (
        b.collect_sorted_tuples(logos.merge_previous_results(merged_df, progress_df))
        == expected
    )


def test_logo_job_assigns_every_status_and_resumes_from_previous_output(
    spark, tmp_path
):
    mapping_path = tmp_path / "houses.csv"
    output_path = str(tmp_path / "result")
    amcs = ["ok", "doubt", "bare", "down", "never"]
    csv_rows = "".join(f"{amc},{amc}.example\n" for amc in amcs)
    mapping_path.write_text(
        f"{HEADER}{csv_rows}none,NA,old.png,\ndone,ok.example,, Success\n", "utf-8-sig"
    )

    def run_job(*pages):
        page_rows = [
            (fetch_id, f"https://{site}.example", f"https://{site}.example/home", html)
            for fetch_id, (site, html) in enumerate(pages)
        ]
        responses = [(1, "https://ok.example/logo", "image/png", 200)]
        resolved_df = logo_job.resolve_amc_logos(
            spark,
            str(mapping_path),
            output_path,
            b.raw(spark, "amc_pages", page_rows),
            b.raw(spark, "image_responses", responses),
        )
        return {row.amc: (row.status, row.logo_url) for row in resolved_df.collect()}

    logo_html = "<img src=/logo>"
    first_run = run_job(
        ("ok", logo_html),
        ("doubt", logo_html),
        ("bare", "<p>"),
        ("down", logo_html),
        ("down", ""),
    )
    assert first_run == {
        "ok": ("SUCCESS", "https://ok.example/logo"),
        "doubt": ("UNVERIFIED", "https://doubt.example/logo"),
        "bare": ("LOGO NOT FOUND", ""),
        "down": ("WEBSITE ERROR", ""),
        "never": ("WEBSITE ERROR", ""),
        "none": ("NO DOMAIN", ""),
        "done": (" Success", None),
    }
    second_run = run_job(("down", "<img src=//ok.example/logo>"))
    assert second_run["ok"] == second_run["down"] == first_run["ok"]
    assert second_run["doubt"] == ("WEBSITE ERROR", "")


def test_load_logo_mapping_rejects_missing_file_or_columns(spark, tmp_path):
    path = tmp_path / "houses.csv"
    with pytest.raises(InputError, match="absent"):
        logo_files.load_logo_mapping(spark, str(path))
    path.write_text("amc,logo_url\nAlder,\n")
    with pytest.raises(InputError, match="domain, status"):
        logo_files.load_logo_mapping(spark, str(path))


# Synthetic cases for missing or malformed progress files.
@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("absent.csv", None),
        ("empty.csv", b""),
        ("other_columns.csv", b"amc,status\nAlder,SUCCESS\n"),
        ("binary.csv", bytes(range(256))),
        ("ragged.csv", f"{HEADER}a,b,c,d,e,f\n".encode()),
        ("not_compressed.csv.gz", HEADER.encode()),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_missing_or_malformed_progress_file_is_ignored(spark, tmp_path, name, content):
    if content is not None:
        (tmp_path / name).write_bytes(content)
    assert logo_files.load_logo_progress(spark, str(tmp_path / name)) is None
