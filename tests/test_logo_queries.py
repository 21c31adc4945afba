"""Tests comparing logo queries on the source tables with a row-by-row reference implementation."""

import os
import re
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from navmill.functions.markup import extract_image_references
from navmill.functions.text import MISSING_MARKERS
from navmill.functions.urls import IMAGE_EXTENSIONS
from navmill.operators.logos import EXTENSION_SCORES, KEYWORD_SCORES, KIND_SCORES
from navmill.plans.tables import FundTables
from navmill.queries import dashboard, logos, sql
from tests import builders as b
from tests.compare import run_sql


@pytest.fixture(scope="module")
def data_dir():
    """Use the largest scale factor, which includes the rarest page types."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def read_sorted_rows(data_dir, table_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def score_logo_candidates(page):
    references = extract_image_references(page["html"] or "", page["url"])
    for ordinal, (kind, url, label) in enumerate(references, 1):
        keyword_score = sum(
            weight
            for keyword, weight in KEYWORD_SCORES.items()
            if keyword in f"{url} {label}".lower()
        )
        if score := KIND_SCORES.get(
            kind, keyword_score + EXTENSION_SCORES.get(url.lower()[-4:], 0)
        ):
            yield page["fetch_id"], ordinal, kind, url, score


@pytest.fixture(scope="module")
def last_pages(data_dir):
    return {page["domain"]: page for page in read_sorted_rows(data_dir, "amc_pages")}


@pytest.fixture(scope="module")
def winners(last_pages):
    candidates_by_site = {
        site: list(score_logo_candidates(page)) for site, page in last_pages.items()
    }
    return {
        site: max(rows, key=lambda row: row[4])
        for site, rows in candidates_by_site.items()
        if rows
    }


@pytest.fixture(scope="module")
def verdicts(data_dir, winners):
    results_by_url = {best_logo[3]: (False, "") for best_logo in winners.values()}
    for response in read_sorted_rows(data_dir, "image_responses"):
        url = response["url"]
        content_type = (response["content_type"] or "").lower()
        if url in results_by_url:
            extension = urlparse(url).path.lower().rpartition(".")[2]
            fallback = (
                (True, extension)
                if extension in IMAGE_EXTENSIONS
                else (False, content_type)
            )
            results_by_url[url] = (
                (True, content_type) if "image/" in content_type else fallback
            )
    return results_by_url


@pytest.fixture(scope="module")
def resolved(data_dir, last_pages, winners, verdicts):
    def read_cleaned_rows(table_name):
        rows = read_sorted_rows(data_dir, table_name)
        return [
            {k: None if v in MISSING_MARKERS else v for k, v in row.items()}
            for row in rows
        ]

    def resolve_logo(raw_domain):
        site = re.sub(r"^(?!https?://)", "https://", raw_domain).rstrip("/")
        if site in winners:
            url = winners[site][3]
            return url, "SUCCESS" if verdicts[url][0] else "UNVERIFIED"
        if last_pages.get(site, {}).get("html"):
            return "", "LOGO NOT FOUND"
        return "", "WEBSITE ERROR" if raw_domain else "NO DOMAIN"

    mapping = read_cleaned_rows("logo_mapping")
    first_row_by_amc = {
        row["amc"] and row["amc"].strip(): row for row in reversed(mapping)
    }
    for progress_row in read_cleaned_rows("logo_progress"):
        updates = {
            k: progress_row[k]
            for k in ("logo_url", "status")
            if (progress_row[k] or "").strip()
        }
        first_row_by_amc.get(
            progress_row["amc"] and progress_row["amc"].strip(), {}
        ).update(updates)
    for row in mapping:
        if (row["status"] or "").strip().upper() != "SUCCESS":
            row["logo_url"], row["status"] = resolve_logo((row["domain"] or "").strip())
    return mapping


def test_candidates_and_scores_match_reference(spark, data_dir):
    pages = read_sorted_rows(data_dir, "amc_pages")
    assert b.collect_sorted_tuples(logos.logo_candidates(spark, data_dir)) == [
        (page["fetch_id"], ordinal, *reference[:2])
        for page in pages
        for ordinal, reference in enumerate(
            extract_image_references(page["html"] or "", page["url"]), 1
        )
    ]
    assert b.collect_sorted_tuples(logos.score_logos(spark, data_dir)) == [
        row for page in pages for row in score_logo_candidates(page)
    ]


def test_best_logos_and_image_verification_match_reference(
    spark, data_dir, winners, verdicts
):
    assert b.collect_sorted_tuples(logos.best_logos(spark, data_dir)) == sorted(
        (site, best_logo[0], *best_logo[3:]) for site, best_logo in winners.items()
    )
    assert b.collect_sorted_tuples(logos.verify_images(spark, data_dir)) == sorted(
        (url, *result) for url, result in verdicts.items()
    )


def test_resolved_logos_and_status_summary_match_reference(spark, data_dir, resolved):
    tables = FundTables(spark, data_dir)
    logos_df = tables.logos_of(tables.logo_mapping)
    assert b.collect_sorted_tuples(logos_df) == [
        tuple(row.values()) for row in resolved
    ]
    counts = Counter(row["status"].upper() for row in resolved)
    statuses = ("SUCCESS", "UNVERIFIED", "LOGO NOT FOUND", "WEBSITE ERROR", "NO DOMAIN")
    assert b.collect_sorted_tuples(logos.logo_status_summary(spark, data_dir)) == [
        (len(resolved), *(counts[status] for status in statuses))
    ]


def test_amc_overview_matches_reference(spark, data_dir, resolved):
    amc_query = sql.build_standalone_query(
        "SELECT amc, count(*), rank() OVER (ORDER BY count(*) DESC), avg(cagr_3y) "
        "FROM dashboard_dataset WHERE amc IS NOT NULL GROUP BY amc ORDER BY amc"
    )
    logo_url_by_amc = {
        row["amc"].strip(): row["logo_url"]
        for row in reversed(resolved)
        if row["amc"] and row["status"].strip().upper() == "SUCCESS"
    }
    assert b.collect_sorted_tuples(dashboard.amc_landscape(spark, data_dir)) == [
        (
            amc,
            scheme_count,
            rank,
            pytest.approx(avg_cagr),
            logo_url_by_amc.get(amc.strip()),
        )
        for amc, scheme_count, rank, avg_cagr in zip(
            *run_sql(amc_query, data_dir).to_pydict().values()
        )
    ]
