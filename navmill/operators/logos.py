"""Logo selection and verification for each AMC, using stored pages and image responses."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    posexplode_outer,
    struct,
    upper,
    when,
)

from navmill.functions.markup import extract_image_references
from navmill.functions.text import null_if_missing, strip
from navmill.functions.urls import image_extension, normalize_site_url
from navmill.operators.joins import is_broadcastable, join_lookup

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAPPING_COLUMNS = ("amc", "domain", "logo_url", "status")

# Logo resolution statuses.
SUCCESS = "SUCCESS"
UNVERIFIED = "UNVERIFIED"
NOT_FOUND = "LOGO NOT FOUND"
WEBSITE_ERROR = "WEBSITE ERROR"
NO_DOMAIN = "NO DOMAIN"

# Scoring weights for logo candidates: keywords in the image's URL or label, the URL's file
# extension, and fixed scores for Open Graph images and icons.
KEYWORD_SCORES = {
    "logo": 10,
    "brand-logo": 10,
    "brand_logo": 10,
    "site-logo": 10,
    "site_logo": 10,
    "header-logo": 10,
    "header_logo": 10,
    "company-logo": 10,
    "company_logo": 10,
    "brand": 4,
    "header": 4,
    "navbar": 4,
    "nav-logo": 4,
    "company": 4,
}
EXTENSION_SCORES = {".svg": 5, ".png": 3}
KIND_SCORES = {"og": 5, "icon": 2}

_REFERENCE_COLUMNS = ("kind", "image_url", "label")


def clean_mapping(raw_mapping: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in an AMC mapping or progress file."""
    return raw_mapping.select(
        "row_id", *(null_if_missing(name).alias(name) for name in MAPPING_COLUMNS)
    )


def normalize_domains(mapping: DataFrame) -> DataFrame:
    """Add ``site``, the normalized URL under which the AMC's home page is stored."""
    return mapping.withColumn("site", normalize_site_url("domain"))


def _is_successful() -> Column:
    return upper(strip("status")).eqNullSafe(SUCCESS)


def merge_previous_results(mapping: DataFrame, progress: DataFrame | None) -> DataFrame:
    """Merge a previous run's results into the mapping, joining on the trimmed AMC name.

    Only the first mapping row per name is updated. Its ``logo_url`` and ``status`` each take the
    last non-blank value in ``progress``.
    """
    if progress is None:
        return mapping
    result_cols = ("logo_url", "status")
    amc_key = struct(strip("amc").alias("name")).alias("house")
    first_rows = mapping.groupBy(amc_key).agg(F.min("row_id").alias("row_id"))
    previous_results = progress.groupBy(amc_key).agg(
        *(
            max_by(name, when(strip(name) != "", col("row_id"))).alias(
                f"earlier_{name}"
            )
            for name in result_cols
        )
    )
    return (
        mapping.join(first_rows.join(previous_results, "house"), "row_id", "left")
        .withColumns({name: coalesce(f"earlier_{name}", name) for name in result_cols})
        .select(*mapping.columns)
    )


def _extract_page_references(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch["html"].to_pylist(), batch["url"].to_pylist())
        page_refs = [
            list(extract_image_references(html, url)) if html else None
            for html, url in pages
        ]
        references = pa.array(
            page_refs,
            pa.list_(pa.struct(dict.fromkeys(_REFERENCE_COLUMNS, pa.string()))),
        )
        yield batch.select(["fetch_id", "domain"]).append_column(
            "references", references
        )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Explode each fetch into image references (one null reference if none) and add ``has_page``.

    Pages are parsed in the scan stage and never shuffled. They compress well and parse slowly, so
    this job benefits from a lower ``spark.sql.files.maxPartitionBytes`` than usual.
    """
    fields = ", ".join(f"{name}: string" for name in _REFERENCE_COLUMNS)
    schema = f"fetch_id bigint, domain string, references array<struct<{fields}>>"
    return (
        pages.select("fetch_id", "domain", "url", "html")
        .mapInArrow(_extract_page_references, schema)
        .select("*", isnotnull("references").alias("has_page"))
        .select("fetch_id", "domain", "has_page", posexplode_outer("references"))
        .select("fetch_id", "domain", "has_page", expr("pos + 1L AS ordinal"), "col.*")
    )


def logo_candidates(pages: DataFrame) -> DataFrame:
    """Extract every image reference as an absolute URL, with its position within the page."""
    return _parse_pages(pages).dropna(subset="ordinal").drop("has_page")


def _with_score(candidates: DataFrame) -> DataFrame:
    url = col("lower_url")
    text = col("lower_text")
    rules = [
        *(
            (text.contains(keyword), weight)
            for keyword, weight in KEYWORD_SCORES.items()
        ),
        *(
            (url.endswith(extension), weight)
            for extension, weight in EXTENSION_SCORES.items()
        ),
    ]
    fixed_scores = (
        when(col("kind") == kind, weight) for kind, weight in KIND_SCORES.items()
    )
    score = coalesce(
        *fixed_scores,
        sum(is_match.cast("bigint") * weight for is_match, weight in rules),
    )
    lowercase_cols = {
        "lower_url": lower("image_url"),
        "lower_text": lower(concat_ws(" ", "image_url", "label")),
    }
    return candidates.withColumns(lowercase_cols).select(
        *candidates.columns, score.alias("score")
    )


def score_logos(candidates: DataFrame) -> DataFrame:
    """Score logo candidates and keep those with a positive ``score``."""
    return _with_score(candidates).filter(col("score") > 0)


def _get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest fetch per ``domain``, with ``has_page`` and its best logo, if any."""
    is_logo = col("score") > 0
    sort_key = struct(
        "fetch_id",
        when(is_logo, col("score")).alias("score"),
        (-col("ordinal")).alias("earliness"),
        when(is_logo, col("image_url")).alias("logo_url"),
        "has_page",
    )
    best_per_domain = (
        _with_score(_parse_pages(pages))
        .groupBy("domain")
        .agg(F.max(sort_key).alias("best"))
    )
    return best_per_domain.select(
        "domain", "best.fetch_id", "best.logo_url", "best.score", "best.has_page"
    )


def best_logos(pages: DataFrame) -> DataFrame:
    """Select the top-scoring image from each site's latest fetch, breaking ties by earliest position."""
    return _get_latest_fetches(pages).dropna(subset="logo_url").drop("has_page")


def verify_images(logos: DataFrame, responses: DataFrame) -> DataFrame:
    """Flag whether the latest response for ``logo_url`` was an image, and add its content type.

    Servers often send the wrong type, so a response is also valid if the URL path has an image extension.
    """
    latest_responses = responses.groupBy(col("url").alias("logo_url")).agg(
        lower(coalesce(max_by("content_type", "response_id"), lit(""))).alias("sent")
    )
    declared_type = col("sent")
    image_type = when(declared_type.contains("image/"), declared_type).when(
        declared_type.isNotNull(), image_extension("logo_url")
    )
    return join_lookup(logos, latest_responses, ["logo_url"], "left").select(
        *logos.columns,
        image_type.isNotNull().alias("is_valid"),
        coalesce(image_type, declared_type, lit("")).alias("content_type"),
    )


def resolve_logos(
    mapping: DataFrame, pages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Resolve a logo and status for each mapping row. Already successful rows are left unchanged."""
    pending = normalize_domains(mapping.filter(~_is_successful())).drop(
        "logo_url", "status"
    )
    pending_domains = pending.select(col("site").alias("domain"))
    # Filtering to pending domains only saves parsing time, which does not justify shuffling the pages.
    if is_broadcastable(pending_domains):
        pages = pages.join(broadcast(pending_domains), "domain", "left_semi")
    site_logos = verify_images(_get_latest_fetches(pages), responses).withColumnRenamed(
        "domain", "site"
    )
    status = (
        when(isnull("site"), NO_DOMAIN)
        .when(~col("has_page").eqNullSafe(True), WEBSITE_ERROR)
        .when(isnull("logo_url"), NOT_FOUND)
        .when(col("is_valid"), SUCCESS)
        .otherwise(UNVERIFIED)
    )
    resolved = join_lookup(pending, site_logos, ["site"], "left").withColumns(
        {"status": status, "logo_url": coalesce("logo_url", lit(""))}
    )
    return mapping.filter(_is_successful()).unionByName(
        resolved.select(*mapping.columns)
    )


def logo_status_summary(resolved: DataFrame) -> DataFrame:
    """Return one row of total and per-status counts. Matching ignores case but not whitespace."""
    statuses = {
        "success": SUCCESS,
        "unverified": UNVERIFIED,
        "not_found": NOT_FOUND,
        "website_errors": WEBSITE_ERROR,
        "no_domain": NO_DOMAIN,
    }
    return resolved.agg(
        count("*").alias("total"),
        *(
            count_if(upper("status") == status).alias(name)
            for name, status in statuses.items()
        ),
    )


def filter_mapping_by_amcs(mapping: DataFrame, schemes: DataFrame) -> DataFrame:
    """Keep the mapping rows whose trimmed AMC name appears in ``schemes``."""
    amc_names = schemes.select(strip("amc").alias("house")).distinct()
    keyed_mapping = mapping.withColumn("house", strip("amc"))
    return join_lookup(keyed_mapping, amc_names, ["house"], "left_semi").drop("house")


def get_amc_logos(resolved: DataFrame) -> DataFrame:
    """Return the logo from the first successful row for each trimmed AMC name (``house``)."""
    return (
        resolved.filter(_is_successful())
        .groupBy(strip("amc").alias("house"))
        .agg(min_by("logo_url", "row_id").alias("logo_url"))
    )
