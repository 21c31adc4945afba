"""Queries for each step of AMC logo resolution."""

from pyspark.sql import DataFrame, SparkSession

from navmill.operators import logos
from navmill.plans.tables import FundTables

_CANDIDATE_COLUMNS = ("fetch_id", "ordinal", "kind", "image_url")


def logo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all image references from the stored pages as absolute URLs."""
    pages_df = FundTables(spark, data_dir).raw("amc_pages")
    return logos.logo_candidates(pages_df).select(*_CANDIDATE_COLUMNS)


def score_logos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible logo candidates with their scores."""
    pages_df = FundTables(spark, data_dir).raw("amc_pages")
    return logos.score_logos(logos.logo_candidates(pages_df)).select(
        *_CANDIDATE_COLUMNS, "score"
    )


def best_logos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best logo candidate for each fetched site."""
    return logos.best_logos(FundTables(spark, data_dir).raw("amc_pages"))


def verify_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each selected logo URL returned an image."""
    logo_urls_df = best_logos(spark, data_dir).select("logo_url").distinct()
    return logos.verify_images(
        logo_urls_df, FundTables(spark, data_dir).raw("image_responses")
    )


def logo_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logo resolution results by status."""
    tables = FundTables(spark, data_dir)
    return logos.logo_status_summary(tables.logos_of(tables.logo_mapping))
