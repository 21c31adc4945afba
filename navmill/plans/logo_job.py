"""Resumable job that resolves logos for the AMC mapping and writes them to a result file."""

from pyspark.sql import DataFrame, SparkSession

from navmill.operators import logos
from navmill.plans import report
from navmill.runtime import materialize
from navmill.sources.logo_files import (
    load_logo_mapping,
    load_logo_progress,
    save_logo_results,
)


def resume_mapping(
    spark: SparkSession, mapping_path: str, progress_path: str
) -> DataFrame:
    """Load the AMC mapping and merge in any usable results from a previous run."""
    mapping = load_logo_mapping(spark, mapping_path)
    return logos.merge_previous_results(
        mapping, load_logo_progress(spark, progress_path)
    )


def resolve_amc_logos(
    spark: SparkSession,
    mapping_path: str,
    result_path: str,
    pages: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Resolve logos not yet marked successful in ``result_path`` and write the results back."""
    mapping = materialize(resume_mapping(spark, mapping_path, result_path))
    resolved = materialize(logos.resolve_logos(mapping, pages, responses))
    save_logo_results(resolved, result_path)
    report.show({"Logos by outcome": logos.logo_status_summary(resolved)})
    return resolved
