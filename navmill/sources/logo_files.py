"""Read and write the logo job's CSV files: the AMC mapping and the progress of a previous run."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from navmill.errors import InputError
from navmill.operators.logos import MAPPING_COLUMNS, clean_mapping
from navmill.runtime import materialize
from navmill.sources.csv_files import read_csv, write_csv
from navmill.sources.files import publish, resolve_published_path

_log = logging.getLogger(__name__)

# Spark error names that indicate a malformed file rather than a cluster failure.
_UNREADABLE_FILE_ERRORS = (
    "FAILED_READ_FILE",
    "MALFORMED_RECORD_IN_PARSING",
    "TextParsingException",
)


def _with_row_id(raw_df: DataFrame, path: str) -> DataFrame:
    """Cast ``row_id`` or derive it from file order, to break ties between duplicate AMC names."""
    if "row_id" in raw_df.columns:
        row_id = col("row_id").try_cast("bigint")
    elif len(raw_df.inputFiles()) == 1:
        row_id = monotonically_increasing_id() + 1
    else:
        raise InputError(
            f"{path} has several files, so it needs a row_id column to order its rows"
        )
    return clean_mapping(raw_df.withColumn("row_id", row_id))


def load_logo_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Load the manual AMC mapping. Missing-value markers and omitted trailing fields are null."""
    return _with_row_id(read_csv(spark, path, MAPPING_COLUMNS, ragged=True), path)


def load_logo_progress(spark: SparkSession, path: str) -> DataFrame | None:
    """Return a previous run's results, or None if they are missing, unreadable or lack a column."""
    try:
        raw_df = read_csv(spark, resolve_published_path(spark, path), MAPPING_COLUMNS)
        return materialize(_with_row_id(raw_df, path))
    except InputError as error:
        _log.warning("Starting without earlier progress: %s", error)
    except Py4JJavaError as error:
        if not any(name in str(error) for name in _UNREADABLE_FILE_ERRORS):
            raise
        _log.warning("Starting without earlier progress: %s is unreadable", path)
    return None


def save_logo_results(results_df: DataFrame, path: str) -> None:
    """Publish the results as CSV so that the next run can resume from them."""
    publish(
        results_df.sparkSession,
        path,
        lambda staging_path: write_csv(results_df, staging_path),
    )
