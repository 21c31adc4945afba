"""Read and write CSV files with a header and quoted fields, resolving columns by name."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from navmill.errors import InputError

# Quotes are escaped by doubling, backslashes and NULs are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> None:
    """Raise an ``InputError`` listing any ``required_columns`` that are missing from ``df``."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise InputError(f"{source} lacks the columns: {', '.join(missing_columns)}")


def read_csv(
    spark: SparkSession,
    path: str,
    required_columns: Iterable[str],
    ragged: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with all columns as strings.

    Multiline fields make the files non-splittable, so supply large inputs as multiple files. A
    header mismatch fails the job, as does a row with the wrong field count unless ``ragged`` is set.
    """
    mode = "PERMISSIVE" if ragged else "FAILFAST"
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode=mode
    )
    try:
        raw_df = reader.csv(path)
    except AnalysisException as error:
        raise InputError(f"{path} is absent or is no CSV file") from error
    require_columns(raw_df, required_columns, path)
    return raw_df


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of UTF-8 CSV files that round-trip through :func:`read_csv`."""
    df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)
