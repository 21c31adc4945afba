"""Cleaning helpers for manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

# Missing-value markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(column: str) -> Column:
    """Trim all Unicode whitespace; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return regexp_replace(column, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def null_if_empty(column: str) -> Column:
    """Replace empty strings with null."""
    return expr(f"CASE WHEN `{column}` <> '' THEN `{column}` END")


def null_if_missing(column: str) -> Column:
    """Replace values that exactly match one of :data:`MISSING_MARKERS` with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return expr(f"CASE WHEN `{column}` NOT IN ({markers}) THEN `{column}` END")
