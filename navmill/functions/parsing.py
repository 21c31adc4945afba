"""Date and number parsing for string columns in the raw files.

Spark's casts accept values that are invalid here ('2026-09', non-ASCII digits, 'NaN'), so each cast
is guarded by a regex. Matching costs as much as the cast itself, so common formats take a fast path
with cheaper checks. Results do not depend on the session's ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    isnotnull,
    lit,
    raise_error,
    when,
)

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PLAIN_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = rf"{_PLAIN_NUMBER}(?:[eE][+-]?[0-9]++)?"


def _cast_if_matches(column: str, pattern: str, data_type: str) -> str:
    """Build SQL that casts the trimmed value if it fully matches ``pattern``, else yields null."""
    text = f"trim(`{column}`)"
    return rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN try_cast({text} AS {data_type}) END"


def lenient_date(column: str) -> Column:
    """Parse a yyyy-MM-dd date, ignoring surrounding spaces. Invalid values become null."""
    text = f"`{column}`"
    return expr(f"""
        CASE WHEN octet_length({text}) = 10 AND {text} >= '0001' AND instr({text}, '-') = 5
              AND locate('-', {text}, 6) = 8 AND right({text}, 1) BETWEEN '0' AND '9'
             THEN try_cast({text} AS date)
             ELSE {_cast_if_matches(column, _ISO_DATE, "date")} END
    """)


def strict_date(column: str) -> Column:
    """Parse like :func:`lenient_date`, but fail the job on invalid dates. Nulls pass through."""
    message = concat(lit(f"Malformed date in column {column}: '"), column, lit("'"))
    return when(isnotnull(column), coalesce(lenient_date(column), raise_error(message)))


def lenient_number(column: str) -> Column:
    """Parse a finite double (ASCII digits, optional sign, point and exponent); null if invalid."""
    number = _cast_if_matches(column, _NUMBER, "double")
    return expr(f"CASE WHEN abs({number}) < double('inf') THEN {number} END")


def lenient_price(column: str) -> Column:
    """Parse a decimal(18,4) price, rounding half away from zero; null if invalid or too large."""
    text = f"`{column}`"
    magnitude = f"abs({_cast_if_matches(column, _NUMBER, 'double')})"
    # Range-check scientific notation as a double first: rounding 1e-999999999 exactly would hang.
    return expr(f"""
        CASE WHEN {text} BETWEEN '0' AND ':' AND length({text}) = octet_length({text})
              AND NOT contains({text}, 'e') AND NOT contains({text}, 'E') AND right({text}, 1) > ' '
             THEN try_cast({text} AS decimal(18,4))
             WHEN {magnitude} < 1e-5 THEN 0
             WHEN {magnitude} < 1e15 THEN try_cast({text} AS decimal(18,4)) END
    """)
