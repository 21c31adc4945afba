"""Window specs over prices, partitioned by scheme and ordered by date.

Use them only on tables with one row per scheme and day. This bounds the partition size (about 7,500
rows in twenty years) regardless of duplicates in the raw file. The daily windows share the same
partitioning and ordering, so any number of them costs one shuffle and one sort.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import add_months, lag, when


def date_ordered_window() -> WindowSpec:
    """Return a per-scheme window ordered by date, for ``lag``, ``lead`` and ``row_number``."""
    return Window.partitionBy("scheme_code").orderBy("nav_date")


def cumulative_window() -> WindowSpec:
    """Return a window over a scheme's rows up to and including the current row."""
    return date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def preceding_rows_window() -> WindowSpec:
    """Return a window over a scheme's rows before the current row."""
    return date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)


def full_history_window() -> WindowSpec:
    """Return a window over all rows of a scheme."""
    return date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def lag_months(column: str, months: int = 1) -> Column:
    """Lag ``column`` by ``months`` in a table keyed by scheme and month; null across a gap."""
    window = Window.partitionBy("scheme_code").orderBy("month")
    is_contiguous = lag("month", months).over(window) == add_months("month", -months)
    return when(is_contiguous, lag(column, months).over(window))
