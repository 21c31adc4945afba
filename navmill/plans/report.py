"""Helpers for printing job reports as text tables to stdout."""

from collections.abc import Mapping, Sequence
from itertools import islice

from pyspark.sql import DataFrame

from navmill.runtime import map_concurrently

PREVIEW_ROWS = 30


def _format_cell(value: object) -> str:
    text = (
        f"{value:.8g}"
        if isinstance(value, float)
        else "null" if value is None else str(value)
    )
    return " ".join(text.splitlines())


def _format_table(header: Sequence[str], rows: Sequence[Sequence[object]]) -> str:
    cells = [list(header), *([_format_cell(value) for value in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return "\n".join("  ".join(map(str.ljust, row, widths)).rstrip() for row in cells)


def print_finding(message: str) -> None:
    """Print a message preceded by a blank line."""
    print(f"\n{message}")


def show_rows(
    title: str, header: Sequence[str], rows: Sequence[Sequence[object]]
) -> None:
    """Print already collected rows as a titled table."""
    print_finding(f"== {title} ==\n{_format_table(header, rows)}")


def show(sections: Mapping[str, DataFrame], max_rows: int = PREVIEW_ROWS) -> None:
    """Evaluate the DataFrames concurrently and print up to ``max_rows`` of each under its title."""
    dfs = list(sections.values())
    previews = map_concurrently(
        dfs[0].sparkSession, lambda df: df.take(max_rows + 1), dfs
    )
    for (title, df), preview in zip(sections.items(), previews):
        show_rows(title, df.columns, preview[:max_rows])
        if len(preview) > max_rows:
            print(f"(only the first {max_rows} rows are shown)")


def show_all(title: str, df: DataFrame, page_size: int = 1000) -> None:
    """Print all rows in pages, fetching one partition at a time to the driver."""
    rows = df.toLocalIterator()
    show_rows(title, df.columns, list(islice(rows, page_size)))
    while page := list(islice(rows, page_size)):
        print_finding(_format_table(df.columns, page))
