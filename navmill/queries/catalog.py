"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from navmill.queries import (
    breaks,
    clean,
    dashboard,
    incremental,
    investor,
    learning,
    logos,
    model,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        model,
        breaks,
        clean,
        investor,
        dashboard,
        logos,
        incremental,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
