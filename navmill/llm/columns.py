"""Column and DataFrame helpers shared by the text operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    transform,
)


def text_or_empty(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with an empty string."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression referenced inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def columns_except(df: DataFrame, names: list[str]) -> list[Column]:
    """Return the columns of ``df`` not in ``names``, ignoring case as Spark does by default."""
    excluded = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [col(f"`{name}`") for name in escaped_names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any columns with the same names.

    The struct is expanded by a generator so that a downstream filter cannot make Spark recompute it.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), inline(array(struct_col)))


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and the 0/1 ``label`` from ``label_col``, dropping documents with both."""
    label = col(label_col).cast("int")
    return (
        labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )
