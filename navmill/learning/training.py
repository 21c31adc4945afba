"""Shared training utilities: holdout split, deterministic partitioning and evaluation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, avg, col, count, get, lit

SEED = 7
HOLDOUT_MODULUS = 5
MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 100_000


def is_holdout() -> Column:
    """Return whether a scheme belongs to the holdout (test) set."""
    return col("scheme_code") % HOLDOUT_MODULUS == 0


def repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Hash-partition ``row_count`` distinct rows by all columns and sort within partitions.

    MLlib draws random numbers per partition and in row order, so a seed only reproduces a model
    if partitioning and ordering are independent of the input files and the cluster size.
    """
    num_partitions = max(MIN_PARTITIONS, math.ceil(row_count / ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)


def label_counts(df: DataFrame, label_col: str) -> dict[str, int]:
    """Collect row counts sorted by label. ``df`` must be prefiltered to the few valid labels."""
    return dict(sorted(df.groupBy(label_col).count().collect()))


def label_index(label_col: str, labels: Sequence[str]) -> Column:
    """Encode a label as the class index that MLlib expects in ``label``."""
    return (array_position(lit(list(labels)), col(label_col)) - 1.0).alias("label")


def predicted_label(labels: Sequence[str]) -> Column:
    """Decode the class index in ``prediction`` to its label."""
    return get(lit(list(labels)), col("prediction").cast("int"))


def accuracy(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return a single row with the row count and the fraction of correct predictions."""
    is_correct = col(label_col).eqNullSafe(col(prediction_col)).cast("double")
    return df.agg(count("*").alias("test_rows"), avg(is_correct).alias("accuracy"))
