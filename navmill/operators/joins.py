"""Helpers for skewed joins and highly selective joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Each Bloom filter word is broadcast as a 4-byte index and a 64-bit mask.
_BYTES_PER_WORD = 12


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``, 10 MB by default.

    The size is Spark's own, derived from that of the files behind the table, so no job runs.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    return plan.stats().sizeInBytes() <= plan.conf().autoBroadcastJoinThreshold()


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup`` table with few rows per key.

    Spark broadcasts a small lookup. With a larger one, adaptive query execution splits skewed
    partitions across tasks, but only if both sides come directly from a shuffle. A lookup that was
    just aggregated on the join keys would not be shuffled again, so it is rebalanced first.
    """
    return df.join(
        lookup if is_broadcastable(lookup) else lookup.hint("rebalance"),
        list(join_keys),
        how,
    )


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count per ``key``, avoiding a window over a potentially huge group."""
    group_sizes = df.groupBy(key).agg(count("*").alias(output_col))
    return join_lookup(df, group_sizes, [key]).select(*df.columns, output_col)


def _get_bloom_filter_word_count(keys: DataFrame) -> int:
    """Return the word count of a broadcastable Bloom filter for ``keys``, or 0 to skip the filter."""
    threshold = (
        keys._jdf.queryExecution().optimizedPlan().conf().autoBroadcastJoinThreshold()
    )
    return 0 if is_broadcastable(keys) else max(threshold, 0) // _BYTES_PER_WORD


def _build_bloom_filter(keys: DataFrame, num_words: int) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of ``keys`` as a DataFrame, and the join condition that probes it."""
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 18), lit(num_words)).cast("int")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    a, b, c = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    mask = a.bitwiseOR(b).bitwiseOR(c)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return broadcast(bloom_filter), (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match the much smaller ``keys``. Key types must be identical.

    If ``keys`` is too large to broadcast, a Bloom filter within the threshold is broadcast instead.
    Only rows that pass it are shuffled and joined, so false positives affect speed, not correctness.
    """
    if num_words := _get_bloom_filter_word_count(keys):
        df = df.join(*_build_bloom_filter(keys, num_words), "left_semi")
    return df.join(keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that :func:`semi_join` drops. Rows that fail the Bloom filter skip the shuffle."""
    if not (num_words := _get_bloom_filter_word_count(keys)):
        return df.join(keys, keys.columns, "left_anti")
    bloom_filter, might_contain = _build_bloom_filter(keys, num_words)
    false_positives = df.join(bloom_filter, might_contain, "left_semi").join(
        keys, keys.columns, "left_anti"
    )
    return false_positives.unionByName(
        df.join(bloom_filter, might_contain, "left_anti")
    )
