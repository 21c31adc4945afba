"""Exact ranks, medians and top-k queries that avoid sorting a large group in a single task.

Peer groups are skewed: one can hold a third of all schemes, and ``rank()`` or ``median`` would
process it in a single task. Instead, rows are counted per distinct value, and the distinct values
are range-partitioned into buckets of roughly equal size regardless of their distribution. A value's
position is the row count of all preceding buckets plus its position within its own bucket.

Tables known to be small use Spark's built-in functions, which need fewer stages.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    rank,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from navmill.operators.joins import is_broadcastable, join_lookup
from navmill.runtime import materialize

# Number of salt buckets used to keep tied rows, such as a group's nulls, from skewing the rank join.
TIE_SALT_BUCKETS = 64


def build_group_key(keys: Sequence[str]) -> Column:
    """Combine ``keys`` into a ``_group`` struct column for use as a null-safe join key."""
    return struct(*(keys or [lit(0).alias("everything")])).alias("_group")


def with_range_bucket(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` into similarly sized buckets and add their ID as ``band``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("band", spark_partition_id())
    )


def _compute_rank_counts(values: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Compute the ``tied``, ``below`` and ``total`` row counts per ``_group`` and ``_value``."""
    value_counts = values.groupBy("_group", "_value").agg(
        count("*").alias("tied"), *agg_exprs
    )
    value_counts = with_range_bucket(value_counts, "_group", "_value")
    bucket_window = Window.partitionBy("_group").orderBy("band")
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = (
        value_counts.groupBy("_group", "band")
        .agg(F.sum("tied").alias("size"))
        .select(
            "_group",
            "band",
            (F.sum("size").over(bucket_window) - col("size")).alias("in_lower_bands"),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    value_window = Window.partitionBy("_group", "band").orderBy("_value")
    rows_below = col("in_lower_bands") + F.sum("tied").over(value_window) - col("tied")
    return value_counts.join(bucket_offsets, ["_group", "band"]).withColumn(
        "below", rows_below
    )


def _window_rank(keys: Sequence[str], value: Column) -> Column:
    return (
        rank()
        .over(Window.partitionBy(*keys).orderBy(value.asc_nulls_last()))
        .cast("bigint")
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    size_name: str | None = None,
) -> DataFrame:
    """Add column ``name`` with the ascending SQL ``rank()`` of ``value`` per ``keys`` group.

    Nulls tie for last. If ``size_name`` is given, the group size is added under that name. ``df``
    is read twice and joined on its values, so it should be materialized.
    """
    if is_broadcastable(df):
        size_columns = (
            {size_name: count("*").over(Window.partitionBy(*keys))} if size_name else {}
        )
        return df.withColumns({name: _window_rank(keys, value), **size_columns})
    sort_key = coalesce(value.cast("double"), lit(float("nan")))
    salt = pmod(F.hash(*df.columns), lit(TIE_SALT_BUCKETS))
    salted = df.select(
        "*", build_group_key(keys), sort_key.alias("_value"), salt.alias("_salt")
    )
    rank_columns = {name: col("below") + 1} | (
        {size_name: col("total")} if size_name else {}
    )
    ranks = (
        _compute_rank_counts(
            salted, sequence(F.min("_salt"), F.max("_salt")).alias("salts")
        )
        .withColumns(rank_columns)
        .select("_group", "_value", explode("salts").alias("_salt"), *rank_columns)
    )
    return salted.join(ranks, ["_group", "_value", "_salt"]).select(
        *df.columns, *rank_columns
    )


def with_ranks(
    df: DataFrame, row_key: str, keys: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add one :func:`with_rank` column per entry in ``values``, sharing a single set of shuffles.

    ``row_key`` must be unique and not null.
    """
    if is_broadcastable(df):
        return df.withColumns(
            {name: _window_rank(keys, v) for name, v in values.items()}
        )
    unpivoted = df.select(
        row_key, *keys, *(v.alias(name) for name, v in values.items())
    ).unpivot([row_key, *keys], list(values), "metric", "value")
    ranked = with_rank(unpivoted, [*keys, "metric"], col("value"), "rank")
    pivoted = ranked.groupBy(row_key).agg(
        *(
            F.max(when(col("metric") == name, col("rank"))).alias(name)
            for name in values
        )
    )
    return df.join(pivoted, row_key).select(*df.columns, *values)


def aggregate_with_median(
    df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column], of: str, name: str
) -> DataFrame:
    """Group by ``keys``, compute ``agg_exprs`` and add the exact median of ``of`` as ``name``.

    The median ignores nulls and averages the two middle values for even counts. Reads ``df`` twice.
    """
    if is_broadcastable(df):
        return df.groupBy(*keys).agg(*agg_exprs, F.median(of).alias(name))
    values = df.filter(col(of).isNotNull()).select(
        build_group_key(keys), col(of).alias("_value")
    )
    midpoint = col("total") / 2
    medians = (
        _compute_rank_counts(values)
        .filter((col("below") <= midpoint) & (col("below") + col("tied") >= midpoint))
        .groupBy("_group")
        .agg(((F.min("_value") + F.max("_value")) / 2).alias(name))
    )
    summary = df.groupBy(*keys).agg(*agg_exprs).select("*", build_group_key(keys))
    return summary.join(medians, "_group", "left").drop("_group")


def with_median_of_others(
    df: DataFrame, population: DataFrame, keys: Sequence[str], of: str
) -> DataFrame:
    """Add the leave-one-out count (``others``) and exact ``median_of_others`` per ``keys`` group.

    Every row of ``df`` must be in ``population``, and values must not be null. Excluding one value
    shifts the median by at most one position, so only each group's three middle values are needed.
    """
    rank_counts = _compute_rank_counts(
        population.select(build_group_key(keys), col(of).alias("_value"))
    )
    first_middle_index = floor(col("total") / 2) - 1
    cumulative_count = col("below") + col("tied")
    median_candidates = rank_counts.groupBy("_group").agg(
        (F.max("total") - 1).alias("others"),
        array(
            *(
                F.min(when(cumulative_count > first_middle_index + n, col("_value")))
                for n in range(3)
            )
        ).alias("_middle"),
    )

    def get_middle_excluding_self(n: int) -> Column:
        middle_values = col("_middle")
        return when(middle_values[n] < col(of), middle_values[n]).otherwise(
            middle_values[n + 1]
        )

    peer_count = col("others")
    low = get_middle_excluding_self(0)
    high = get_middle_excluding_self(1)
    median = when(peer_count % 2 == 1, low).when(peer_count > 0, (low + high) / 2)
    joined = join_lookup(
        df.select("*", build_group_key(keys)), median_candidates, ["_group"]
    )
    return joined.select(*df.columns, "others", median.alias("median_of_others"))


def get_top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, with a leading 1-based ``position`` column.

    Each task keeps its local top ``k``, so only those rows are merged and numbered.
    """
    position = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")
