"""Schema and content profiling for initial exploration of source data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from navmill.functions.text import null_if_missing
from navmill.operators.ordering import get_top_rows
from navmill.operators.partitions import repartition_by_key

PROFILED_LABELS = ("scheme_plan", "scheme_option", "category_group_clean", "is_active")

# Keys with more rows than this are distributed across tasks to avoid skew.
HOT_KEY_ROW_THRESHOLD = 100_000


def _count_missing_by_column(
    df: DataFrame,
    columns: Sequence[str],
    is_missing: Callable[[str], Column],
    occurrences: Column | None = None,
) -> DataFrame:
    """Count missing values per column in one pass, weighting rows by ``occurrences`` if given."""
    weight = lit(1) if occurrences is None else occurrences
    dtypes = dict(df.dtypes)
    count_exprs = (
        struct(
            lit(name).alias("column_name"),
            lit(dtypes[name]).alias("data_type"),
            zeroifnull(F.sum(when(is_missing(name), weight))).alias("missing_count"),
        )
        for name in columns
    )
    totals = df.agg(
        array(*count_exprs).alias("counts"),
        zeroifnull(F.sum(weight)).alias("total_rows"),
        zeroifnull(F.sum(weight - 1)).alias("duplicate_rows"),
    )
    return totals.select(inline("counts"), "total_rows", "duplicate_rows")


def _count_row_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("_copies"))


def _count_row_occurrences_by_key(df: DataFrame, key: str) -> DataFrame:
    """Run :func:`_count_row_occurrences` on mostly distinct rows that are similar within a ``key``.

    Partitioning by key lets repeated values compress well in the shuffle and avoids ineffective
    map-side aggregation. Only rows with a hot key are partitioned by all columns.
    """
    key_counts = df.groupBy(col(key).alias("_key")).count()
    hot_keys = broadcast(
        key_counts.filter(col("count") > HOT_KEY_ROW_THRESHOLD).select("_key")
    )
    is_hot_key = col(key).eqNullSafe(col("_key"))
    regular_rows = repartition_by_key(df.join(hot_keys, is_hot_key, "left_anti"), key)
    hot_key_rows = df.join(hot_keys, is_hot_key, "left_semi")
    return _count_row_occurrences(regular_rows).union(
        _count_row_occurrences(hot_key_rows)
    )


def profile_columns(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return each column's type and null or NaN count, with total and duplicate row counts.

    Passing a ``key`` whose rows share long strings reduces the cost without changing the result.
    """
    float_columns = {
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    }

    def is_missing(name: str) -> Column:
        return isnull(name) | isnan(name) if name in float_columns else isnull(name)

    row_counts = (
        _count_row_occurrences_by_key(df, key)
        if key in df.columns
        else _count_row_occurrences(df)
    )
    return _count_missing_by_column(row_counts, df.columns, is_missing, col("_copies"))


def count_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the number of exact duplicate rows, excluding first occurrences."""
    duplicate_count = zeroifnull(F.sum(col("_copies") - 1))
    return _count_row_occurrences(df).agg(duplicate_count.alias("duplicate_rows"))


def count_missing_cells(raw_df: DataFrame) -> DataFrame:
    """Count empty or 'NA'-like values per CSV column, sorted by descending missing count."""
    string_df = raw_df.select(*(col(name).cast("string") for name in raw_df.columns))
    counts = _count_missing_by_column(
        string_df, raw_df.columns, lambda name: null_if_missing(name).isNull()
    )
    ordered = get_top_rows(
        counts, [desc("missing_count"), "column_name"], len(raw_df.columns)
    )
    return ordered.select("column_name", "total_rows", "missing_count", "position")


def compute_null_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null count, null count and null percentage for each of ``columns``."""
    null_count = col("missing_count")
    total_rows = col("total_rows")
    return _count_missing_by_column(df, columns, isnull).select(
        "column_name",
        "total_rows",
        (total_rows - null_count).alias("filled_count"),
        null_count.alias("null_count"),
        F.round(try_divide(null_count * 100.0, total_rows), 1).alias("null_pct"),
    )


def get_ordered_sample(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows ordered by ``keys`` as a deterministic preview."""
    return df.orderBy(*keys).limit(k)


def count_schemes_by(schemes: DataFrame, column: str) -> DataFrame:
    """Count schemes per value of ``column``, most frequent first."""
    counts = schemes.groupBy(column).agg(count("*").alias("schemes"))
    return counts.orderBy(desc("schemes"), asc_nulls_last(column))


def get_top_amcs_by_count(schemes: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` AMCs (fund houses) with the most schemes."""
    return count_schemes_by(schemes, "amc").limit(k)


def summarize_universe(schemes: DataFrame) -> DataFrame:
    """Return a single row with the scheme count and the distinct AMC count."""
    return schemes.agg(count("*").alias("schemes"), count_distinct("amc").alias("amcs"))


def count_eligible_by_category(master: DataFrame) -> DataFrame:
    """Count active Direct Growth rows per group. Case-insensitive, unlike the universe filter."""
    is_eligible = (
        col("is_active")
        & col("scheme_plan").rlike(r"(?i)\Adirect\z")
        & col("scheme_option").rlike(r"(?i)\Agrowth\z")
    )
    return count_schemes_by(master.filter(is_eligible), "category_group_clean")


def count_scheme_values(
    master: DataFrame, columns: Sequence[str] = PROFILED_LABELS
) -> DataFrame:
    """Compute value counts for each of ``columns`` in a single pass."""
    return (
        master.select(*(col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("schemes"))
    )


def profile_scheme_master(master: DataFrame) -> DataFrame:
    """Combine value counts, top AMCs and eligible counts per group into one long-format table."""
    top_amcs = get_top_amcs_by_count(master).select(lit("amc"), "*")
    eligible_counts = count_eligible_by_category(master).select(
        lit("eligible_group"), "*"
    )
    return count_scheme_values(master).union(top_amcs).union(eligible_counts)
