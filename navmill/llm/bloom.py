"""Bounded-size Bloom filter for prefiltering the large side of a join before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

# Maximum filter size in 64-bit words. Beyond it, more keys only raise the false positive rate.
MAX_WORDS = 1 << 21

_KEYS_PER_WORD = 8


def bloom_prefilter(probe_df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows of ``probe_df`` whose ``key`` is in ``build_df``, plus some false positives.

    ``key`` must be a 64-bit hash column. ``build_df`` is read twice and should be materialized.
    """
    word_idx = pmod(key, lit(min(build_df.count() // _KEYS_PER_WORD + 1, MAX_WORDS)))
    # Shifts use only the lowest six bits of the shift amount.
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(`{key}`, {n})))" for n in (40, 46, 52)
        )
    )
    bloom = build_df.groupBy(word_idx.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    may_match = (word_idx == col("filter_word")) & (
        mask.bitwiseAND(col("filter_bits")) == mask
    )
    return probe_df.join(broadcast(bloom), may_match, "left_semi")
