"""Exact Jaccard similarity self-join with separate strategies for small and large sets.

The split follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees"
(2018), applied to the prefix filtering of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008):

1. Each set's elements are sorted by ascending frequency across sets. The first elements that two
   matching sets share occur early in that order.
2. A small set enumerates the two-element subsets of its prefix, and a large set is added to the
   inverted lists of its prefix elements. Both are *signatures*. The size boundary between the two
   strategies is chosen by estimated cost.
3. Signatures with the same lowest member key (``pivot``) form a *candidate group*. Matching sets
   always have a candidate group in common.
4. Each group is compared in blocks of bounded size, so candidate pairs are never materialized.

Each input row is a set with a unique ``key``, a ``size``, sorted ``elements`` and a batch id
(``lot``).
"""

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from navmill.llm.overlap import find_block_edges
from navmill.llm.shared_elements import find_shared_elements
from navmill.operators.components import find_component_roots
from navmill.operators.joins import join_lookup
from navmill.runtime import materialize

# A block holds about this many sets, or fewer if they have more than _ELEMENTS_PER_SET elements.
SETS_PER_BLOCK = 768

_ELEMENTS_PER_SET = 1024
# Scanning this many entries of an inverted list costs about as much as shuffling one signature.
_ENTRIES_PER_SIGNATURE = 128
_SIZE_CLASSES_PER_DOUBLING = 4


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of elements a set of ``size`` must share with any match."""
    scaled = size * threshold.numerator + (threshold.denominator - 1)
    return call_function("div", scaled, lit(threshold.denominator))


def shared_prefix_length(threshold: Fraction) -> Column:
    """Return the prefix length excluding ``private`` elements. Below 1, the set has no matches."""
    size = col("size")
    return (size - _min_overlap(size, threshold) + 1 - col("private")).cast("int")


def _sort_elements_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's ``shared`` elements, rarest first, and how many are in its ``prefix``.

    Elements unique to a set sort before the shared ones. If they fill the prefix, the set is
    dropped.
    """
    scan_cost = aggregate(
        F.slice("holders", 1, col("prefix")),
        lit(0).cast("long"),
        lambda acc, frequency: acc + least(frequency, lit(SETS_PER_BLOCK)),
    )
    return (
        find_shared_elements(sets)
        .withColumn("prefix", shared_prefix_length(threshold))
        .filter("prefix > 0")
        .select("key", "size", "prefix", "shared", scan_cost.alias("scanned"))
    )


def _estimate_costs_by_size(sorted_sets: DataFrame) -> list[Row]:
    """Estimate the cost of both strategies per size class, collecting at most 128 rows."""
    prefix_length = col("prefix").cast("double")
    return (
        sorted_sets.groupBy(floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING))
        .agg(
            F.max("size").alias("largest"),
            F.sum(prefix_length * (prefix_length + 1) / 2).alias("subsets"),
            F.sum(prefix_length + col("scanned") / _ENTRIES_PER_SIGNATURE).alias(
                "lists"
            ),
        )
        .collect()
    )


def choose_size_boundary(size_costs: Sequence[Row], threshold: Fraction) -> int:
    """Choose the size at which a set counts as large. This affects cost but not the result.

    A small set that could match a large one must also be added to the inverted lists.
    """

    def estimate_cost(boundary: int) -> float:
        subset_cost = sum(row.subsets for row in size_costs if row.largest < boundary)
        list_cost = sum(
            row.lists for row in size_costs if row.largest >= threshold * boundary
        )
        return subset_cost + list_cost

    return min(sorted([1, *(row.largest + 1 for row in size_costs)]), key=estimate_cost)


def _build_signatures(
    sorted_sets: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Build each set's signatures, each with the maximum ``overlap`` if it is the first shared."""
    size = col("size")
    pos = col("place")
    n_shared = col("n_shared")
    prefixes = sorted_sets.select(
        "key",
        "size",
        "prefix",
        F.size("shared").cast("long").alias("n_shared"),
        F.slice("shared", 1, col("prefix") + 1).alias("head"),
    )
    exploded = prefixes.select("*", posexplode("head").alias("place", "element"))
    can_match_large = size * threshold.denominator >= boundary * threshold.numerator
    can_match_on_one_element = _min_overlap(size, threshold) < 2
    list_entries = exploded.filter(
        (can_match_large | can_match_on_one_element) & (pos < col("prefix"))
    ).withColumns({"signature": col("element"), "overlap": n_shared - pos})
    subsets = (
        exploded.filter(size < boundary)
        .withColumn("earlier", explode(F.slice("head", 1, pos)))
        .withColumn("signature", xxhash64("earlier", "element"))
        .withColumn("overlap", n_shared - pos + 1)
    )
    columns = ["signature", "key", "size", "n_shared", "overlap"]
    return list_entries.select(*columns).unionByName(subsets.select(*columns))


def _build_candidate_groups(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per group (``pivot``) and member (``key``), with its ``weight`` in a block."""

    def can_match(other_size_col: str) -> Column:
        scaled_overlap = col("overlap") * (threshold.numerator + threshold.denominator)
        return (
            scaled_overlap >= (col("size") + col(other_size_col)) * threshold.numerator
        )

    # The smaller set of a matching pair could also match a set of its own size.
    list_stats = (
        signatures.groupBy("signature")
        .agg(
            F.min(when(can_match("size"), col("key"))).alias("pivot"),
            F.min(when(can_match("size"), col("size"))).alias("smallest"),
            count("*").alias("members"),
        )
        .filter("members > 1 AND pivot IS NOT NULL")
    )
    weight = ceil(col("n_shared") / _ELEMENTS_PER_SET)
    members = join_lookup(signatures, list_stats, ["signature"]).filter(
        can_match("smallest")
    )
    return members.select("pivot", "key", weight.alias("weight")).distinct()


def _block_id(n_blocks: Column, *salt_cols: str) -> Column:
    return pmod(xxhash64("key", "pivot", *salt_cols), n_blocks)


class SetSimilarityJoin:
    """Self-join that finds pairs of ``sets`` with a Jaccard similarity of at least ``threshold``.

    ``sets`` is read twice, so it should be materialized. ``boundary`` overrides the cost-based size
    boundary.
    """

    def __init__(
        self,
        sets: DataFrame,
        threshold: Fraction,
        boundary: int | None = None,
        block_sets: int = SETS_PER_BLOCK,
    ) -> None:
        self._threshold = threshold
        self._block_sets = block_sets
        self._ordered = materialize(_sort_elements_by_frequency(sets, threshold))
        self.boundary = boundary or choose_size_boundary(
            _estimate_costs_by_size(self._ordered), threshold
        )
        signatures = _build_signatures(self._ordered, threshold, self.boundary)
        self._members = materialize(_build_candidate_groups(signatures, threshold))

    def _block_count(self, weight: Column) -> Column:
        return ceil(F.sum(weight) / self._block_sets)

    def _compare(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        """Find matching pairs among the keys assigned to each ``pivot`` and ``tile``."""
        threshold = self._threshold

        def find_edges(block: pa.Table) -> pa.Table:
            return find_block_edges(block, threshold, spanning)

        sets = self._ordered.select("key", "size", "shared")
        tiled_sets = assignments.select("pivot", "tile", "key").join(sets, "key")
        return tiled_sets.groupBy("pivot", "tile").applyInArrow(
            find_edges, "high long, low long"
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Assign tiles so every pair in a group shares one, unless both members are ``settled``."""
        unsettled = when(col("settled"), 0).otherwise(col("weight"))
        block_counts = members.groupBy("pivot").agg(
            self._block_count(unsettled).alias("loose"),
            self._block_count(col("weight") - unsettled).alias("fixed"),
        )
        unsettled = col("loose")
        settled = col("fixed")
        is_settled = col("settled")
        block = when(is_settled, unsettled + _block_id(settled)).otherwise(
            _block_id(unsettled)
        )
        partner_blocks = sequence(
            lit(0), when(is_settled, unsettled).otherwise(unsettled + settled) - 1
        )
        tile = least("block", "partner") * (unsettled + settled) + greatest(
            "block", "partner"
        )
        return (
            join_lookup(members, block_counts.filter(unsettled > 0), ["pivot"])
            .select("*", block.alias("block"), explode(partner_blocks).alias("partner"))
            .withColumn("tile", tile)
        )

    def _mark_largest_group(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Flag the members of each candidate group's largest connected component as ``settled``."""
        with_roots = members.join(
            roots.withColumnRenamed("high", "key"), "key", "left"
        ).select("pivot", "key", "weight", coalesce("low", "key").alias("root"))
        components = with_roots.groupBy("pivot", "root").agg(
            F.sum("weight").alias("total")
        )
        largest = components.groupBy("pivot").agg(
            F.max(struct("total", "root")).alias("largest")
        )
        is_settled = col("root") == col("largest.root")
        with_largest = join_lookup(with_roots, largest, ["pivot"])
        return with_largest.select(
            "pivot", "key", "weight", is_settled.alias("settled")
        )

    def links(self) -> DataFrame:
        """Return every matching pair of keys as ``high`` and ``low``."""
        members = self._members.withColumn("settled", lit(False))
        return self._compare(self._tiles(members), spanning=False).distinct()

    def roots(self) -> DataFrame:
        """Map each non-root key (``high``) to the lowest key in its connected component (``low``).

        A cluster of near duplicates is connected long before all its pairs are compared. A large
        candidate group is therefore first hash-partitioned into blocks twice, with different salts,
        which takes linear work. Only the sets left outside its largest component are then compared
        with all other members.
        """
        counts = self._members.groupBy("pivot").agg(
            self._block_count(col("weight")).alias("blocks"),
            count("*").alias("members"),
        )
        members = join_lookup(self._members, counts.filter("members > 1"), ["pivot"])
        n_blocks = col("blocks")
        salts = sequence(lit(0), (n_blocks > 1).cast("int"))
        salted = members.withColumn("deal", explode(salts))
        salted = salted.withColumn(
            "tile", col("deal") * n_blocks + _block_id(n_blocks, "deal")
        )
        roots = find_component_roots(self._compare(salted, spanning=True))
        if counts.filter(n_blocks > 1).isEmpty():
            return roots
        large_groups = materialize(
            self._mark_largest_group(members.filter(n_blocks > 1), roots)
        )
        return find_component_roots(
            roots.union(self._compare(self._tiles(large_groups), spanning=True))
        )
