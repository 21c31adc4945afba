"""Near-duplicate document clustering by Jaccard similarity of word shingles.

Nothing is sampled or capped. Texts and shingles are compared by 64-bit hashes, so hash collisions
are the only source of error. Identical texts are deduplicated before the join, and texts that
provably have no match are pruned before their shingles are materialized. The remaining texts are
joined by :mod:`navmill.llm.set_join`.
"""

from fractions import Fraction
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from navmill.errors import InputError
from navmill.llm.bloom import bloom_prefilter
from navmill.llm.columns import text_or_empty
from navmill.llm.set_join import SETS_PER_BLOCK, SetSimilarityJoin, shared_prefix_length
from navmill.llm.shared_elements import find_shared_elements
from navmill.llm.shingles import SHINGLE_WORDS, shingle_sets
from navmill.operators.joins import join_lookup
from navmill.runtime import materialize

SIMILARITY = 0.8

# The prefilter reads a prefix long enough to contain 1/N of the overlap required for a match.
_PREFILTER_OVERLAP_DIVISOR = 16


def _text_key() -> Column:
    return xxhash64(text_or_empty())


def _prefilter_length(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return sizes - min_overlap + -(-min_overlap // _PREFILTER_OVERLAP_DIVISOR)


def _find_candidate_keys(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the keys of texts that pass the prefix filter on their lowest shingle hashes.

    For any matching pair, the lowest sixteenth of the shared shingles falls within both prefixes.
    A text is therefore pruned if its prefix alone has more unshared shingles than a match allows
    for the whole set.
    """
    shared_prefixes = find_shared_elements(prefixes.filter("size > 0"))
    return (
        shared_prefixes.filter(shared_prefix_length(threshold) > 0)
        .select("key")
        .distinct()
    )


def _distinct_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one text per key in the materialized ``keys``, prefiltering to reduce the shuffle."""
    return (
        bloom_prefilter(texts, keys, "key")
        .dropDuplicates(["key"])
        .join(keys, "key", "semi")
    )


class NearDuplicates:
    """Similarity self-join of ``docs``, executed eagerly on construction.

    Two documents match if their shingle sets (see :func:`navmill.llm.shingles.shingle_sets`) have a
    Jaccard similarity greater than or equal to ``threshold``. ``boundary`` and ``block_sets`` tune
    :class:`navmill.llm.set_join.SetSimilarityJoin` and do not affect the results.

    Null texts and texts without words have no shingles and never match. Texts are not truncated.
    Duplicate rows match like any other exact duplicates. A row with a null id can match, but cannot
    supply a group's id; sharing an id does not make two rows match. Other columns are ignored, and
    empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        threshold: float = SIMILARITY,
        boundary: int | None = None,
        block_sets: int = SETS_PER_BLOCK,
    ) -> None:
        if not 0 < threshold <= 1:
            raise InputError(
                f"The threshold must be above 0 and at most 1, not {threshold}"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        texts = docs.select(
            "doc_id", _text_key().alias("key"), text_or_empty().alias("text")
        )
        prefixes = materialize(
            shingle_sets(
                texts, width, partial(_prefilter_length, threshold=exact_threshold)
            )
        )
        self._docs = docs
        self._rows = prefixes.select("doc_id", "key", "size")
        candidate_keys = materialize(_find_candidate_keys(prefixes, exact_threshold))
        sets = materialize(
            shingle_sets(_distinct_texts(texts.drop("doc_id"), candidate_keys), width)
        )
        self._join = SetSimilarityJoin(sets, exact_threshold, boundary, block_sets)

    @property
    def _texts(self) -> DataFrame:
        """Distinct texts that contain words, each with its minimum ``doc_id`` as ``text_id``."""
        rows_by_text = self._rows.filter("size > 0").groupBy("key", "size")
        return rows_by_text.agg(F.min("doc_id").alias("text_id"))

    @cached_property
    def _grouped_texts(self) -> DataFrame:
        """Distinct texts with their component's minimum id; ``leads`` flags its representative."""
        roots = self._join.roots().withColumnRenamed("high", "key")
        texts = self._texts.join(roots, "key", "left").withColumn(
            "root", coalesce("low", "key")
        )
        sort_key = struct(col("text_id").isNull(), "text_id", "key")
        representatives = texts.groupBy("root").agg(F.min(sort_key).alias("leader"))
        return materialize(
            join_lookup(texts, representatives, ["root"]).select(
                "key",
                "size",
                "text_id",
                col("leader.text_id").alias("component_id"),
                (col("leader.key") == col("key")).alias("leads"),
            )
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``text_id`` for each row.

        ``component_id`` is the minimum id in the row's connected component, and ``text_id`` is the
        minimum id among rows with identical text. Both include the row's own id.
        """
        return self._rows.join(self._grouped_texts, ["key", "size"], "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("text_id", "doc_id").alias("text_id"),
        )

    def pairs(self) -> DataFrame:
        """Return all matches between distinct texts as ``text_id`` and the higher ``other_text_id``."""
        texts = self._texts.select("key", "text_id")
        edges = self._join.links().join(texts.toDF("low", "one"), "low")
        edges = edges.join(texts.toDF("high", "other"), "high")
        higher_id = when(col("one") > col("other"), col("one")).when(
            col("one") <= col("other"), col("other")
        )
        return edges.select(
            least("one", "other").alias("text_id"), higher_id.alias("other_text_id")
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id``, ``component_id`` and ``n_links`` (other rows it matches).

        Exact duplicates are counted without enumerating pairs, so this costs the same as
        :meth:`pairs`.
        """
        row_counts = (
            self._rows.filter("size > 0").groupBy("key").agg(count("*").alias("rows"))
        )
        edges = materialize(self._join.links())
        directed_edges = edges.toDF("own", "key").unionByName(edges.toDF("key", "own"))
        neighbor_counts = join_lookup(directed_edges, row_counts, ["key"]).select(
            col("own").alias("key"), "rows"
        )
        match_counts = neighbor_counts.union(
            row_counts.withColumn("rows", col("rows") - 1)
        )
        totals = match_counts.groupBy("key").agg(F.sum("rows").alias("n_links"))
        texts = totals.join(self._grouped_texts.select("key", "component_id"), "key")
        return join_lookup(self._rows, texts, ["key"], "left").select(
            "doc_id",
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def one_per_group(self) -> DataFrame:
        """Deduplicate to the lowest-id row of each group, unchanged. Ties keep a single row."""
        has_words = text_or_empty().rlike(r"[^\x20\x09-\x0D]")
        key = when(has_words, _text_key()).otherwise(xxhash64(_text_key(), "doc_id"))
        keyed_docs = self._docs.select(struct("*").alias("row"), key.alias("key"))
        window = Window.partitionBy("key").orderBy(col("row.doc_id").asc_nulls_last())
        distinct_docs = keyed_docs.withColumn("copy", row_number().over(window)).filter(
            "copy = 1"
        )
        near_duplicate_keys = self._grouped_texts.filter("NOT leads").select("key")
        return distinct_docs.join(near_duplicate_keys, "key", "anti").select("row.*")
