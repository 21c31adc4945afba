"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row

from navmill.llm import queries
from navmill.llm.near_duplicates import NearDuplicates
from navmill.llm.overlap import overlap_counts
from navmill.llm.set_join import choose_size_boundary
from tests import builders as b
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df, prose
from tests.llm.statements import assert_matches_reference_sql


def generate_near_duplicate_texts():
    """Generate distinct texts with many near-threshold pairs: clusters, chains and a shared passage."""
    rng, texts = random.Random(3), []
    for size, n_variants, is_chain in [
        (8, 20, True),
        (40, 50, False),
        (150, 60, False),
        (90, 40, True),
    ]:
        base = prose(size, size).split()
        for _ in range(n_variants):
            words = (
                base[: len(base) - rng.randrange(2)]
                + prose(2, rng.random()).split()[:-1]
            )
            for _ in range(rng.randrange(3) if size > 50 else rng.random() < 0.3):
                words[rng.randrange(len(words))] = rng.choice(["x", "y"])
            texts.append(" ".join(words))
            base = words if is_chain else base
    texts += [
        f"{prose(60, 'passage')} {prose(n_words, n_words)}" for n_words in range(1, 30)
    ]
    texts += [" ".join("abcdefghijklmn"[:n_words]) for n_words in range(1, 15)] + [
        "A\tB",
        "a  b c",
    ]
    distinct_texts = sorted(set(texts))
    return dict(enumerate(rng.sample(distinct_texts, len(distinct_texts))))


@pytest.mark.parametrize(
    ("width", "threshold", "boundary", "block_sets"),
    [(5, "0.8", 1, 768), (5, "0.8", 10_000, 12), (2, "0.5", 65, 5)],
    ids=["all_large", "all_small_in_blocks", "mixed_in_blocks"],
)
def test_pairs_and_groups_match_brute_force(
    spark, width, threshold, boundary, block_sets
):
    texts = generate_near_duplicate_texts()
    expected_pairs = brute_force.links(texts, width, Fraction(threshold))
    docs = create_documents_df(spark, texts.items())
    near_duplicates = NearDuplicates(
        docs, width, float(threshold), boundary, block_sets
    )
    assert b.collect_sorted_tuples(near_duplicates.pairs()) == sorted(expected_pairs)
    assert b.collect_sorted_tuples(
        near_duplicates.groups(), "doc_id", "n_shingles", "component_id"
    ) == [
        (doc_id, len(brute_force.shingles(texts[doc_id], width)), component_id)
        for doc_id, component_id in brute_force.connected_components(
            texts, expected_pairs
        ).items()
    ]


def test_groups_and_deduplicates_edge_case_rows(spark):
    extra_rows = [
        (8, f"{LONG_TEXT} and more"),
        (9, prose(80, 8)),
        (0, prose(80, 7).replace(" ", "\n")),
    ]
    docs = create_documents_df(spark, [*EDGE_CASE_ROWS, *extra_rows])
    near_duplicates = NearDuplicates(docs)
    assert b.collect_sorted_tuples(
        near_duplicates.groups(), "doc_id", "component_id"
    ) == [
        (None, 9),
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (5, 5),
        (6, 0),
        (6, 6),
        (7, 7),
        (8, 4),
        (9, 9),
    ]
    deduplicated_df = near_duplicates.one_per_group()
    assert deduplicated_df.columns == docs.columns
    assert b.collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (*range(8), 9)
    ]


def test_link_counts_include_exact_duplicates_but_not_transitive_matches(spark):
    first, middle, last = (
        " ".join("abcdefghijk"[start : start + 9]) for start in range(3)
    )
    texts = [first, first, middle, last, last, last, "alone", "", "", None]
    near_duplicates = NearDuplicates(
        create_documents_df(spark, enumerate(texts)), width=1
    )
    assert b.collect_sorted_tuples(near_duplicates.link_counts()) == [
        (0, 0, 2),
        (1, 0, 2),
        (2, 0, 5),
        (3, 0, 3),
        (4, 0, 3),
        (5, 0, 3),
        (6, 6, 0),
        (7, 7, 0),
        (8, 8, 0),
        (9, 9, 0),
    ]


def test_empty_input_returns_no_groups(spark):
    near_duplicates = NearDuplicates(create_documents_df(spark, []))
    assert (
        near_duplicates.groups().isEmpty() and near_duplicates.one_per_group().isEmpty()
    )
    assert near_duplicates.link_counts().isEmpty()


@given(st.lists(st.frozensets(st.integers(0, 99), min_size=1, max_size=9), min_size=40))
def test_inverted_index_overlap_counts_match_set_intersections(sets):
    counts = overlap_counts(
        np.concatenate([*map(list, sets)]), np.array([*map(len, sets)])
    )
    expected = [[len(left & right) for right in sets] for left in sets]
    assert np.array_equal(counts, np.triu(expected, 1))


def test_size_boundary_is_at_cost_crossover():
    def compute_boundary(*costs):
        size_classes = [Row("largest", "subsets", "lists")(*cost) for cost in costs]
        return choose_size_boundary(size_classes, Fraction(4, 5))

    assert compute_boundary() == compute_boundary((10, 50, 20)) == 1
    assert compute_boundary((10, 5, 200), (40, 30, 90), (400, 5000, 300)) == 41


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_reference_sql(
        queries.jaccard_groups(spark, data_dir), "jaccard_groups", data_dir
    )
