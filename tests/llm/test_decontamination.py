"""Test benchmark decontamination against a brute-force sliding-window search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from navmill.llm import decontamination, queries
from navmill.llm.words import Words
from tests import builders as b
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df, sort_rows
from tests.llm.statements import assert_matches_reference_sql


def create_benchmark_df(spark, items):
    return b.create_df(spark, "item_id bigint, text string", items)


def generate_repetitive_text(rng, n_words):
    """Generate text from a tiny vocabulary so that windows repeat and overlap."""
    return "".join(
        rng.choice("aAbé1") + rng.choice([" ", ", ", "_", "\n"]) for _ in range(n_words)
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [10_000, 300], ids=["one_part", "several_parts"]
)
def test_contamination_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(2)
    items = [
        (n, generate_repetitive_text(rng, n_words))
        for n, n_words in enumerate([3, 4, 5, 6, 12, 20, 20])
    ]
    items += [items[4], (9, items[4][1]), (4, LONG_TEXT[-90:])]
    items += [(None, "one"), (10, None), (11, "?")]
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_repetitive_text(rng, doc_id)) for doc_id in range(10, 90)),
    ]
    result_df = decontamination.find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        5,
        broadcast_bytes,
    )
    expected = brute_force.contamination([text for _, text in rows], items, 5)
    assert sort_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    ) == sort_rows((doc_id, *counts) for (doc_id, _), counts in zip(rows, expected))


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(
        Words, "run_hashes", lambda _, starts, lengths: np.zeros(len(starts), np.int64)
    )
    items = pa.table({"item_id": [1, 2], "text": ["red green blue", "one two three"]})
    index = decontamination.build_window_index(items, 3)
    matches = decontamination.scan_texts(
        pa.array(["red green pink", "so One two three"]), index
    )
    assert matches.field("item_ids").to_pylist() == [[], [2]]


def test_removes_contaminated_spans_or_documents_and_preserves_clean_rows(spark):
    benchmark_df = create_benchmark_df(spark, [(1, "red green blue"), (2, "blue sky")])
    rows = [
        (1, "Été 😀: RED, green; blue sky! Then a blue sky"),
        (2, "red green"),
        (3, None),
    ]
    docs = create_documents_df(spark, rows)
    cleaned_df = decontamination.remove_contaminated_spans(
        docs, benchmark_df, replacement="…"
    )
    assert b.collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (1, "Été 😀: …! Then a …"),
        *rows[1:],
    ]
    assert cleaned_df.columns == docs.columns
    assert (
        b.collect_sorted_tuples(decontamination.drop_contaminated(docs, benchmark_df))
        == b.collect_sorted_tuples(docs)[1:]
    )


def test_handles_empty_benchmark_or_corpus(spark):
    rows, empty_rows = [(1, "a b")], []
    result_df = decontamination.find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, empty_rows)
    )
    assert b.collect_sorted_tuples(result_df, "n_words", "n_hit", "item_ids") == [
        (2, 0, [])
    ]
    filtered_df = decontamination.drop_contaminated(
        create_documents_df(spark, empty_rows), create_benchmark_df(spark, rows)
    )
    assert filtered_df.isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert_matches_reference_sql(result_df, "benchmark_contamination", data_dir)
