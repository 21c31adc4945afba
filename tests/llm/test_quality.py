"""Test the quality rules and classifier. Low-quality samples are deliberately corrupted prose."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from pytest import approx

from navmill.llm import quality_classifier as classifier
from navmill.llm import quality_rules, queries
from navmill.llm.language_references import fit_references
from tests import builders as b
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    prose,
    read_rows,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
TEXT_CORRUPTIONS = (
    lambda words: " | ".join(word for word in words if len(word) > 4),
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: " ".join(words).upper(),
    lambda words: " ".join(words[:2] * len(words)),
    lambda words: " ".join(str(n * 7919) for n in range(len(words))),
)


def junk(words, seed):
    return TEXT_CORRUPTIONS[seed % len(TEXT_CORRUPTIONS)](prose(words, seed).split())


def test_base_counts_match_brute_force(spark):
    rng = random.Random(4)
    fragments = ["a ", "a ", "b ", "é\n", "\n", "\r\n", "#<", "\v", "\xa0"]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(fragments, k=n - 10))) for n in range(10, 160)),
    ]
    result_df = quality_rules.apply_quality_rules(create_documents_df(spark, rows))
    assert sort_rows(result_df.select("doc_id", *BASE_COLUMNS).collect()) == sort_rows(
        (doc_id, *brute_force.base_counts(text)) for doc_id, text in rows
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    def compute_distance(counts):
        return quality_rules.jensen_shannon_distance(lit(counts), lit([0.5, 0.5, 0.0]))

    result_df = spark.range(1).select(
        *map(compute_distance, [[3, 3, 0], [0, 0, 9], [4, 0, 0], [0, 0, 0]])
    )
    assert tuple(result_df.first()) == approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), None)
    )


def test_rules_keep_prose_in_any_declared_language_and_drop_low_quality_text(spark):
    languages = [
        ("en", "en"),
        ("de", "de"),
        ("fr", None),
        ("es", "en"),
        ("nl", "unlisted"),
    ]
    valid_rows = [
        (n, prose(n_words, n, actual_lang), declared_lang)
        for n, (actual_lang, declared_lang) in enumerate(languages)
        for n_words in (50, 900)
    ]
    invalid_rows = [
        (9, prose(49, 0)),
        (9, None),
        *((9, junk(200, seed), "en") for seed in range(5)),
    ]
    filtered_df = quality_rules.drop_rule_failures(
        create_documents_df(spark, valid_rows + invalid_rows)
    )
    assert b.collect_sorted_tuples(filtered_df) == b.collect_sorted_tuples(
        create_documents_df(spark, valid_rows)
    )
    assert quality_rules.apply_quality_rules(create_documents_df(spark, [])).isEmpty()


def test_rules_drop_short_text_without_stop_words(spark):
    def generate_gibberish(words):
        # Synthetic text with prose-like characters but no stop words.
        rng = random.Random(words)
        return " ".join(
            "".join(rng.choices("abcdefghiklmnoprstu", k=5)) for _ in range(words)
        )

    lengths = (50, 80, 120, 170, 200)
    invalid_rows = [
        (n, generate_gibberish(n), lang) for n in lengths for lang in ("en", "de", None)
    ]
    valid_rows = [
        (1, generate_gibberish(50), "unlisted"),
        *((n + 1, prose(n, n), "en") for n in lengths),
    ]
    filtered_df = quality_rules.drop_rule_failures(
        create_documents_df(spark, valid_rows + invalid_rows)
    )
    assert b.collect_sorted_tuples(filtered_df) == b.collect_sorted_tuples(
        create_documents_df(spark, valid_rows)
    )


def test_fits_language_references_from_corpus(spark):
    train_rows = [(n, prose(300, n, "it"), "xx") for n in range(20)]
    train_rows += [(20, None, "xx"), (21, "a b", None)]
    [reference] = fit_references(create_documents_df(spark, train_rows))
    assert reference.words[0] == "di"
    assert (sum(reference.character_shares), sum(reference.word_shares)) == approx(
        (1, 1)
    )
    test_rows = [(1, prose(900, 99, "it"), "xx"), (2, prose(900, 99, "de"), "xx")]
    result_df = quality_rules.apply_quality_rules(
        create_documents_df(spark, test_rows), [reference]
    )
    italian_distance, german_distance = (
        distance
        for _, distance in b.collect_sorted_tuples(result_df, "doc_id", "word_distance")
    )
    assert italian_distance < 0.15 and german_distance > 0.3


def test_rules_match_brute_force_counts_and_labels_on_sample_data(spark, data_dir):
    results_by_id = b.collect_by_key(
        queries.quality_rule_verdicts(spark, data_dir), "doc_id"
    )
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        assert results_by_id[doc_id][1:7] == brute_force.base_counts(text)
    labels = read_rows(data_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                results_by_id[n].kept == label
                for n, label in labels
                if results_by_id[n].n_words >= 50
            ]
        )
        > 0.99
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(5).normal(size=(6, 3))
    scale = np.array([1.0, 2.0, 3.0])
    fourier_map = classifier.FourierMap.draw(
        np.zeros(3), scale, features=40_000, seed=0
    )
    features = fourier_map.features(pa.array(points.tolist()))[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / scale) ** 2).sum(axis=2) / 2)
    assert features @ features.T == approx(kernel, abs=0.02)


def test_isotonic_calibration_pools_adjacent_violators():
    scores, probabilities = classifier.fit_isotonic_curve(
        [(0.1, 0, 5), (0.4, 1, 1), (0.5, 0, 3), (0.9, 1, 5)]
    )
    assert np.interp([0, 0.4, 0.5, 0.7, 2], scores, probabilities) == approx(
        [0, 0.25, 0.25, 0.625, 1]
    )


def create_labels_df(spark, rows):
    return b.create_df(spark, "doc_id bigint, quality int", rows)


def test_classifier_generalizes_to_unseen_texts_and_scores_edge_case_rows(spark):
    rows = [(n, (prose if n % 3 else junk)(30 + n, n)) for n in range(10, 400)]
    labels = [(n, int(n % 3 > 0)) for n in range(10, 300)]
    labels += [(1, 1), (5, 1), (5, 1), (6, 0), (6, 1), (None, 0), (7, None)]
    docs = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    model = classifier.fit_quality_model(docs, create_labels_df(spark, labels))
    scored_rows = b.collect_sorted_tuples(
        classifier.score_quality(docs, model), "doc_id", "score", "predicted"
    )
    assert len(scored_rows) == len(rows + EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scored_rows
    )
    assert [score for n, score, _ in scored_rows if n in (1, 2, 3)] == [0, 0, 0]
    assert [predicted for _, _, predicted in scored_rows[-100:]] == [
        int(n % 3 > 0) for n in range(300, 400)
    ]
    filtered_df = classifier.drop_low_quality(docs, model)
    assert b.collect_sorted_tuples(filtered_df, "doc_id") == [
        (n,) for n, _, predicted in scored_rows if predicted
    ]
    assert classifier.score_quality(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 1), ([(1, 0), (2, 0)], 0)])
def test_classifier_returns_constant_score_for_empty_or_single_class_labels(
    spark, labels, score
):
    docs = create_documents_df(spark, [(n, prose(40, n)) for n in (1, 2, 3)])
    model = classifier.fit_quality_model(docs, create_labels_df(spark, labels))
    assert (
        b.collect_sorted_tuples(classifier.score_quality(docs, model), "score")
        == [(score,)] * 3
    )


def test_classifier_is_accurate_on_held_out_sample_data(spark, data_dir):
    results_by_id = b.collect_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    labels = read_rows(data_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                results_by_id[n].predicted == label
                for n, label in labels
                if results_by_id[n].held_out
            ]
        )
        > 0.97
    )
