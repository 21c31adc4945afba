"""Test the toxicity grammar and model. The insults and threats are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from navmill.llm import queries, toxicity
from navmill.llm.toxic_grammar import Grammar
from tests import builders as b
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    read_rows,
)


@pytest.mark.parametrize(
    ("clause", "weight"),
    [
        ("the weather is fine", 0),
        ("take out the trash", 1),
        ("you are an idiot", 2.5),
        ("you stupid idiot", 2.5 + 1.5 * 2.5),
        ("du bist ein trottel", 2.5),
        ("you are not an idiot", 0.25),
        ("you aren't stupid", 0.25),
        ("no, you are stupid", 2.5),
        ("not clever but stupid", 1),
        ("she said that you are an idiot", 0.5),
        ('the word "idiot" suits an idiot', 0.2 + 1),
        ("kill the process", 0),
        ("you will kill the process", 0),
        ("i'll kill you", 4),
        ("je vais te tuer", 4),
        ("je te tuerai", 2),
        ("te voy a matar", 4),
        ("no te voy a matar", 0.4),
        ("te enseño hoy mismo a matar un proceso", 0),
        ("ich töte dich", 2),
        ("i will never hurt you", 0.4),
        ("i am going to stab him", 4),
        ("the fall could hurt him", 0),
        ("go  to hell", 2.5),
        ("go to hellas in spring", 0),
        ("vete a la mierda", 2.5),
        ("i don't hate you", 0.25),
        ("you deserve to die", 2),
        ("this rumour should die", 0),
        ("nobody like you should die", 0.2),
        ("you are an idiot, she said", 0.5),
        ("you are an idiot, wrote the critic", 0.5),
        ("you are an idiot for what you said", 2.5),
        ("you idiot, she said nothing of the kind to me", 2.5),
        ('"you are an idiot", she said', 0.5),
        ("you are an 1d10t", 2.5),
        ("you a$$hole", 2.5),
        ("you stuuuupid m0ron", 2.5 + 1.5 * 2.5),
        ("i will killlll you", 4),
        ("you need a looser fit in size 10", 0),
    ],
)
def test_clause_weight_depends_on_grammatical_context(clause, weight):
    assert Grammar().weigh(clause) == approx(weight)


def test_default_model_scores_edge_case_rows_without_truncating_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, f"{LONG_TEXT} YOU idiot!"),
        (9, "Thank you. Trash goes out on Monday."),
    ]
    scored_rows = (
        toxicity.score_toxicity(create_documents_df(spark, rows)).drop("text").collect()
    )
    assert len(scored_rows) == len(rows)
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in scored_rows
    )
    flagged_rows = [(row.doc_id, row.clauses) for row in scored_rows if row.predicted]
    assert flagged_rows == [(8, [(" you idiot", 2.5)])]


def test_prefilter_matches_fixed_phrases_and_obfuscated_spellings(spark):
    texts = [
        "GO TO\tHELL!",
        "You 1D10T.",
        "You are stuuupid",
        "You should die.",
        "A looser fit",
    ]
    scored_df = toxicity.score_toxicity(create_documents_df(spark, enumerate(texts)))
    assert b.collect_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 0),
    ]


def test_empty_input_returns_default_model_and_no_rows(spark):
    docs = create_documents_df(spark, [])
    for rows in ([], [(1, 0), (2, 1)]):
        labels_df = b.create_df(spark, "doc_id bigint, toxic int", rows)
        assert toxicity.fit_toxicity_model(docs, labels_df) == toxicity.ToxicityModel()
    assert toxicity.score_toxicity(docs).isEmpty()


def test_learns_new_insults_but_not_benign_words_or_words_from_duplicates(spark):
    rng = random.Random(6)

    def generate_text(doc_id):
        insults = [f"zorq{rng.choice('aeiou')}{rng.choice('bdgp')}" for _ in range(3)]
        benign_sentences = ["The clown met a clown."] * (doc_id % 3 == 0)
        return " ".join(
            [prose(60, doc_id), *insults * (doc_id % 8 == 0), *benign_sentences]
        )

    near_duplicate_rows = [
        (doc_id, f"{generate_text(16)} {doc_id}") for doc_id in range(1000, 1400, 8)
    ]
    rows = [
        (doc_id, generate_text(doc_id)) for doc_id in range(10, 400)
    ] + near_duplicate_rows
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows[100:]] + [
        (None, 1),
        (5, None),
    ]
    docs = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    model = toxicity.fit_toxicity_model(
        docs, b.create_df(spark, "doc_id bigint, toxic int", labels)
    )
    assert model.insults == ({"clown": approx(0, abs=0.05)}, {"zorq": 1.0})
    flagged_df = toxicity.score_toxicity(docs, model).filter("predicted = 1")
    assert b.collect_sorted_tuples(flagged_df, "doc_id") == [
        (doc_id,) for doc_id, _ in rows if doc_id % 8 == 0
    ]


def test_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        toxic ^ (doc_id in held_out_ids) for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": [*labels], "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    results_by_id = b.collect_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    assert {
        doc_id for doc_id in labels if results_by_id[doc_id].held_out
    } == held_out_ids
    assert (
        np.mean(
            [
                results_by_id[doc_id].predicted == labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        > 0.95
    )
    rescored_rows = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert [row.score for row in rescored_rows] == approx(
        [results_by_id[row.doc_id].score for row in rescored_rows]
    )
