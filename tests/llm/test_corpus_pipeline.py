"""Test the corpus pipeline on injected defects and check the query plans it needs to scale."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from navmill.llm import licences, quality_rules, queries, sharding, toxicity
from navmill.llm.__main__ import main
from navmill.runtime import materialize
from tests import builders as b
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items):
    tables = {
        "documents": create_documents_df(spark, rows),
        "labels": b.create_df(spark, "doc_id bigint, quality int", labels),
        "benchmark": b.create_df(spark, "item_id bigint, text string", benchmark_items),
    }
    for name, df in tables.items():
        pq.write_table(pa.table(df.toArrow()), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean_rows = [(doc_id, prose(100 + doc_id, doc_id)) for doc_id in range(10, 90)]
    # Synthetic texts that pass the quality rules but are labelled low quality.
    low_quality_rows = [
        (doc_id, prose(150, doc_id).replace(".", "!!!")) for doc_id in range(100, 130)
    ]
    duplicate_rows = [(200, clean_rows[0][1]), (201, f"{clean_rows[1][1]} The end.")]
    contaminated_row = (300, f"{prose(90, 300)} {prose(12, 'question')}")
    labels = [(n, 1) for n in (4, *range(10, 90))] + [(n, 0) for n in range(100, 125)]
    rows = [
        *EDGE_CASE_ROWS,
        *clean_rows,
        *low_quality_rows,
        *duplicate_rows,
        contaminated_row,
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, rows, labels, [(1, prose(12, "question"))]
    )

    docs, expected_ids = queries.read(spark, corpus_dir, "documents"), [
        doc_id for doc_id, _ in rows
    ]
    removed_ids_by_stage = [[1, 2, 3, 7], range(100, 130), [5, 200, 201], [300]]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        columns, docs = docs.columns, materialize(stage(spark, docs, corpus_dir))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs.columns == columns
        actual_ids = [row.doc_id for row in docs.select("doc_id").collect()]
        assert sorted(actual_ids, key=str) == sorted(expected_ids, key=str), name
    first_pieces_df = corpus_pipeline.packing(spark, docs, corpus_dir).where(
        "piece = 0"
    )
    assert sorted((row.doc_id for row in first_pieces_df.collect()), key=str) == sorted(
        expected_ids, key=str
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_cli_writes_complete_result(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS, [], [(1, "one")])
    main(
        [
            "benchmark_contamination",
            "--data",
            corpus_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    output_table = pq.read_table(tmp_path / "result")
    assert sorted(output_table["contaminated"].to_pylist()) == [False] * (
        len(EDGE_CASE_ROWS) - 1
    ) + [True]


def get_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def ten_shards(docs):
    return sharding.assign_shards(docs, 10, table_size=1009)


@pytest.mark.parametrize(
    "operator", [quality_rules.apply_quality_rules, licences.scan_licences, ten_shards]
)
def test_rules_licences_and_sharding_scan_once_without_python_udfs(
    spark, data_dir, capsys, operator
):
    plan = get_plan(operator(queries.read(spark, data_dir, "documents")), capsys)
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plan)
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "operator", [quality_rules.drop_rule_failures, toxicity.score_toxicity, ten_shards]
)
def test_row_wise_operators_do_not_shuffle(spark, data_dir, capsys, operator):
    plan = get_plan(operator(queries.read(spark, data_dir, "documents")), capsys)
    assert " Exchange" not in plan
    assert plan.count("over_batches(") <= 1
