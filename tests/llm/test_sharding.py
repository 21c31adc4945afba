"""Test the shard lookup table and the assignment of rows to shards."""

from collections import Counter

import pytest

from navmill.errors import InputError
from navmill.llm import queries, sharding
from tests import builders as b
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, sort_rows, read_rows


def test_slots_are_evenly_distributed_across_shards():
    assert set(Counter(sharding.build_lookup_table(64)).values()) == {1024, 1025}
    assert sorted(sharding.build_lookup_table([9, 4, 7], size=3)) == [4, 7, 9]


def test_removing_shard_reassigns_few_slots_from_other_shards():
    before = sharding.build_lookup_table(20)
    after = sharding.build_lookup_table(range(1, 20))
    assert sum(old not in (0, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(4, 100), (0, 101), (102, 101), (4, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(InputError):
        sharding.build_lookup_table(shards, size)


def test_writes_edge_case_rows_to_assigned_shards(spark, tmp_path):
    lookup_table = sharding.build_lookup_table(3, 101)
    sharded_df = sharding.write_shards(
        create_documents_df(spark, EDGE_CASE_ROWS), f"{tmp_path}/a", 3, table_size=101
    )
    rows = sharded_df.collect()
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(
        EDGE_CASE_ROWS
    )
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    assert len({(row.doc_id, row.slot) for row in rows}) == len(dict(EDGE_CASE_ROWS))
    assert sharding.write_shards(
        create_documents_df(spark, []), f"{tmp_path}/b", 3
    ).isEmpty()


def test_sample_data_populates_every_shard(spark, data_dir):
    rows = b.collect_sorted_tuples(
        queries.document_shards(spark, data_dir), "doc_id", "text", "shard"
    )
    assert [row[:2] for row in rows] == sorted(
        read_rows(data_dir, "documents", "doc_id", "text")
    )
    assert {row[2] for row in rows} == set(range(queries.SHARDS))
