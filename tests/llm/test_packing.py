"""Test tokenization, sum-of-squares packing and packed token matrices with exact round trips."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from navmill.llm import packing, queries, token_shards, tokens
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    prose,
    read_rows,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "the",
    "'s",
    "é",
    "7",
    "!",
    "😀",
    "<",
    "\x1f",
]
TEXTS = st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request, spark):
    tokenizer_source = tokens.read_tokenizer(brute_force.tokenizer_file(request.param))
    return request.param, tokens.Encoder(spark, tokenizer_source, end_id=0)


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encoder_matches_reference_tokenizer(encoder, texts):
    tokenizer_name, token_encoder = encoder
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    [pieces] = token_encoder.pieces(batch, 1000, short_first=True)
    actual_ids = [ids.tolist() for ids in np.split(pieces.ids, pieces.offsets[1:-1])]
    assert actual_ids == [brute_force.token_ids(text, tokenizer_name) for text in texts]


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(1)
    packer = packing.SumOfSquaresPacker(30)
    gaps = []

    def compute_sum_of_squares(sequence_id, size):
        gap_counts = Counter(
            gap - size * (n == sequence_id) for n, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for size in (rng.randint(1, 30) for _ in range(300)):
        candidates = [n for n, gap in enumerate(gaps) if gap >= size]
        sequence_id, offset = packer.place(size)
        if candidates:
            assert compute_sum_of_squares(sequence_id, size) == min(
                compute_sum_of_squares(candidate, size) for candidate in candidates
            )
        else:
            gaps.append(30)
        assert offset == 30 - gaps[sequence_id]
        gaps[sequence_id] -= size


@given(st.lists(st.integers(1, 37), min_size=1, max_size=60))
def test_best_fit_decreasing_matches_linear_search(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max((load for load in loads if load + size <= 37), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    offsets = token_shards.best_fit_decreasing(np.array(sizes), 37)
    assert sorted(np.bincount(offsets // 37, sizes)) == sorted(loads)


def assert_gapless(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array(brute_force.token_ids(text), "<u4")
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def test_packs_edge_case_rows_without_losing_tokens(spark):
    rows = [*EDGE_CASE_ROWS, (8, " a" * 511), (9, " a" * 512)]
    packed_df = packing.pack_documents(create_documents_df(spark, rows), capacity=512)
    pieces = packed_df.collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        expected_pieces(rows, 512)
    )
    assert_gapless(pieces, 512)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.build_packed_sequences(packed_df).collect()
    }
    for piece in pieces:
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_sequence_count_is_near_optimal_on_sample_data(spark, data_dir):
    pieces = queries.sequence_packing(spark, data_dir).collect()
    expected = expected_pieces(read_rows(data_dir, "documents", "doc_id", "text"), 2048)
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        assert_gapless(pieces, 2048)
        <= 1.005 * sum(piece.length for piece in pieces) / 2048 + 1
    )


def test_token_shards_round_trip_all_documents(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, prose(doc_id, doc_id)) for doc_id in range(10, 60)),
    ]
    token_shards.write_token_shards(
        create_documents_df(spark, rows), str(tmp_path), length=300
    )
    segments = []
    arrays_by_shard = defaultdict(dict)
    for path in tmp_path.glob("*.npy"):
        shard, kind, _ = path.name.split(".")
        arrays_by_shard[shard][kind] = np.load(path, mmap_mode="r")
    for row in token_shards.read_token_shards(spark, str(tmp_path)).collect():
        ids, boundaries = arrays_by_shard[row.shard]["ids"][row.row], row.cu_seqlens
        assert row.input_ids == ids.astype("<u2").tobytes()
        assert [*row.position_resets, 300] == boundaries
        assert (
            boundaries[len(row.doc_ids)] == row.n_tokens
            and not ids[row.n_tokens :].any()
        )
        positions = token_shards.position_ids(
            arrays_by_shard[row.shard]["resets"][row.row], 300
        )
        assert positions.tolist() == [
            n for size in np.diff(boundaries) for n in range(size)
        ]
        segments += zip(
            row.doc_ids,
            row.starts,
            map(np.ndarray.tolist, np.split(ids, boundaries[1:])),
        )
    tokenized_docs = [(doc_id, brute_force.token_ids(text)) for doc_id, text in rows]
    assert sort_rows(segments) == sort_rows(
        (doc_id, start, ids[start : start + 300])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 300)
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert packing.pack_documents(create_documents_df(spark, [])).isEmpty()
    token_shards.write_token_shards(create_documents_df(spark, []), str(tmp_path))
    assert token_shards.read_token_shards(spark, str(tmp_path)).isEmpty()
