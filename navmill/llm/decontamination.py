"""Detect benchmark passages in training documents and remove the passages or the documents.

The benchmark's word windows (n-grams) are hashed into a broadcast index, so the corpus is scanned
without a shuffle. Every hash match is verified word by word against the benchmark to rule out
collisions.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from navmill.llm.arrays import (
    list_array,
    map_texts,
    lengths_to_segment_ids,
    concat_ranges,
)
from navmill.llm.columns import let, text_or_empty, with_struct_fields
from navmill.llm.words import LETTERS_AND_DIGITS, Words
from navmill.runtime import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast. The resulting index can be up to about 20 times as large.
BROADCAST_TEXT_BYTES = 16 << 20

_FILTER_SLOTS_PER_WINDOW = 8
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")


def _windows_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    all_equal = np.ones(len(left_starts), bool)
    for offset in range(length):
        word_equal = pc.equal(
            left.take(left_starts + offset), right.take(right_starts + offset)
        )
        all_equal &= word_equal.to_numpy(zero_copy_only=False)
    return all_equal


def build_window_index(items: pa.Table, width: int) -> dict:
    """Index the distinct windows of ``items`` by length, sorted by hash, with their source items."""
    words = Words(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
    tokens = words.spellings(np.arange(len(words.starts)))
    first_words, lengths, windows_per_item = words.windows(width)
    hashes = words.run_hashes(first_words, lengths)
    item_indices = lengths_to_segment_ids(windows_per_item)
    by_length = {}
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        indices = indices[np.argsort(hashes[indices])]
        keys = hashes[indices]
        starts = first_words[indices]
        same_hash = np.flatnonzero(keys[1:] == keys[:-1])
        is_new = np.ones(len(keys), bool)
        is_new[same_hash + 1] = ~_windows_equal(
            tokens, starts[same_hash], tokens, starts[same_hash + 1], length
        )
        occupied = np.zeros(
            1 << (_FILTER_SLOTS_PER_WINDOW * len(keys)).bit_length(), bool
        )
        occupied[keys & (len(occupied) - 1)] = True
        by_length[length] = {
            "occupied": occupied,
            "hashes": keys[is_new],
            "first_words": starts[is_new].astype(np.int32),
            "items": list_array(
                item_indices[indices].astype(np.int32),
                np.diff(np.flatnonzero(is_new), append=len(keys)),
            ),
        }
    return {
        "item_ids": items["item_id"].combine_chunks(),
        "words": tokens,
        "sets": by_length,
    }


def _find_hash_matches(
    words: Words, length: int, window_set: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position and benchmark window index of each hash match."""
    starts = concat_ranges(words.first[:-1], np.maximum(words.counts - length + 1, 0))
    hashes = words.run_hashes(starts, length)
    is_candidate = window_set["occupied"][hashes & (len(window_set["occupied"]) - 1)]
    lower_bounds = np.searchsorted(
        window_set["hashes"], hashes[is_candidate], side="left"
    )
    match_counts = (
        np.searchsorted(window_set["hashes"], hashes[is_candidate], side="right")
        - lower_bounds
    )
    return np.repeat(starts[is_candidate], match_counts), concat_ranges(
        lower_bounds, match_counts
    )


def _build_hit_spans(words: Words, is_hit: np.ndarray) -> pa.Array:
    """Return each text's spans of matched words as end-exclusive word and character offsets."""
    hit_indices = np.flatnonzero(is_hit)
    text_indices = words.text_numbers(hit_indices)
    is_start = (np.diff(hit_indices, prepend=-2) > 1) | (
        np.diff(text_indices, prepend=-1) > 0
    )
    first = hit_indices[is_start]
    last = hit_indices[np.roll(is_start, -1)]
    text_indices = text_indices[is_start]
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    text_starts = to_char_offsets(words.offsets[text_indices])
    fields = [
        first - words.first[text_indices],
        last + 1 - words.first[text_indices],
        to_char_offsets(words.starts[first]) - text_starts,
        to_char_offsets(words.ends[last]) - text_starts,
    ]
    spans = pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
    return list_array(spans, np.bincount(text_indices, minlength=len(words.counts)))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((left << 32) + right), 1 << 32)


def scan_texts(texts: pa.Array, index: dict) -> pa.Array:
    """Return each text's ``n_words`` and the ``item_ids`` and ``spans`` of its verified hits."""
    words = Words(texts, LETTERS_AND_DIGITS)
    is_hit = np.zeros(len(words.starts), bool)
    hit_texts, hit_items = np.zeros((2, 0), np.int64)
    for length, window_set in index["sets"].items():
        starts, window_indices = _find_hash_matches(words, length, window_set)
        if not len(starts):
            continue
        word_indices = np.unique(starts[:, None] + np.arange(length))
        doc_starts = np.searchsorted(word_indices, starts)
        item_starts = window_set["first_words"][window_indices]
        is_match = _windows_equal(
            words.spellings(word_indices),
            doc_starts,
            index["words"],
            item_starts,
            length,
        )
        is_hit[starts[is_match, None] + np.arange(length)] = True
        text_indices, window_indices = _distinct_pairs(
            words.text_numbers(starts[is_match]), window_indices[is_match]
        )
        items = window_set["items"].take(window_indices)
        hit_texts = np.append(
            hit_texts, np.repeat(text_indices, items.value_lengths().to_numpy())
        )
        hit_items = np.append(hit_items, items.flatten().to_numpy())
    hit_texts, hit_items = _distinct_pairs(hit_texts, hit_items)
    items_per_text = np.bincount(hit_texts, minlength=len(texts))
    item_ids = list_array(index["item_ids"].take(hit_items), items_per_text)
    return pa.StructArray.from_arrays(
        [words.counts, item_ids, _build_hit_spans(words, is_hit)],
        ["n_words", "item_ids", "spans"],
    )


def _split_by_size(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively hash-partition ``items`` until each chunk fits ``max_bytes`` or has one item."""
    count, total_bytes = items.select(
        F.count("*"), F.sum(octet_length("text") + 8)
    ).first()
    if count <= 1 or total_bytes <= max_bytes:
        yield from [items] * (count > 0 or depth == 0)
        return
    num_buckets = min(count, total_bytes * 5 // (max_bytes * 4) + 1)
    bucket = pmod(xxhash64(lit(depth), "item_id", "text"), lit(num_buckets))
    for bucket_id in range(num_buckets):
        yield from _split_by_size(
            items.filter(bucket == bucket_id), max_bytes, depth + 1
        )


def _build_hits_column(items: DataFrame, width: int) -> Column:
    index = items.sparkSession.sparkContext.broadcast(
        build_window_index(items.toArrow(), width)
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    span_ddl = ", ".join(f"{name}: long" for name in _SPAN_FIELDS)
    data_type = f"struct<n_words: long, item_ids: array<{id_type}>, spans: array<struct<{span_ddl}>>>"
    return map_texts(
        text_or_empty(), lambda texts: scan_texts(texts, index.value), data_type
    )


def _merge_hits(left: Column, right: Column) -> Column:
    """Combine the hits from two benchmark chunks, merging adjacent or overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        rightmost = when(span["end"] > last["end"], span).otherwise(last)
        merged = last.withField("end_word", rightmost["end_word"]).withField(
            "end", rightmost["end"]
        )
        updated_spans = array_append(F.slice(acc, 1, size(acc) - 1), merged)
        should_merge = span["first_word"] <= last["end_word"]
        return when(should_merge, updated_spans).otherwise(array_append(acc, span))

    spans = sort_array(concat(left["spans"], right["spans"]))
    return struct(
        left["n_words"].alias("n_words"),
        concat(left["item_ids"], right["item_ids"]).alias("item_ids"),
        aggregate(spans, F.slice(left["spans"], 1, 0), merge_span).alias("spans"),
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, width: int, broadcast_bytes: int
) -> tuple[DataFrame, str]:
    """Add a hits column to ``docs`` and return the DataFrame and the column's name."""
    hits_col = "hits" + "_" * max(map(len, docs.columns))
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    first_chunk, *other_chunks = _split_by_size(items, broadcast_bytes)

    def add_chunk_hits(df: DataFrame, chunk: DataFrame) -> DataFrame:
        return materialize(df).withColumn(
            hits_col, _merge_hits(col(hits_col), _build_hits_column(chunk, width))
        )

    return (
        reduce(
            add_chunk_hits,
            other_chunks,
            docs.withColumn(hits_col, _build_hits_column(first_chunk, width)),
        ),
        hits_col,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with the passages it shares with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``width`` consecutive words of an item, or the whole item if it is shorter. Adds or replaces
    ``n_words``, ``n_hit`` (words covered by any matching window), ``item_ids`` (distinct and
    sorted) and ``spans`` (word offsets ``first_word``, ``end_word`` and character offsets
    ``start``, ``end``; zero-based and end-exclusive).

    A benchmark larger than ``broadcast_bytes`` is split into chunks, with one corpus scan each.

    Null or empty text has no words or hits, and long text is never truncated. Duplicate documents
    are preserved, while benchmark items are deduplicated. Items with a null ID still match but are
    omitted from ``item_ids``. An empty benchmark matches nothing; an empty corpus returns no rows.
    """
    scanned_df, hits_col = _with_hits(docs, benchmark, width, broadcast_bytes)
    hits = col(hits_col)
    n_hit = aggregate(
        hits["spans"],
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    record = struct(
        hits["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        sort_array(array_distinct(array_compact(hits["item_ids"]))).alias("item_ids"),
        hits["spans"].alias("spans"),
    )
    return with_struct_fields(scanned_df, record).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, leaving other rows unchanged."""
    scanned_df, hits_col = _with_hits(docs, benchmark, width, broadcast_bytes)
    return scanned_df.filter(size(col(hits_col)["spans"]) == 0).drop(hits_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
    replacement: str = "",
) -> DataFrame:
    """Replace each span found by :func:`find_contamination` with ``replacement``, keeping all rows.

    Texts without a hit, including nulls, are unchanged. Removing a span makes the surrounding words
    adjacent; use a ``replacement`` containing a word to prevent them from forming a new match.
    """
    scanned_df, hits_col = _with_hits(docs, benchmark, width, broadcast_bytes)
    spans = col(hits_col)["spans"]

    def extract_clean_segments(text: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], F.length(text).cast("long"))
        return zip_with(
            starts, ends, lambda start, end: substr(text, start + 1, end - start)
        )

    cleaned = when(
        size(spans) > 0,
        array_join(let(text_or_empty(), extract_clean_segments), replacement),
    )
    return scanned_df.withColumn("text", cleaned.otherwise(col("text"))).drop(hits_col)
