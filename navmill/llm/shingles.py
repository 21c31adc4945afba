"""Convert texts to sets of word shingles, represented as sorted 64-bit hashes."""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get

from navmill.llm.arrays import (
    list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    iter_slices,
    sort_segments,
)
from navmill.llm.words import NOT_WHITE_SPACE, Words

SHINGLE_WORDS = 5
# Approximate amount of text per batch, small enough that its sets always fit in one task's memory.
BATCH_BYTES = 1 << 22

SketchSizeFn = Callable[[np.ndarray], np.ndarray]


def _build_shingle_sets(
    texts: pa.Array, width: int, sketch_size_fn: SketchSizeFn | None
) -> pa.StructArray:
    words = Words(texts, NOT_WHITE_SPACE)
    starts, lengths, shingle_counts = words.windows(width)
    hashes = words.run_hashes(starts, lengths)
    offsets = lengths_to_offsets(shingle_counts)
    is_first = sort_segments(hashes, offsets)
    sizes = segment_sums(is_first, offsets)
    sketch_sizes = (
        sizes if sketch_size_fn is None else np.minimum(sketch_size_fn(sizes), sizes)
    )
    elements = list_array(
        hashes[is_first][concat_ranges(lengths_to_offsets(sizes)[:-1], sketch_sizes)],
        sketch_sizes,
    )
    return pa.StructArray.from_arrays([sizes, elements], ["size", "elements"])


def shingle_sets(
    df: DataFrame, width: int, sketch_size_fn: SketchSizeFn | None = None
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, ``elements`` and batch id (``lot``).

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width``
    words produces one shingle, or none if it has no words. If ``sketch_size_fn`` is given,
    ``elements`` holds only the smallest ``sketch_size_fn(size)`` hashes.
    """

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[part]
            for batch in batches
            for part in iter_slices(batch["text"], BATCH_BYTES)
        )
        for batch_id, sub_batch in zip(
            count(TaskContext.get().partitionId() << 32), sub_batches
        ):
            columns = dict(zip(sub_batch.schema.names, sub_batch.columns))
            texts = columns.pop("text")
            sets = pa.concat_arrays(
                [
                    _build_shingle_sets(texts[part], width, sketch_size_fn)
                    for part in iter_slices(texts)
                ]
            )
            columns["size"], columns["elements"] = sets.flatten()
            yield pa.record_batch(columns | {"lot": np.full(len(sub_batch), batch_id)})

    schema = (
        f"{df.drop('text').schema.toDDL()}, size long, elements array<long>, lot long"
    )
    return df.mapInArrow(shingle_partition, schema)


def min_shingle_hash(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Return the text's MinHash, or null if it has no words.

    Two texts have the same MinHash with a probability equal to their Jaccard similarity.
    """

    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        return _build_shingle_sets(texts, width, np.ones_like).field("elements")

    return get(map_texts(text, compute_min_hashes, "array<long>"), 0)
