"""Write a corpus as packed matrices of token ids that a training data loader can memory-map.

Packing uses best-fit decreasing with a segment tree over the free capacities, following Ding et
al., "Fewer Truncations Improve Language Modeling" (2024). Each task packs its own partition, one
size-bounded shard at a time, so neither texts nor token ids are shuffled.

Each shard consists of three NumPy files:

``<shard>.ids.npy``
    One right-padded row of token ids per sequence; 16-bit if the vocabulary allows, else 32-bit.
``<shard>.cu_seqlens.npy``
    The cumulative segment lengths of the flattened matrix. Padding counts as a separate segment.
``<shard>.resets.npy``
    One bit per token (``numpy.packbits`` along the rows), set where the position id resets to 0.

The Parquet table ``index`` lists the rows of all shards. Every task attempt uses unique file names
and only the index is committed, so files left by a failed attempt are never read.
"""

import io
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from navmill.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from navmill.llm.tokens import (
    SEQUENCE_LENGTH,
    Encoder,
    Pieces,
    select_id_and_text,
    read_tokenizer,
)
from navmill.sources.files import HadoopFileSystem

SHARD_TOKENS = 1 << 24

_INDEX_SCHEMA = (
    "shard string, row int, n_tokens long, doc_ids array<long>, starts array<long>"
)
_CONTENT_SCHEMA = "input_ids binary, cu_seqlens array<int>, position_resets array<int>"


class CapacityTree:
    """Segment tree of partially filled rows by free capacity, for logarithmic-time best-fit lookup.

    Leaf c stores c while some row has c free slots. Each internal node stores its children's maximum.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._maxima = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = defaultdict(list)

    def _update(self, free_capacity: int) -> None:
        maxima = self._maxima
        node = self._leaves + free_capacity
        maxima[node] = free_capacity if self._rows[free_capacity] else 0
        while node := node // 2:
            maxima[node] = max(maxima[2 * node], maxima[2 * node + 1])

    def add(self, row: int, free_capacity: int) -> None:
        """Insert ``row`` with the given free capacity."""
        self._rows[free_capacity].append(row)
        self._update(free_capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best fit for ``size`` as ``(row, free_capacity)``; return None if no row fits."""
        maxima, node = self._maxima, 1
        if maxima[node] < size:
            return None
        while node < self._leaves:
            node = 2 * node + (maxima[2 * node] < size)
        free_capacity = node - self._leaves
        row = self._rows[free_capacity].pop()
        self._update(free_capacity)
        return row, free_capacity


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Pack chunks into rows of ``capacity`` and return their offsets in the flattened matrix."""
    tree = CapacityTree(capacity)
    n_rows = 0
    offsets = np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for chunk_index, size in zip(order.tolist(), sizes[order].tolist()):
        row, free_capacity = tree.take(size) or (n_rows, capacity)
        n_rows = max(n_rows, row + 1)
        offsets[chunk_index] = (row + 1) * capacity - free_capacity
        if free_capacity > size:
            tree.add(row, free_capacity - size)
    return offsets


def position_ids(resets: np.ndarray, length: int) -> np.ndarray:
    """Compute each token's position within its segment from rows of a ``resets`` file."""
    columns = np.arange(length)
    reset_columns = np.unpackbits(resets, axis=-1, count=length) * columns
    return columns - np.maximum.accumulate(reset_columns, axis=-1)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _save_shard_arrays(folder: str, shard: str, arrays: dict[str, np.ndarray]) -> None:
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    for kind, array in arrays.items():
        with fs.open_output_stream(f"{path}/{shard}.{kind}.npy") as file:
            np.save(file, array)


def load_shard_file(folder: str, shard: str, kind: str) -> np.ndarray:
    """Load a shard's ``ids``, ``cu_seqlens`` or ``resets``. ``folder`` is a URI or absolute path."""
    fs, path = _resolve_filesystem(folder)
    with fs.open_input_file(f"{path}/{shard}.{kind}.npy") as file:
        return np.load(io.BytesIO(file.read()))


def _group_into_shards(
    chunk_batches: Iterable[Pieces], shard_tokens: int
) -> Iterator[list[Pieces]]:
    buffer: list[Pieces] = []
    for batch in chunk_batches:
        buffer.append(batch)
        if sum(len(chunks.ids) for chunks in buffer) >= shard_tokens:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _write_shard(
    chunk_batches: list[Pieces], folder: str, length: int, pad_id: int
) -> pa.RecordBatch:
    """Pack and save one shard, and return its index rows."""
    segments = [
        ids
        for batch in chunk_batches
        for ids in np.split(batch.ids, batch.offsets[1:-1])
    ]
    sizes = np.array([len(ids) for ids in segments])
    offsets = best_fit_decreasing(sizes, length)
    segments_per_row = np.bincount(offsets // length)
    matrix = np.full(len(segments_per_row) * length, pad_id, segments[0].dtype)
    for offset, ids in zip(offsets.tolist(), segments):
        matrix[offset : offset + len(ids)] = ids
    cu_seqlens = np.unique(np.concatenate([offsets, offsets + sizes, [len(matrix)]]))
    resets = np.zeros(len(matrix), bool)
    resets[cu_seqlens[:-1]] = True
    shard = uuid.uuid4().hex
    arrays = {
        "ids": matrix.reshape(-1, length),
        "cu_seqlens": cu_seqlens,
        "resets": np.packbits(resets.reshape(-1, length), axis=1),
    }
    _save_shard_arrays(folder, shard, arrays)
    order = np.argsort(offsets)
    doc_ids = pa.concat_arrays([batch.doc_ids for batch in chunk_batches])
    return pa.record_batch(
        {
            "shard": [shard] * len(segments_per_row),
            "row": np.arange(len(segments_per_row), dtype=np.int32),
            "n_tokens": segment_sums(
                sizes[order], lengths_to_offsets(segments_per_row)
            ),
            "doc_ids": list_array(doc_ids.take(order), segments_per_row),
            "starts": list_array(
                np.concatenate([batch.starts for batch in chunk_batches])[order],
                segments_per_row,
            ),
        }
    )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize and pack ``docs`` into shards of about ``shard_tokens`` tokens in a new ``folder``.

    Every document ends with ``end_id``, which is also the padding token. Only documents longer than
    ``length`` tokens are split, and no tokens are dropped. The index records each sequence's
    ``shard``, ``row`` and ``n_tokens``, plus the ``doc_ids`` and ``starts`` (token offsets within
    the document) of its segments, in order. Segments of equal length are packed in input order.

    A null or empty text is encoded as just ``end_id``. Duplicate rows and rows with a null id are
    written like any other. Other columns are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    encoder = Encoder(spark, read_tokenizer(tokenizer_file), end_id)
    id_dtype = "<u2" if encoder.highest_id < 1 << 16 else "<u4"
    folder_uri = HadoopFileSystem(spark, folder).uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_batches = (
            chunks._replace(ids=chunks.ids.astype(id_dtype))
            for batch in batches
            for chunks in encoder.pieces(batch, length, short_first=False)
        )
        for shard_batches in _group_into_shards(chunk_batches, shard_tokens):
            yield _write_shard(shard_batches, folder_uri, length, end_id)

    select_id_and_text(docs).mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )


def _with_content(index: pa.RecordBatch, folder: str, shard: str) -> pa.RecordBatch:
    rows = index["row"].to_numpy().astype(np.int64)
    matrix = load_shard_file(folder, shard, "ids")[rows]
    length = matrix.shape[1]
    cu_seqlens = load_shard_file(folder, shard, "cu_seqlens")
    start_indices = np.searchsorted(cu_seqlens, rows * length)
    counts = np.searchsorted(cu_seqlens, (rows + 1) * length) + 1 - start_indices
    row_cu_seqlens = cu_seqlens[concat_ranges(start_indices, counts)] - np.repeat(
        rows * length, counts
    )
    resets = np.unpackbits(
        load_shard_file(folder, shard, "resets")[rows], axis=1, count=length
    )
    reset_rows, reset_columns = np.divmod(np.flatnonzero(resets.view(bool)), length)
    content = {
        "input_ids": binary_array(matrix.ravel(), np.arange(len(rows) + 1) * length),
        "cu_seqlens": list_array(row_cu_seqlens.astype(np.int32), counts),
        "position_resets": list_array(
            reset_columns.astype(np.int32), np.bincount(reset_rows)
        ),
    }
    return pa.record_batch(dict(zip(index.schema.names, index.columns)) | content)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index in ``folder`` and attach each sequence's data from the shard files.

    Adds ``input_ids`` (the row's raw bytes) and row-relative ``cu_seqlens`` and ``position_resets``.
    """
    folder_uri = HadoopFileSystem(spark, folder).uri(folder)

    def load_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["shard"].unique().to_pylist():
                yield _with_content(
                    batch.filter(pc.equal(batch["shard"], shard)), folder_uri, shard
                )

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    return index.mapInArrow(load_partition, f"{_INDEX_SCHEMA}, {_CONTENT_SCHEMA}")
