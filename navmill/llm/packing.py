"""Sum-of-squares bin packing of documents into training sequences.

Let N(g) be the number of open sequences with a gap (remaining capacity) of g tokens. Each piece is
placed to minimize the sum of N(g)^2 (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing", 2006). This keeps gaps of every size available for later pieces to fill.

Two additional rules remove the unused capacity that the algorithm leaves on finite input. A
sequence is closed once it is nearly full, and a new one is opened only when no open sequence has
room. With pieces sorted longest first, the second rule also bounds the waste when many documents
have the same length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from navmill.llm.columns import columns_except
from navmill.llm.tokens import SEQUENCE_LENGTH, document_pieces

# Documents packed per partition. Each partition wastes about one sequence of capacity.
DOCUMENTS_PER_POOL = 20_000

_CLOSING_GAP_DIVISOR = 256
_NO_FIT = np.iinfo(np.int64).max
_PLACEMENT_COLUMNS = ["sequence_id", "offset"]


class SumOfSquaresPacker:
    """Online bin packer that assigns pieces to sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int) -> None:
        self.sequences = 0
        self._capacity = capacity
        self._closing_gap = capacity // _CLOSING_GAP_DIVISOR
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _best_gap(self, size: int) -> int | None:
        """Return the smallest gap that minimizes the sum of squares, or None if none fits."""
        source_counts = self._counts[size:]
        target_counts = self._counts[: len(self._counts) - size]
        if not source_counts.any():
            return None
        cost_delta = 2 * (target_counts - source_counts) + 2
        cost_delta[: self._closing_gap + 1] -= 1
        return size + int(np.where(source_counts > 0, cost_delta, _NO_FIT).argmin())

    def place(self, size: int) -> tuple[int, int]:
        """Place a piece of ``size`` tokens and return its sequence index and offset."""
        if not 0 < size <= self._capacity:
            raise ValueError(f"A piece of {size} tokens does not fit {self._capacity}")
        if (gap := self._best_gap(size)) is None:
            sequence, gap = self.sequences, self._capacity
            self.sequences += 1
        else:
            sequence = self._open[gap].pop()
            self._counts[gap] -= 1
        if gap - size > self._closing_gap:
            self._open[gap - size].append(sequence)
            self._counts[gap - size] += 1
        return sequence, self._capacity - gap


def pack_pieces(
    pieces: DataFrame, num_partitions: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into ``num_partitions``, regardless of source or text. Each
    partition streams through one packer, which keeps only its open sequences in memory. Length ties
    are broken by ``doc_id`` and ``piece``, so task retries produce the same placements.

    Existing ``sequence_id`` and ``offset`` columns are replaced; all others pass through. Duplicate
    rows and rows with a null id each get their own placement. Empty input produces empty output.
    """
    pieces = pieces.select(*columns_except(pieces, _PLACEMENT_COLUMNS))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity)
        base_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            placements = np.array(
                [packer.place(size) for size in batch["length"].to_pylist()]
            )
            columns = [*batch.columns, base_id + placements[:, 0], placements[:, 1]]
            yield pa.record_batch(
                columns, names=[*batch.schema.names, *_PLACEMENT_COLUMNS]
            )

    schema = StructType(
        [
            *pieces.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return (
        pieces.repartition(num_partitions, "doc_id", "piece", "length")
        .sortWithinPartitions(desc("length"), "doc_id", "piece")
        .mapInArrow(pack_partition, schema)
    )


def pool_count(docs: DataFrame, docs_per_partition: int = DOCUMENTS_PER_POOL) -> int:
    """Return the number of partitions needed to pack ``docs``.

    Counting documents is sufficient because each has at most one piece that shares a sequence.
    """
    return docs.count() // docs_per_partition + 1


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Return the :func:`navmill.llm.tokens.document_pieces` rows with token ids and placements."""
    pieces = document_pieces(docs, tokenizer_file, capacity, end_id)
    return pack_pieces(pieces, pool_count(docs), capacity)


def build_packed_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            token_ids.alias("ids"),
        )
    )
