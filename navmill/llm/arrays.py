"""Conversions between Arrow batches and flat NumPy arrays, and segmented array operations."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Process text in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``slice_bytes`` bytes, never splitting a text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // slice_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF, returning one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in iter_slices(texts)]
        )

    return arrow_udf(process_batch, return_type)(text)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array delimited by ``offsets``, without copying ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand segment lengths to one segment id per element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean ``values`` in each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each segment in place and return a mask of first occurrences within each segment."""
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]
