"""Exact pairwise set comparison within a bounded block, using an inverted index."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from navmill.llm.arrays import lengths_to_segment_ids, concat_ranges

# Posting lists covering more than this fraction of a block are cheaper to count by matrix product.
_DENSE_POSTING_FRACTION = 1 / 16
_DENSE_POSTING_BATCH_SIZE = 2048


def overlap_counts(elements: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a matrix of intersection sizes for the concatenated sets i < j, with 0 elsewhere."""
    n = len(lengths)
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_ids = lengths_to_segment_ids(lengths)[order]
    starts = np.flatnonzero(np.concatenate([[True], elements[1:] != elements[:-1]]))
    sizes = np.diff(starts, append=len(elements))
    is_dense = sizes > max(1, n * _DENSE_POSTING_FRACTION)

    counts = np.zeros((n, n), np.int64)
    dense_postings = np.flatnonzero(is_dense)
    for offset in range(0, len(dense_postings), _DENSE_POSTING_BATCH_SIZE):
        batch = dense_postings[offset : offset + _DENSE_POSTING_BATCH_SIZE]
        incidence = np.zeros((n, len(batch)), np.float32)
        incidence[
            set_ids[concat_ranges(starts[batch], sizes[batch])],
            lengths_to_segment_ids(sizes[batch]),
        ] = 1
        counts += (incidence @ incidence.T).astype(np.int32)

    left = concat_ranges(starts[~is_dense], sizes[~is_dense] - 1)
    right = left + 1
    end = np.repeat((starts + sizes)[~is_dense], sizes[~is_dense] - 1)
    while len(left):
        np.add.at(counts.ravel(), set_ids[left] * n + set_ids[right], 1)
        has_next = right + 1 < end
        left = left[has_next]
        right = right[has_next] + 1
        end = end[has_next]
    return np.triu(counts, 1)


def _connected_components(n: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    roots = np.arange(n)
    while (unmerged := roots[low] != roots[high]).any():
        low = roots[low[unmerged]]
        high = roots[high[unmerged]]
        np.minimum.at(roots, np.maximum(low, high), np.minimum(low, high))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def find_block_edges(block: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Return matching key pairs (``high``, ``low``) from rows of ``key``, ``size`` and ``shared``.

    With ``spanning``, return only a spanning forest: at most one edge per set, pointing to the
    minimum key in its connected component.
    """
    block = block.sort_by("key")
    keys = block["key"].to_numpy()
    sizes = block["size"].to_numpy()
    shared = block["shared"].combine_chunks()
    counts = overlap_counts(
        shared.flatten().to_numpy(), shared.value_lengths().to_numpy()
    )
    counts *= threshold.numerator + threshold.denominator
    low, high = np.nonzero(counts >= threshold.numerator * np.add.outer(sizes, sizes))
    if spanning:
        roots = _connected_components(len(keys), low, high)
        high = np.flatnonzero(roots != np.arange(len(keys)))
        low = roots[high]
    return pa.table({"high": keys[high], "low": keys[low]})
