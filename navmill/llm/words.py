"""Vectorized word splitting and 64-bit rolling hashes of word n-grams."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from navmill.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    translate,
    to_utf8_buffers,
)

# Constants from the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_ROUNDS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _byte_table(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of the bytes allowed in a word, one for each definition of a word.
NOT_WHITE_SPACE = _byte_table(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = _byte_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def _mix(values: np.ndarray) -> np.ndarray:
    for shift, factor in _MIX_ROUNDS:
        values = (values ^ (values >> np.uint64(shift))) * factor
    return values ^ (values >> np.uint64(31))


class Words:
    """The ASCII-lowercased words of ``texts``, indexed consecutively across the batch.

    Word i is ``data[starts[i]:ends[i]]``. Text t begins at byte ``offsets[t]`` and contains
    ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes) -> None:
        self.data, self.offsets = to_utf8_buffers(pc.ascii_lower(texts))
        is_word_byte = translate(self.data, word_bytes).view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.hashes = self._hash_words()
        powers = np.cumprod(np.full(len(self.hashes), _HASH_MULTIPLIER))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]
        )
        self._inverse_powers = np.cumprod(
            np.full(len(self.hashes), _HASH_MULTIPLIER_INVERSE)
        )

    def _hash_words(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            blocks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return _mix(
                _mix(blocks) + remaining_bytes.astype(np.uint64) * _HASH_MULTIPLIER
            )

        hashes = hash_blocks(self.starts, self.ends)
        long_word_indices = np.flatnonzero(self.ends - self.starts > 8)
        num_tail_blocks = (
            self.ends[long_word_indices] - self.starts[long_word_indices] - 1
        ) // 8
        word_indices = np.repeat(long_word_indices, num_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + 8 * concat_ranges(1, num_tail_blocks),
            self.ends[word_indices],
        )
        hashes[long_word_indices] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(num_tail_blocks)[:-1]
        )
        return hashes

    def run_hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Hash the n-grams of ``lengths`` words that begin at each of ``start_indices``."""
        sums = (
            self._sums[start_indices + lengths] - self._sums[start_indices]
        ) * self._inverse_powers[start_indices]
        return _mix(sums).view(np.int64)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start indices, lengths and per-text counts of ``width``-word sliding windows.

        A text with fewer words yields a single window, or none if it has no words.
        """
        lengths = np.minimum(self.counts, width)
        window_counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        return (
            concat_ranges(self.first[:-1], window_counts),
            np.repeat(lengths, window_counts),
            window_counts,
        )

    def text_numbers(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def spellings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``word_indices``."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return binary_array(self.data, boundaries).take(2 * word_indices)
