"""Compute language-independent statistics that describe the surface form of a text."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from navmill.llm.arrays import (
    list_array,
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
    sort_segments,
    translate,
    to_utf8_buffers,
)
from navmill.llm.words import NOT_WHITE_SPACE, Words

# Each byte counts toward the first class that it matches. All non-ASCII bytes count as letters.
_BYTE_CLASSES = {
    "letters": rb"[a-z\x80-\xFF]",
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "line_breaks": rb"\n",
    "spaces": rb"\s",
    "punctuation": rb"[.,;:'\"()-]",
    "exclamations": rb"[!?]",
    "symbols": rb".",
}
_CLASS_OF_BYTE = bytes(
    next(
        i
        for i, pattern in enumerate(_BYTE_CLASSES.values())
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 16

# "length" is the log of the word count. The others are square roots of ratios: to the byte count
# for the byte classes, and to the word count for the rest.
STATISTICS = (
    "length",
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "words_ending_in_a_symbol",
    "commonest_word",
    "repeated_words",
    "repeated_triples",
)


def _byte_counts(byte_classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n_classes = len(_BYTE_CLASSES)
    n_texts = len(offsets) - 1
    bins = np.repeat(np.arange(n_texts) * n_classes, np.diff(offsets)) + byte_classes
    return np.bincount(bins, minlength=n_texts * n_classes).reshape(n_texts, n_classes)


def _word_counts(words: Words, byte_classes: np.ndarray) -> np.ndarray:
    lengths = words.ends - words.starts
    is_new_word = sort_segments(words.hashes.copy(), words.first)
    max_repeats = np.zeros(len(words.counts), np.int64)
    occurrences = np.diff(np.flatnonzero(is_new_word), append=len(is_new_word))
    np.maximum.at(
        max_repeats, lengths_to_segment_ids(words.counts)[is_new_word], occurrences - 1
    )
    starts, widths, trigram_counts = words.windows(3)
    is_new_trigram = sort_segments(
        words.run_hashes(starts, widths), lengths_to_offsets(trigram_counts)
    )
    return np.column_stack(
        [
            segment_sums(lengths <= _SHORT_WORD_BYTES, words.first),
            segment_sums(lengths >= _LONG_WORD_BYTES, words.first),
            segment_sums(
                byte_classes[words.ends - 1] == len(_BYTE_CLASSES) - 1, words.first
            ),
            max_repeats,
            segment_sums(~is_new_word, words.first),
            segment_sums(~is_new_trigram, lengths_to_offsets(trigram_counts)),
        ]
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = to_utf8_buffers(texts)
    byte_classes = translate(data, _CLASS_OF_BYTE)
    words = Words(texts, NOT_WHITE_SPACE)
    has_words = words.counts > 0
    n_bytes = np.diff(offsets)[has_words, None]
    n_words = words.counts[has_words, None]
    values = np.hstack(
        [
            np.log(n_words),
            np.sqrt(_byte_counts(byte_classes, offsets)[has_words] / n_bytes),
            np.sqrt(_word_counts(words, byte_classes)[has_words] / n_words),
        ]
    )
    return list_array(values.ravel(), has_words * len(STATISTICS))


def text_statistics(text: Column) -> Column:
    """Compute :data:`STATISTICS` over the full text, or return an empty array if it has no words."""
    return map_texts(text, _compute_statistics, "array<double>")
