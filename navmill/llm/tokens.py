"""Tokenize text and split long documents into chunks of token ids."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from navmill.errors import InputError
from navmill.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    iter_slices,
    translate,
    to_utf8_buffers,
)
from navmill.llm.columns import text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048

_ENCODE_BYTES = 1 << 22
# Size limit of the per-worker cache, counting words and their token ids. Entries are never evicted.
_CACHE_BYTES = 1 << 25
_WORDS_PER_CALL = 256
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Pieces(NamedTuple):
    """A batch of document chunks, where chunk i is ``ids[offsets[i]:offsets[i + 1]]``."""

    doc_ids: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


def read_tokenizer(file: str | None) -> str:
    """The content of a ``tokenizers`` file; by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    if file is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("Name a tokenizer file, or its folder in TOKENIZER_DIR")
    path = Path(file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return path.read_text(encoding="utf-8")


def _build_word_start_table(config: dict) -> bytes | None:
    """Build a lookup table of the bytes for which a preceding space always starts a new token.

    Byte-level BPE never merges across these boundaries, so the spans between them can be encoded
    independently. Returns None if the tokenizer config does not guarantee this.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_splittable = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or " " in token["content"] for token in added_tokens
        )
        and not any(
            map(config["model"].get, ("dropout", "unk_token", "end_of_word_suffix"))
        )
    )
    unsafe_bytes = {
        *range(0x21),
        *_UNICODE_SPACE_LEAD_BYTES,
        *(token["content"].encode()[0] for token in added_tokens),
    }
    return (
        bytes(byte not in unsafe_bytes for byte in range(256))
        if is_splittable
        else None
    )


class Encoder:
    """A broadcast tokenizer that appends ``end_id`` to each document."""

    def __init__(self, spark: SparkSession, source: str, end_id: int) -> None:
        config = json.loads(source)
        vocabulary = Tokenizer.from_str(source).get_vocab()
        self.end_id = end_id
        self.highest_id = max(end_id, *vocabulary.values())
        self._openers = _build_word_start_table(config)
        # Byte-level tokens use one character per byte, whereas added tokens are plain text.
        token_byte_lengths = np.zeros(self.highest_id + 1, np.int32)
        token_byte_lengths[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token in config["added_tokens"]:
            token_byte_lengths[token["id"]] = len(token["content"].encode())
        self._shared = spark.sparkContext.broadcast(
            {"source": source, "bytes": token_byte_lengths}
        )

    def _tokenizer(self) -> Tokenizer:
        cache = self._shared.value
        if "tokenizer" not in cache:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            cache["tokenizer"] = Tokenizer.from_str(cache["source"])
            cache["tokenizer"].no_truncation()
            cache["tokenizer"].no_padding()
        return cache["tokenizer"]

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenizer = self._tokenizer()
        ids = []
        lengths = []
        for row_slice in iter_slices(texts, 1 << 16):
            encodings = tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
                )
            )
            lengths.extend(map(len, encodings))
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same ids as :meth:`_encode_each`, encoding each distinct word only once."""
        data, offsets = to_utf8_buffers(texts)
        is_boundary = self._word_starts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        encoded = self._recall_words(words.dictionary).take(words.indices)
        doc_offsets = encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        return encoded.values.to_numpy(), doc_offsets.astype(np.int64)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = (data[:-1] == ord(" ")) & translate(
            data[1:], self._openers
        ).view(bool)
        return is_start

    def _recall_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of ``words``, which must be distinct, encoding only cache misses."""
        cache = self._shared.value
        if "words" not in cache:
            cache["words"], cache["ids"] = words, self._encode_words(words)
        positions = pc.index_in(cache["words"], words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays([cache["ids"].filter(positions.is_valid()), new_ids])
        if cache["words"].nbytes + cache["ids"].nbytes < _CACHE_BYTES:
            cache["words"] = pa.concat_arrays([cache["words"], new_words])
            cache["ids"] = pa.concat_arrays([cache["ids"], new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, concatenating inputs where BPE cannot merge across them."""
        data, offsets = to_utf8_buffers(words)
        is_group_start = ~self._word_starts(data)[offsets]
        is_group_start[:-1] |= np.diff(offsets) == 1
        is_group_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(
            binary_array(data, offsets[is_group_start]).cast(pa.string())
        )
        token_offsets = lengths_to_offsets(self._shared.value["bytes"][ids])
        return list_array(ids, np.diff(np.searchsorted(token_offsets, offsets)))

    def pieces(
        self, batch: pa.RecordBatch, length: int, short_first: bool
    ) -> Iterator[Pieces]:
        """Tokenize the documents in ``batch`` and split them into chunks of ``length`` tokens.

        Any remainder forms the first chunk if ``short_first`` is set, and the last one otherwise.
        """
        encode = self._encode_by_word if self._openers else self._encode_each
        for row_slice in iter_slices(batch["text"], _ENCODE_BYTES):
            ids, offsets = encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // length)
            doc_indices = lengths_to_segment_ids(chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            shifts = (-doc_lengths % length)[doc_indices] if short_first else 0
            starts = np.maximum(chunk_indices * length - shifts, 0)
            chunk_offsets = np.append(offsets[doc_indices] + starts, len(ids))
            yield Pieces(
                batch["doc_id"][row_slice].take(doc_indices),
                chunk_indices,
                starts,
                ids,
                chunk_offsets,
            )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns that :meth:`Encoder.pieces` expects."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document into chunks of at most ``length`` tokens, without a shuffle.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset within the
    document), ``length`` and ``ids`` (little-endian uint32). Only the first chunk can be short.

    Null or empty text yields the single token ``end_id``. Duplicate rows and rows with a null id
    are tokenized as usual. Other columns are ignored, and empty input produces no chunks.
    """
    encoder = Encoder(docs.sparkSession, read_tokenizer(tokenizer_file), end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunks in encoder.pieces(batch, length, short_first=True):
                yield pa.record_batch(
                    {
                        "doc_id": chunks.doc_ids,
                        "piece": chunks.numbers.astype(np.int32),
                        "start": chunks.starts,
                        "length": np.diff(chunks.offsets),
                        "ids": binary_array(chunks.ids, chunks.offsets),
                    }
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_batches, schema)
