"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from catalog_press.llm.arrays import (
    to_binary_array,
    distinct_words,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from catalog_press.llm.carried import sanitized_text
from catalog_press.llm.runtime import prepare_text_workers
from catalog_press.llm.word_memory import WordCache
from catalog_press.llm.worker_memory import release_unused_memory

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_MAX_CHUNK_BYTES = 4 * 1024 * 1024
_WORDS_PER_CALL = 200


def token_pieces(
    docs: DataFrame, tokenizer_file: str | os.PathLike, max_tokens: int, end_id: int
) -> DataFrame:
    """Return one row per document piece, with ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``.

    Each text is encoded without special tokens and terminated with ``end_id``. Only documents longer than
    ``max_tokens`` are split, into full pieces plus a remainder. ``token_ids`` holds little-endian uint32 values.
    ``tokenizer_file``, in the ``tokenizers`` library format, is read on the driver and broadcast to the executors.

    A null or empty text produces one piece containing only ``end_id``. Every row is treated as a document, even if
    its id is null or duplicated. Other columns are ignored, and empty input produces no pieces.
    """
    if max_tokens < 1:
        raise ValueError("A sequence must hold at least one token")
    prepare_text_workers(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        _TokenizerDefinition(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_tokenizer.value.encoder
        for batch in batches:
            for row_slice in slice_by_size(batch["text"], _MAX_CHUNK_BYTES):
                token_ids, lengths = encoder.encode(batch["text"][row_slice])
                yield _pieces(
                    batch["doc_id"][row_slice],
                    np.insert(token_ids, np.cumsum(lengths), end_id),
                    lengths + 1,
                    max_tokens,
                )
                release_unused_memory()

    return (
        docs.select(col("doc_id").cast("long"), sanitized_text())
        .toDF("doc_id", "text")
        .mapInArrow(tokenize_batches, _PIECE_SCHEMA)
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": piece_lengths,
            "token_ids": to_binary_array(
                token_ids.astype("<u4", copy=False), lengths_to_offsets(piece_lengths)
            ),
        }
    )


class _TextEncoder:
    """Encodes every text in full."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encoded = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.array(
            [len(ids) for ids in encoded], np.int64
        )


class _WordEncoder:
    """Caches tokens per word and encodes only cache misses (about 10%). Requires a tokenizer that drops whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        self._memory = WordCache(partial(_encode_words, tokenizer), pa.uint32())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_indices, text_indices = distinct_words(texts.cast(pa.string()))
        encoded = self._memory.recall(words).take(word_indices)
        lengths = np.bincount(
            text_indices, encoded.value_lengths().to_numpy(), len(texts)
        )
        return encoded.flatten().to_numpy(), lengths.astype(np.int64)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    token_ids, token_counts = [], []
    for word_batch in batched(words.to_pylist(), _WORDS_PER_CALL):
        encoding = tokenizer.encode(" ".join(word_batch), add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in word_batch])
        word_indices = np.searchsorted(
            word_ends, [start for start, _ in encoding.offsets], side="right"
        )
        token_ids.append(np.array(encoding.ids, np.uint32))
        token_counts.append(np.bincount(word_indices, minlength=len(word_batch)))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(token_counts)).astype(np.int32),
        np.concatenate(token_ids),
    )


@dataclass
class _TokenizerDefinition:
    """A serialized tokenizer. A worker caches the broadcast value, including its encoder, while its tasks use it."""

    text: str

    @cached_property
    def encoder(self) -> _TextEncoder | _WordEncoder:
        tokenizer = Tokenizer.from_str(self.text)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_encoder = _TextEncoder(tokenizer)
        word_encoder = _WordEncoder(tokenizer)
        if not getattr(tokenizer.model, "end_of_word_suffix", None):
            return text_encoder
        sample = pa.array([" One,  two\tthree's\r\n4 \x0b\x0c five. "])
        return (
            word_encoder
            if np.array_equal(
                text_encoder.encode(sample)[0], word_encoder.encode(sample)[0]
            )
            else text_encoder
        )
