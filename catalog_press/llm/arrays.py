"""NumPy and Arrow helpers for processing a batch within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

_SHORT_WORD_BYTES = 16
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*arrays: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where any of the equal-length arrays starts a new run of values."""
    is_run_start = np.ones(len(arrays[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in arrays]
    )
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``target_bytes`` to bound task memory usage."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [
        *np.flatnonzero(run_start_mask(ends // target_bytes)).tolist(),
        len(texts),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the vocabulary, plus each token's vocabulary index and text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(word_lists).to_numpy()[is_nonempty],
    )


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of words delimited by ASCII whitespace."""
    codes = np.frombuffer(text, np.uint8)
    return find_true_runs((codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)))


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a 64-bit hash per word and a word count per text."""
    joined = b" ".join([*(text or b"" for text in texts), b" " * _SHORT_WORD_BYTES])
    starts, ends = word_bounds(joined)
    lengths = ends - starts

    # Nearly all words fit in two 64-bit integers, so reading and hashing them can be vectorized.
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    hashes = _splitmix64_mix(np.arange(1, _SHORT_WORD_BYTES + 2, dtype=np.uint64)).take(
        lengths, mode="clip"
    )
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        hashes = _splitmix64_mix(
            hashes
            ^ uint64_view[starts + offset]
            & _LOW_BYTE_MASKS.take(lengths - offset, mode="clip")
        )
    long_indices = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
    long_words = (
        joined[start:end]
        for start, end in zip(
            starts[long_indices].tolist(), ends[long_indices].tolist()
        )
    )
    hashes[long_indices] = np.fromiter(map(xxh3_64_intdigest, long_words), np.uint64)
    return hashes, np.diff(
        np.searchsorted(
            starts, lengths_to_offsets([len(text or b"") + 1 for text in texts])
        )
    )


def window_hashes(hashes: np.ndarray, window_size: int, seed: int = 0) -> np.ndarray:
    """Hash the sliding window of word hashes starting at each position, zero-padding the trailing windows."""
    multipliers = np.array(
        [xxh3_64_intdigest(i.to_bytes(4), seed) | 1 for i in range(window_size)],
        np.uint64,
    )
    return (
        sliding_window_view(
            np.append(hashes, np.zeros(window_size, np.uint64)), window_size
        )[:-1]
        @ multipliers
    )


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer with its published shifts and multipliers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
