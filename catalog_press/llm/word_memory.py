"""Cache computed values for recently seen words, since most words recur across batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MEMORY_BYTES = 32 * 1024 * 1024
_BYTES_PER_WORD = 8


class WordCache:
    """An LRU cache, bounded in bytes, for a vectorized function that maps each word to a list of numbers."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.ListArray], value_type: pa.DataType
    ):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = pa.array([], pa.list_(value_type))

    def recall(self, words: pa.Array) -> pa.ListArray:
        """Return the values for distinct ``words``, computing misses and evicting the least recently used entries."""
        positions = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        value_indices = np.full(len(words), -1)
        value_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(value_indices < 0)
        value_indices[misses] = len(self._words) + np.arange(len(misses))
        computed = [self._compute(words.take(misses))] if len(misses) else []
        values = pa.concat_arrays([self._values, *computed]).take(value_indices)

        value_bytes = (
            self._values.value_lengths().to_numpy()
            * self._values.type.value_type.byte_width
        )
        entry_bytes = (
            pc.binary_length(self._words).to_numpy() + value_bytes + _BYTES_PER_WORD
        )
        retained = np.flatnonzero(positions < 0)
        retained = retained[
            np.cumsum(entry_bytes[retained])
            <= _MEMORY_BYTES - words.nbytes - values.nbytes
        ]
        self._words = pa.concat_arrays([words, self._words.take(retained)])
        self._values = pa.concat_arrays([values, self._values.take(retained)])
        return values
