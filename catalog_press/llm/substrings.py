"""Deduplicate passages across the corpus, using fixed-block anchors to find earlier occurrences.

1. Split every text into non-overlapping reference blocks of half a window, so that each window contains a
   complete block. These blocks form the index.
2. Probe the index with every n-gram of the block length. A window and its earlier occurrence always share a
   hit, so text without a hit is skipped from here on.
3. Extend each hit left and right into all the windows that contain it. Group the extensions by fingerprint and
   mark all but the earliest as duplicates. Unlike extending pairs of hits, this takes linear time regardless
   of how many documents share a passage.
4. Merge overlapping or adjacent duplicate windows into maximal spans and remove them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from catalog_press.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
    window_hashes,
    word_bounds,
    word_hashes,
)
from catalog_press.llm.carried import (
    unwrap_passthrough_columns,
    wrap_passthrough_columns,
)
from catalog_press.llm.shards import (
    PACKET_SCHEMA,
    Routing,
    Shards,
    entry_dtype,
    get_entry_slots,
    unpack_entries,
)

_ANCHOR_DTYPE = entry_dtype(key="<u4", is_block="?")
_HIT_DTYPE = entry_dtype(key="<u4")
_EXTENSION_DTYPE = entry_dtype(
    key="<u4", check="<u8", doc_id="<i8", rank="<u8", start="<u4"
)
_REPEAT_DTYPE = entry_dtype(start="<u4")
_REMOVAL_SCHEMA = "text binary, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every word in a sequence of ``window`` words that also occurs at an earlier position.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one. Words are split on
    ASCII whitespace and compared without normalization, using fingerprints of at least 96 bits. Duplicates are
    detected in the original input, not in the remaining text, whose whitespace is preserved. Adds ``n_words``,
    ``n_removed`` and ``removed_spans``, the half-open ranges of removed word positions.

    Texts that are null, empty or shorter than the window are unchanged, and long texts are searched in full. Any
    number of rows may share an id; ties are broken by the XXH3 hash of the text, and a duplicate row counts as a
    later occurrence. Null ids sort last. Empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    df = wrap_passthrough_columns(
        docs,
        doc_id=coalesce("doc_id", lit(_MAX_DOC_ID)),
        text=col("text").cast("binary"),
    )
    df = df.withColumn("carried", col("carried").withField("text", lit(False)))
    shards = Shards.of(df)
    shard_kwargs = {"window": window, "routing": shards.routing}

    hits = shards.answer(
        shards.map(partial(_send_anchors, **shard_kwargs)),
        _probe_index,
        _ANCHOR_DTYPE,
        _HIT_DTYPE,
    )
    extensions = shards.map_with(
        hits, partial(_extend_hits, **shard_kwargs), PACKET_SCHEMA
    )
    duplicates = shards.answer(
        extensions, _drop_first_occurrences, _EXTENSION_DTYPE, _REPEAT_DTYPE
    )
    schema = StructType(
        [shards.rows.schema["carried"], *StructType.fromDDL(_REMOVAL_SCHEMA)]
    )
    deduplicated = shards.map_with(
        duplicates, partial(_remove_repeats, **shard_kwargs), schema
    )
    return unwrap_passthrough_columns(
        deduplicated.withColumn("text", col("text").cast("string")),
        "text",
        "n_words",
        "n_removed",
        "removed_spans",
    )


class _ShardWords:
    """A shard's word hashes, concatenated in corpus order. Positions are offsets from the shard's first word."""

    def __init__(self, rows: pa.Table, window: int, routing: Routing):
        texts = rows["text"].to_pylist()
        text_hashes = np.array(
            [xxh3_64_intdigest(text or b"") for text in texts], np.uint64
        )
        order = np.lexsort((text_hashes, rows["doc_id"].to_numpy()))
        self.rows = rows.drop_columns("text").take(order)
        self.texts = [texts[i] for i in order.tolist()]
        # Rows of an unsalted id share a shard, so position breaks ties. Their ranks stay 0, which compresses away.
        self.ranks = text_hashes[order] * self.rows["is_spread"].to_numpy()
        self.words, self.lengths = word_hashes(self.texts)
        self.offsets = lengths_to_offsets(self.lengths)
        self.window = window
        self.block = (window + 1) // 2
        self.routing = routing

    def starts(self, width: int) -> np.ndarray:
        """Return the start of every n-gram of ``width`` words, skipping documents shorter than a window."""
        return concat_ranges(
            self.offsets[:-1],
            np.where(self.lengths < self.window, 0, self.lengths - width + 1),
        )

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and slot of every rolling probe, and the distinct slots of the reference blocks."""
        starts = self.starts(self.block)
        slots = self.routing.slots_of(window_hashes(self.words, self.block)[starts])
        is_aligned = (
            starts - self.offsets[self.documents_at(starts)]
        ) % self.block == 0
        return starts, slots, _sorted_unique(slots[is_aligned])

    def equal_windows(
        self, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sort windows by fingerprint and return their starts, slots, checksums and a first-occurrence mask."""
        slots = self.routing.slots_of(
            window_hashes(self.words, self.window, seed=1)[starts]
        )
        checksums = window_hashes(self.words, self.window, seed=2)[starts]
        order = np.lexsort((checksums, slots))
        slots, checksums = slots[order], checksums[order]
        return starts[order], slots, checksums, run_start_mask(slots, checksums)


def _send_anchors(rows: pa.Table, window: int, routing: Routing) -> pa.Table:
    _, slots, block_slots = _ShardWords(rows, window, routing).probes()
    slots = _sorted_unique(slots)
    return routing.send(
        rows, slots, _ANCHOR_DTYPE, is_block=find_sorted(block_slots, slots) >= 0
    )


def _probe_index(anchors: np.ndarray) -> np.ndarray:
    """Return the anchors that match a reference block and occur in more than one shard."""
    keys = np.ascontiguousarray(anchors["key"])
    hit_keys = _find_duplicates(keys, among=_sorted_unique(keys[anchors["is_block"]]))
    return anchors[find_sorted(hit_keys, keys) >= 0]


def _extend_hits(
    rows: pa.Table, packets: pa.Table, window: int, routing: Routing
) -> pa.Table:
    """Send the shard's first two occurrences of every window that contains a hit."""
    shard = _ShardWords(rows, window, routing)
    starts, slots, block_slots = shard.probes()
    hit_slots = np.sort(
        np.concatenate(
            [
                get_entry_slots(unpack_entries(packets, _HIT_DTYPE)),
                _find_duplicates(slots, among=block_slots),
            ]
        )
    )
    hit_starts = starts[find_sorted(hit_slots, slots) >= 0]

    contains_hit = _coverage_mask(
        np.maximum(hit_starts - (window - shard.block), 0),
        hit_starts + 1,
        len(shard.words),
    )
    window_starts = shard.starts(window)
    starts, slots, checksums, is_first = shard.equal_windows(
        window_starts[contains_hit[window_starts]]
    )
    # Also send the second occurrence to trigger a response; it represents all later occurrences in the shard.
    send_mask = is_first | np.roll(is_first, 1)
    doc_indices = shard.documents_at(starts[send_mask])
    doc_fields = {
        "doc_id": shard.rows["doc_id"].to_numpy()[doc_indices],
        "rank": shard.ranks[doc_indices],
    }
    return routing.send(
        rows,
        slots[send_mask],
        _EXTENSION_DTYPE,
        check=checksums[send_mask],
        start=starts[send_mask],
        **doc_fields
    )


def _drop_first_occurrences(extensions: np.ndarray) -> np.ndarray:
    sort_keys = ("key", "check", "doc_id", "rank", "shard", "start")
    sorted_entries = extensions.take(
        np.lexsort([extensions[name] for name in reversed(sort_keys)])
    )
    return sorted_entries[
        ~run_start_mask(sorted_entries["key"], sorted_entries["check"])
    ]


def _remove_repeats(
    rows: pa.Table, packets: pa.Table, window: int, routing: Routing
) -> pa.Table:
    shard = _ShardWords(rows, window, routing)
    duplicate_starts = _with_later_occurrences(
        shard, unpack_entries(packets, _REPEAT_DTYPE)["start"]
    )
    is_removed = _coverage_mask(
        duplicate_starts, duplicate_starts + window, len(shard.words)
    )
    n_removed = np.diff(lengths_to_offsets(is_removed)[shard.offsets])

    texts = list(shard.texts)
    spans = [[] for _ in shard.texts]
    for doc_index in np.flatnonzero(n_removed):
        starts, ends = find_true_runs(
            is_removed[shard.offsets[doc_index] : shard.offsets[doc_index + 1]]
        )
        texts[doc_index] = _remove_word_spans(texts[doc_index], starts, ends)
        spans[doc_index] = list(zip(starts.tolist(), ends.tolist()))
    return pa.table(
        {
            "carried": shard.rows["carried"],
            "text": pa.array(texts, pa.binary()),
            "n_words": shard.lengths,
            "n_removed": n_removed,
            "removed_spans": pa.array(
                spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            ),
        }
    )


def _with_later_occurrences(
    shard: _ShardWords, duplicate_starts: np.ndarray
) -> np.ndarray:
    """Return ``duplicate_starts`` plus the starts of all later occurrences of those windows in the shard."""
    hashes = window_hashes(shard.words, shard.window)
    window_starts = shard.starts(shard.window)
    candidate_starts = window_starts[
        find_sorted(np.sort(hashes[duplicate_starts]), hashes[window_starts]) >= 0
    ]
    starts, _, _, is_first = shard.equal_windows(candidate_starts)
    return np.concatenate([duplicate_starts, starts[~is_first]])


def _remove_word_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given word spans along with their trailing whitespace."""
    word_starts, _ = word_bounds(text)
    boundaries = np.append(word_starts, len(text))
    remaining = b"".join(
        text[start:end]
        for start, end in zip([0, *boundaries[ends]], [*boundaries[starts], len(text)])
    )
    return remaining.rstrip() if ends[-1] == len(word_starts) else remaining


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def _find_duplicates(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Return the elements of the sorted array ``among`` that occur more than once in ``values``."""
    sorted_values = np.sort(values)
    return among[find_sorted(sorted_values[~run_start_mask(sorted_values)], among) >= 0]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any of the given half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )
