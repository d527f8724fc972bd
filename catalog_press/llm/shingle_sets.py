"""Build each document's set of word shingles, ordered by corpus-wide document frequency."""

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from catalog_press.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    run_start_mask,
    window_hashes,
    word_hashes,
)
from catalog_press.llm.shards import (
    Routing,
    Shards,
    entry_dtype,
    get_entry_slots,
    unpack_entries,
)

# Per-shard document counts are capped at 255. Any shingle order yields the same matches as long as all sets use it.
_OCCURRENCE_DTYPE = entry_dtype(key="<u4", documents="u1")
_FREQUENCY_DTYPE = entry_dtype(key="<u4", documents="<u8")
_MAX_OCCURRENCE_COUNT = np.iinfo(_OCCURRENCE_DTYPE["documents"]).max

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "size": pa.int64(),
        "set_id": pa.binary(),
        "group_id": pa.binary(),
        "unshared": pa.int64(),
        "reach": pa.float64(),
        "prefix": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
    }
)


def build_shingle_profiles(
    docs: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Return each document's shingle set ``size`` and the fields for a prefix join at similarity threshold ``least``.

    - ``set_id`` is the same for identical sets, and sorts lower the more representative a set is of its near
      duplicates. It is null if every prefix shingle is unique to the document, which rules out any match.
    - ``unshared`` counts the shingles unique to the document. They sort first and are omitted from
      ``shingles`` and ``prefix``.
    - ``group_id`` is the same for sets with the same prefix and size.
    - ``reach`` is an upper bound on the document frequency of any shingle in the prefix.

    Among identical sets in a shard, only one has the fields after ``set_id`` populated.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    text = col("text").cast("binary").alias("text")
    shards = Shards.of(docs.select(doc_id, xxhash64("text").alias("text_hash"), text))
    shard_kwargs = {"width": shingle_words, "routing": shards.routing}
    occurrences = shards.map(partial(_send_occurrences, **shard_kwargs))
    frequencies = shards.answer(
        occurrences, _count_document_frequencies, _OCCURRENCE_DTYPE, _FREQUENCY_DTYPE
    )
    return shards.map_with(
        frequencies,
        partial(_build_profiles, least=least, **shard_kwargs),
        from_arrow_schema(_PROFILE_SCHEMA),
    )


def build_shingle_sets(texts: list[bytes | None], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, lengths = word_hashes([text and text.lower() for text in texts])
    rolling_hashes = window_hashes(hashes, width)
    shingle_sets = []
    for start, end in pairwise(lengths_to_offsets(lengths).tolist()):
        if end - start < width:
            shingle_sets.append(window_hashes(hashes[start:end], width)[:1])
        else:
            sorted_hashes = np.sort(rolling_hashes[start : end - width + 1])
            shingle_sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    return shingle_sets


def _send_occurrences(rows: pa.Table, width: int, routing: Routing) -> pa.Table:
    shingles = np.concatenate(build_shingle_sets(rows["text"].to_pylist(), width))
    slots, counts = np.unique(routing.slots_of(shingles), return_counts=True)
    return routing.send(
        rows,
        slots,
        _OCCURRENCE_DTYPE,
        documents=np.minimum(counts, _MAX_OCCURRENCE_COUNT),
    )


def _count_document_frequencies(sightings: np.ndarray) -> np.ndarray:
    """Return the entries for shingles that occur more than once, each with the count summed across shards."""
    _, shingle_indices = np.unique(sightings["key"], return_inverse=True)
    totals = np.bincount(shingle_indices, sightings["documents"])[shingle_indices]
    responses = sightings[totals > 1].astype(_FREQUENCY_DTYPE)
    responses["documents"] = totals[totals > 1]
    return responses


def _build_profiles(
    rows: pa.Table, packets: pa.Table, least: Fraction, width: int, routing: Routing
) -> pa.Table:
    shingle_sets = build_shingle_sets(rows["text"].to_pylist(), width)
    responses = unpack_entries(packets, _FREQUENCY_DTYPE)
    slots = get_entry_slots(responses)
    order = np.argsort(slots)
    slot_indices = find_sorted(
        slots[order], routing.slots_of(np.concatenate(shingle_sets))
    )
    frequencies = np.append(responses["documents"][order].astype(np.int64), 1)[
        slot_indices
    ]

    profiles = rows.select(["doc_id", "text_hash"]).to_pylist()
    seen_set_ids = set()
    offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    for profile, shingles, counts in zip(
        profiles, shingle_sets, np.split(frequencies, offsets[1:-1])
    ):
        size = profile["size"] = len(shingles)
        num_unshared = int(np.count_nonzero(counts == 1))
        prefix_end = min(size - math.ceil(least * size) + 1, size)
        if num_unshared >= prefix_end:
            continue
        frequency_order = np.argsort(counts, kind="stable")
        max_prefix_freq = counts[frequency_order[prefix_end - 1]]
        set_id = profile["set_id"] = _dissimilarity_sort_key(
            counts, max_prefix_freq
        ) + xxh3_128_digest(shingles)
        if set_id not in seen_set_ids:
            seen_set_ids.add(set_id)
            shared_shingles = shingles[frequency_order[num_unshared:]].view(np.int64)
            prefix = shared_shingles[: prefix_end - num_unshared]
            profile |= {
                "group_id": xxh3_128_digest(prefix, size),
                "prefix": prefix,
                "shingles": shared_shingles,
            }
            profile |= {
                "unshared": num_unshared,
                "reach": (
                    float(max_prefix_freq)
                    if max_prefix_freq < _MAX_OCCURRENCE_COUNT
                    else math.inf
                ),
            }
    return pa.Table.from_pylist(profiles, _PROFILE_SCHEMA)


def _dissimilarity_sort_key(counts: np.ndarray, max_prefix_freq: int) -> bytes:
    """Return a key that sorts a near-duplicate cluster's original before its edited, truncated and extended copies.

    The key decreases as the set's cosine similarity to the cluster's shingle counts increases. Shingles far more
    frequent than those in the prefix are treated as boilerplate and excluded.
    """
    return np.array(
        math.sqrt(len(counts)) / counts[counts <= 2 * max_prefix_freq].sum(), ">f4"
    ).tobytes()
