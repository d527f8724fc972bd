"""Pack document pieces into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling", 2024.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from catalog_press.llm.carried import (
    unwrap_passthrough_columns,
    wrap_passthrough_columns,
)
from catalog_press.llm.worker_memory import release_unused_memory
from catalog_press.sources.shipping import ship_library
from catalog_press.sources.workspace import store


class OpenSequences:
    """Sequences indexed by remaining capacity, with a segment tree for best-fit lookups in logarithmic time.

    Leaf ``r`` stores ``r`` while some sequence has exactly that much space left, and each internal node stores the
    maximum of its children. The tree size therefore depends only on the capacity, not on the number of sequences.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = 0
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the fullest sequence it fits in, or to a new one. Return the sequence index and offset."""
        if self._most_room[1] >= length:
            free_space = self._least_room(length)
            sequence_index = self._by_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space = self.capacity
            sequence_index = self.count
            self.count += 1
        if free_space > length:
            self._by_room[free_space - length].append(sequence_index)
            self._refresh(free_space - length)
        return sequence_index, self.capacity - free_space

    def _least_room(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        value = free_space if self._by_room[free_space] else 0
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            node, value = node // 2, max(value, self._most_room[node ^ 1])


def pack_best_fit(
    pieces: DataFrame, capacity: int, pieces_per_group: int = 100_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``.

    Pieces are hash-partitioned into groups that follow the overall length distribution and are packed independently,
    costing about one extra sequence per group. Only keys and lengths are sent to the packing tasks and the
    assignments are joined back, so rows may include token ids or any other columns. Offsets are contiguous from 0.

    Length ties are broken by ``doc_id`` and ``piece``, nulls first, and duplicate rows are packed separately. Pieces
    with a null or out-of-range length get a null assignment. Empty input yields an empty result.
    """
    ship_library(pieces.sparkSession)
    stored = store(wrap_passthrough_columns(pieces, row=monotonically_increasing_id()))
    num_groups = max(math.ceil(stored.count / pieces_per_group), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, sequences = None, None
        for batch in batches:
            assignments = np.full((len(batch), 2), -1)
            for row, (group, length) in enumerate(
                zip(batch["group"].to_pylist(), batch["length"].to_pylist())
            ):
                if group != current_group:
                    current_group = group
                    sequences = OpenSequences(capacity)
                if length is not None and 0 < length <= capacity:
                    sequence_index, offset = sequences.place(length)
                    assignments[row] = sequence_index * num_groups + group, offset
            sequence_ids, offsets = (
                pa.array(values, mask=values < 0) for values in assignments.T
            )
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )
        release_unused_memory()

    lengths = stored.rows.select(
        "row", "carried.doc_id", "carried.piece", "carried.length"
    )
    lengths = lengths.withColumn(
        "group", pmod(xxhash64("doc_id", "piece"), lit(num_groups)).cast("int")
    )
    sorted_lengths = lengths.repartitionById(num_groups, "group").sortWithinPartitions(
        "group", desc("length"), "doc_id", "piece"
    )
    assignments = sorted_lengths.mapInArrow(
        pack_partition, "row long, sequence_id long, offset long"
    )
    return unwrap_passthrough_columns(
        stored.rows.join(assignments.hint("shuffle_hash"), "row"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence with its ``length``, ``token_ids`` and ``pieces`` metadata.

    Group size is bounded because a sequence has no more pieces than tokens. Unassigned pieces are dropped.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "token_ids"))
    )
    sequences = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    ).select(
        "sequence_id",
        "length",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )
