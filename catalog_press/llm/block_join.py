"""Per-task step of the grouped prefix join: filter group pairs from two blocks, then verify their members."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from catalog_press.llm.arrays import lengths_to_offsets, concat_ranges

LINK_SCHEMA = "src binary, dst binary, partners long"


def join_blocks(rows: pa.Table, least: Fraction, count_links: bool) -> pa.Table:
    """Return a spanning forest over the ``node`` values of similar sets, across two blocks or within one.

    ``least`` is the minimum Jaccard similarity. Sets in the same connected component are not compared unless
    ``count_links`` is set. In that case, each set with matches also gets a self-loop whose ``partners`` value
    is the number of documents in the matching sets.
    """
    sets = _ShingleSets(rows, least)
    in_first_block = pc.equal(rows["block"], rows["first_block"]).to_numpy()
    is_self_join = rows["first_block"][0] == rows["second_block"][0]
    probe_side, build_side = sorted(
        [
            np.flatnonzero(in_first_block),
            np.flatnonzero(in_first_block == is_self_join),
        ],
        key=len,
    )
    index = _PrefixIndex(sets, build_side)
    components = _dictionary_encode(rows["node"])
    doc_counts = rows["copies"].to_numpy()

    edges = []
    match_counts = np.zeros(len(rows), np.int64)
    for members in sets.grouped(probe_side):
        candidates = index.members_of_groups_near(members[0])
        for member in members:
            targets = candidates[candidates > member] if is_self_join else candidates
            matches = sets.similar(
                member,
                (
                    targets
                    if count_links
                    else targets[components[targets] != components[member]]
                ),
            )
            if count_links:
                match_counts[matches] += doc_counts[member]
                match_counts[member] += doc_counts[matches].sum()
            while len(matches := matches[components[matches] != components[member]]):
                edges.append((member, matches[0], 0))
                components[components == components[matches[0]]] = components[member]

    edges += [
        (member, member, match_counts[member])
        for member in np.flatnonzero(match_counts)
    ]
    src, dst, counts = np.array(edges, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "src": rows["node"].take(src),
            "dst": rows["node"].take(dst),
            "partners": counts,
        }
    )


class _ShingleSets:
    """A task's shingle sets, encoded with dense integer IDs. Each set's prefix consists of its leading shingles."""

    def __init__(self, rows: pa.Table, least: Fraction):
        self.least = least
        self.sizes = rows["size"].to_numpy()
        self.groups = _dictionary_encode(rows["group_id"])
        self.lengths = (
            pc.list_value_length(rows["shingles"]).to_numpy().astype(np.int64)
        )
        self.prefix_lengths = pc.list_value_length(rows["prefix"]).to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        vocabulary, self.shingles = np.unique(
            pc.list_flatten(rows["shingles"]).to_numpy(), return_inverse=True
        )
        self.shingle_count = len(vocabulary)
        self._marked = np.zeros(len(vocabulary), bool)

    def grouped(self, members: np.ndarray) -> list[np.ndarray]:
        ordered = members[np.argsort(self.groups[members], kind="stable")]
        return (
            np.split(ordered, np.flatnonzero(np.diff(self.groups[ordered])) + 1)
            if len(members)
            else []
        )

    def suffices(
        self, overlaps: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Check which probe-candidate overlaps meet the Jaccard threshold, using integer arithmetic."""
        numerator, denominator = self.least.as_integer_ratio()
        return (
            overlaps * (numerator + denominator)
            >= (self.sizes[probe] + self.sizes[candidates]) * numerator
        )

    def similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates):
            return candidates
        probe_shingles = self.shingles[self.starts[probe] :][: self.lengths[probe]]
        self._marked[probe_shingles] = True
        is_shared = self._marked[
            self.shingles[
                concat_ranges(self.starts[candidates], self.lengths[candidates])
            ]
        ]
        self._marked[probe_shingles] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(self.lengths[candidates])[:-1], dtype=np.int64
        )
        return candidates[self.suffices(overlaps, probe, candidates)]


class _PrefixIndex:
    """Index of the prefix shingles of the given sets, stored once per group."""

    def __init__(self, sets: _ShingleSets, members: np.ndarray):
        self._sets, self._members = sets, members
        representatives = members[np.unique(sets.groups[members], return_index=True)[1]]
        positions = concat_ranges(
            sets.starts[representatives], sets.prefix_lengths[representatives]
        )
        self._owners = np.repeat(representatives, sets.prefix_lengths[representatives])
        self._shingles = sets.shingles[positions]
        self._left = (sets.starts + sets.lengths)[self._owners] - positions
        self._left_in_probe = np.zeros(sets.shingle_count, np.int64)

    def members_of_groups_near(self, probe: int) -> np.ndarray:
        """Return the members of groups that pass the prefix and positional filters for the probe set."""
        sets = self._sets
        prefix = sets.shingles[sets.starts[probe] :][: sets.prefix_lengths[probe]]
        self._left_in_probe[prefix] = sets.lengths[probe] - np.arange(len(prefix))
        max_overlaps = np.minimum(self._left, self._left_in_probe[self._shingles])
        self._left_in_probe[prefix] = 0
        candidates = self._owners[sets.suffices(max_overlaps, probe, self._owners)]
        return self._members[
            np.isin(sets.groups[self._members], sets.groups[candidates])
        ]


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    return values.combine_chunks().dictionary_encode().indices.to_numpy().copy()
