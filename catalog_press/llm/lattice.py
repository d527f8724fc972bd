"""Subword segmentation lattices and the forward algorithm for summing over their paths."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from catalog_press.llm.arrays import find_sorted, lengths_to_offsets, run_start_mask

WORD_START = "▁"

_NUM_CODE_POINTS = 0x110000
# Out-of-vocabulary characters fall back to one token per range of 128 code points, which approximates their script.
_SCRIPT_BITS = 7
_SCRIPTS = 512


class Vocabulary:
    """Subword tokens stored in an array-backed trie for vectorised matching at many positions."""

    def __init__(self, tokens: list[str]):
        self.pieces = tokens
        self.size = len(tokens) + _SCRIPTS
        children, node_token_ids = {}, [-1]
        for token_id, token in enumerate(tokens):
            node = 0
            for character in token:
                node = children.setdefault(
                    node * _NUM_CODE_POINTS + ord(character), len(node_token_ids)
                )
                node_token_ids += [-1] * (node + 1 - len(node_token_ids))
            node_token_ids[node] = token_id
        self._steps, self._children = (
            np.array(sorted(children.items()), np.int64).reshape(-1, 2).T.copy()
        )
        self._piece_at = np.array(node_token_ids)

    @classmethod
    def from_sentencepiece(cls, model_path: str | os.PathLike) -> Vocabulary:
        """Load the lowercase text tokens of a SentencePiece model, ignoring its scores and merges."""
        model = SentencePieceProcessor(model_file=os.fspath(model_path))
        special_checks = (model.is_unknown, model.is_control, model.is_byte)
        tokens = (
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        )
        return cls([token for token in tokens if token == token.lower()])

    def matches(
        self, code_points: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every token match within a word. Each character also matches on its own."""
        starts = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        char_token_ids = len(self.pieces) + np.minimum(
            code_points >> _SCRIPT_BITS, _SCRIPTS - 1
        )
        matches = [(starts, starts + 1, char_token_ids)]
        length = 0
        while len(starts):
            transitions = find_sorted(
                self._steps, nodes * _NUM_CODE_POINTS + code_points[starts + length]
            )
            starts = starts[transitions >= 0]
            nodes = self._children[transitions[transitions >= 0]]
            length = length + 1
            token_ids = self._piece_at[nodes]
            match_starts = starts[token_ids >= 0]
            token_ids = token_ids[token_ids >= 0]
            if length == 1:
                char_token_ids[match_starts] = token_ids
            else:
                matches.append((match_starts, match_starts + length, token_ids))
            can_extend = starts + length < word_ends[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return tuple(np.concatenate(arrays) for arrays in zip(*matches))


class Lattice:
    """Segmentation lattice for a batch of words, with tokens as edges between character positions.

    Every segmentation passes through the positions that no token spans, so the sum over segmentations factorises
    over the *segments* between these boundaries. All segments are processed in lockstep, one character at a time.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        prefixed_words = [WORD_START + word for word in words.to_pylist()]
        code_points = np.frombuffer(
            "".join(prefixed_words).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        lengths = np.array([len(word) for word in prefixed_words], np.int64)
        self._word_at = np.repeat(np.arange(len(prefixed_words)), lengths)
        self._starts, self._ends, self._pieces = vocabulary.matches(
            code_points, lengths_to_offsets(lengths)[1:][self._word_at]
        )

        num_nodes = len(code_points) + 1
        span_counts = np.cumsum(
            np.bincount(self._starts + 1, minlength=num_nodes)
            - np.bincount(self._ends, minlength=num_nodes)
        )
        self._breaks = np.flatnonzero(span_counts == 0)
        self._stretches = (np.cumsum(span_counts == 0) - 1)[self._starts]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all segmentations, for each column of ``log_probabilities``."""
        log_alpha, _ = _forward_pass(
            self._starts,
            self._ends,
            self._breaks[self._stretches],
            log_probabilities,
            self._pieces,
        )
        first_segments = np.flatnonzero(
            run_start_mask(self._word_at[self._breaks[:-1]])
        )
        return np.add.reduceat(log_alpha[self._breaks[1:]], first_segments)

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected token counts for one language using the forward-backward algorithm."""
        model = log_probabilities[:, None]
        last_node = self._breaks[-1]
        segment_starts = self._breaks[self._stretches]
        segment_ends = self._breaks[self._stretches + 1]
        log_alpha, alpha_rows = _forward_pass(
            self._starts, self._ends, segment_starts, model, self._pieces
        )
        log_beta, beta_rows = _forward_pass(
            last_node - self._ends,
            last_node - self._starts,
            last_node - segment_ends,
            model,
            self._pieces,
        )
        posteriors = np.exp(
            log_alpha[alpha_rows]
            + model[self._pieces]
            + log_beta[beta_rows]
            - log_alpha[segment_ends]
        )[:, 0]
        return np.bincount(
            self._pieces,
            posteriors * word_counts[self._word_at[self._starts]],
            len(log_probabilities),
        )


def _forward_pass(
    starts: np.ndarray,
    ends: np.ndarray,
    segment_starts: np.ndarray,
    log_probabilities: np.ndarray,
    token_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's forward log probabilities within its segment, and each edge's source row.

    Row 0 represents the start of every segment, so the row at a boundary holds the previous segment's total.
    """
    log_alpha = np.zeros((ends.max(initial=0) + 1, log_probabilities.shape[1]))
    source_rows = np.where(starts == segment_starts, 0, starts)
    # Edges with the same length and depth in their segments have distinct end positions, so they can be batched.
    depths = ends - segment_starts
    lengths = ends - starts
    sort_keys = depths * (lengths.max(initial=0) + 1) + lengths
    order = np.argsort(
        sort_keys.astype(np.min_scalar_type(sort_keys.max(initial=0))), kind="stable"
    )
    for edges in np.split(order, np.flatnonzero(run_start_mask(sort_keys[order])))[1:]:
        path_scores = log_alpha.take(
            source_rows[edges], axis=0
        ) + log_probabilities.take(token_ids[edges], axis=0)
        log_alpha[ends[edges]] = (
            path_scores
            if lengths[edges[0]] == 1
            else np.logaddexp(log_alpha.take(ends[edges], axis=0), path_scores)
        )
    return log_alpha, source_rows
