import math
import random
import struct
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from catalog_press.llm.packing import OpenSequences, assemble_sequences, pack_best_fit
from catalog_press.llm.runtime import resolve_vocabulary_path
from catalog_press.llm.tokens import token_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support import session_settings, to_sorted_tuples

PIECE_SCHEMA = "doc_id long, piece int, length long"


def unpack_token_ids(packed: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", packed)]


def assert_gapless(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_tree_best_fit_matches_linear_search(case):
    capacity, lengths = case
    sequences, free_space = OpenSequences(capacity), []
    for length in lengths:
        best_fit_space = min(
            (space for space in free_space if space >= length), default=capacity
        )
        sequence_index, offset = sequences.place(length)
        free_space += [capacity] * (sequence_index + 1 - len(free_space))
        assert (free_space[sequence_index], offset) == (
            best_fit_space,
            capacity - best_fit_space,
        )
        free_space[sequence_index] -= length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(60)) for _ in range(60)),
        generate_text(rng, 30_000),
        "x" * 5000,
    ]
    texts += [
        "It's  İSTANBUL's ΟΔΟΣ, isn't it?!",
        "é ́a 12.5% b   c",
        "a<|endoftext|>b <|endoftext|>",
    ]
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pieces_df = token_pieces(
            make_documents(spark, enumerate(texts)).coalesce(2),
            resolve_vocabulary_path(name),
            64,
            end_id=1,
        )
        sequences = assemble_sequences(
            pack_best_fit(pieces_df, 64, pieces_per_group=500)
        ).collect()

    actual = {
        (piece.doc_id, piece.piece): unpack_token_ids(sequence.token_ids)[
            piece.offset : piece.offset + piece.length
        ]
        for sequence in sequences
        for piece in sequence.pieces
    }
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert actual == {
        (doc_id, start // 64): ids[start : start + 64]
        for doc_id, ids in enumerate(expected_ids)
        for start in range(0, len(ids), 64)
    }
    assert all(
        len(sequence.token_ids) == 4 * sequence.length <= 4 * 64
        for sequence in sequences
    )


def test_packing_wastes_few_sequences_and_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, 0, min(math.ceil(rng.lognormvariate(4, 1)), 512))
        for doc_id in range(6000)
    ]
    packed_df = pack_best_fit(
        table(spark, PIECE_SCHEMA, rows), 512, pieces_per_group=2000
    )
    assert (
        assert_gapless(packed_df.collect(), 512)
        <= sum(length for *_, length in rows) / 512 + 6
    )
    assert to_sorted_tuples(packed_df) == to_sorted_tuples(
        pack_best_fit(table(spark, PIECE_SCHEMA, rows[::-1]).repartition(3), 512, 2000)
    )


def test_duplicate_rows_and_null_ids_are_all_packed(spark):
    docs_df = with_extra_columns(
        make_documents(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (None, None)]),
        "length",
    )
    pieces_df = token_pieces(
        docs_df, resolve_vocabulary_path("word_bpe_49k.json"), 6, end_id=1
    )
    packed_rows = pack_best_fit(
        with_extra_columns(pieces_df, "group", "carried", "offset"), 6
    ).collect()
    assert sorted(row.length for row in packed_rows) == [1, 3, 3, 3]
    assert assert_gapless(packed_rows, 6) == 2
    assert {(row.group, row.carried) for row in packed_rows} == {("group", "carried")}


def test_pieces_with_invalid_lengths_get_null_offsets(spark):
    packed_df = pack_best_fit(
        table(spark, PIECE_SCHEMA, [(1, 0, 4), (2, 0, 5), (3, 0, 0), (4, 0, None)]), 4
    )
    assert to_sorted_tuples(packed_df.select("doc_id", "offset")) == [
        (1, 0),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_empty_input_returns_no_rows(spark):
    pieces_df = token_pieces(
        make_documents(spark, []),
        resolve_vocabulary_path("word_bpe_49k.json"),
        8,
        end_id=1,
    )
    assert assemble_sequences(pack_best_fit(pieces_df, 8)).collect() == []
