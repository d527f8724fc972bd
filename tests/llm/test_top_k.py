import math
import random

import numpy as np
import pyarrow as pa
import pytest

from catalog_press.llm.top_k import (
    VectorBlock,
    candidate_mask,
    quantize,
    top_k_inner_products,
)
from tests.llm.corpora import table, with_extra_columns
from tests.support import to_sorted_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    result = []
    for query_id, query in queries:
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(result)


def varied_lengths(rng: random.Random) -> list[int]:
    scale = rng.lognormvariate(3, 1)
    return [round(rng.gauss(0, scale)) for _ in range(6)]


def on_a_sphere(rng: random.Random) -> list[int]:
    direction = [rng.gauss(0, 1) for _ in range(3)]
    return [round(1000 * value / math.hypot(*direction)) for value in direction]


def mostly_ties(rng: random.Random) -> list[int]:
    return rng.choices([-1, 0, 1], k=rng.randrange(4))


def beyond_doubles(rng: random.Random) -> list[int]:
    return [2**30 + rng.randrange(3) for _ in range(3)]


@pytest.mark.parametrize(
    "make", [varied_lengths, on_a_sphere, mostly_ties, beyond_doubles]
)
@pytest.mark.parametrize("block_values", [600, 1_000_000])
def test_top_k_matches_brute_force(spark, make, block_values):
    rng = random.Random(0)
    vectors = [(vec_id, make(rng)) for vec_id in rng.sample(range(-900, 900), 900)]
    top_k_df = top_k_inner_products(
        table(spark, VECTOR_SCHEMA, vectors[:70]),
        table(spark, VECTOR_SCHEMA, vectors),
        5,
        block_values,
    )
    assert sorted(to_sorted_tuples(top_k_df)) == brute_force_top_k(
        vectors[:70], vectors, 5
    )


def test_prunes_bucket_by_coordinates_at_high_thresholds_and_by_norm_otherwise():
    def make_block(vectors: list[list[int]]) -> VectorBlock:
        return VectorBlock(
            pa.table({"vec_id": range(len(vectors)), "vector": vectors}), 2
        )

    bucket = make_block([[100, 0], [0, 99], [-98, 0], [10, 0]])
    mask = candidate_mask(
        make_block([[10, 0]] * 4), np.array([-5, 300, 900, 1001]), bucket, slice(0, 4)
    )
    assert mask.astype(int).tolist() == [
        [1, 1, 1, 1],
        [1, 1, 1, 0],
        [1, 0, 0, 0],
        [0, 0, 0, 0],
    ]


def test_handles_nulls_duplicate_ids_and_extra_columns(spark):
    rows = [
        (1, [1, 1]),
        (1, [1, 0]),
        (2, [-3, 0]),
        (2, [-3, 0]),
        (3, None),
        (4, [9, None]),
        (None, [9, 9]),
    ]
    vectors_df = with_extra_columns(
        table(spark, VECTOR_SCHEMA, rows), "score", "vector_block"
    )
    top_k_df = top_k_inner_products(vectors_df, vectors_df, k=10)
    assert to_sorted_tuples(top_k_df) == [
        (1, 1, 2, -3),
        (1, 2, 2, -3),
        (2, 1, 1, -3),
        (2, 2, 1, -3),
    ]


def test_empty_input_returns_no_rows(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [1]), (2, [2])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert (
        top_k_inner_products(vectors_df, empty_df, 3).collect()
        == top_k_inner_products(empty_df, vectors_df, 3).collect()
        == []
    )


def test_only_finite_vectors_are_quantized(spark):
    rows = [[0.5, -0.0001, 1], [], None, [1, None], [math.nan], [math.inf], [-math.inf]]
    quantized_df = table(spark, "embedding array<float>", zip(rows)).select(
        quantize("embedding", 1024)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1, 1024],
        [],
        *[None] * 5,
    ]
