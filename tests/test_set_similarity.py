"""Tests that the similarity index exactly matches a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, count_distinct

from catalog_press.operators.set_similarity import SetSimilarityIndex
from tests.support import find_connected_components, group_by_label, to_sorted_tuples


def generate_varied_sets(seed):
    """Generate variants of base sets, sized on both sides of each boundary where set partitioning changes."""
    rng = random.Random(seed)
    sets = {}
    for size in (1, 2, 4, 5, 9, 10, 28, 33, 40, 62, 66, 130, 600):
        pool = [f"e{i}" for i in range(2 * size + 6)]
        base_set = set(rng.sample(pool, size))
        for variant in range(9):
            max_changes = rng.randint(0, size // 6 + 1)
            retained = set(
                rng.sample(
                    sorted(base_set),
                    max(len(base_set) - rng.randint(0, max_changes), 1),
                )
            )
            added = {
                rng.choice([rng.choice(pool), f"own{size}.{variant}.{n}"])
                for n in range(rng.randint(0, max_changes))
            }
            sets[f"s{size}.{variant}"] = retained | added
            if variant % 3 == 2:
                base_set = retained | added
    return sets


def brute_force_similar_pairs(sets, threshold):
    return [
        (
            left,
            right,
            len(sets[left] & sets[right]),
            len(sets[left] & sets[right]) / len(sets[left] | sets[right]),
        )
        for left, right in combinations(sorted(sets), 2)
        if len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    ]


def make_element_df(spark, sets):
    rows = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows, *rows[::7])), names=["set_id", "element"])
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 5), Fraction(1)])
def test_pairs_match_brute_force(spark, threshold):
    sets = generate_varied_sets(seed=threshold.numerator)
    index = SetSimilarityIndex(make_element_df(spark, sets), threshold)
    assert to_sorted_tuples(index.pairs()) == sorted(
        brute_force_similar_pairs(sets, threshold), key=repr
    )


def test_families_match_connected_components_of_similar_pairs(spark, either_route):
    sets = generate_varied_sets(seed=9)
    threshold = Fraction(4, 5)
    eligible_sets = {
        set_id: elements for set_id, elements in sets.items() if len(elements) >= 5
    }
    edges = [pair[:2] for pair in brute_force_similar_pairs(eligible_sets, threshold)]
    families = SetSimilarityIndex(
        make_element_df(spark, sets), threshold, min_size=5
    ).families()
    assert group_by_label(families.collect()) == find_connected_components(
        eligible_sets, edges
    )


def test_finds_large_family_without_enumerating_all_pairs(spark):
    elements_expr = "concat(transform(sequence(1, 12), n -> concat('common', n)), array(concat('own', id)))"
    elements = spark.range(20_000).selectExpr(
        "id AS set_id", f"explode({elements_expr}) AS element"
    )
    families = SetSimilarityIndex(elements, Fraction(4, 5)).families()
    assert tuple(families.agg(count("*"), count_distinct("family")).first()) == (
        20_000,
        1,
    )
