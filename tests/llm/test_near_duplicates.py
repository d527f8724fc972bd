import random
from fractions import Fraction
from itertools import combinations

import pytest

from catalog_press.llm import near_duplicates
from catalog_press.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
    with_extra_columns,
    words,
)
from tests.support import find_connected_components, session_settings, to_sorted_tuples


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        if tokens
        else set()
    )


def brute_force_near_duplicates(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    min_jaccard = Fraction(str(threshold))
    edges = [
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if shingle_sets[left]
        and len(shingle_sets[left] & shingle_sets[right])
        >= min_jaccard * len(shingle_sets[left] | shingle_sets[right])
    ]
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(component),
            len(component),
            sum(doc_id in edge for edge in edges),
        )
        for component in find_connected_components(shingle_sets, edges)
        for doc_id in component
    )


def families(seed: int) -> list[tuple]:
    """Generate star clusters with and without their original, an edit chain, duplicates, and short and unrelated texts."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords",
        "two words more",
        "Éa b",
        "éa b",
    ]
    for allow_original in (True, False, True):
        original = words(rng, rng.randint(60, 120))
        texts += [
            " ".join(
                apply_random_edits(rng, original, rng.randint(1 - allow_original, 4))
            )
            for _ in range(25)
        ]
    chain_words = words(rng, 80)
    for _ in range(25):
        chain_words = apply_random_edits(rng, chain_words, 1)
        texts.append(" ".join(chain_words))
    texts += [generate_text(rng, rng.randint(1, 40)) for _ in range(10)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(3, 9))) for _ in range(30)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (2, 0.5)])
def test_components_match_brute_force(spark, either_route, width, threshold):
    rows = families(seed=width)
    components_df = near_duplicate_components(
        make_documents(spark, rows), width, threshold
    )
    components_df = components_df.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )
    assert sorted(to_sorted_tuples(components_df)) == [
        row[:4] for row in brute_force_near_duplicates(rows, width, threshold)
    ]


def test_link_counts_match_brute_force(spark, either_route):
    rows = families(seed=7)
    components_df = near_duplicate_components(
        make_documents(spark, rows), count_links=True
    )
    components_df = components_df.select(
        "doc_id", "n_shingles", "component_id", "component_size", "n_links"
    )
    assert sorted(to_sorted_tuples(components_df)) == brute_force_near_duplicates(
        rows, 5, 0.8
    )


def test_threshold_is_inclusive_with_many_duplicates_and_long_texts(spark):
    base_words = [f"w{i}" for i in range(20)]
    long_doc = words(random.Random(0), 100_000, "abcdefghijklmnopqrstuvwxyz")
    texts = [
        base_words,
        base_words[:17],
        base_words[4:],
        long_doc,
        [*long_doc, "end"],
        long_doc[:50_000],
        *[base_words] * 300,
    ]
    components_df = near_duplicate_components(
        make_documents(spark, enumerate(map(" ".join, texts))), 1, 0.85
    )
    assert [row.component_id for row in components_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        3,
        5,
        *[0] * 300,
    ]


def test_pivots_connect_large_clusters_despite_partial_overlaps(spark, monkeypatch):
    rng = random.Random(2)
    original = words(rng, 300)
    variant = original[:265] + words(rng, 35)
    texts = [apply_random_edits(rng, original, 1) for _ in range(300)] + [
        apply_random_edits(rng, variant, 1) for _ in range(200)
    ]
    texts += [original[start : start + 100] for start in range(0, 200, 20)]

    unlinked_counts = []
    verify_blocks = near_duplicates._verify_blocks

    def verify_blocks_spy(blocks_df, *args, **kwargs):
        unlinked_counts.append(blocks_df.filter("NOT is_linked").count())
        return verify_blocks(blocks_df, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_verify_blocks", verify_blocks_spy)
    with session_settings(spark, {near_duplicates.BLOCK_SHINGLES_CONF: "10000"}):
        components_df = near_duplicate_components(
            make_documents(spark, enumerate(map(" ".join, texts))), 4, 0.85
        )
    assert to_sorted_tuples(components_df.select("component_size").distinct()) == [
        (1,),
        (200,),
        (300,),
    ]
    assert unlinked_counts[0] <= 10


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(1)
    text_a, text_b, text_c = (generate_text(rng, 60) for _ in range(3))
    rows = [
        (3, text_a),
        (2, text_a + " end"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (None, text_c),
        (None, text_c),
    ]
    rows += [(3, "same id"), (8, None), (9, ""), (10, "")]
    docs_df = with_extra_columns(
        make_documents(spark, rows), "id", "once", "text_hash", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (2, text_a + " end"),
        (7, text_b),
        (None, text_c),
        (3, "same id"),
        (8, None),
        (9, ""),
        (10, ""),
    ]
    assert to_sorted_tuples(deduplicated_df) == sorted(
        ((*row, *docs_df.columns[2:]) for row in expected), key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
