import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import explode, xxhash64

from catalog_press.llm.decontamination import find_contamination
from catalog_press.llm.simhash import (
    WINDOW_SIZES,
    index_keys,
    keys_per_fingerprint,
    probe_keys,
    window_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
    table,
    with_extra_columns,
    words,
)
from tests.support import get_physical_plan, to_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"


def get_matched_item_ids(result_df) -> dict:
    return {
        row.doc_id: [match.item_id for match in row.benchmark_matches]
        for row in result_df.collect()
    }


def shingle_set(text: list[str], width: int) -> set[tuple]:
    return {
        tuple(text[start : start + width]) for start in range(len(text) - width + 1)
    }


def brute_force_similarities(
    texts: list[list[str]], items: list[list[str]], shingle_words=5, threshold=0.8
) -> dict:
    """Return the maximum similarity over all passages for each (text, item) pair that meets the threshold."""
    shingles_per_item = [shingle_set(item, shingle_words) for item in items]
    shingle_frequencies = Counter(
        shingle for item_shingles in shingles_per_item for shingle in item_shingles
    )

    def sum_weights(shingles: set[tuple]) -> float:
        return sum(1 / shingle_frequencies[shingle] for shingle in shingles)

    max_similarities = {}
    for doc_id, text in enumerate(texts):
        text_shingles = shingle_set(text, shingle_words)
        for item_id, (item, item_shingles) in enumerate(zip(items, shingles_per_item)):
            if item_shingles & text_shingles:
                span = len(item) + 2 * math.ceil(len(item) * (1 - threshold))
                passages = (
                    shingle_set(text[start : start + span], shingle_words)
                    for start in range(len(text))
                )
                max_similarities[doc_id, item_id] = max(
                    sum_weights(item_shingles & passage) for passage in passages
                ) / sum_weights(item_shingles)
    return {
        pair: similarity
        for pair, similarity in max_similarities.items()
        if similarity >= threshold
    }


def get_match_similarities(
    spark, texts: list[list[str]], items: list[list[str]], **options
) -> dict:
    docs, benchmark = (enumerate(map(" ".join, rows)) for rows in (texts, items))
    result_rows = find_contamination(
        make_documents(spark, docs), table(spark, ITEM_SCHEMA, benchmark), **options
    ).collect()
    return {
        (row.doc_id, match.item_id): match.similarity
        for row in result_rows
        for match in row.benchmark_matches
    }


@pytest.mark.parametrize("sizes", [WINDOW_SIZES, (2, 4, 5, 6, 7, 8, 13, 15)])
def test_fingerprint_is_bitwise_majority_of_word_hashes(spark, sizes):
    df = table(
        spark, "words array<string>", [(words(random.Random(0), 40, "ab"),), ([],)]
    )
    hashes = [
        row[0]
        for row in df.select(explode("words").alias("word"))
        .select(xxhash64("word"))
        .collect()
    ]

    def compute_simhash(window: list[int]) -> int:
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(word_hash >> bit & 1 for word_hash in window) > len(window)
        )

    windows = window_fingerprints(df, sizes).collect()
    actual = {
        (window.position, window.window_size): window.fingerprint % 2**64
        for window in windows
    }
    assert actual == {
        (start, size): compute_simhash(hashes[start : start + size])
        for size in sizes
        for start in range(41 - size)
    }


@pytest.mark.parametrize("radius", [0, 3, 7, 8])
def test_block_index_finds_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    originals = [rng.getrandbits(64) for _ in range(300)]
    perturbed = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        for value in originals
    ]
    schema = "number int, window_size int, fingerprint long"
    index_rows, probe_rows = (
        [(n, 15, value - 2**63) for n, value in enumerate(values)]
        for values in (originals, perturbed)
    )
    index_df = index_keys(table(spark, schema, index_rows), radius)
    pairs_df = probe_keys(table(spark, schema, probe_rows)).join(
        index_df, ["number", "key"]
    )
    assert pairs_df.select("number").distinct().count() == 300


def test_verbatim_matches_agree_with_substring_search_for_all_item_sizes(
    spark, either_route
):
    rng = random.Random(1)
    items = [
        (size, generate_text(rng, size))
        for size in (5, 6, 7, 14, 15, 16, 30, 31, 32, 70, 200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for _, text in items),
        *(generate_text(rng, 100) for _ in range(20)),
    ]
    for _ in range(30):
        parts = [
            generate_text(rng, rng.randrange(30)),
            *(text for _, text in rng.sample(items, 2)),
        ]
        texts.append(" ".join(rng.sample(parts, 3)))
    texts.append(f"{generate_text(rng, 200_000)} {items[4][1]}")
    result_df = find_contamination(
        make_documents(spark, enumerate(texts)), table(spark, ITEM_SCHEMA, items)
    )
    assert get_matched_item_ids(result_df) == {
        doc_id: [item_id for item_id, item in items if item in (text or "")]
        for doc_id, text in enumerate(texts)
    }
    assert not any(
        name in get_physical_plan(result_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_matches_reformatted_and_lightly_edited_items_but_not_partial_or_reordered_ones(
    spark,
):
    rng = random.Random(2)
    item = words(rng, 50)
    variants = {
        0: [word.upper() + ",\n" for word in item],
        1: [*item[:35], "changed", *item[36:]],
        2: [*item[:12], "added", *item[12:]],
        3: item[3:],
        4: item[:33],
        5: rng.sample(item[:31], 31) + item[31:],
    }
    docs = make_documents(
        spark,
        [
            (key, " ".join(words(rng, 9) + text + words(rng, 9)))
            for key, text in variants.items()
        ],
    )
    result_rows = (
        find_contamination(docs, table(spark, ITEM_SCHEMA, [(7, " ".join(item))]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.contaminated for row in result_rows] == [
        True,
        True,
        True,
        True,
        False,
        False,
    ]
    similarities = [row.benchmark_matches[0].similarity for row in result_rows[:4]]
    assert similarities == pytest.approx([1, 41 / 46, 42 / 46, 43 / 46])
    assert result_rows[0].benchmark_matches[0].start == 9


@pytest.mark.parametrize("options", [{}, {"shingle_words": 4, "threshold": 0.6}])
def test_trimmed_and_edited_item_similarities_match_brute_force(spark, options):
    # The items and their perturbed copies are synthetic test data.
    rng = random.Random(7)
    items = [
        words(rng, size)
        for size in (7, 9, 15, 16, 31, 32, 33, 34, 59)
        for _ in range(3)
    ]
    variants = []
    for item in items:
        middle = len(item) // 2
        variants += [
            item[left_trim : len(item) - right_trim]
            for left_trim in range(4)
            for right_trim in range(4)
        ]
        variants += [
            apply_random_edits(rng, item, num_edits)
            for num_edits in (1, 2, 3)
            for _ in range(5)
        ]
        variants += [
            item[:middle] + words(rng, num_inserted) + item[middle:]
            for num_inserted in (1, 7, 14, 16, 30)
        ]
    texts = [
        words(rng, rng.choice((0, 3, 90)))
        + variant
        + words(rng, rng.choice((0, 3, 90)))
        for variant in variants
    ]
    expected = brute_force_similarities(texts, items, **options)
    assert len(texts) / 3 < len(expected) < len(texts)
    assert get_match_similarities(spark, texts, items, **options) == pytest.approx(
        expected
    )


def test_matches_item_without_its_common_prefix(spark):
    rng = random.Random(8)
    prefix = words(rng, 14)
    items = [[*prefix, f"ending{item_id}"] for item_id in range(60)]
    texts = [words(rng, 9) + item[-5:] + words(rng, 9) for item in items]
    expected = {(item_id, item_id): 1 / (1 + 10 / 60) for item_id in range(60)}
    assert get_match_similarities(spark, texts, items) == pytest.approx(expected)


def test_multi_pass_index_search_finds_all_items(spark):
    rng = random.Random(6)
    items = [(item_id, generate_text(rng, 7)) for item_id in range(30)]
    docs = make_documents(
        spark,
        [
            (item_id, f"{generate_text(rng, 9)} {item} {items[0][1]}")
            for item_id, item in items[1:]
        ],
    )
    result_df = find_contamination(
        docs,
        table(spark, ITEM_SCHEMA, items),
        keys_per_pass=10 * keys_per_fingerprint(radius=7),
    )
    assert get_matched_item_ids(result_df) == {
        item_id: [0, item_id] for item_id, _ in items[1:]
    }


def test_common_prefix_does_not_count_as_contamination(spark):
    rng = random.Random(3)
    prefix = generate_text(rng, 28)
    items = [(item_id, f"{prefix} {generate_text(rng, 5)}") for item_id in range(10)]
    docs = make_documents(
        spark,
        [
            (1, f"{prefix} {items[0][1].split()[28]} {generate_text(rng, 9)}"),
            (2, items[3][1]),
        ],
    )
    assert get_matched_item_ids(
        find_contamination(docs, table(spark, ITEM_SCHEMA, items), radius=11)
    ) == {1: [], 2: [3]}


def test_handles_edge_case_ids_items_and_column_names(spark):
    item = generate_text(random.Random(4), 20)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, item.upper()),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    rows = [(None, item), (1, item), (1, item), (1, "too short")]
    docs = with_extra_columns(
        make_documents(spark, rows), "text_key", "matches", "contaminated"
    )
    result_df = find_contamination(docs, table(spark, ITEM_SCHEMA, items))
    assert to_sorted_tuples(
        result_df.select(
            "doc_id", "text_key", "matches", "contaminated", "benchmark_matches.item_id"
        )
    ) == [
        (1, "text_key", "matches", False, []),
        *[
            (doc_id, "text_key", "matches", True, [None, 1, 2])
            for doc_id in (1, 1, None)
        ],
    ]


def test_empty_tables(spark):
    text = generate_text(random.Random(5), 40)
    assert get_matched_item_ids(
        find_contamination(
            make_documents(spark, [(1, text)]), table(spark, ITEM_SCHEMA, [])
        )
    ) == {1: []}
    assert (
        get_matched_item_ids(
            find_contamination(
                make_documents(spark, []), table(spark, ITEM_SCHEMA, [(1, text)])
            )
        )
        == {}
    )
