import random

import pytest
from xxhash import xxh3_64_intdigest

from catalog_press.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
    with_extra_columns,
    words,
)
from tests.support import get_physical_plan, to_sorted_tuples


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def corpus_order(row: tuple) -> tuple:
    doc_id, text = row
    return doc_id is None, doc_id, xxh3_64_intdigest((text or "").encode())


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=corpus_order):
        doc_words, removed_positions = split(text), set()
        for start in range(len(doc_words) - window + 1):
            ngram = tuple(doc_words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ]
        result.append((doc_id, len(doc_words), len(removed_positions), remaining_words))
    return sorted(result, key=repr)


def assert_matches_brute_force(spark, rows: list[tuple], window: int) -> None:
    deduplicated_rows = remove_repeated_passages(
        make_documents(spark, rows), window
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split(row.text))
        for row in deduplicated_rows
    ]
    assert sorted(actual, key=repr) == brute_force_substring_dedup(rows, window)


@pytest.mark.parametrize("window", [1, 2, 7, 20])
def test_passage_removal_matches_brute_force_at_every_alignment(
    spark, either_route, window
):
    rng = random.Random(window)
    passages = [
        words(rng, length)
        for length in (window - 1, window, window, window + 1, 3 * window, 90)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(70):
        passage = rng.choice(passages)
        passage = (
            apply_random_edits(rng, passage, 1)
            if passage and rng.random() < 0.3
            else passage
        )
        texts.append(
            " ".join(
                words(rng, rng.randrange(25)) + passage + words(rng, rng.randrange(25))
            )
        )
    texts += [" ".join(rng.choices("ab", k=300)), "echo " * 100, "tick tock\n" * 40]
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(-500, 500), len(texts)), texts)), window
    )


def test_detects_duplicate_window_at_every_offset_pair(spark, either_route):
    rng = random.Random(0)
    texts = []
    for first_offset in range(11):
        for second_offset in range(11):
            passage = words(rng, 20)
            texts += [
                " ".join(words(rng, offset) + passage)
                for offset in (first_offset, second_offset)
            ]
    deduplicated_df = remove_repeated_passages(make_documents(spark, enumerate(texts)))
    assert to_sorted_tuples(
        deduplicated_df.selectExpr("doc_id % 2", "n_removed").distinct()
    ) == [(0, 0), (1, 20)]


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na b\tc  y\tz\n"),
        (3, "w a  b c\n"),
        (4, "a b c"),
        (5, " A b c "),
        (6, None),
    ]
    deduplicated_df = remove_repeated_passages(make_documents(spark, rows), window=3)
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text", "removed_spans")
    ) == [
        (1, "a b c", []),
        (2, " x\n\ny\tz\n", [(1, 4)]),
        (3, "w", [(1, 4)]),
        (4, "", [(0, 3)]),
        (5, " A b c ", []),
        (6, None, []),
    ]


def test_windows_do_not_cross_document_boundaries(spark):
    rows = [(1, "x y a b"), (2, "c d z w"), (3, "a b c d")]
    assert (
        remove_repeated_passages(make_documents(spark, rows), window=4)
        .filter("n_removed > 0")
        .isEmpty()
    )


def test_duplicate_rows_and_null_ids_count_as_later_occurrences(spark, either_route):
    rng = random.Random(1)
    text_a = generate_text(rng, 30)
    text_b = generate_text(rng, 30)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, text_b + " more"),
        (None, None),
        (9, text_b),
    ]
    assert_matches_brute_force(spark, rows, 20)


def test_skewed_ids_match_brute_force_on_both_execution_paths(spark, either_route):
    rng = random.Random(3)
    passages = [generate_text(rng, 25) for _ in range(12)]
    duplicate_text = generate_text(rng, 40)

    def make_text() -> str:
        return f"{generate_text(rng, rng.randrange(15))} {rng.choice(passages)} {generate_text(rng, rng.randrange(15))}"

    rows = (
        [(doc_id, make_text()) for doc_id in [None] * 30 + [7] * 30 + [1, 8, 9]]
        + [(7, duplicate_text)] * 30
        + [(7, None)]
    )
    assert_matches_brute_force(spark, rows, 20)


def test_handles_all_null_ids(spark, either_route):
    rng = random.Random(4)
    passage = generate_text(rng, 25)
    assert_matches_brute_force(
        spark, [(None, f"{generate_text(rng, 10)} {passage}") for _ in range(30)], 20
    )


def test_detects_duplicate_passage_at_end_of_long_text(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 25)
    deduplicated_df = remove_repeated_passages(
        make_documents(
            spark, [(1, passage), (2, f"{generate_text(rng, 300_000)} {passage}")]
        )
    )
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "removed_spans")) == [
        (1, []),
        (2, [(300_000, 300_025)]),
    ]


def test_preserves_extra_columns_and_overwrites_conflicting_ones(spark):
    docs_df = with_extra_columns(
        make_documents(spark, [(1, "a b"), (2, "a b c")]), "shard", "carried", "N_WORDS"
    )
    deduplicated_df = remove_repeated_passages(docs_df, window=2)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "shard",
        "carried",
        "n_words",
        "odd.`name",
        "n_removed",
        "removed_spans",
    ]
    assert to_sorted_tuples(deduplicated_df)[1] == (
        2,
        "c",
        "shard",
        "carried",
        3,
        "odd.`name",
        2,
        [(0, 2)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_all_three_passes_reuse_one_text_shuffle(spark, tmp_path):
    make_documents(spark, [(1, "a b c"), (2, "a b c")]).write.parquet(
        str(tmp_path / "docs")
    )
    deduplicated_df = remove_repeated_passages(
        spark.read.parquet(str(tmp_path / "docs")), window=2
    )
    deduplicated_df.collect()
    assert (
        get_physical_plan(deduplicated_df)
        .split("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )
