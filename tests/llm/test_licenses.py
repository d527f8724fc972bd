import random

import pytest
from pyspark.sql.functions import array, inline, lit, xxhash64

from catalog_press.llm.license_notices import NOTICES
from catalog_press.llm.licenses import (
    MinHashBands,
    min_jaccard_similarity,
    scan_licenses,
    load_standard_templates,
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

TEMPLATE_SCHEMA = "license string, text string"


def get_licenses_by_doc(result_df) -> dict:
    return {
        row.doc_id: row.licenses
        for row in result_df.select("doc_id", "licenses").collect()
    }


@pytest.mark.parametrize("piece_size", [1, 2, 3, 4])
def test_bands_meet_target_collision_probability(piece_size):
    similarity = min_jaccard_similarity(piece_size, 0.8)
    assert (
        MinHashBands.catching(similarity, 1e-4).collision_probability(similarity)
        >= 1 - 1e-4
    )


@pytest.mark.parametrize(
    "bands", [MinHashBands(count=2, rows=1), MinHashBands(count=6, rows=2)]
)
def test_window_collision_rate_matches_theoretical_probability(spark, bands):
    def build_band_keys(num_shingles: int):
        shingles = array(*(xxhash64("id", lit(i)) for i in range(num_shingles)))
        return bands.with_keys(
            spark.range(5000).withColumns({"shingles": shingles, "position": lit(0)})
        )

    num_collisions = (
        build_band_keys(6)
        .select("id", "key")
        .intersect(build_band_keys(2).select("id", "key"))
        .select("id")
        .distinct()
        .count()
    )
    assert num_collisions / 5000 == pytest.approx(
        bands.collision_probability(2 / 6), abs=0.03
    )


def test_detects_all_standard_notices_and_distinguishes_similar_licenses(
    spark, either_route
):
    rng = random.Random(0)
    cases = [
        (text, [])
        for text in (
            *EDGE_CASE_TEXTS,
            "The license of my dog has all the rights.",
            generate_text(rng, 200),
        )
    ]
    for name, notices in NOTICES.items():
        for notice in notices:
            cases += [
                (
                    f"{generate_text(rng, padding)}\n{notice}.\n{generate_text(rng, padding)}",
                    [name],
                )
                for padding in (0, 10, 11)
            ]
    cases.append(
        (
            "ALL RIGHTS\nRESERVED! "
            + generate_text(rng, 50_000)
            + " Released under the MIT License.",
            None,
        )
    )
    result_df = scan_licenses(
        make_documents(spark, enumerate(text for text, _ in cases)),
        load_standard_templates(spark),
    )
    both_licenses = ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert get_licenses_by_doc(result_df) == {
        doc_id: both_licenses if names is None else names
        for doc_id, (_, names) in enumerate(cases)
    }
    assert not any(
        name in get_physical_plan(result_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_adjacent_notices_do_not_suppress_each_other(spark):
    notices = [
        "All rights reserved.",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under CC BY 4.0.",
    ]
    texts = [
        f"{'word ' * padding}{' '.join(order)}"
        for padding in range(3)
        for order in (notices, notices[::-1])
    ]
    actual = get_licenses_by_doc(
        scan_licenses(
            make_documents(spark, enumerate(texts)), load_standard_templates(spark)
        )
    )
    assert (
        list(actual.values())
        == [["Apache-2.0", "CC-BY-4.0", "LicenseRef-All-Rights-Reserved"]] * 6
    )


def test_edited_template_containment_matches_brute_force(spark):
    rng = random.Random(1)
    templates = {f"made-up-{size}": words(rng, size) for size in (20, 45, 120)}
    sources = [rng.choice(list(templates.values())) for _ in range(60)]
    texts = [
        words(rng, rng.randrange(9)) + apply_random_edits(rng, source, rng.randrange(8))
        for source in sources
    ]

    def get_shingles(tokens: list[str]) -> set:
        return set(zip(tokens, tokens[1:], tokens[2:]))

    containment_scores = (
        (
            doc_id,
            name,
            len(get_shingles(template) & get_shingles(text))
            / len(get_shingles(template)),
        )
        for doc_id, text in enumerate(texts)
        for name, template in templates.items()
    )
    templates_df = table(
        spark,
        TEMPLATE_SCHEMA,
        [(name, " ".join(template)) for name, template in templates.items()],
    )
    result_df = scan_licenses(
        make_documents(spark, enumerate(map(" ".join, texts))), templates_df
    )
    assert sorted(
        to_sorted_tuples(result_df.select("doc_id", inline("license_matches")))
    ) == [s for s in containment_scores if s[2] >= 0.8]


def test_scattered_shingles_do_not_match(spark):
    rng = random.Random(2)
    template = words(rng, 30)
    scattered_text = " ".join(
        f"{' '.join(template[start : start + 8])} {generate_text(rng, 60)}"
        for start in range(0, 30, 5)
    )
    result_df = scan_licenses(
        make_documents(spark, [(1, scattered_text)]),
        table(spark, TEMPLATE_SCHEMA, [("x", " ".join(template))]),
    )
    assert get_licenses_by_doc(result_df) == {1: []}


def test_handles_edge_case_ids_templates_and_column_names(spark):
    text = "free for all to use"
    templates = [
        ("a", text),
        ("a", text),
        ("b", text),
        (None, text),
        ("c", None),
        ("d", "free"),
    ]
    rows = [(None, text), (1, text), (1, text), (1, "free")]
    docs = with_extra_columns(make_documents(spark, rows), "text_key", "licenses")
    assert to_sorted_tuples(
        scan_licenses(docs, table(spark, TEMPLATE_SCHEMA, templates)).select(
            "doc_id", "text_key", "licenses"
        )
    ) == [
        *[(1, "text_key", ["a", "b"])] * 2,
        (1, "text_key", []),
        (None, "text_key", ["a", "b"]),
    ]


def test_empty_tables(spark):
    assert get_licenses_by_doc(
        scan_licenses(
            make_documents(spark, [(1, "a b c d")]), table(spark, TEMPLATE_SCHEMA, [])
        )
    ) == {1: []}
    assert (
        get_licenses_by_doc(
            scan_licenses(make_documents(spark, []), load_standard_templates(spark))
        )
        == {}
    )
