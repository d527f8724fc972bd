import random

import numpy as np
import pyarrow as pa
import pytest

from catalog_press.llm.toxicity import fit_toxicity
from catalog_press.llm.toxicity_features import FEATURES, Lexicon, compute_features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_extra_columns,
    words,
)
from tests.support import get_physical_plan, to_sorted_tuples

LABEL_SCHEMA = "doc_id long, toxic int"
# All abusive text here is synthetic; these words are placeholders for slurs in an unknown language.
SLURS = [f"grumb{suffix}" for suffix in ("ak", "elo", "ix", "ost", "urr", "yne")]


def generate_example_text(rng: random.Random, is_toxic: bool) -> str:
    tokens = words(rng, rng.randint(10, 80)) + (
        rng.choices(SLURS, k=rng.randint(1, 4)) if is_toxic else []
    )
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_example_text(rng, i % 6 == 0), int(i % 6 == 0)) for i in range(600)
    ]
    duplicate_text = f"{generate_example_text(rng, True)} {generate_text(rng, 200)} harmless bystanders"
    rows += [(f"{duplicate_text} {i}", 1) for i in range(30)] + [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(rows)] + [
        (None, 1),
        (1, None),
        (1, 0),
        (9999, 1),
    ]
    return fit_toxicity(
        make_documents(spark, enumerate(text for text, _ in rows)),
        table(spark, LABEL_SCHEMA, labels),
        trees=5,
    )


def test_computes_features_per_text():
    lexicon = Lexicon(pa.array(["grumbak", "grumb "]), np.array([[0.9, 0.5]]))
    texts = pa.array(
        ["you", "Well, YOU are an id1ot!! grumbak? grumbix x", "", "grumbak"]
    )
    _, toxic_row, empty_row, single_word_row = (
        dict(zip(FEATURES, values)) for values in compute_features(texts, lexicon, 0)
    )
    expected_counts = {
        "second_person": 1,
        "capitals": 1,
        "capitalized": 1,
        "punctuation": 4,
        "exclamation": 2,
        "obfuscation": 1,
    }
    assert {
        name: toxic_row[f"{name}_rate"] * 8 for name in expected_counts
    } == expected_counts
    assert (toxic_row["insult_density"], toxic_row["insult_near_second_person"]) == (
        1 / 8,
        1 / 3,
    )
    assert (
        toxic_row["word_strongest"],
        toxic_row["word_second"],
        toxic_row["word_near_second_person"],
    ) == (0.9, 0, 0.9 / 4)
    assert (
        toxic_row["stem_total"],
        toxic_row["stem_second"],
        toxic_row["stem_third"],
    ) == (0.5, 0.5, 0)
    assert not any(empty_row.values())
    assert single_word_row["word_near_second_person"] == 0


def test_unseen_texts_get_accurate_and_calibrated_scores(spark, model):
    rng = random.Random(1)
    scored_df = model.score(
        make_documents(
            spark,
            [
                (doc_id, generate_example_text(rng, doc_id % 6 == 0))
                for doc_id in range(600)
            ],
        )
    )
    errors = np.array(
        [row.toxicity - (row.doc_id % 6 == 0) for row in scored_df.collect()]
    )
    assert np.mean(np.abs(errors) < 0.3) > 0.97
    assert abs(errors.mean()) < 0.02
    assert "Exchange" not in get_physical_plan(scored_df)


def test_detects_toxicity_in_obfuscated_words_and_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 20)} GRUMB1X! g.r.u.m.b.a.k",
        "neutral " * 700_000 + " ".join(SLURS * 3000),
    ]
    assert all(
        row.toxicity > 0.7
        for row in model.score(make_documents(spark, enumerate(texts)))
        .drop("text")
        .collect()
    )


def test_lexicon_excludes_neutral_words_from_toxic_near_duplicates(model):
    terms = set(model.lexicon.terms.to_pylist())
    assert terms >= set(SLURS)
    assert "bystanders" not in terms


def test_scores_depend_only_on_text_with_edge_case_rows_and_extra_columns(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, ""), (1, ""), (1, "")]
    docs_df = with_extra_columns(
        make_documents(spark, rows), "features", "raw_score", "calibrated", "toxicity"
    )
    scored_rows = model.score(docs_df).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.toxicity < 0.3 and row.features == "features" for row in scored_rows
    )
    assert len({row.toxicity for row in scored_rows if not row.text}) == 1
    assert model.score(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labels, expected",
    [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1)], 1), ([(0, 1), (1, 0)], 0.5)],
)
def test_falls_back_to_base_rate_with_too_few_labels(spark, labels, expected):
    docs_df = make_documents(spark, [(0, "one text"), (1, "another text")])
    assert (
        to_sorted_tuples(
            fit_toxicity(docs_df, table(spark, LABEL_SCHEMA, labels))
            .score(docs_df)
            .select("toxicity")
        )
        == [(expected,)] * 2
    )
