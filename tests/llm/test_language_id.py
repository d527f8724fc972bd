import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalog_press.llm.language_id import fit_language_model
from catalog_press.llm.lattice import WORD_START, Lattice, Vocabulary
from catalog_press.llm.runtime import resolve_vocabulary_path
from tests.llm.corpora import make_documents, table, with_extra_columns, words
from tests.support import get_physical_plan, to_sorted_tuples

LABELLED_SCHEMA = "text string, lang string, doc_id long"
# Synthetic languages; the last two use out-of-vocabulary characters.
SYLLABLES = {
    "north": ["sch", "ung", "keit", "ber", "en"],
    "south": ["ción", "ado", "que", "mente", "en"],
    "east": ["ꯀ", "ꯁ", "ꯂ"],
    "west": ["ᓀ", "ᓁ", "ᓂ"],
}
VOCABULARY = [
    WORD_START,
    "a",
    "b",
    "c",
    "ab",
    "ba",
    "aa",
    "aba",
    "bcab",
    f"{WORD_START}a",
    f"a{WORD_START}",
]


def enumerate_segmentations(text: str) -> Iterator[list[int]]:
    if not text:
        yield []
    for piece_id, piece in enumerate(VOCABULARY):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


@settings(deadline=None)
@given(st.lists(st.text("abc", min_size=1, max_size=7), min_size=1, max_size=5))
def test_forward_algorithm_sums_over_all_segmentations(sample):
    probabilities = np.random.default_rng(0).uniform(
        0.01, 0.3, (Vocabulary(VOCABULARY).size, 2)
    )
    lattice = Lattice(Vocabulary(VOCABULARY), pa.array(sample))
    counts = np.arange(1, len(sample) + 1)

    likelihoods = []
    expected_counts = np.zeros(len(probabilities))
    for word, count in zip(sample, counts):
        segmentations = list(enumerate_segmentations(WORD_START + word))
        likelihoods.append(
            sum(
                probabilities[segmentation].prod(axis=0)
                for segmentation in segmentations
            )
        )
        for segmentation in segmentations:
            np.add.at(
                expected_counts,
                segmentation,
                count * probabilities[segmentation, 0].prod() / likelihoods[-1][0],
            )
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), counts
    ) == pytest.approx(expected_counts)


def generate_labelled_rows(seed: int, rows_per_language: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (" ".join(words(rng, rng.randint(3, 30), SYLLABLES[lang])), lang)
        for lang in list(SYLLABLES) * rows_per_language
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_sentencepiece(resolve_vocabulary_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [
        *generate_labelled_rows(0, 60),
        (None, "north"),
        ("", "south"),
        ("unlabelled", None),
    ]
    return fit_language_model(
        table(spark, LABELLED_SCHEMA, rows), vocabulary, documents_per_language=30
    )


def test_identifies_language_of_unseen_texts(spark, model):
    predictions_df = model.identify(
        table(spark, LABELLED_SCHEMA, generate_labelled_rows(1, 50))
    )
    assert all(
        row.lang_pred == row.lang and 0.5 < row.lang_score <= 1
        for row in predictions_df.collect()
    )
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 3.5 = ?", "\U0001f600", None]
    docs = with_extra_columns(
        make_documents(spark, [(None, text) for text in texts]), "best", "lang_pred"
    )
    assert to_sorted_tuples(
        model.identify(docs).select("best", "lang_pred", "lang_score")
    ) == [("best", "und", 0.0)] * len(texts)


def test_scores_long_texts_and_words_without_truncation(spark, model):
    texts = ["keitung " * 100_000 + "MENTECIÓN " * 500_000, "schung" * 3000, "x"]
    long_text, long_word, unknown = (
        model.identify(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert (long_text.lang_pred, long_word.lang_pred) == ("south", "north")
    assert unknown.lang_pred in SYLLABLES and math.isclose(
        unknown.lang_score, 0.25, abs_tol=0.25
    )


def test_breaks_ties_alphabetically(spark, vocabulary):
    docs = table(spark, LABELLED_SCHEMA, [("same text", "b"), ("same text", "a")])
    predictions_df = fit_language_model(docs, vocabulary, iterations=1).identify(docs)
    assert (
        to_sorted_tuples(predictions_df.select("lang_pred", "lang_score"))
        == [("a", 0.5)] * 2
    )


def test_empty_tables(spark, vocabulary, model):
    untrained_model = fit_language_model(table(spark, LABELLED_SCHEMA, []), vocabulary)
    assert to_sorted_tuples(
        untrained_model.identify(make_documents(spark, [(1, "text")]))
    ) == [(1, "text", "und", 0.0)]
    assert model.identify(make_documents(spark, [])).collect() == []
