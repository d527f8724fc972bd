"""Language identification using unigram models marginalised over all segmentations.

All languages share a fixed subword vocabulary, and each has its own token probabilities. A text's likelihood
under a language is summed over all possible segmentations, which avoids bias from a tokenizer trained on another
language. Tokens never span whitespace, so the likelihood factorises over words and the scores of recently seen
words can be cached.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, pmod, xxhash64

from catalog_press.llm.arrays import distinct_words, run_start_mask, slice_by_size
from catalog_press.llm.carried import (
    unwrap_passthrough_columns,
    sanitized_text,
    wrap_passthrough_columns,
)
from catalog_press.llm.lattice import Lattice, Vocabulary
from catalog_press.llm.runtime import prepare_text_workers
from catalog_press.llm.word_memory import WordCache
from catalog_press.sources.frames import create_small_dataframe
from catalog_press.sources.schemas import BIGINT, INT, TEXT
from catalog_press.sources.workspace import releasing_intermediates, store

UNDETERMINED = "und"
# Exceeds the number of written languages. Inputs with more labels are rejected to bound the model size.
MAX_LANGUAGES = 4096

_MAX_CHUNK_BYTES = 4 * 1024 * 1024
_LATTICE_BYTES = 100_000
_FULL_CHUNK_MAX_LANGUAGES = 8
# Interpolation weight of the cross-language background distribution, which covers loanwords and quotations.
_SMOOTHING_MASS = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Language log priors and a matrix of token log probabilities with one column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the full ``text``, and its probability ``lang_score``.

        Uses only the text, ignoring case and words without letters. Null texts and texts without letters get
        ``und`` and 0, as do all texts if the model has no languages. Ties are broken alphabetically. No shuffle.
        """
        prepare_text_workers(docs.sparkSession)
        # Python workers reuse broadcast values across tasks, so the scorer's word cache is reused too.
        scorer = docs.sparkSession.sparkContext.broadcast(_Scorer(self))

        def identify(texts: pa.Array) -> pa.Array:
            return scorer.value.identify(texts)

        scored = wrap_passthrough_columns(
            docs,
            best=arrow_udf(identify, "lang_pred string, lang_score double")(
                sanitized_text()
            ),
        )
        return unwrap_passthrough_columns(
            scored.select("carried", "best.*"), "lang_pred", "lang_score"
        )


class _Scorer:
    """Scores batches of text, using smaller chunks for models with many languages to bound memory usage."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._load = max(len(model.languages) // _FULL_CHUNK_MAX_LANGUAGES, 1)
        self._memory = WordCache(self._log_likelihoods, pa.float64())

    def identify(self, texts: pa.Array) -> pa.StructArray:
        chunks = slice_by_size(texts, _MAX_CHUNK_BYTES // self._load)
        return pa.concat_arrays(
            [self._best_languages(texts[chunk]) for chunk in chunks]
        )

    def _best_languages(self, texts: pa.Array) -> pa.StructArray:
        languages = np.array(self._model.languages, object)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if len(languages):
            words, word_indices, text_indices = _distinct_words_with_letters(texts)
            word_scores = (
                self._memory.recall(words)
                .flatten()
                .to_numpy()
                .reshape(-1, len(languages))
            )
            text_starts = np.flatnonzero(run_start_mask(text_indices))
            logits = (
                np.add.reduceat(word_scores.take(word_indices, axis=0), text_starts)
                + self._model.log_priors
            )
            labels[text_indices[text_starts]] = languages[logits.argmax(axis=1)]
            scores[text_indices[text_starts]] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)],
            ["lang_pred", "lang_score"],
        )

    def _log_likelihoods(self, words: pa.Array) -> pa.ListArray:
        chunks = slice_by_size(words, _LATTICE_BYTES // self._load)
        lattices = (Lattice(self._model.vocabulary, words[chunk]) for chunk in chunks)
        word_scores = np.concatenate(
            [
                lattice.log_likelihoods(self._model.log_probabilities)
                for lattice in lattices
            ]
        )
        return pa.FixedSizeListArray.from_arrays(
            word_scores.ravel(), word_scores.shape[1]
        ).cast(pa.list_(pa.float64()))


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 20_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit token probabilities by expectation maximisation (EM) on rows with non-null ``text`` and ``lang``.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by hashing id and text.
    Duplicate rows are each counted. If there are no labelled rows, the model has no languages.
    """
    spark = docs.sparkSession
    prepare_text_workers(spark)
    labelled = docs.dropna(subset=["lang", "text"]).select(
        "doc_id", "lang", sanitized_text().alias("text")
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} different values, so it names no languages"
        )
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    # Start from uniform, unnormalised probabilities so short tokens aren't underweighted in the first iteration.
    log_probabilities = np.full((vocabulary.size, len(doc_counts)), -np.log(100))

    language_rows = (
        (name, index, count) for index, (name, count) in enumerate(doc_counts.items())
    )
    languages = create_small_dataframe(
        spark, language_rows, lang=TEXT, language=INT, size=BIGINT
    )
    is_sampled = pmod(xxhash64("doc_id", "text"), col("size")) < documents_per_language
    sample = (
        labelled.join(broadcast(languages), "lang")
        .filter(is_sampled)
        .select("language", "text")
    )
    partial_counts = sample.mapInArrow(
        _count_words, "language int, word string, count long"
    )
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
    with releasing_intermediates():
        word_counts = store(
            partial_counts.groupBy("language", "word").agg(
                F.sum("count").alias("count")
            )
        ).rows
        for _ in range(iterations if doc_counts else 0):
            log_probabilities = _smoothed_log_probabilities(
                _compute_expected_counts(
                    word_counts, broadcast_vocabulary, log_probabilities
                )
            )
    return LanguageModel(vocabulary, list(doc_counts), log_priors, log_probabilities)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for chunk in slice_by_size(batch["text"], _MAX_CHUNK_BYTES):
            words, word_indices, _ = _distinct_words_with_letters(batch["text"][chunk])
            counts = np.bincount(word_indices, minlength=len(words))
            yield pa.record_batch(
                {
                    "language": np.full(len(words), language),
                    "word": words,
                    "count": counts,
                }
            )


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    model = word_counts.sparkSession.sparkContext.broadcast(log_probabilities)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(model.value)
        for language, batch in _split_by_language(batches):
            for chunk in slice_by_size(batch["word"], _LATTICE_BYTES):
                lattice = Lattice(vocabulary.value, batch["word"][chunk])
                counts = batch["count"][chunk].to_numpy()
                totals[:, language] += lattice.expected_counts(
                    model.value[:, language], counts
                )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "uses": totals.ravel()[flat_indices]}
        )

    cell_counts = (
        word_counts.mapInArrow(run_e_step, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
    )
    cell_counts = cell_counts.toArrow()
    totals = np.bincount(
        cell_counts["cell"].to_numpy(),
        cell_counts["uses"].to_numpy(),
        log_probabilities.size,
    )
    return totals.reshape(log_probabilities.shape)


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return log probabilities, smoothed so that a token unseen in every language is equally likely in each."""
    per_language = counts / np.maximum(counts.sum(axis=0), 1)
    background = (per_language.mean(axis=1, keepdims=True) + 1 / len(counts)) / 2
    return np.log((1 - _SMOOTHING_MASS) * per_language + _SMOOTHING_MASS * background)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.int32, pa.RecordBatch]]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            yield language, batch.filter(languages == language)


def _distinct_words_with_letters(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Like ``distinct_words``, but lowercase the words and drop those without letters."""
    raw_words, word_indices, text_indices = distinct_words(texts.cast(pa.string()))
    words = pc.if_else(
        pc.match_substring_regex(raw_words, r"\pL"), pc.utf8_lower(raw_words), None
    ).dictionary_encode()
    word_indices = words.indices.fill_null(-1).to_numpy()[word_indices]
    return (
        words.dictionary,
        word_indices[word_indices >= 0],
        text_indices[word_indices >= 0],
    )
