"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

Besides a small list of insults, the features use a lexicon of words and stems learned from the labels, so the
model works in any language it has examples of. To prevent label leakage, the labelled texts are split into folds,
each text is featurized with a lexicon learned from the other folds, and the calibration is fitted only on
out-of-fold scores. Near-duplicates are deduplicated and assigned to the same fold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_set,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from catalog_press.llm.arrays import slice_by_size
from catalog_press.llm.carried import (
    unwrap_passthrough_columns,
    sanitized_text,
    wrap_passthrough_columns,
)
from catalog_press.llm.runtime import prepare_text_workers
from catalog_press.llm.shingle_sets import build_shingle_sets
from catalog_press.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    TokenizedTexts,
    compute_features,
)
from catalog_press.llm.worker_memory import tidy
from catalog_press.operators.parallel import run_in_parallel
from catalog_press.sources.frames import union_all
from catalog_press.sources.workspace import releasing_intermediates, store

_NUM_FOLDS = 6
_ALL_FOLDS = _NUM_FOLDS
_NUM_ENSEMBLES = 3
_MAX_CHUNK_BYTES = 3 * 1024 * 1024
_ROWS_PER_FITTING_TASK = 20_000
# A term's weight is the Wilson lower bound, at this z-score, on the toxic rate of the texts containing it.
_UNCERTAINTY_PENALTY = 2.0
# A term enters the lexicon if that bound closes at least this fraction of the gap between the base rate and 1.
_MIN_GAIN = 0.2
# Isotonic regression has flat regions. Blend in this fraction of the raw score to break ties there.
_TIE_BREAK = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A model fitted by ``fit_toxicity``. Without ensembles, it scores every text as ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    ensembles: tuple[GBTClassificationModel, ...] = ()
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity``, the probability that the whole ``text`` is toxic, without a shuffle.

        The score depends only on the text, so identical texts score the same. A null text is scored as empty.
        """
        if not self.ensembles:
            return unwrap_passthrough_columns(
                wrap_passthrough_columns(docs, toxicity=lit(self.base_rate)), "toxicity"
            )
        df = wrap_passthrough_columns(
            docs,
            features=array_to_vector(
                _extract_features(docs.sparkSession, self.lexicon, lit(_ALL_FOLDS))
            ),
        )
        df = self.calibration.transform(_with_raw_score(df, self.ensembles))
        toxicity = col("calibrated") + _TIE_BREAK * (
            col("raw_score") - col("calibrated")
        )
        return unwrap_passthrough_columns(
            df.withColumn("toxicity", toxicity), "toxicity"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the documents that have a ``toxic`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    At most ``max_training_rows`` labels are used, sampled by a hash of the id, which also bounds the lexicon size.
    Null ids and labels are skipped, an id with both labels is treated as toxic, and a null text as empty. With too
    few examples of either class, the model always predicts the base rate, or 0 if there are no examples at all.
    """
    spark = docs.sparkSession
    prepare_text_workers(spark)
    with releasing_intermediates():
        num_strata = size(collect_set(struct(col("fold") % _NUM_ENSEMBLES, "toxic")))
        examples = store(
            _build_training_examples(docs, labels, max_training_rows),
            base_rate=avg("toxic"),
            cells=num_strata,
        )
        base_rate = examples.measures["base_rate"] or 0.0
        if examples.measures["cells"] < 2 * _NUM_ENSEMBLES - 1:
            return ToxicityModel(base_rate)

        lexicon = _learn_lexicon(examples.rows, base_rate)
        featurized = examples.rows.select(
            "fold",
            "toxic",
            _extract_features(spark, lexicon, col("fold")).alias("features"),
        )
        featurized = store(featurized).rows.withColumn(
            "features", array_to_vector("features")
        )
        featurized = featurized.coalesce(
            math.ceil(examples.count / _ROWS_PER_FITTING_TASK)
        )

        def fit_ensemble(holdout: Column) -> GBTClassificationModel:
            classifier = GBTClassifier(
                labelCol="toxic",
                maxIter=trees,
                maxDepth=max_depth,
                maxBins=64,
                stepSize=0.2,
                seed=0,
            )
            return classifier.setMinInstancesPerNode(3).fit(featurized.filter(~holdout))

        holdouts = [col("fold") % _NUM_ENSEMBLES == i for i in range(_NUM_ENSEMBLES)]
        ensembles = tuple(
            run_in_parallel(spark, fit_ensemble, holdouts, at_once=_NUM_ENSEMBLES)
        )
        out_of_fold = union_all(
            _with_raw_score(featurized.filter(holdout), [model])
            for holdout, model in zip(holdouts, ensembles)
        )
        isotonic = IsotonicRegression(
            featuresCol="raw_score", labelCol="toxic", predictionCol="calibrated"
        )
        return ToxicityModel(
            base_rate,
            lexicon,
            ensembles,
            isotonic.fit(store(out_of_fold.drop("features")).rows),
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return training rows of ``text``, ``toxic`` and ``fold``, one per label in each near-duplicate cluster."""
    labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sample_key = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    # Downsample first so the number of rows that tasks send to the final sort stays close to the limit.
    downsampled = labels.filter(
        sample_key
        < 2 * limit / max(labels.agg(approx_count_distinct("doc_id")).first()[0], 1)
    )
    sampled_labels = (
        downsampled.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sample_key)
        .limit(limit)
    )

    df = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    df = df.withColumn(
        "family", arrow_udf(_minhash_texts, "long")(col("text").cast("binary"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("family", "toxic").orderBy(xxhash64("text"))
    )
    return (
        df.withColumn("place", row_number)
        .filter("place = 1")
        .selectExpr("text", "toxic", f"family % {_NUM_FOLDS} AS fold")
    )


@tidy
def _minhash_texts(texts: pa.Array) -> pa.Array:
    """Return one MinHash per text. Near-duplicates are likely to share it."""
    chunks = (
        texts[row_slice].to_pylist()
        for row_slice in slice_by_size(texts, _MAX_CHUNK_BYTES)
    )
    minhashes = [
        int(shingles[0]) >> 1 if len(shingles) else 0
        for chunk in chunks
        for shingles in build_shingle_sets(chunk, width=5)
    ]
    return pa.array(minhashes, pa.int64())


def _learn_lexicon(examples: DataFrame, base_rate: float) -> Lexicon:
    """Learn the terms that predict toxicity: one version per held-out fold, and a final one from all folds."""
    counts = examples.mapInArrow(
        _count_terms, "term string, fold long, toxic long, texts long"
    ).filter("term != ''")
    weights = []
    for holdout_fold in range(_NUM_FOLDS + 1):
        text_count = F.sum(when(col("fold") != holdout_fold, col("texts")))
        toxic_rate = (
            F.sum(when(col("fold") != holdout_fold, col("texts") * col("toxic")))
            / text_count
        )
        z2_over_n = _UNCERTAINTY_PENALTY**2 / text_count
        wilson_bound = (
            toxic_rate
            + z2_over_n / 2
            - sqrt(z2_over_n * (toxic_rate * (1 - toxic_rate) + z2_over_n / 4))
        ) / (1 + z2_over_n)
        weights.append(
            when(
                wilson_bound >= base_rate + _MIN_GAIN * (1 - base_rate), wilson_bound
            ).otherwise(0)
        )
    terms = (
        counts.groupBy("term")
        .agg(array(*weights).alias("weights"))
        .filter("array_max(weights) > 0")
        .toArrow()
    )
    matrix = (
        terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)
    )
    return Lexicon(terms["term"].combine_chunks(), matrix.T)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        strata = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        for stratum in np.unique(strata):
            texts = batch["text"].filter(strata == stratum)
            for row_slice in slice_by_size(texts, _MAX_CHUNK_BYTES):
                terms, counts = TokenizedTexts(texts[row_slice]).document_counts()
                fold, toxic = (
                    np.full(len(terms), value) for value in divmod(stratum, 2)
                )
                yield pa.record_batch(
                    {"term": terms, "fold": fold, "toxic": toxic, "texts": counts}
                )


def _extract_features(
    spark: SparkSession, lexicon: Lexicon, version_col: Column
) -> Column:
    prepare_text_workers(spark)
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    @tidy
    def featurize(texts: pa.Array, versions: pa.Array) -> pa.Array:
        matrix = np.empty((len(texts), len(FEATURES)))
        versions = versions.to_numpy()
        for row_slice in slice_by_size(texts, _MAX_CHUNK_BYTES):
            for version in np.unique(versions[row_slice]):
                mask = versions[row_slice] == version
                matrix[row_slice][mask] = compute_features(
                    texts[row_slice].filter(mask), broadcast_lexicon.value, version
                )
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), len(FEATURES)).cast(
            pa.list_(pa.float64())
        )

    return arrow_udf(featurize, "array<double>")(sanitized_text(), version_col)


def _with_raw_score(
    df: DataFrame, ensembles: list[GBTClassificationModel]
) -> DataFrame:
    """Add ``raw_score``, the mean of the ensembles' predicted probabilities."""
    prob_cols = [f"probability_{i}" for i in range(len(ensembles))]
    for name, model in zip(prob_cols, ensembles):
        df = model.transform(
            df,
            {
                model.probabilityCol: name,
                model.rawPredictionCol: "",
                model.predictionCol: "",
            },
        )
    return df.withColumn(
        "raw_score",
        sum(vector_to_array(name)[1] for name in prob_cols) / len(prob_cols),
    ).drop(*prob_cols)
