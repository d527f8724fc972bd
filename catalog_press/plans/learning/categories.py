"""Train a naive Bayes classifier on labelled tables to predict subject categories from their words.

The model is a DataFrame with one row per observed (word, category) pair, and scoring is a join against it,
so there is no limit on the vocabulary size or the number of categories. Each category's word frequencies are
smoothed with the catalog-wide frequencies. A word then contributes equally to every category in which it was
never observed, so unobserved pairs need no row.
"""

import json
import logging
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    log1p,
    posexplode,
    struct,
    when,
)

from catalog_press.functions.text import null_if_empty
from catalog_press.operators.skew import Lookup, lookup_join
from catalog_press.plans.learning.vocabulary import extract_weighted_words
from catalog_press.settings import REPORT_DAY
from catalog_press.sources.folders import Folder
from catalog_press.sources.snapshots import Source, open_snapshots
from catalog_press.sources.workspace import store, create_work_folder

log = logging.getLogger(__name__)

NUM_FOLDS = 5
MIN_LABELLED_TABLES = 10

# Unlabelled tables form an extra fold, so the model that holds it out is trained on all labelled tables.
_UNLABELLED_FOLD = NUM_FOLDS
# Weight of a category's word frequencies relative to the catalog-wide frequencies.
_CATEGORY_MIXTURE_WEIGHT = 0.3
# Added to each category's word count so that categories with few tables don't overfit.
_SMOOTHING_STRENGTH = 2000
# Never occurs in real text. Added to every table so that the majority class is always a candidate.
_BIAS_TOKEN = ""
# Number of (table, category) scores that fit in one task's memory.
_SCORES_PER_TASK = 500_000
_MAX_TASKS = 20_000


@dataclass(frozen=True)
class Evaluation:
    """Cross-validation accuracy on the labelled tables, with the majority-class baseline for comparison."""

    labelled_tables: int
    held_out_accuracy: float
    commonest_label_share: float


@dataclass(frozen=True)
class CategoryTrainingResult:
    """Training output. With too few labelled tables there is no model, and predictions are null."""

    predictions: DataFrame
    model: DataFrame | None = None
    evaluation: Evaluation | None = None


def train_category_classifier(
    tables: DataFrame, columns: DataFrame
) -> CategoryTrainingResult:
    """Train on one day's snapshot and return each table's ``label``, ``predicted`` category and ``confidence``.

    Labelled tables get out-of-fold predictions, so a confident prediction that differs from the label
    suggests that the label may be wrong. Unlabelled tables are scored by the model trained on all
    labelled tables. Naive Bayes is overconfident: use the confidence for ranking.
    """
    labels = store(_extract_labels(tables), labelled=F.count("label"))
    labelled_count = labels.measures["labelled"]
    if labelled_count < MIN_LABELLED_TABLES:
        return CategoryTrainingResult(
            labels.rows.selectExpr(
                "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
            )
        )

    examples = _with_folds(labels.rows)
    features = store(_build_word_features(examples, tables, columns)).rows
    models = store(_fit(features.filter("label IS NOT NULL"))).rows
    predictions = store(
        _predict(models, features), hits=expr("count_if(predicted = label)")
    )
    majority_count = (
        examples.filter("label IS NOT NULL")
        .groupBy("label")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    evaluation = Evaluation(
        labelled_count,
        predictions.measures["hits"] / labelled_count,
        majority_count / labelled_count,
    )
    return CategoryTrainingResult(
        predictions.rows, models.filter(col("fold") == _UNLABELLED_FOLD), evaluation
    )


def score_tables(
    model_location: str, tables: DataFrame, columns: DataFrame
) -> DataFrame:
    """Predict the categories of another day's tables with the model saved by ``predict_table_category``."""
    model = tables.sparkSession.read.parquet(f"{model_location}/model")
    return _predict(
        model,
        _build_word_features(
            _extract_labels(tables).withColumn("fold", lit(_UNLABELLED_FOLD)),
            tables,
            columns,
        ),
    )


def predict_table_category(
    spark: SparkSession,
    source: Source,
    day: str = REPORT_DAY,
    model_location: str | None = None,
) -> DataFrame:
    """Predict every table's category, and save the model and its evaluation in a new folder."""
    snapshots = open_snapshots(spark, source).on(day)
    result = train_category_classifier(snapshots.tables, snapshots.columns)
    if result.evaluation:
        folder = (
            Folder(spark, model_location)
            if model_location
            else create_work_folder(spark, "category_model")
        )
        result.model.write.parquet(f"{folder.path}/model")
        folder.write_text("evaluation.json", json.dumps(asdict(result.evaluation)))
        log.info("Saved the category model in %s: %s", folder.path, result.evaluation)
    return result.predictions


def _extract_labels(tables: DataFrame) -> DataFrame:
    return (
        tables.filter("gdid IS NOT NULL")
        .groupBy("gdid")
        .agg(F.min(null_if_empty("category")).alias("label"))
    )


def _with_folds(examples: DataFrame) -> DataFrame:
    """Assign a ``fold`` by hash, retrying with a new seed if all labelled tables land in the same fold."""
    for seed in count():
        fold = expr(
            f"if(label IS NULL, {_UNLABELLED_FOLD}, int(pmod(xxhash64({seed}, gdid), {NUM_FOLDS})))"
        )
        if (
            examples.filter("label IS NOT NULL")
            .agg(F.min(fold) < F.max(fold))
            .first()[0]
        ):
            return examples.withColumn("fold", fold)


def _build_word_features(
    examples: DataFrame, tables: DataFrame, columns: DataFrame
) -> DataFrame:
    features = lookup_join(extract_weighted_words(tables, columns), examples, ["gdid"])
    return features.unionByName(
        examples.withColumns({"word": lit(_BIAS_TOKEN), "weight": lit(1)})
    )


def _fit(features: DataFrame) -> DataFrame:
    """Fit one model per held-out ``fold``: a ``gain`` per ``word`` and ``category``, plus the category's log prior."""
    out_of_fold_counts = array(
        *(
            F.sum(when(col("fold") != fold, col("weight")))
            for fold in range(NUM_FOLDS + 1)
        )
    )
    counts = features.groupBy("word", col("label").alias("category")).agg(
        out_of_fold_counts.alias("uses")
    )
    counts = store(
        counts.select(
            "word", "category", posexplode("uses").alias("fold", "uses")
        ).dropna()
    ).rows

    table_count = when(col("word") == _BIAS_TOKEN, col("uses"))
    category_stats = counts.groupBy("fold", "category").agg(
        F.sum("uses").alias("size"), F.max(table_count).alias("tables")
    )
    word_totals = counts.groupBy("fold", "word").agg(F.sum("uses").alias("all_uses"))
    fold_stats = counts.groupBy("fold").agg(
        F.sum("uses").alias("total"),
        F.max(struct(table_count, "category")).alias("usual"),
    )
    joined = lookup_join(
        lookup_join(counts, category_stats, ["fold", "category"]),
        word_totals,
        ["fold", "word"],
    )
    joined = joined.join(broadcast(fold_stats), "fold").filter(
        table_count.isNull() | expr("category = usual.category")
    )

    lift = (
        col("uses")
        / (col("size") + _SMOOTHING_STRENGTH)
        / (col("all_uses") / col("total"))
    )
    gain = when(table_count.isNull(), log1p(_CATEGORY_MIXTURE_WEIGHT * lift)).otherwise(
        0
    )
    return joined.select(
        "fold",
        "word",
        "category",
        gain.alias("gain"),
        F.log("tables").alias("log_prior"),
    )


def _predict(models: DataFrame, features: DataFrame) -> DataFrame:
    """Return each table's most likely category and its probability among categories sharing a word with the table.

    A frequent word has a model row for nearly every category. These rows are broadcast and joined only after
    repartitioning the features by table, so the product of tables, words and categories is never shuffled.
    """
    word_counts = features.groupBy("fold", "word").agg(F.count("*").alias("demand"))
    frequent, rare = Lookup(
        models.join(word_counts.hint("merge"), ["fold", "word"]), ["fold", "word"]
    ).split("demand")
    rare_aggs = expr("sum(weight * gain) AS rare_gain"), expr(
        "max(log_prior) AS rare_prior"
    )
    rare_scores = (
        rare.join(features).groupBy("gdid", "label", "category").agg(*rare_aggs)
    )
    frequent_features = features.join(
        broadcast(frequent.rows.select("fold", "word").distinct()),
        frequent.keys,
        "left_semi",
    )
    repartitioned = frequent_features.unionByName(
        rare_scores.withColumnRenamed("category", "rare_category"),
        allowMissingColumns=True,
    ).repartition(_estimate_scoring_tasks(models, features), "gdid")

    category = coalesce("category", "rare_category").alias("category")
    score_expr = "round(sum(coalesce(weight * gain, rare_gain)) + max(coalesce(log_prior, rare_prior)), 9) AS score"
    scores = (
        frequent.join(repartitioned, "left")
        .groupBy("gdid", "label", category)
        .agg(expr(score_expr))
    )
    odds = scores.withColumn(
        "odds", expr("exp(score - max(score) OVER (PARTITION BY gdid))")
    )
    return odds.groupBy("gdid", "label").agg(
        expr("min_by(category, struct(-score, category)) AS predicted"),
        expr("1 / sum(odds) AS confidence"),
    )


def _estimate_scoring_tasks(models: DataFrame, features: DataFrame) -> int:
    score_count = (
        features.filter(col("word") == _BIAS_TOKEN).count()
        * models.select("category").distinct().count()
    )
    return max(
        min(score_count // _SCORES_PER_TASK + 1, _MAX_TASKS),
        features.sparkSession.sparkContext.defaultParallelism,
    )
