"""Tests for the ML jobs, using synthetic catalogs with known structure and held-out sample tables."""

import json
import random
from collections import Counter, defaultdict

import pytest

from catalog_press import Snapshots, settings
from catalog_press.plans.learning.categories import (
    train_category_classifier,
    predict_table_category,
    score_tables,
)
from catalog_press.plans.learning.synonyms import column_synonyms, learn_synonyms
from catalog_press.plans.learning.topics import discover_topics, table_topics
from tests.support import (
    DAY,
    catalog,
    measured,
    get_sample_folder,
    session_settings,
    to_sorted_tuples,
)

TOPIC_WORDS = {
    "billing": ["invoice", "refund", "ledger", "payment", "tariff", "发票"],
    "logistics": ["parcel", "route", "depot", "courier", "freight", "包裹"],
    "content": ["video", "caption", "album", "episode", "editor", "专辑"],
}


def make_synthetic_catalog(spark):
    rng = random.Random(3)
    tables, columns = [{"gdid": "wordless"}], []
    for topic, topic_words in TOPIC_WORDS.items():
        for i in range(20):
            gdid, category = f"{topic}:{i}", topic if i else ""
            tables.append(
                {
                    "gdid": gdid,
                    "table_name": rng.choice(topic_words),
                    "category": category,
                }
            )
            columns += [
                {"table_gdid": gdid, "column_name": f"{word}_id"}
                for word in rng.sample(topic_words, 5)
            ]
    return catalog(spark, [], tables * 2, columns)


def number_to_word_sql(number_expr: str) -> str:
    return f"'w' || translate(string({number_expr}), '0123456789', 'abcdefghij')"


def test_classifier_learns_sample_categories_and_scores_later_snapshot(spark, tmp_path):
    snapshots = Snapshots.from_folder(spark, get_sample_folder("sf0.1"))
    rows = predict_table_category(
        spark, snapshots, model_location=str(tmp_path)
    ).collect()
    label_counts = Counter(row.label for row in rows if row.label)

    assert (
        len(rows) == snapshots.on(DAY).tables.select("gdid").dropna().distinct().count()
    )
    assert all(
        row.predicted in label_counts and 0 <= row.confidence <= 1 for row in rows
    )
    assert json.loads((tmp_path / "evaluation.json").read_text()) == {
        "labelled_tables": label_counts.total(),
        "held_out_accuracy": sum(row.predicted == row.label for row in rows)
        / label_counts.total(),
        "commonest_label_share": max(label_counts.values()) / label_counts.total(),
    }
    assert sum(row.predicted == row.label for row in rows) > 0.75 * label_counts.total()

    later_snapshot = snapshots.on("2024-01-03")
    scored_rows = (
        score_tables(str(tmp_path), later_snapshot.tables, later_snapshot.columns)
        .filter("label IS NOT NULL")
        .collect()
    )
    assert sum(row.predicted == row.label for row in scored_rows) > 0.75 * len(
        scored_rows
    )


def test_classifier_predicts_tables_without_labels_or_tokens(spark):
    snapshots = make_synthetic_catalog(spark)
    result = train_category_classifier(snapshots.tables, snapshots.columns)
    predictions = {
        row.gdid: row.predicted
        for row in result.predictions.filter("label IS NULL").collect()
    }
    assert predictions.pop("wordless") in TOPIC_WORDS
    assert predictions == {f"{topic}:0": topic for topic in TOPIC_WORDS}
    assert result.evaluation.labelled_tables == 57


def test_predictions_are_out_of_sample(spark):
    snapshots = catalog(
        spark, tables=[{"gdid": f"t{i}", "category": f"only t{i}"} for i in range(12)]
    )
    result = train_category_classifier(snapshots.tables, snapshots.columns)
    assert result.evaluation.held_out_accuracy == 0
    assert result.predictions.dropna().count() == 12


def test_classifier_handles_high_label_cardinality(spark):
    tables_df = spark.range(130 * 12).selectExpr(
        "string(id) AS gdid",
        "string(id % 130) AS category",
        f"{number_to_word_sql('id % 130')} table_name",
        "'' table_comment",
    )
    assert (
        train_category_classifier(
            tables_df, catalog(spark).columns
        ).evaluation.held_out_accuracy
        == 1
    )


def test_scoring_frequent_tokens_does_not_shuffle_every_table_category_pair(
    spark, tmp_path
):
    table_count = 3000
    category_count = 100
    columns_df = catalog(spark).columns
    tables_df = spark.range(table_count).selectExpr(
        "string(id) AS gdid",
        f"string(id % {category_count}) AS category",
        "'daily_log' table_name",
        "'' table_comment",
    )
    train_category_classifier(tables_df, columns_df).model.write.parquet(
        f"{tmp_path}/model"
    )
    with measured(spark) as metrics:
        assert (
            len(score_tables(str(tmp_path), tables_df, columns_df).dropna().collect())
            == table_count
        )
    assert 0 < metrics["shuffled_rows"] < table_count * category_count / 5


def test_scores_are_independent_of_broadcast_limit(spark, tmp_path):
    snapshots = make_synthetic_catalog(spark)
    train_category_classifier(snapshots.tables, snapshots.columns).model.write.parquet(
        f"{tmp_path}/model"
    )

    def compute_scores(broadcast_bytes: int) -> list[tuple]:
        with session_settings(spark, {settings.BROADCAST_BYTES: str(broadcast_bytes)}):
            return to_sorted_tuples(
                score_tables(str(tmp_path), snapshots.tables, snapshots.columns)
            )

    expected = [
        (*row[:-1], pytest.approx(row[-1], abs=1e-8)) for row in compute_scores(10**6)
    ]
    assert compute_scores(1000) == expected and compute_scores(0) == expected


def test_tables_sharing_a_token_get_a_topic_with_large_vocabulary(spark):
    tables_df = spark.range(50_000).selectExpr(
        "string(id) gdid",
        f"{number_to_word_sql('id DIV 2')} table_name",
        "'' table_comment",
    )
    assert (
        discover_topics(tables_df, catalog(spark).columns, topic_count=3)
        .dropna()
        .count()
        == 50_000
    )


def test_too_few_labels_give_no_predictions(spark):
    snapshots = catalog(
        spark,
        tables=[{"gdid": "a", "category": "risk"}, {"gdid": "b"}, {"category": "risk"}],
    )
    assert to_sorted_tuples(predict_table_category(spark, snapshots)) == [
        ("a", "risk", None, None),
        ("b", None, None, None),
    ]


def test_topic_discovery_recovers_synthetic_topics(spark):
    snapshots = make_synthetic_catalog(spark)
    true_topics_by_cluster = defaultdict(list)
    for row in discover_topics(
        snapshots.tables, snapshots.columns, topic_count=6
    ).collect():
        true_topics_by_cluster[row.topic, row.topic_tables, row.topic_terms].append(
            row.gdid.split(":")[0]
        )

    assert true_topics_by_cluster.pop((None, None, None)) == ["wordless"]
    for (_, table_count, terms), true_topics in true_topics_by_cluster.items():
        assert true_topics == [true_topics[0]] * table_count
        assert set(terms.split(", ")) <= set(TOPIC_WORDS[true_topics[0]])


def test_sample_table_topics_align_with_categories(spark):
    snapshots = Snapshots.from_folder(spark, get_sample_folder("sf0.1"))
    labelled_df = table_topics(spark, snapshots).join(
        snapshots.on(DAY).tables.select("gdid", "category").dropna(), "gdid"
    )
    category_counts_by_topic = defaultdict(Counter)
    for row in labelled_df.collect():
        category_counts_by_topic[row.topic][row.category] += 1
    majority_count = sum(
        max(counts.values()) for counts in category_counts_by_topic.values()
    )
    assert majority_count > 0.65 * sum(
        map(Counter.total, category_counts_by_topic.values())
    )


def test_synonyms_need_more_than_a_shared_description(spark, either_route):
    column_specs = [
        ("refund_amount", "Amount of the refund", 4),
        ("REFUND_AMT", "amount of the refund!", 2),
        ("tax_amount", "Amount of the tax", 1),
        ("tax_amt", "Amount of the tax", 2),
        ("fee_amount", None, 1),
        ("fee_amt", None, 1),
        ("bonus_amount", None, 1),
        ("退款金额", "Amount of the refund", 1),
        ("kept_its_old_comment", "Amount of the refund", 1),
        ("created_at", "创建时间", 9),
        ("ctime", "创建时间", 5),
        *((name, "To be filled in", 6) for name in ("alpha", "beta", "gamma", "备注")),
        *((name, "NULL", 6) for name in ("delta", "epsilon", None)),
    ]
    columns = [
        {"table_gdid": f"t{i}", "column_name": name, "column_comment": comment}
        for name, comment, table_count in column_specs
        for i in range(table_count)
    ]
    assert to_sorted_tuples(
        learn_synonyms(catalog(spark, columns=columns * 2).columns)
    ) == [
        ("ctime", "created_at", "description", 5),
        ("fee_amt", "fee_amount", "word", 2),
        ("refund_amt", "refund_amount", "word", 2),
        ("tax_amt", "tax_amount", "word", 2),
        ("退款金额", "refund_amount", "translation", 1),
    ]


@pytest.mark.parametrize("job", [predict_table_category, table_topics, column_synonyms])
@pytest.mark.parametrize("catalog_name", ["messy", "empty"])
def test_edge_case_catalogs_produce_unique_non_null_keys(
    spark, catalogs, job, catalog_name
):
    keys = [row[0] for row in job(spark, catalogs[catalog_name]).collect()]
    assert None not in keys and len(keys) == len(set(keys))
