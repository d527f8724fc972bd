"""Discover topics without labels by clustering tables that use the same words."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    log,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from catalog_press.operators.skew import lookup_join
from catalog_press.plans.learning.vocabulary import extract_weighted_words
from catalog_press.settings import REPORT_DAY
from catalog_press.sources.snapshots import Source, open_snapshots
from catalog_press.sources.workspace import store

TERMS_PER_TOPIC = 10

# Maximum document frequency. More common words, such as "id" and "created", don't distinguish topics.
_MAX_TABLE_SHARE = 0.5
# Feature hashing dimension, which bounds the size of the centroids and of a wide table's vector.
_NUM_FEATURES = 2**15


def discover_topics(
    tables: DataFrame, columns: DataFrame, topic_count: int
) -> DataFrame:
    """Assign each table in one day's snapshot a ``topic``, with the topic's table count and top terms.

    Uses k-means on TF-IDF vectors with cosine distance, so a wide table has no more weight than a
    narrow one. Topics are numbered from 1 by descending size. A table has a null topic only if each
    of its words is either unique to it or common to most tables.
    """
    table_ids = store(tables.select("gdid").dropna().distinct())
    words = lookup_join(
        extract_weighted_words(tables, columns), table_ids.rows, ["gdid"], "left_semi"
    )
    doc_frequencies = (
        words.groupBy("word")
        .count()
        .filter(col("count").between(2, _MAX_TABLE_SHARE * table_ids.count))
    )
    idf = doc_frequencies.select(
        "word", log(table_ids.count / col("count")).alias("rarity")
    )
    informative_words = store(lookup_join(words, idf, ["word"]))
    if not informative_words.count:
        return table_ids.rows.selectExpr(
            "*",
            "int(NULL) topic",
            "bigint(NULL) topic_tables",
            "string(NULL) topic_terms",
        )

    assignments = store(
        _cluster_tables(table_ids.rows, informative_words.rows, topic_count)
    ).rows
    with_topics = assignments.join(
        broadcast(_summarize_clusters(assignments, informative_words.rows)), "cluster"
    )
    return table_ids.rows.join(with_topics, "gdid", "left").select(
        "gdid", "topic", "topic_tables", "topic_terms"
    )


def table_topics(
    spark: SparkSession, source: Source, day: str = REPORT_DAY, topic_count: int = 20
) -> DataFrame:
    """Return each table's topic and its top terms, inferred from names and descriptions alone."""
    snapshots = open_snapshots(spark, source).on(day)
    return discover_topics(snapshots.tables, snapshots.columns, topic_count)


def _cluster_tables(
    table_ids: DataFrame, words: DataFrame, topic_count: int
) -> DataFrame:
    """Assign a ``cluster`` to each table that has at least one word."""
    features = words.groupBy(
        "gdid", pmod(xxhash64("word"), lit(_NUM_FEATURES)).alias("feature")
    )
    bag_of_words = flatten(collect_list(array_repeat("feature", "weight"))).alias("bag")
    corpus = table_ids.join(
        features.agg(F.max("weight").alias("weight")).groupBy("gdid").agg(bag_of_words),
        "gdid",
        "left",
    )
    corpus = store(corpus.withColumn("bag", coalesce("bag", array()))).rows

    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="bag", outputCol="counts"
    )
    tfidf_model = Pipeline(
        stages=[hashing_tf, IDF(inputCol="counts", outputCol="features")]
    ).fit(corpus)
    vectors = tfidf_model.transform(corpus.filter("size(bag) > 0"))
    model = KMeans(
        k=topic_count, distanceMeasure="cosine", predictionCol="cluster", seed=0
    ).fit(vectors)
    return model.transform(vectors).select("gdid", "cluster")


def _summarize_clusters(assignments: DataFrame, words: DataFrame) -> DataFrame:
    """Return one row per cluster with its topic number, table count and top terms."""
    weights = lookup_join(words, assignments, ["gdid"]).groupBy("cluster", "word")
    weights = weights.agg((F.sum("weight") * F.max("rarity")).alias("weight"))
    rank = row_number().over(
        Window.partitionBy("cluster").orderBy(desc("weight"), "word")
    )
    top_terms = weights.withColumn("place", rank).filter(
        col("place") <= TERMS_PER_TOPIC
    )
    terms = array_join(sort_array(collect_list(struct("place", "word")))["word"], ", ")

    cluster_sizes = assignments.groupBy("cluster").agg(count("*").alias("topic_tables"))
    topics = cluster_sizes.withColumn(
        "topic", row_number().over(Window.orderBy(desc("topic_tables"), "cluster"))
    )
    return topics.join(
        top_terms.groupBy("cluster").agg(terms.alias("topic_terms")), "cluster"
    )
