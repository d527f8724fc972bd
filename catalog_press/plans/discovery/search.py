"""Full-text search over the names and descriptions of one day's resources, in English or Chinese."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    log1p,
    posexplode,
    row_number,
    size,
    sort_array,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from catalog_press.functions.text import terms
from catalog_press.operators.skew import lookup_join
from catalog_press.settings import REPORT_DAY
from catalog_press.sinks.day_table import DayTable
from catalog_press.sources.frames import create_small_dataframe
from catalog_press.sources.schemas import BIGINT, INT, TEXT, schema_of
from catalog_press.sources.snapshots import (
    Snapshots,
    Source,
    open_snapshots,
    with_run_day,
)
from catalog_press.sources.workspace import releasing_intermediates, store

_POSTING_FIELDS = dict(
    term=TEXT,
    resource_type=TEXT,
    gdid=TEXT,
    name_hits=BIGINT,
    comment_hits=BIGINT,
    resource_count=BIGINT,
)
# Additional BM25 inputs: the document length in terms, and the day's corpus size and mean document length.
_STATISTICS_FIELDS = dict(length=INT, all_resources=BIGINT, mean_length=DoubleType())
SEARCH_INDEX_SCHEMA = schema_of(**_POSTING_FIELDS, **_STATISTICS_FIELDS, p_day=TEXT)

DEFAULT_QUERIES = ("parcel route", "refund amount", "Member PHONE", "发票金额")

# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_K1, _B = 1.2, 0.75

_RESOURCE_KEY = ["resource_type", "gdid"]


def tokenize_resources(snapshots: Snapshots) -> DataFrame:
    """Tokenize each resource's max name and max comment into ``terms``, and the name alone into ``name_terms``."""
    texts = snapshots.pooled(
        lambda kind, rows: rows.selectExpr(
            "gdid", f"{kind.name_field} AS name", f"{kind.comment_field} AS comment"
        )
    )
    resources = texts.filter("gdid IS NOT NULL").groupBy("gdid", "resource_type")
    tokenized = resources.agg(
        terms(F.max("name")).alias("name_terms"),
        terms(F.max("comment")).alias("comment_terms"),
    )
    return tokenized.select(
        *_RESOURCE_KEY,
        "name_terms",
        concat("name_terms", "comment_terms").alias("terms"),
    )


def build_inverted_index(snapshots: Snapshots, keep: Sequence[str] = ()) -> DataFrame:
    """Return one posting per term and resource, with name and comment term frequencies and the document frequency."""
    derived_columns = {"terms": sort_array("terms"), "length": size("terms")}
    resources = _with_corpus_statistics(
        tokenize_resources(snapshots).withColumns(derived_columns)
    )
    doc_frequencies = (
        resources.select(explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )

    # Terms are sorted, so run lengths within each row give the term frequencies without aggregating the postings.
    run_boundaries_sql = "filter(sequence(0, size(terms)), i -> get(terms, i) IS DISTINCT FROM get(terms, i - 1))"
    postings = (
        resources.withColumn("edges", expr(run_boundaries_sql))
        .select(
            "*",
            posexplode(expr("slice(edges, 2, size(edges))")).alias("run_no", "run_end"),
        )
        .withColumn("term", expr("terms[run_end - 1]"))
        .withColumn("name_hits", _count_term_occurrences("name_terms").cast("bigint"))
        .selectExpr(
            "term",
            *_RESOURCE_KEY,
            "name_hits",
            "run_end - edges[run_no] - name_hits AS comment_hits",
            *keep,
        )
    )
    return lookup_join(
        postings, doc_frequencies.withColumnRenamed("count", "resource_count"), ["term"]
    )


def search_snapshots(
    snapshots: Snapshots, searches: Sequence[str], top: int
) -> DataFrame:
    """Return the ``top`` resources per query by BM25 over name and comment, breaking ties by type and id."""
    resources = tokenize_resources(snapshots)
    queries, query_terms = _tokenize_queries(resources.sparkSession, searches)

    matched_terms = sort_array(F.filter("terms", lambda term: term.isin(query_terms)))
    documents = resources.select(
        *_RESOURCE_KEY, size("terms").alias("length"), matched_terms.alias("hits")
    )
    # Unmatched resources only contribute to corpus statistics, so their ids need not be materialized.
    corpus = _with_corpus_statistics(
        documents.withColumn("gdid", expr("if(size(hits) > 0, gdid, NULL)"))
    )
    postings = corpus.withColumn("term", explode(array_distinct("hits")))
    doc_frequencies = postings.groupBy("term").agg(count("*").alias("resource_count"))
    return _rank_by_bm25(
        postings.withColumn("frequency", _count_term_occurrences("hits")),
        queries.join(doc_frequencies, "term"),
        top,
    )


def query_search_index(
    index: DataFrame, searches: Sequence[str], top: int
) -> DataFrame:
    """Return the ``top`` BM25 matches per query from one day's index, reading only the query terms' postings."""
    queries, query_terms = _tokenize_queries(index.sparkSession, searches)
    postings = index.filter(col("term").isin(query_terms))
    return _rank_by_bm25(
        postings.withColumn("frequency", expr("name_hits + comment_hits")), queries, top
    )


@releasing_intermediates()
def search_index(
    spark: SparkSession,
    source: Source,
    day: str = REPORT_DAY,
    target: DayTable | None = None,
) -> DataFrame:
    """Write the day's inverted index, overwriting any existing partition for that day."""
    target = target or DayTable.trial(spark, "search_index", SEARCH_INDEX_SCHEMA)
    target.publish(
        with_run_day(
            build_inverted_index(
                open_snapshots(spark, source).on(day), keep=list(_STATISTICS_FIELDS)
            ),
            day,
        ),
        day,
    )
    return target.read([day]).select(*_POSTING_FIELDS)


def keyword_search(
    spark: SparkSession,
    source: Source,
    day: str = REPORT_DAY,
    searches: Sequence[str] = DEFAULT_QUERIES,
    top: int = 20,
) -> DataFrame:
    """Return the most relevant databases, tables and columns for each query in a batch."""
    return search_snapshots(open_snapshots(spark, source).on(day), searches, top)


def _count_term_occurrences(array_column: str) -> Column:
    return expr(f"size({array_column}) - size(array_remove({array_column}, term))")


def _with_corpus_statistics(resources: DataFrame) -> DataFrame:
    """Materialize ``resources`` and add the total row count and mean ``length`` as columns."""
    materialized = store(resources, mean_length=zeroifnull(avg("length")))
    stats = {"all_resources": materialized.count, **materialized.measures}
    return materialized.rows.withColumns(
        {
            name: lit(value).cast(_STATISTICS_FIELDS[name])
            for name, value in stats.items()
        }
    )


def _tokenize_queries(
    spark: SparkSession, searches: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    query_texts = create_small_dataframe(
        spark, [(text,) for text in set(searches)], search_text=TEXT
    )
    queries = query_texts.withColumn(
        "term", explode(array_distinct(terms("search_text")))
    )
    return queries, sorted({row.term for row in queries.collect()})


def _rank_by_bm25(postings: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    idf = log1p(
        (col("all_resources") - col("resource_count") + 0.5)
        / (col("resource_count") + 0.5)
    )
    tf = col("frequency")
    relative_length = col("length") / col("mean_length")
    term_score = idf * (_K1 + 1) * tf / (tf + _K1 * (1 - _B + _B * relative_length))
    # Safe to broadcast: there is one row per query and term, regardless of catalog size.
    matches = postings.join(broadcast(queries), "term")
    scores = matches.groupBy("search_text", *_RESOURCE_KEY).agg(
        F.sum(term_score).alias("score")
    )
    # Round so floating-point error doesn't break ties. Spark also applies the per-query limit before the shuffle.
    rank_window = Window.partitionBy("search_text").orderBy(
        F.round("score", 9).desc(), *_RESOURCE_KEY
    )
    ranked = scores.select(
        "search_text",
        row_number().over(rank_window).alias("hit_no"),
        *_RESOURCE_KEY,
        "score",
    )
    return ranked.filter(col("hit_no") <= top)
