"""Shared helpers for finding reference texts in documents, implemented entirely in Spark SQL.

A search generates candidates as narrow rows, fetches the passages they refer to, and joins the matches back to
the documents. Texts are keyed by content hash, so duplicates share results and ids may be null or non-unique.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    lower,
    md5,
    regexp_extract_all,
    sort_array,
    struct,
)

from catalog_press.llm.carried import wrap_passthrough_columns
from catalog_press.operators.skew import lookup_join

# Matches a run of letters and digits, or a single Chinese or Japanese character, as those scripts don't use spaces.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^぀-鿿]]++|[぀-鿿]"


def tokenize_words(text_col: str) -> Column:
    """Split text into lowercase words, dropping punctuation and whitespace. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(text_col, lit(""))), lit(_WORD_PATTERN), 0)


def build_shingles(words_col: str, shingle_words: int, hashed: bool = False) -> Column:
    """Return all shingles of ``shingle_words`` consecutive words from an array column, in order."""
    word_args = ", ".join(
        f"{words_col}[place + {offset}]" for offset in range(shingle_words)
    )
    shingle_expr = (
        f"xxhash64({word_args})" if hashed else f"concat_ws(' ', {word_args})"
    )
    return expr(
        f"transform({range_array_sql(f'size({words_col}) - {shingle_words - 1}')}, place -> {shingle_expr})"
    )


def range_array_sql(end: str, step: int = 1) -> str:
    """Return SQL for the array 0, ``step``, ... up to ``end`` (exclusive), which is empty unless ``end`` > 0."""
    return f"if({end} > 0, sequence(0, {end} - 1, {step}), array())"


def keyed_words(docs: DataFrame) -> DataFrame:
    return docs.select(
        _text_key().alias("text_key"), tokenize_words("text").alias("words")
    )


def fetch_passages(docs: DataFrame, candidates: DataFrame, slack: Column) -> DataFrame:
    """Add the ``passage`` for each candidate's ``text_key``, ``start`` and ``length``, padded by ``slack`` words.

    ``first`` is the index of the passage's first word. Only texts with at least one candidate are tokenized.
    """
    fields = [name for name in candidates.columns if name != "text_key"]
    candidates_by_text = (
        candidates.distinct()
        .groupBy("text_key")
        .agg(collect_list(struct(*fields)).alias("candidates"))
    )
    texts = lookup_join(
        docs.select(_text_key().alias("text_key"), "text"),
        candidates_by_text,
        ["text_key"],
    )
    tokenized = texts.select(
        "text_key", "candidates", tokenize_words("text").alias("words")
    )
    passage_start = greatest(col("start") - slack, lit(0))
    passage = F.slice(
        "words",
        passage_start + 1,
        greatest(col("start") + col("length") + slack - passage_start, lit(0)),
    )
    exploded = tokenized.select("text_key", "words", inline("candidates"))
    return exploded.select(
        "text_key", *fields, passage_start.alias("first"), passage.alias("passage")
    )


def attach_matches(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Collect ``match`` values by ``text_key`` and join them to the wrapped documents as a sorted ``matches`` array."""
    matches_by_text = matches.groupBy("text_key").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    joined = lookup_join(
        wrap_passthrough_columns(docs, text_key=_text_key()),
        matches_by_text,
        ["text_key"],
        "left",
    )
    return joined.withColumn("matches", coalesce("matches", array()))


def _text_key() -> Column:
    return md5(coalesce("text", lit("")))
