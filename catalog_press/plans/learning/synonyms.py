"""Learn column name synonyms from shared column descriptions.

Each name is compared only with the most common name for its description, so there is one candidate
per name and description, not one per pair of names. A shared description alone is weak evidence, as
placeholders are common and renamed columns keep their old comment. A candidate is accepted if it has
one of these types of evidence:

* ``word``: the names differ by a word substitution seen in several candidates, like ``amt`` and
  ``amount``. The substitution is then applied to all names, including those without a description.
* ``translation``: one name is Chinese and the other is not.
* ``description``: several tables use each name, and hardly any other name has that description.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    posexplode,
    split,
    transform,
    when,
)

from catalog_press.functions.text import HAN_PATTERN, ascii_lower, is_description, terms
from catalog_press.operators.skew import Lookup, lookup_join
from catalog_press.settings import REPORT_DAY
from catalog_press.sources.snapshots import Source, open_snapshots
from catalog_press.sources.workspace import store

_WORD_SEPARATOR = "_"

# Treat a description as a placeholder unless its most common name accounts for this share of its tables.
_MIN_TOP_NAME_SHARE = 0.4
# Treat a description as noise for a name unless it covers this share of the tables that describe that name.
_MIN_DESCRIPTION_SHARE = 0.15
# Minimum number of candidates that must support a word substitution.
_MIN_WORD_CANDIDATES = 2
# Thresholds for description-only matches: the rarer name's table count, and both names' share of the description.
_MIN_TABLES, _MIN_JOINT_SHARE = 5, 0.9


def learn_synonyms(columns: DataFrame) -> DataFrame:
    """Map each lower-cased ``column_name`` to its more common ``synonym``, if any, with ``evidence`` and ``support``.

    Support is the number of candidates with the word substitution, or otherwise of tables sharing the description.
    """
    description_counts = store(_count_name_descriptions(columns)).rows
    candidates = store(
        _find_synonym_candidates(description_counts.filter("description != ''"))
    ).rows
    variants = store(_find_name_variants(description_counts, candidates)).rows

    is_translation = col("name").rlike(HAN_PATTERN) != col("synonym").rlike(HAN_PATTERN)
    is_exclusive = (col("support") >= _MIN_TABLES) & (
        col("joint_share") >= _MIN_JOINT_SHARE
    )
    evidence = when(is_translation, "translation").when(is_exclusive, "description")
    description_matches = candidates.select(
        "name", "synonym", evidence.alias("evidence"), "support"
    ).dropna()

    # The rarer spelling can be the top name for a single description, so word evidence decides the direction.
    reversed_pairs = variants.selectExpr("synonym AS name", "name AS synonym")
    matches = variants.unionByName(
        description_matches.join(reversed_pairs, ["name", "synonym"], "left_anti")
    )
    best = expr(
        "max(struct(evidence = 'word' AS by_word, support, synonym, evidence)) AS best"
    )
    best_matches = matches.groupBy("name").agg(best)
    return best_matches.selectExpr(
        "name AS column_name", "best.synonym", "best.evidence", "best.support"
    )


def column_synonyms(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Map column names to their more common synonyms, for search query expansion."""
    return learn_synonyms(open_snapshots(spark, source).on(day).columns)


def _count_name_descriptions(columns: DataFrame) -> DataFrame:
    """Count distinct ``tables`` per ``name`` and ``description``. Missing descriptions become empty strings."""
    name = ascii_lower(btrim("column_name", lit(" \t\r\n")))
    description = when(
        is_description("column_comment"), array_join(terms("column_comment"), " ")
    ).otherwise("")
    return (
        columns.filter(isnotnull("table_gdid") & (name != ""))
        .groupBy(name.alias("name"), description.alias("description"))
        .agg(count_distinct("table_gdid").alias("tables"))
    )


def _find_synonym_candidates(description_counts: DataFrame) -> DataFrame:
    top_names = (
        description_counts.groupBy("description")
        .agg(
            expr("max(struct(tables, name)) AS leader"),
            F.sum("tables").alias("all_tables"),
        )
        .filter(
            f"leader.tables < all_tables AND leader.tables >= {_MIN_TOP_NAME_SHARE} * all_tables"
        )
    )
    name_totals = description_counts.groupBy("name").agg(
        F.sum("tables").alias("described_tables")
    )
    other_names = lookup_join(description_counts, top_names, ["description"]).filter(
        "name != leader.name"
    )
    return (
        other_names.groupBy("name", col("leader.name").alias("synonym"))
        .agg(
            F.sum("tables").alias("support"),
            expr("sum(tables + leader.tables) / sum(all_tables) AS joint_share"),
        )
        .join(name_totals, "name")
        .filter(f"support >= {_MIN_DESCRIPTION_SHARE} * described_tables")
    )


def _find_name_variants(
    description_counts: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Find names that match another existing name when one word is replaced by its more common equivalent."""
    names = description_counts.select("name").distinct()
    word_positions = store(
        names.select("name", posexplode(_split_name("name")).alias("place", "word"))
    ).rows
    replacements = _learn_word_replacements(
        candidates, Lookup(word_positions.groupBy("word").count(), ["word"])
    )
    position = col("place")
    replacement = col("usual")
    variant_words = transform(
        _split_name("name"),
        lambda word, i: when(i == position, replacement).otherwise(word),
    )
    variants = lookup_join(word_positions, replacements, ["word"]).select(
        "name",
        array_join(variant_words, _WORD_SEPARATOR).alias("synonym"),
        lit("word").alias("evidence"),
        "support",
    )
    return variants.join(
        names.withColumnRenamed("name", "synonym"), "synonym", "left_semi"
    )


def _learn_word_replacements(candidates: DataFrame, word_counts: Lookup) -> DataFrame:
    """Map each ``word`` to its ``usual`` replacement by majority vote of candidates that differ only in that word."""
    tokenized = candidates.select(
        _split_name("name").alias("one"), _split_name("synonym").alias("other")
    )
    word_diffs = tokenized.filter("size(one) = size(other)").selectExpr(
        "filter(arrays_zip(one, other), pair -> pair.one != pair.other) AS pairs"
    )
    substitutions = word_diffs.filter("size(pairs) = 1").select(inline("pairs"))
    for side in ("one", "other"):
        with_counts = word_counts.join(substitutions, on=[side])
        substitutions = with_counts.withColumn(
            side, expr(f"struct(count, {side} AS word)")
        ).drop("count")
    return (
        substitutions.groupBy(
            expr("least(one, other).word AS word"),
            expr("greatest(one, other).word AS usual"),
        )
        .count()
        .groupBy("word")
        .agg(
            max_by("usual", "count").alias("usual"),
            F.max("count").alias("support"),
            F.sum("count").alias("swaps"),
        )
        .filter(f"support >= {_MIN_WORD_CANDIDATES} AND 2 * support > swaps")
    )


def _split_name(col_name: str) -> Column:
    return split(col_name, _WORD_SEPARATOR)
