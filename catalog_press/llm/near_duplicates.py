"""Near-duplicate detection using an exact Jaccard similarity join on word shingles with grouped prefix filtering.

When shingles are sorted by ascending frequency, two similar sets must share one of their first few, the *prefix*.
Sets with the same prefix and size pass the same filters, so they are filtered as one *group* and expanded only
for verification (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

1. Count shingles across the corpus and prune documents that share no prefix shingle, which removes most of
   them. Deduplicate the rest into distinct sets and group those sets.
2. For each group, choose a *pivot*, the most representative set that shares a prefix shingle with it, and verify
   its members against that pivot. This connects most of a near-duplicate cluster in linear time.
3. Partition each pivot's sets into *blocks* of bounded size. Apply prefix, length and positional filters between
   groups and blocks, skipping pairs connected in step 2. Each remaining block pair becomes one task that filters
   its group pairs and verifies their members.

A document pair is materialised as a row only if its link adds a new connection.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from catalog_press.llm.block_join import LINK_SCHEMA, join_blocks
from catalog_press.llm.carried import (
    unwrap_passthrough_columns,
    wrap_passthrough_columns,
)
from catalog_press.llm.runtime import materialize_result
from catalog_press.llm.shingle_sets import build_shingle_profiles
from catalog_press.operators.graph import connected_components
from catalog_press.operators.skew import HotKeys, Lookup, lookup_join
from catalog_press.sources.frames import union_all
from catalog_press.sources.workspace import store

# Shingles per block. Bounds the memory usage and runtime of a task that joins two blocks.
BLOCK_SHINGLES_CONF = "spark.catalogPress.blockShingles"

_DEFAULT_BLOCK_SHINGLES = 500_000
_SHINGLES_PER_ROW = 200
_MIN_PROGRESS = 0.1
_GROUP_FIELDS = ("size", "unshared", "prefix")
_PIVOT_GROUP_KEYS = ("pivot", "is_linked")


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    Each document is represented as a set of 64-bit hashed shingles of ``shingle_words`` words, split on ASCII
    whitespace with A-Z lowercased; a shorter text forms one shingle. Documents are linked if their Jaccard
    similarity is at least ``threshold``. A component's id is its smallest ``doc_id``.

    ``count_links`` adds ``n_links``, each document's exact neighbour count. This requires verifying every pair in
    a near-duplicate cluster, whereas finding components only requires enough links to connect it.

    Null and blank texts are never linked, and long texts are not truncated. Each row is a separate document, so
    repeated rows count as duplicates. Null ids are ignored when choosing a component id. Use ``text_hash`` and
    ``component_key`` where ids are ambiguous. Other columns are ignored; empty input yields no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)

    def compute_components() -> DataFrame:
        profiles = store(
            build_shingle_profiles(docs, shingle_words, min_similarity)
        ).rows
        sets = store(_distinct_candidate_sets(profiles)).rows
        assigned = _assign_pivots(sets, min_similarity)
        pivot_links = assigned.filter("is_linked AND set_id != pivot").select(
            "set_id", "pivot", lit(0)
        )
        if count_links:
            assigned = assigned.withColumn("is_linked", lit(False))
        links = store(
            _verify_blocks(assigned, min_similarity, count_links).union(pivot_links)
        ).rows
        if count_links:
            return _assign_component_ids(
                _with_link_counts(profiles, links), links, "n_links"
            )
        return _assign_component_ids(profiles, links)

    return materialize_result(docs.sparkSession, compute_components).rows


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component of ``near_duplicate_components``, preserving all columns.

    Keeps the row with the smallest ``doc_id``, sorting nulls last and breaking ties by text hash. Identical rows
    are deduplicated. Rows with null or blank text are always kept.
    """
    components = near_duplicate_components(docs, shingle_words, threshold).filter(
        "component_size > 1"
    )
    join_keys = ["has_id", "id", "text_hash"]
    members = components.select(
        *_row_key(col("text_hash")).values(), "component_key"
    ).toDF(*join_keys, "component_key")
    members = members.groupBy(*join_keys, "component_key").count()
    canonical_key = F.min(struct(~col("has_id"), "id", "text_hash")).alias("first")
    members = lookup_join(
        members, members.groupBy("component_key").agg(canonical_key), ["component_key"]
    )
    is_canonical = col("first") == struct(~col("has_id"), "id", "text_hash")
    duplicates = Lookup(
        members.filter(~is_canonical | (col("count") > 1)).select(
            *join_keys, is_canonical.alias("once")
        ),
        join_keys,
    )

    flagged = duplicates.join(
        wrap_passthrough_columns(docs, **_row_key(xxhash64("text"))), "left"
    )
    deduplicated = flagged.filter("once IS NULL")
    if not duplicates.rows.filter("once").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("once").dropDuplicates(join_keys)
        )
    return unwrap_passthrough_columns(deduplicated)


def _row_key(text_hash: Column) -> dict[str, Column]:
    return {
        "has_id": col("doc_id").isNotNull(),
        "id": zeroifnull("doc_id").cast("long"),
        "text_hash": text_hash,
    }


def _distinct_candidate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct set that shares a prefix shingle with another set."""
    fields = ("group_id", *_GROUP_FIELDS, "shingles", "reach")
    sets = profiles.filter("set_id IS NOT NULL").groupBy("set_id")
    return (
        sets.agg(count("*").alias("copies"), *_any_value_aggs(*fields))
        .filter("reach > copies")
        .drop("reach")
    )


def _assign_pivots(sets: DataFrame, least: Fraction) -> DataFrame:
    """Assign each set a pivot. If a pivot's unlinked sets exceed one block, choose new pivots among them."""
    finalised, previous_count = [], math.inf
    while True:
        assigned = store(_with_pivot_links(sets, least)).rows
        skewed_pivots = Lookup(
            _find_skewed_pivots(assigned).filter("NOT is_linked").drop("parts"),
            _PIVOT_GROUP_KEYS,
        )
        if not skewed_pivots.count:
            return union_all([*finalised, assigned])
        unlinked = store(
            skewed_pivots.join(assigned, "left_semi").drop(*_PIVOT_GROUP_KEYS)
        )
        if unlinked.count > (1 - _MIN_PROGRESS) * previous_count:
            return union_all([*finalised, assigned])
        finalised.append(skewed_pivots.join(assigned, "left_anti"))
        sets = unlinked.rows
        previous_count = unlinked.count


def _with_pivot_links(sets: DataFrame, least: Fraction) -> DataFrame:
    """Add each set's ``pivot`` and whether it ``is_linked`` to it. Representative sets have the smallest ids."""
    groups = sets.groupBy("group_id").agg(
        F.min("set_id").alias("leader"), *_any_value_aggs("prefix")
    )
    postings = store(groups).rows.select(
        "group_id", "leader", explode("prefix").alias("shingle")
    )
    shingle_pivots = postings.groupBy("shingle").agg(F.min("leader").alias("pivot"))
    candidates = HotKeys.find(postings, ["shingle"]).join(
        postings.drop("leader"), shingle_pivots, salt="xxhash64(group_id)"
    )
    group_pivots = Lookup(
        candidates.groupBy("group_id").agg(F.min("pivot").alias("pivot")), ["group_id"]
    )

    pivots = sets.selectExpr(
        "set_id AS pivot", "size AS pivot_size", "shingles AS pivot_shingles"
    )
    pivots = pivots.join(
        group_pivots.rows.select("pivot").distinct(), "pivot", "left_semi"
    )
    members = group_pivots.join(sets)
    pairs = HotKeys.find(members, ["pivot"]).join(
        members, pivots.hint("merge"), salt="xxhash64(set_id)"
    )
    overlap = size(array_intersect("shingles", "pivot_shingles")).cast("long")
    scaled_min_overlap = (col("size") + col("pivot_size")) * least.numerator
    is_linked = overlap * (least.numerator + least.denominator) >= scaled_min_overlap
    return pairs.select(
        *sets.columns, "pivot", (is_linked | expr("set_id = pivot")).alias("is_linked")
    )


def _find_skewed_pivots(placed: DataFrame) -> DataFrame:
    """Return pivots whose linked or unlinked sets need multiple blocks, with the block count in ``parts``."""
    max_shingles = int(
        placed.sparkSession.conf.get(BLOCK_SHINGLES_CONF, str(_DEFAULT_BLOCK_SHINGLES))
    )
    num_blocks = ceil(F.sum(col("size") + _SHINGLES_PER_ROW) / max_shingles)
    return (
        placed.groupBy(*_PIVOT_GROUP_KEYS)
        .agg(num_blocks.alias("parts"))
        .filter("parts > 1")
    )


def _assign_blocks(placed: DataFrame) -> DataFrame:
    """Add a ``block`` id and a ``label`` shared only by sets already known to be connected."""
    salt = pmod(xxhash64("set_id"), coalesce("parts", lit(1)))
    block_columns = {
        "block": xxhash64(*_PIVOT_GROUP_KEYS, salt),
        "label": when(col("is_linked"), col("pivot")),
    }
    return lookup_join(
        placed, _find_skewed_pivots(placed), _PIVOT_GROUP_KEYS, "left"
    ).withColumns(block_columns)


def _verify_blocks(placed: DataFrame, least: Fraction, count_links: bool) -> DataFrame:
    """Return links that connect all similar sets with different labels."""
    sets = _assign_blocks(placed)
    groups = sets.groupBy("group_id", "block", "label").agg(
        count("*").alias("members"), *_any_value_aggs(*_GROUP_FIELDS)
    )
    postings = store(groups).rows.select(
        "*", posexplode("prefix").alias("position", "shingle")
    )
    # Positional filter: if this is the first shared shingle, only shingles from this position on can overlap.
    max_overlap = col("size") - col("unshared") - col("position")
    max_candidate_size = floor(
        max_overlap * (least.numerator + least.denominator) / least.numerator
    ) - col("size")
    postings = postings.withColumn("largest_partner", max_candidate_size).drop(
        "prefix", "unshared", "position"
    )

    block_postings = postings.groupBy(
        "shingle", col("block").alias("other"), col("label").alias("other_label")
    ).agg(
        F.min("size").alias("other_size"),
        F.max("largest_partner").alias("other_largest_partner"),
        F.sum("members").alias("other_members"),
    )
    candidates = (
        HotKeys.find(postings, ["shingle"])
        .join(postings, block_postings, salt="xxhash64(group_id, block)")
        .filter(
            "coalesce(label != other_label, true) AND (block != other OR other_members > 1)"
        )
        .filter("other_size <= largest_partner AND size <= other_largest_partner")
    )
    group_block_pairs = candidates.select("group_id", "block", "other").distinct()
    members = sets.join(group_block_pairs, ["group_id", "block"]).select(
        F.least("block", "other").alias("first_block"),
        greatest("block", "other").alias("second_block"),
        coalesce("label", "set_id").alias("node"),
        *("block", "group_id", *_GROUP_FIELDS, "shingles", "copies"),
    )
    verify = partial(join_blocks, least=least, count_links=count_links)
    return members.groupBy("first_block", "second_block").applyInArrow(
        lambda table: verify(table), LINK_SCHEMA
    )


def _with_link_counts(profiles: DataFrame, links: DataFrame) -> DataFrame:
    same_set_counts = profiles.filter("set_id IS NOT NULL").select(
        "set_id", lit(1).alias("partners")
    )
    partial_counts = same_set_counts.union(links.select("src", "partners"))
    link_counts = partial_counts.groupBy("set_id").agg(
        (F.sum("partners") - 1).alias("n_links")
    )
    return lookup_join(profiles, link_counts, ["set_id"], "left").fillna({"n_links": 0})


def _assign_component_ids(
    profiles: DataFrame, links: DataFrame, *more: str
) -> DataFrame:
    # Contract each set into its most representative neighbour. This collapses stars in one pass, leaving few links.
    endpoints = links.selectExpr(
        "explode(array(src, dst)) AS set_id", "least(src, dst) AS hub"
    )
    hubs = Lookup(
        endpoints.groupBy("set_id").agg(F.min("hub").alias("hub")), ["set_id"]
    )
    hub_links = hubs.join(links, on=["src"]).selectExpr("hub AS src", "dst")
    hub_links = hubs.join(hub_links, on=["dst"]).selectExpr("src", "hub AS dst")
    hub_components = Lookup(connected_components(hub_links), ["node"])

    docs = hubs.join(
        profiles.select("doc_id", "text_hash", "size", "set_id", *more), "left"
    )
    docs = hub_components.join(docs, "left", on=["hub"])
    docs = docs.withColumn("component_key", coalesce("component", "hub", "set_id"))
    components = docs.filter("component_key IS NOT NULL").groupBy("component_key")
    component_stats = components.agg(
        F.min("doc_id").alias("first_id"), count("*").alias("documents")
    ).filter("documents > 1")
    return lookup_join(docs, component_stats, ["component_key"], "left").selectExpr(
        "doc_id",
        "text_hash",
        "size AS n_shingles",
        "coalesce(first_id, doc_id) AS component_id",
        "coalesce(documents, 1) AS component_size",
        "if(documents > 1, component_key, NULL) AS component_key",
        *more,
    )


def _any_value_aggs(*fields: str) -> list[Column]:
    """Build first-non-null aggregates for fields whose non-null values are constant within a group."""
    return [first(field, ignorenulls=True).alias(field) for field in fields]
