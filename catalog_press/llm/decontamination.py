"""Detect documents contaminated with benchmark items, without running Python on the executors.

1. Cover each item with windows of the largest size that fits. Add anchor windows: shingles whose combined weight
   is high enough that no passage can reach the threshold without containing one of them.
2. Compute a SimHash fingerprint for every window of those sizes in every document.
3. Find all window pairs within a Hamming radius using a multi-index join on bit blocks.
4. Derive the item's candidate position in the document from each pair. If the document contains at least one of
   the item's anchors, compute the exact similarity of every passage around that position.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    length,
    lit,
    max_by,
    md5,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    xxhash64,
)

from catalog_press.llm.carried import unwrap_passthrough_columns
from catalog_press.llm.passages import (
    attach_matches,
    fetch_passages,
    keyed_words,
    build_shingles,
    tokenize_words,
)
from catalog_press.llm.simhash import (
    WINDOW_SIZES,
    index_keys,
    keys_per_fingerprint,
    probe_keys,
    window_fingerprints,
)
from catalog_press.operators.skew import Lookup, lookup_join
from catalog_press.sources.frames import union_all
from catalog_press.sources.workspace import store

# Floating-point sums of weights depend on summation order, so err on the side of one extra anchor.
_ROUNDING_TOLERANCE = 1e-9


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = 7,
    shingle_words: int = 5,
    threshold: float = 0.8,
    keys_per_pass: int = 1_800_000,
) -> DataFrame:
    """Add ``contaminated`` and ``benchmark_matches`` (``item_id``, ``similarity`` and ``start`` per matched item).

    ``benchmark`` has ``item_id`` and ``text`` columns. Similarity is the weighted fraction of an item's shingles
    found in a passage of about the same length. Each shingle is weighted by the inverse of the number of distinct
    items containing it, which downweights boilerplate such as a question's opening. Case, punctuation and layout
    are ignored. A passage may exceed the item by ``1 - threshold`` of its length at either end. Every passage that
    meets the threshold contains an unmodified anchor, so it is found regardless of truncation, edits or ``radius``.
    ``start`` is a word offset.

    The index has about 20 keys per item word, or 1/17 of that at a radius of 3. An index larger than
    ``keys_per_pass`` is split into shards small enough to broadcast, and the corpus is scanned once per shard. This
    gives the same result and is far cheaper than shuffling several rows for every word in the corpus.

    Null and empty texts are never flagged, and long texts are searched in full. Items shorter than one shingle never
    match. Results depend only on the text, so IDs may be null or duplicated on either side. Similarity ties go to the
    earliest passage. An empty benchmark flags no documents, and an empty corpus returns no rows.
    """
    word_count = F.size("words")
    window_size = array_max(
        F.filter(lit(list(WINDOW_SIZES)), lambda size: size <= word_count)
    )
    items = (
        benchmark.select("item_id", tokenize_words("text").alias("words"))
        .filter(word_count >= shingle_words)
        .distinct()
    )
    items = items.withColumns(
        {
            "item": md5(array_join("words", " ")),
            "length": word_count,
            "item_size": window_size,
        }
    )
    stored_items = store(items, sizes=collect_set("item_size"))
    window_sizes = sorted({*stored_items.measures["sizes"], shingle_words})
    distinct_items = stored_items.rows.drop("item_id").dropDuplicates(["item"])
    shingles = store(_build_weighted_shingles(distinct_items, shingle_words)).rows
    windows = _build_item_windows(distinct_items, window_sizes).unionByName(
        _select_anchor_windows(shingles, shingle_words, threshold)
    )

    # Keep only keys and fingerprints in the index so as many items as possible fit in one broadcast.
    item_windows = Lookup(windows, ["window_size", "item_fingerprint"])
    fingerprints = item_windows.rows.selectExpr(
        "window_size", "item_fingerprint AS fingerprint"
    ).distinct()
    num_passes = max(
        math.ceil(item_windows.count * keys_per_fingerprint(radius) / keys_per_pass), 1
    )
    shards = (
        fingerprints.filter(pmod(xxhash64("fingerprint"), lit(num_passes)) == i)
        for i in range(num_passes)
    )
    probes = probe_keys(window_fingerprints(keyed_words(docs), window_sizes))
    candidates = union_all(
        store(_find_candidates(probes, shard, item_windows, radius)).rows
        for shard in shards
    )

    anchored_pairs = candidates.filter("anchored").select("text_key", "item").distinct()
    anchored_candidates = lookup_join(
        candidates.drop("anchored"), anchored_pairs, ["text_key", "item"], "left_semi"
    )
    span = col("length") + 2 * ceil(col("length") * (1 - threshold)).cast("int")
    passages = fetch_passages(docs, anchored_candidates, slack=span).withColumn(
        "span", span
    )
    matches = _with_similarity(passages, shingles, shingle_words).filter(
        col("similarity") >= threshold
    )
    matches_with_ids = lookup_join(
        matches, stored_items.rows.select("item", "item_id"), ["item"]
    )
    best_match = max_by(
        struct("item_id", "similarity", "start"), struct("similarity", -col("start"))
    )
    annotated = attach_matches(
        docs,
        matches_with_ids.groupBy("text_key", "item_id").agg(best_match.alias("match")),
    )
    output_cols = {
        "contaminated": F.size("matches") > 0,
        "benchmark_matches": col("matches"),
    }
    return unwrap_passthrough_columns(annotated.withColumns(output_cols), *output_cols)


def _build_weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's distinct shingles with their first ``item_position`` and inverse-frequency ``weight``."""
    exploded = items.select(
        "item",
        "length",
        posexplode(build_shingles("words", shingle_words)).alias("place", "shingle"),
    )
    shingles = exploded.groupBy("item", "length", "shingle").agg(
        F.min("place").alias("item_position")
    )
    weights = shingles.groupBy("shingle").agg((1 / count("*")).alias("weight"))
    return lookup_join(shingles, weights, ["shingle"])


def _build_item_windows(items: DataFrame, window_sizes: list[int]) -> DataFrame:
    """Build windows that cover each item from start to end with about 75% overlap."""
    windows = window_fingerprints(items, window_sizes).filter("window_size = item_size")
    covering_windows = windows.filter(
        "position % (window_size DIV 4 + 1) = 0 OR position + window_size = length"
    )
    window_exprs = (
        "position AS item_position",
        "fingerprint AS item_fingerprint",
        "false AS is_anchor",
    )
    return covering_windows.selectExpr("window_size", "item", "length", *window_exprs)


def _select_anchor_windows(
    shingles: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Select enough of each item's highest-weight shingles that the rest together cannot reach the threshold."""
    by_item = Window.partitionBy("item")
    # Break weight ties in favour of longer shingles, which have fewer stop words.
    by_weight_asc = by_item.orderBy("weight", length("shingle"), "shingle")
    cumulative_share = F.sum("weight").over(by_weight_asc) / F.sum("weight").over(
        by_item
    )
    anchors = shingles.withColumn("share", cumulative_share).filter(
        col("share") >= threshold - _ROUNDING_TOLERANCE
    )
    tokenized = anchors.select(
        "item", "length", "item_position", split("shingle", " ").alias("words")
    )
    window_exprs = (
        "item_position",
        "fingerprint AS item_fingerprint",
        "true AS is_anchor",
    )
    return window_fingerprints(tokenized, [shingle_words]).selectExpr(
        "window_size", "item", "length", *window_exprs
    )


def _find_candidates(
    probes: DataFrame, fingerprints: DataFrame, item_windows: Lookup, radius: int
) -> DataFrame:
    """Return a candidate item ``start`` for each text window within the Hamming radius of an indexed fingerprint."""
    index = index_keys(fingerprints, radius).selectExpr(
        "key", "fingerprint AS item_fingerprint"
    )
    pairs = lookup_join(probes, index, ["key"])
    within_radius = item_windows.join(
        pairs.filter(expr("bit_count(fingerprint ^ item_fingerprint)") <= radius)
    )
    anchored_expr = "is_anchor AND fingerprint = item_fingerprint AS anchored"
    return within_radius.selectExpr(
        "text_key", "item", "position - item_position AS start", "length", anchored_expr
    )


def _with_similarity(
    passages: DataFrame, shingles: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``similarity`` for each passage of ``span`` words that has one of the item's shingles at ``start``."""
    weighted = shingles.groupBy("item").agg(
        sort_array(collect_list(struct("shingle", "weight"))).alias("each")
    )
    weighted = weighted.selectExpr(
        "item", "each.shingle AS shingles", "each.weight AS weights"
    )
    pairs = lookup_join(
        passages.withColumn("passage", build_shingles("passage", shingle_words)),
        weighted,
        ["item"],
    )

    encoded = pairs.withColumn(
        "numbers", expr("transform(passage, own -> int(array_position(shingles, own)))")
    )
    starts = encoded.select("*", posexplode("numbers").alias("place", "number")).filter(
        "number > 0"
    )
    matched_indices = f"sort_array(array_distinct(array_remove(slice(numbers, place + 1, span - {shingle_words - 1}), 0)))"
    matched_weight = (
        f"aggregate({matched_indices}, 0D, (sum, each) -> sum + weights[each - 1])"
    )
    total_weight = "aggregate(weights, 0D, (sum, each) -> sum + each)"
    return starts.selectExpr(
        "text_key",
        "item",
        "bigint(first + place) AS start",
        f"{matched_weight} / {total_weight} AS similarity",
    )
