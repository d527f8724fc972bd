"""Detect license texts and notices in documents without running Python on the executors.

1. Split documents into sliding windows of six shingles and templates into chunks of up to four, so that every
   occurrence of a chunk fits within a single window.
2. Match windows to chunks with MinHash LSH. The banding parameters are derived from the minimum similarity
   between a window and a chunk in a true match, and from the caller's acceptable false negative rate.
3. Use each collision to locate a candidate passage, then verify it by exact shingle containment.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    col,
    collect_set,
    explode,
    floor,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from catalog_press.llm.carried import unwrap_passthrough_columns
from catalog_press.llm.license_notices import NOTICES
from catalog_press.llm.passages import (
    attach_matches,
    fetch_passages,
    keyed_words,
    range_array_sql,
    build_shingles,
    tokenize_words,
)
from catalog_press.operators.skew import lookup_join
from catalog_press.sources.frames import create_small_dataframe
from catalog_press.sources.schemas import TEXT
from catalog_press.sources.workspace import store

_WINDOW = 6
_STRIDE = 3
_PIECE = _WINDOW - _STRIDE + 1
_MINHASH_BUDGET = 96


@dataclass(frozen=True)
class MinHashBands:
    """MinHash LSH parameters: two sets collide if all ``rows`` MinHash values match in any of ``count`` bands."""

    count: int
    rows: int

    @classmethod
    def catching(cls, similarity: float, miss_probability: float) -> MinHashBands:
        """Return the most selective bands that meet ``miss_probability`` at this similarity, in budget if possible."""
        options = [
            cls(
                math.ceil(math.log(miss_probability) / math.log1p(-(similarity**rows))),
                rows,
            )
            for rows in (3, 2, 1)
        ]
        return next(
            (bands for bands in options if bands.count * bands.rows <= _MINHASH_BUDGET),
            options[-1],
        )

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.count

    def with_keys(self, windows: DataFrame) -> DataFrame:
        """Add one LSH ``key`` per band for each window starting at ``position`` in the ``shingles`` array."""
        rng = random.Random(0)
        seeds, salts = (
            [rng.getrandbits(63) for _ in range(count)]
            for count in (self.count, self.rows)
        )
        shingle_exprs = [
            f"shingles[least(position + {offset}, size(shingles) - 1)]"
            for offset in range(_WINDOW)
        ]
        minhashes = [
            least(
                *(
                    F.expr(f"xxhash64({expr} ^ seed ^ {salt}L)")
                    for expr in shingle_exprs
                )
            )
            for salt in salts
        ]
        return windows.withColumn("seed", explode(lit(seeds))).withColumn(
            "key", xxhash64(*minhashes)
        )


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the ``license_notices`` templates as a DataFrame with ``license`` and ``text`` columns."""
    rows = [(name, text) for name, texts in NOTICES.items() for text in texts]
    return create_small_dataframe(spark, rows, license=TEXT, text=TEXT)


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 3,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Add the sorted ``licenses`` detected in each text, and ``license_matches`` with their ``containment`` scores.

    ``templates`` has ``license`` and ``text`` columns and may have several rows per license. A template matches
    when a passage of similar length contains at least a ``threshold`` fraction of its shingles, ignoring case,
    punctuation and layout. Overlapping matches, such as versions of one license, are ranked by containment and
    then template length; exact ties are all reported. The false negative rate is at most ``miss_probability``
    even for a single-shingle template, and much lower for longer ones.

    Null and empty texts have no matches, and long texts are not truncated. Templates with a null license or no
    complete shingle never match, and duplicates are dropped. Results depend only on the text, so ids may be null
    or duplicated. An empty template table yields no matches, and an empty corpus yields no rows.
    """
    tokenized = (
        templates.filter("license IS NOT NULL")
        .select("license", tokenize_words("text").alias("words"))
        .distinct()
    )
    tokenized = tokenized.withColumns(
        {"template": xxhash64("license", "words"), "length": F.size("words")}
    )
    chunks = store(
        _pieces(tokenized, shingle_words), sizes=collect_set(F.size("shingles"))
    )
    min_similarity = min(
        min_jaccard_similarity(size, threshold)
        for size in chunks.measures["sizes"] or [_PIECE]
    )
    bands = MinHashBands.catching(min_similarity, miss_probability)
    lsh_index = bands.with_keys(chunks.rows.withColumn("position", lit(0))).select(
        "key", "template", "offset", "length"
    )

    shingled = keyed_words(docs).select(
        "text_key",
        build_shingles("words", shingle_words, hashed=True).alias("shingles"),
    )
    windows = shingled.selectExpr(
        "*", f"explode({range_array_sql('size(shingles)', _STRIDE)}) AS position"
    )
    collisions = lookup_join(
        bands.with_keys(windows).select("text_key", "position", "key"),
        lsh_index,
        ["key"],
    )
    candidates = collisions.selectExpr(
        "text_key", "template", "position - offset AS start", "length"
    )

    padding = (ceil(col("length") * (1 - threshold)) + _WINDOW).cast("int")
    scored = _with_containment(
        fetch_passages(docs, candidates, padding), tokenized, shingle_words
    )
    matches = _resolve_overlapping_matches(
        scored.filter(col("containment") >= threshold).distinct()
    )
    best_matches = matches.groupBy("text_key", "license").agg(
        F.max(struct("license", "containment")).alias("match")
    )
    output_columns = {
        "licenses": col("matches.license"),
        "license_matches": col("matches"),
    }
    return unwrap_passthrough_columns(
        attach_matches(docs, best_matches).withColumns(output_columns), *output_columns
    )


def min_jaccard_similarity(chunk_size: int, threshold: float) -> float:
    """Return the minimum chunk-window similarity at ``threshold`` containment. Every match has such a chunk."""
    min_overlap = max(math.ceil(threshold * chunk_size), 1)
    return min_overlap / (_WINDOW + chunk_size - min_overlap)


def _pieces(templates: DataFrame, shingle_words: int) -> DataFrame:
    """Split each template into evenly sized chunks of at most ``_PIECE`` shingles."""
    hashes = build_shingles("words", shingle_words, hashed=True)
    shingles = templates.select(
        "template", "length", posexplode(hashes).alias("offset", "shingle")
    )
    num_shingles = col("length") - (shingle_words - 1)
    chunk_index = floor(
        col("offset") * ceil(num_shingles / _PIECE) / num_shingles
    ).alias("piece")
    chunks = shingles.groupBy("template", "length", chunk_index)
    return chunks.agg(
        F.min("offset").alias("offset"), collect_set("shingle").alias("shingles")
    )


def _with_containment(
    passages: DataFrame, templates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute each passage's ``containment`` and the text positions (``places``) of its matching shingles."""
    template_shingles = templates.select(
        "template",
        "license",
        array_distinct(build_shingles("words", shingle_words)).alias("wanted"),
    )
    pairs = lookup_join(
        passages.withColumn("passage", build_shingles("passage", shingle_words)),
        template_shingles,
        ["template"],
    )
    return pairs.selectExpr(
        "text_key",
        "license",
        "length",
        "size(array_intersect(wanted, passage)) / size(wanted) AS containment",
        "array_compact(transform(passage, (own, at) -> if(array_contains(wanted, own), first + at, NULL))) AS places",
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the matches that rank highest at more than half of their positions."""
    positions = matches.select(
        "*", xxhash64("places").alias("passage"), explode("places").alias("place")
    )
    rank_key = struct("containment", "length")
    is_best = rank_key == F.max(rank_key).over(Window.partitionBy("text_key", "place"))
    flagged = positions.drop("places").withColumn("is_best", is_best.cast("int"))
    win_rates = flagged.groupBy("text_key", "license", "containment", "passage").agg(
        avg("is_best").alias("won")
    )
    return win_rates.filter("won > 0.5")
