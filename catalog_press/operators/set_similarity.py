"""Exact set similarity self-join on a Jaccard threshold, without an all-pairs comparison.

Four techniques keep the cost proportional to the input and output sizes:

* Deduplication: identical sets are collapsed into a single representative.
* Hash partitioning: large sets are split into slices of a few dozen elements. If two sets meet the
  threshold, so does at least one pair of their corresponding slices. No task ever holds a large set.
* Prefix filtering: with elements sorted by ascending frequency, the first three shared by two similar
  slices fall within a short prefix of each. Only slices sharing such a triple are compared (as
  generalised by Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
* Bitmap filtering: each slice has a 64-bit mask of its elements. The Hamming distance between two masks
  is a lower bound on the number of differing elements, which prunes most candidates inside the join,
  before they are shuffled.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from catalog_press import settings
from catalog_press.functions.fingerprints import set_fingerprint
from catalog_press.operators.graph import connected_components
from catalog_press.operators.skew import HotKeys, Lookup, lookup_join
from catalog_press.sources.workspace import store

_SLICE_SIZE = 32
_PIVOTS = 3


class SetSimilarityIndex:
    """A similarity index over non-null ``set_id`` and ``element`` rows. Sets smaller than ``min_size`` are excluded."""

    def __init__(self, elements: DataFrame, threshold: Fraction, min_size: int = 1):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must lie above 0 and at most at 1, not at {threshold}"
            )
        self._threshold = threshold
        # Minimum overlap of two similar sets, as a fraction of the sum of their sizes.
        self._least_overlap = threshold / (1 + threshold)
        # In a self-join, a task's cost is quadratic in its row count.
        self._rows_per_task = math.isqrt(
            settings.get_hot_key_rows(elements.sparkSession)
        )

        elements = store(elements.select("set_id", "element").distinct()).rows
        sets = elements.groupBy("set_id").agg(
            count("*").alias("size"), set_fingerprint("element").alias("content")
        )
        sets = store(
            sets.filter(col("size") >= min_size).withColumn(
                "number", monotonically_increasing_id()
            )
        ).rows
        representative_ids = sets.groupBy("content").agg(
            F.min("number").alias("set_no")
        )
        self._members = store(
            lookup_join(sets, representative_ids, ["content"]).drop("content")
        ).rows

        frequencies = (
            elements.groupBy("element")
            .agg(count("*").alias("frequency"))
            .filter("frequency > 1")
        )
        with_frequencies = lookup_join(elements, frequencies, ["element"], "left")
        representatives = self._members.filter("number = set_no").select(
            "set_id", "set_no", "size"
        )
        representative_elements = HotKeys.find(elements, ["set_id"]).join(
            with_frequencies, representatives
        )
        self._slices = store(self._cut_into_slices(representative_elements)).rows

    def pairs(self) -> DataFrame:
        """Return each similar pair once (``left_id < right_id``), with its ``shared`` count and ``similarity``."""
        signatures = self._signatures()
        edges = self._verified(self._bucket_mates(signatures, signatures))
        duplicate_edges = self._members.filter("number != set_no").selectExpr(
            "set_no AS src", "set_no AS dst", "size AS shared", "1D AS similarity"
        )
        pairs = edges.unionByName(duplicate_edges.distinct())

        hot_sets = HotKeys.find(self._members, ["set_no"], self._rows_per_task)
        for side in ("src", "dst"):
            members = self._members.selectExpr("set_no", f"set_id AS {side}_id")
            pairs = hot_sets.join(
                members,
                pairs.withColumn("set_no", col(side)),
                salt=f"xxhash64({side}_id)",
            )
        return pairs.filter("src != dst OR src_id < dst_id").selectExpr(
            "least(src_id, dst_id) AS left_id",
            "greatest(src_id, dst_id) AS right_id",
            "shared",
            "similarity",
        )

    def families(self) -> DataFrame:
        """Label each ``set_id`` with a ``family``, its connected component in the similarity graph.

        A hot bucket usually holds one large family, with far more pairs than are needed to connect it.
        Its sets are first compared with only a few pivots. Only those left outside the bucket's largest
        family are then compared with all the others, so no edge that affects connectivity is missed.
        """
        signatures = self._signatures()
        hot_buckets = HotKeys.find(signatures, ["bucket"], self._rows_per_task)
        if hot_buckets.task_count:
            regular, hot = hot_buckets.split(signatures)
            hot = store(hot).rows
            edges = store(
                self._verified(
                    self._bucket_mates(regular, regular).unionByName(_with_pivots(hot))
                )
            ).rows
            edges = edges.unionByName(self._verified(self._across_families(hot, edges)))
        else:
            edges = self._verified(self._bucket_mates(signatures, signatures))
        return _with_family(self._members, edges).select("set_id", "family")

    def _cut_into_slices(self, elements: DataFrame) -> DataFrame:
        """Hash-partition each set into slices.

        Each slice has its total ``length``, the ``elements`` that also occur in other sets (rarest first)
        and their bit ``mask``.

        At level n a set has 2**n slices. Two sets are compared at the smaller set's level, so each set
        is partitioned at its own level and at the levels of any smaller sets it could match.
        """
        levels_sql = f"sequence({_size_level_sql(_ceil_fraction_sql('size', self._threshold))}, {_size_level_sql('size')})"
        shared_element = when(isnotnull("frequency"), struct("frequency", "element"))
        return (
            elements.withColumn("level", explode(expr(levels_sql)))
            .withColumn("slice", expr("pmod(xxhash64(element), shiftleft(1L, level))"))
            .groupBy("set_no", "level", "slice", "size")
            .agg(
                count("*").alias("length"),
                sort_array(collect_list(shared_element))["element"].alias("elements"),
                expr(
                    "bit_xor(shiftleft(1L, pmod(hash(element), 64))) FILTER (WHERE frequency > 1) AS mask"
                ),
            )
            .filter("size(elements) > 0")
        )

    def _signatures(self) -> DataFrame:
        """Hash each triple of elements in a slice's prefix to a ``bucket``.

        The overlap makes up a larger fraction of the shorter of two similar slices, so a shorter prefix is
        enough for it. Triples within that prefix are flagged ``as_shorter``.
        """

        def prefix_length_sql(min_overlap: Fraction) -> str:
            return (
                f"int(size(elements) - {_ceil_fraction_sql('length', min_overlap)} + 3)"
            )

        long_prefix = prefix_length_sql(self._threshold)
        short_prefix = prefix_length_sql(2 * self._least_overlap)
        # Pad every slice with the same two sentinels, so slices with fewer than three elements still form a triple.
        hashes_sql = "concat(transform(slice(elements, 1, reach), element -> xxhash64(element)), array(0L, 1L))"
        return (
            self._slices.withColumns(
                {"reach": expr(long_prefix), "shorter_reach": expr(short_prefix)}
            )
            .filter("reach >= 3")
            .withColumns(
                {
                    "hashes": expr(hashes_sql),
                    "unshared": expr("length - size(elements)"),
                }
            )
            .withColumn("third", expr("explode(sequence(2, reach - 1))"))
            .withColumn("second", expr("explode(sequence(1, third - 1))"))
            .withColumn("first", expr("explode(sequence(0, second - 1))"))
            .selectExpr(
                "xxhash64(level, hashes[first], hashes[second], hashes[third]) AS bucket",
                "third < shorter_reach AS as_shorter",
                "struct(set_no, size, level, length, unshared, mask) AS owner",
            )
        )

    def _bucket_mates(self, shorter: DataFrame, longer: DataFrame) -> DataFrame:
        """Join signatures on ``bucket`` to generate candidate pairs where ``one`` is no longer than ``other``."""
        left = shorter.filter("as_shorter").selectExpr("bucket", "owner AS one")
        right = longer.selectExpr("bucket", "owner AS other").hint("merge")
        candidates = HotKeys.find(left, ["bucket"], self._rows_per_task).join(
            left, right, salt="xxhash64(one.set_no)"
        )
        return candidates.filter("one.length <= other.length").select("one", "other")

    def _across_families(self, signatures: DataFrame, edges: DataFrame) -> DataFrame:
        """Return the candidate pairs in which at least one slice is outside the bucket's largest family."""
        labelled = store(
            _with_family(signatures.withColumn("set_no", col("owner.set_no")), edges)
        ).rows
        family_sizes = labelled.groupBy("bucket", "family").count()
        largest = family_sizes.groupBy("bucket").agg(
            max_by("family", "count").alias("family")
        )
        largest = Lookup(largest, ["bucket", "family"])
        in_largest = largest.join(labelled, "left_semi")
        outside_largest = largest.join(labelled, "left_anti")
        return self._bucket_mates(outside_largest, labelled).unionByName(
            self._bucket_mates(in_largest, outside_largest)
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Verify candidate slice pairs (``one``, ``other``) and return edges between sets that meet the threshold."""
        smaller_size = "least(one.size, other.size)"
        larger_size = "greatest(one.size, other.size)"
        total_length = "(one.length + other.length)"
        min_differences = (
            "(bit_count(one.mask ^ other.mask) + one.unshared + other.unshared)"
        )
        filtered_pairs = candidates.filter(
            f"{total_length} - {min_differences} >= 2 * {_ceil_fraction_sql(total_length, self._least_overlap)}"
            f" AND one.set_no != other.set_no AND one.level = {_size_level_sql(smaller_size)}"
            f" AND {smaller_size} >= {_ceil_fraction_sql(larger_size, self._threshold)}"
        ).selectExpr(
            "least(one.set_no, other.set_no) AS src",
            "greatest(one.set_no, other.set_no) AS dst",
            "one.level",
            "one.size + other.size AS both_sizes",
        )
        slice_ids = expr("explode(sequence(0L, shiftleft(1L, level) - 1))")
        slice_pairs = joined = store(filtered_pairs.distinct()).rows.withColumn(
            "slice", slice_ids
        )
        for side in ("src", "dst"):
            slices = self._slices.selectExpr(
                f"set_no AS {side}", "level", "slice", f"elements AS {side}_elements"
            )
            joined = HotKeys.find(slice_pairs, [side, "level", "slice"]).join(
                joined, slices
            )
        return (
            joined.groupBy("src", "dst", "both_sizes")
            .agg(
                expr("sum(size(array_intersect(src_elements, dst_elements))) AS shared")
            )
            .filter(
                f"shared >= {_ceil_fraction_sql('(both_sizes - shared)', self._threshold)}"
            )
            .selectExpr(
                "src", "dst", "shared", "shared / (both_sizes - shared) AS similarity"
            )
        )


def _with_pivots(signatures: DataFrame) -> DataFrame:
    samples = array(
        *(min_by("owner", xxhash64(lit(seed), "owner")) for seed in range(_PIVOTS))
    )
    pivots = signatures.groupBy("bucket").agg(array_distinct(samples).alias("pivots"))
    return lookup_join(signatures, pivots, ["bucket"]).selectExpr(
        "owner AS one", "explode(pivots) AS other"
    )


def _with_family(df: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = Lookup(connected_components(edges), ["node"]).join(
        df, "left", on=["set_no"]
    )
    return labelled.withColumn("family", coalesce("component", "set_no")).drop(
        "component"
    )


def _ceil_fraction_sql(size: str, fraction: Fraction) -> str:
    """Return SQL for ``ceil(size * fraction)``, using integer arithmetic so pairs exactly at the threshold match."""
    return f"(({size} * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator})"


def _size_level_sql(size: str) -> str:
    return f"int(greatest(0, ceil(log2({size} / {_SLICE_SIZE}))))"
