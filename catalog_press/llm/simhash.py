"""SimHash fingerprints of sliding windows, and join keys for finding all fingerprints within a Hamming radius.

Each fingerprint bit is the majority vote of that bit across the window's word hashes, so words are weighted by
frequency. A tree of bitwise adders counts the votes for all 64 bits at once. With 2^k - 1 votes, the majority is
the most significant bit of the count, and larger windows reuse the adder trees of smaller ones. All sizes together
take about 130 operations, which Spark compiles into the loop over a text's positions.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, transform, xxhash64

from catalog_press.llm.passages import range_array_sql

WINDOW_SIZES = (1, 3, 7, 15, 31)

_NUM_BLOCKS = 4
_BLOCK_BITS = 16


def window_fingerprints(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into the ``position``, ``window_size`` and ``fingerprint`` of each window of the given sizes."""
    passthrough_cols = [name for name in df.columns if name != "words"]
    hashed = df.select(
        *passthrough_cols,
        transform("words", lambda word: xxhash64(word)).alias("hashes"),
    )
    windows = hashed.selectExpr(
        "*",
        f"explode({range_array_sql(f'size(hashes) - {min(sizes) - 1}')}) AS position",
    )

    adders = _Adders()
    majority_cases = " ".join(
        f"WHEN {size} THEN {adders.majority(size)}" for size in sizes
    )
    for layer in adders.layers():
        windows = windows.selectExpr("*", *layer)
    sized_windows = windows.withColumn("window_size", explode(lit(list(sizes))))
    return sized_windows.filter("position + window_size <= size(hashes)").selectExpr(
        *passthrough_cols,
        "position",
        "window_size",
        f"CASE window_size {majority_cases} ELSE 0 END AS fingerprint",
    )


def probe_keys(fingerprints: DataFrame) -> DataFrame:
    """Add a join ``key`` for each 16-bit block of a fingerprint. Keys for different window sizes never collide."""
    block_bits_sql = (
        f"shiftrightunsigned(fingerprint, block * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
    )
    key_sql = f"shiftleft(window_size * {_NUM_BLOCKS} + block, {_BLOCK_BITS}) | ({block_bits_sql})"
    blocks = fingerprints.withColumn("block", explode(lit(list(range(_NUM_BLOCKS)))))
    return blocks.withColumn("key", expr(key_sql)).drop("block")


def index_keys(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Add join keys such that every fingerprint within ``radius`` matches on at least one of its ``probe_keys``.

    Such a fingerprint differs in at most ``radius // 4`` bits of some block (Norouzi, Punjani and Fleet, "Fast
    search in Hamming space with multi-index hashing", 2012), so each block is indexed with all of these variants.
    """
    variants = probe_keys(fingerprints).withColumn("flip", explode(lit(_flips(radius))))
    return variants.withColumn("key", expr("key ^ flip")).drop("flip")


def keys_per_fingerprint(radius: int) -> int:
    """Return the number of rows ``index_keys`` produces per fingerprint."""
    return _NUM_BLOCKS * len(_flips(radius))


def _flips(radius: int) -> list[int]:
    return [
        sum(1 << bit for bit in bits)
        for num_bits in range(radius // _NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), num_bits)
    ]


class _Adders:
    """Builds a bitwise adder tree as named SQL expressions, grouped into layers by dependency depth."""

    def __init__(self):
        self._depths: dict[str, int] = {}
        self._layers: dict[int, list[str]] = defaultdict(list)

    def majority(self, size: int) -> str:
        """Return the name of the column holding the bitwise majority of the first ``size`` word hashes."""
        return self.count(0, 2 ** size.bit_length() - 1, size)[-1]

    def count(self, start: int, size: int, end: int) -> list[str]:
        """Count how many of ``size`` word hashes have each bit set, as binary digit columns, least significant first.

        Positions from ``end`` onward are padding. They alternate between 0 and 1 votes, so the majority is unchanged.
        """
        if size == 1 and start >= end:
            return [
                (
                    self._name("vote_yes", "-1L")
                    if (start - end) % 2
                    else self._name("vote_no", "0L")
                )
            ]
        if size == 1:
            return [
                self._name(
                    f"vote_{start}", f"coalesce(get(hashes, position + {start}), 0L)"
                )
            ]
        half = size // 2
        [carry], digits = self.count(start + half, 1, end), []
        for left, right in zip(
            self.count(start, half, end), self.count(start + half + 1, half, end)
        ):
            suffix = f"{start}_{size}_{min(start + size, end)}_{len(digits)}"
            inputs = (left, right, carry)
            digits.append(
                self._name(f"digit_{suffix}", f"{left} ^ {right} ^ {carry}", *inputs)
            )
            carry = self._name(
                f"carry_{suffix}",
                f"({left} & {right}) | (({left} ^ {right}) & {carry})",
                *inputs,
            )
        return [*digits, carry]

    def layers(self) -> list[list[str]]:
        return [self._layers[depth] for depth in sorted(self._layers)]

    def _name(self, name: str, sql: str, *inputs: str) -> str:
        if name not in self._depths:
            self._depths[name] = 1 + max(
                (self._depths[input_name] for input_name in inputs), default=0
            )
            self._layers[self._depths[name]].append(f"{sql} AS {name}")
        return name
