"""Fixed-width hash fingerprints for rows and collections of rows.

Comparing collections by fingerprint needs only a commutative aggregate, so a collection of any size
is partially aggregated on the map side and never collected in a single task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr, shiftleft, shiftright, struct, xxhash64


def row_hash(*columns: str, seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, it distinguishes which columns are null."""
    return expr(
        f"xxhash64({seed}, {', '.join(f'isnull(`{name}`), `{name}`' for name in columns)})"
    )


def set_fingerprint(*columns: str) -> Column:
    """Aggregate a group's rows into a 128-bit fingerprint. The rows must already be deduplicated."""
    return struct(
        bit_xor(row_hash(*columns, seed=1)).alias("high"),
        bit_xor(row_hash(*columns, seed=2)).alias("low"),
    )


def multiset_fingerprint(hash_col: Column | str) -> Column:
    """Aggregate a group's row hashes into a 64-bit fingerprint that counts duplicates but ignores order."""
    halves = (shiftright(hash_col, 32), shiftright(shiftleft(hash_col, 32), 32))
    return xxhash64(*(F.sum(half) for half in halves))
