"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catalog_press.llm.near_duplicates import BLOCK_SHINGLES_CONF
from catalog_press.llm.shards import DIRECT_SHARDS_CONF, SHARD_BYTES_CONF
from tests.support import LARGE_SCALE_CONF

# Force large-scale code paths on a tiny corpus: many shards and blocks, relays and salted joins.
LARGE_CORPUS_CONF = LARGE_SCALE_CONF | {
    SHARD_BYTES_CONF: "3000",
    DIRECT_SHARDS_CONF: "16",
    BLOCK_SHINGLES_CONF: "1000",
}

SYLLABLES = ("ka", "lo", "mi", "ser", "tun", "vo")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ünï cödé \U0001f600 文字\x1f",
    "\x00 \x0b\x0c-",
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns containing their own names, plus one whose name needs quoting."""
    return df.select("*", *(lit(name).alias(name) for name in (*names, "odd.`name")))


def words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited
