import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from catalog_press.llm.near_duplicates import drop_near_duplicates
from catalog_press.llm.shards import SHARD_BYTES_CONF, Shards
from tests.llm.corpora import make_documents, generate_text, with_extra_columns
from tests.support import session_settings, to_sorted_tuples


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_with_identical_texts_does_not_skew_shards(spark, hot_id):
    rows = [(doc_id, "x" * 136) for doc_id in [hot_id] * 1000 + list(range(100, 2100))]
    with session_settings(spark, {SHARD_BYTES_CONF: "20000"}):
        shards = Shards.of(make_documents(spark, rows).coalesce(1))
    sizes = [size for _, size in shards.rows.groupBy("shard").count().collect()]
    assert (len(sizes), sum(sizes)) == (30, 3000)
    assert max(sizes) < 150
    assert to_sorted_tuples(
        shards.rows.filter("is_spread").groupBy("doc_id").count()
    ) == [(hot_id, 1000)]


def test_infrequent_key_and_single_long_text_are_not_salted(spark):
    with session_settings(spark, {SHARD_BYTES_CONF: "1000"}):
        shards = Shards.of(
            make_documents(spark, [(1, "one"), (1, "other"), (2, "long " * 10_000)])
        )
    id_stats_df = shards.rows.groupBy("doc_id").agg(
        count_distinct("shard"), F.max("is_spread")
    )
    assert to_sorted_tuples(id_stats_df) == [(1, 1, False), (2, 1, False)]


def test_removes_near_duplicates_among_salted_rows(spark):
    rng = random.Random(0)
    original = generate_text(rng, 60)
    null_id_rows = [(None, generate_text(rng, 30)) for _ in range(30)]
    rows = [(7, original)] * 30 + null_id_rows + [(None, f"{original} more")]
    with session_settings(spark, {SHARD_BYTES_CONF: "3000"}):
        deduplicated_df = drop_near_duplicates(
            with_extra_columns(make_documents(spark, rows), "lot", "is_spread")
        )
        assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == sorted(
            [(7, original), *null_id_rows], key=repr
        )
