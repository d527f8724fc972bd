import pyarrow as pa

from catalog_press.llm.runtime import prepare_text_workers

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_max_batch_size(spark) -> int:
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    prepare_text_workers(spark)
    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    return max(
        size for [size] in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
    )


def test_arrow_batches_are_small_unless_overridden_by_session_config(spark):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "12m")
    try:
        assert round(get_max_batch_size(spark) / 2**20) == 12
    finally:
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
    assert round(get_max_batch_size(spark) / 2**20) == 4
