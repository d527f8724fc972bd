"""Library defaults and Spark session configuration."""

from pyspark.sql import SparkSession

# Default snapshot date for single-day jobs.
REPORT_DAY = "2024-01-02"

HOT_KEY_ROWS = "spark.catalogPress.hotKeyRows"
BROADCAST_BYTES = "spark.catalogPress.broadcastBytes"
COMPRESSION = "spark.catalogPress.compression"

# For sessions dedicated to these jobs: disable PySpark's call-site tracking and the per-session class
# loader, both of which slow down every plan, and enlarge the codegen cache for loops and micro-batches.
FAST_PLANNING_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in measured uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_compression_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for persistent tables. Documents are half as large with zstd as with Snappy."""
    return spark.conf.get(COMPRESSION, "zstd")
