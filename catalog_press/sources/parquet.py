"""Read Parquet snapshots with enough input splits to parallelize a single-day scan across all cores."""

from pyspark.sql import DataFrame, SparkSession

from catalog_press.sources.folders import Folder

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SPLITS_PER_CORE = 8
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_with_small_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with several splits per core, unless the session already sets a minimum partition count.

    By default, Spark reads a medium-sized table with one split per core. Snapshot rows are stored in arrival
    order, so a single task would process all rows for a day. Splits for large tables are unaffected.
    """
    num_cores = spark.sparkContext.defaultParallelism
    parent_path, file_name = path.rsplit("/", 1)
    size_bytes = Folder(spark, parent_path).file_size(file_name)
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) or (
        size_bytes is not None and size_bytes <= num_cores * _MIN_SPLIT_BYTES
    ):
        return spark.read.parquet(path)

    # A scan uses the config of the session that created it, so the caller's config can stay unchanged.
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set(_MIN_PARTITIONS_CONF, num_cores * _SPLITS_PER_CORE)
    df = scan_session.read.parquet(path)
    # The union binds the result to the caller's session and is removed by the optimizer.
    return spark.createDataFrame([], df.schema).limit(0).union(df)
