"""Read Parquet tables from a corpus folder."""

import os

from pyspark.sql import DataFrame, SparkSession

from catalog_press.sources.folders import Folder

_MIN_PARTITION_BYTES = 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, folder: str | os.PathLike, name: str) -> DataFrame:
    """Read ``<name>.parquet``.

    A single medium-sized file often has one row group and is read by one task. Processing text costs far more than
    shuffling it, so such a file is repartitioned across the available cores. Larger tables are not repartitioned.
    """
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    file_bytes = Folder(spark, folder).file_size(f"{name}.parquet") or 0
    num_partitions = min(
        file_bytes // _MIN_PARTITION_BYTES, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and file_bytes <= _ROW_GROUP_BYTES
        else df
    )
