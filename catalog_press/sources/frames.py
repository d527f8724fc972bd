"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from catalog_press.sources.schemas import schema_of


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], **fields: DataType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the query plan and avoids a Python worker."""
    records = [dict(zip(fields, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema_of(**fields)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
