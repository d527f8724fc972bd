"""Runtime helpers for the operators: vocabulary paths, Python worker setup and temporary storage."""

import os
from collections.abc import Callable
from contextvars import copy_context
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from catalog_press.sources.shipping import ship_library
from catalog_press.sources.workspace import (
    MaterializedRows,
    releasing_intermediates,
    store,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def resolve_vocabulary_path(
    file_name: str, folder: str | os.PathLike | None = None
) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / file_name


def prepare_text_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and lower the session's Arrow batch size unless it is already set.

    The operators process a few megabytes of text at a time. Spark's default batch is sixteen times as large, and
    every running task holds several copies of a batch off-heap.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> MaterializedRows:
    """Run a multi-step computation and keep only its final result on disk.

    Each step's shuffle files are deleted once its table is written. The intermediate tables are deleted at the end.
    """
    outer_context = copy_context()
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with releasing_intermediates():
            return outer_context.run(store, compute())
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
