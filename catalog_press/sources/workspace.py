"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results that are reused or that end an iteration are written as Parquet. This truncates their
lineage, protects them against executor loss and provides their exact size.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from catalog_press.sources.folders import Folder, NewFolder

# Scans are split by byte size, so without this cap highly compressible data would be read back by only a few tasks.
_ROWS_PER_FILE = 500_000

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def create_work_folder(spark: SparkSession, label: str) -> NewFolder:
    """A new, uniquely named folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = NewFolder(Folder(spark, _get_checkpoint_root(spark)), label)
    folder.release_on_exit()
    return folder


@dataclass(frozen=True)
class MaterializedRows:
    """A DataFrame materialized in a work folder, with the metrics observed during the write."""

    rows: DataFrame
    count: int
    measures: dict[str, object]
    folder: NewFolder

    def release(self) -> None:
        self.folder.release()


def store(
    rows: DataFrame, compression: str | None = None, **measures: Column
) -> MaterializedRows:
    """Materialize ``rows`` as Parquet and read them back. ``measures`` are aggregates computed in the same pass."""
    spark = rows.sparkSession
    folder = create_work_folder(spark, "rows")
    if cleanup_stack := _cleanup.get():
        cleanup_stack.callback(folder.release)

    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in measures.items())
    observed_df = rows.observe(observation, F.expr("count(*) AS count"), *metric_exprs)
    writer = observed_df.write.mode("append").option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    )
    writer.parquet(folder.path, compression=compression)
    metrics = dict(observation.get)
    return MaterializedRows(
        spark.read.schema(rows.schema).parquet(folder.path),
        metrics.pop("count"),
        metrics,
        folder,
    )


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """On exit, delete everything ``store`` wrote in this context. Final output must be written before then."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="catalog-press-"))
    return sc.getCheckpointDir()
