"""Backfill a range of daily partitions in one resumable run."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from catalog_press.functions.days import EARLIEST_DAY, LATEST_DAY, check_day
from catalog_press.operators.documents import catalog_rows, check_snapshots
from catalog_press.operators.parallel import run_in_parallel
from catalog_press.sinks.day_table import DayTable
from catalog_press.sources.snapshots import Snapshots, Source, open_snapshots
from catalog_press.sources.workspace import releasing_intermediates

log = logging.getLogger(__name__)


def publish_days(
    snapshots: Snapshots,
    target: DayTable,
    first_day: str = EARLIEST_DAY,
    last_day: str = LATEST_DAY,
    redo: bool = False,
    days_at_once: int = 3,
) -> DataFrame:
    """Publish every valid snapshot day from ``first_day`` to ``last_day`` and return that range.

    A day is finished when its folder is complete and its row count matches the input. Finished days
    are skipped unless ``redo`` is set, and a day's partition is registered only once it is finished.
    """
    in_range = col("p_day").between(check_day(first_day), check_day(last_day))
    snapshots = snapshots.map(lambda _, df: df.filter(in_range))
    check_snapshots(snapshots)
    input_counts = snapshots.rows_per_day()

    def is_finished(day: str) -> bool:
        return (
            target.is_complete(day)
            and target.read_folder(day).count() == input_counts[day]
        )

    @releasing_intermediates()
    def backfill_day(day: str) -> None:
        if not redo and is_finished(day):
            log.info("%s: %s is finished already", target.name, day)
        else:
            target.overwrite_day(catalog_rows(snapshots.on(day)), day)
            if not is_finished(day):
                raise RuntimeError(
                    f"{target.folder_of(day)} doesn't hold the {input_counts[day]} rows of its inputs"
                )
            log.info("%s: wrote %d rows for %s", target.name, input_counts[day], day)
        target.register_days([day])

    target.create()
    run_in_parallel(target.spark, backfill_day, input_counts, days_at_once)
    return target.read().filter(in_range)


def backfill_catalog(
    spark: SparkSession, source: Source, target: DayTable | None = None
) -> DataFrame:
    """Publish the resource table for every snapshot day."""
    return publish_days(
        open_snapshots(spark, source), target or DayTable.trial(spark, "resources")
    )
