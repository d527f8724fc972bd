"""Keep a day table's registered partitions in sync with its folders and its retention period."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from catalog_press.functions.days import resolve_day, shift_day
from catalog_press.sinks.day_table import DayTable
from catalog_press.sources.frames import create_small_dataframe
from catalog_press.sources.schemas import BIGINT, TEXT
from catalog_press.sources.snapshots import count_rows_by_day

log = logging.getLogger(__name__)


def register_complete_days(table: DayTable) -> DataFrame:
    """Register fully written partitions left by interrupted runs, and report on the repaired table.

    Incomplete folders, expired days, existing registrations and all data files are left unchanged. The report
    queries the table for row counts per day and resource type; ``outcome`` is ``registered`` or ``kept``.
    """
    cutoff_day = table.kept_from()
    added_days = table.register_days(
        day
        for day in table.written_days()
        if day >= cutoff_day and table.is_complete(day)
    )
    outcome = when(col("p_day").isin(added_days), "registered").otherwise("kept")
    counts = (
        table.read()
        .groupBy("p_day", "resource_type")
        .agg(count("*").alias("row_count"))
    )
    return counts.select(
        "p_day", "resource_type", outcome.alias("outcome"), "row_count"
    )


def expire_days(
    table: DayTable,
    retention_days: int,
    discard: Callable[[str], None],
    day: str | None = None,
) -> DataFrame:
    """Expire partitions older than the ``retention_days`` window ending on the run day. Later days are kept.

    Expired partitions are unregistered first so that readers don't hit missing files. ``discard`` is then called
    with the path of each expired folder that still exists, including those left by interrupted runs, unless
    a partition is still registered in it. The data owner decides whether the callback deletes, archives or only
    lists the folder. The cutoff is persisted with the table so that a repair doesn't re-register expired days.

    Returns each previously registered day, marked ``dropped`` or ``kept``, with its row counts before and after.
    """
    if retention_days < 1:
        raise ValueError(f"At least one day must be kept, not {retention_days}")
    cutoff_day = shift_day(resolve_day(table.spark, day), 1 - retention_days)
    table.check_external()
    registered_days = table.registered_days()
    counts_before = count_rows_by_day(table.read())

    table.keep_from(cutoff_day)
    table.unregister_days(p_day for p_day in registered_days if p_day < cutoff_day)
    expired_folders = [
        table.folder_of(p_day) for p_day in table.written_days() if p_day < cutoff_day
    ]
    registered_folders = table.registered_folders() if expired_folders else []
    for folder in expired_folders:
        if any(
            f"{location}/".startswith(f"{folder}/") for location in registered_folders
        ):
            log.warning(
                "%s has expired, but a partition of %s is still registered in it",
                folder,
                table.name,
            )
        else:
            discard(folder)

    counts_after = count_rows_by_day(table.read())
    report = [
        (
            p_day,
            "dropped" if p_day < cutoff_day else "kept",
            counts_before.get(p_day, 0),
            counts_after.get(p_day, 0),
        )
        for p_day in registered_days
    ]
    return create_small_dataframe(
        table.spark,
        report,
        p_day=TEXT,
        outcome=TEXT,
        rows_before=BIGINT,
        rows_after=BIGINT,
    )
