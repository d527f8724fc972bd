"""Compact small files in published daily partitions without changing the data."""

import math

from pyspark.sql import DataFrame

from catalog_press.functions.days import EARLIEST_DAY, LATEST_DAY, check_day
from catalog_press.operators.parallel import run_in_parallel
from catalog_press.sinks.day_rewrites import recover_interrupted_rewrites, rewrite_day
from catalog_press.sinks.day_table import DayTable
from catalog_press.sources.folders import Folder
from catalog_press.sources.frames import create_small_dataframe
from catalog_press.sources.schemas import BIGINT, TEXT

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_days(
    table: DayTable,
    target_bytes: int = TARGET_FILE_BYTES,
    first_day: str = EARLIEST_DAY,
    last_day: str = LATEST_DAY,
    days_at_once: int = 3,
) -> DataFrame:
    """Compact each partition in the range that has more than twice the target file count for its size.

    Returns each day's file count and bytes before and after. An interrupted job loses no rows; rerun it to finish.
    """
    if target_bytes < 1:
        raise ValueError(f"The target size must be positive, not {target_bytes}")
    first_day, last_day = check_day(first_day), check_day(last_day)
    table.check_writable()
    recover_interrupted_rewrites(table)

    def get_file_stats(day: str) -> tuple[int, int]:
        sizes = Folder(table.spark, table.folder_of(day)).data_file_sizes()
        return len(sizes), sum(sizes)

    def compact_day(day: str) -> tuple:
        file_count, total_bytes = stats_before = get_file_stats(day)
        # Large files compress better, so one pass can shrink a partition enough to need even fewer files.
        while file_count > 2 * (
            target_file_count := max(math.ceil(total_bytes / target_bytes), 1)
        ):
            rewrite_day(table, day, lambda df: df, files=target_file_count)
            file_count, total_bytes = get_file_stats(day)
        return day, *stats_before, file_count, total_bytes

    days = [day for day in table.registered_days() if first_day <= day <= last_day]
    metric_fields = dict.fromkeys(
        ("files_before", "bytes_before", "files_after", "bytes_after"), BIGINT
    )
    return create_small_dataframe(
        table.spark,
        run_in_parallel(table.spark, compact_day, days, days_at_once),
        p_day=TEXT,
        **metric_fields,
    )
