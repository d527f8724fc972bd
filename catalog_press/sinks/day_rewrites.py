"""Crash-safe, in-place rewrites of published daily partitions.

New rows are written to a staging directory and validated by row count. The partition location is switched to
staging while the original directory is overwritten, then switched back. The catalog therefore always points to a
complete copy, and a later run can recover from the directory state alone. Concurrent writers are not supported.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from catalog_press import settings
from catalog_press.sinks.day_table import DayTable
from catalog_press.sources.folders import Folder, NewFolder

log = logging.getLogger(__name__)

_STAGING_DIR = "_rewrites"
_VERIFIED, _FINISHED = "_verified", "_finished"


def rewrite_day(
    table: DayTable,
    day: str,
    transform: Callable[[DataFrame], DataFrame],
    files: int | None = None,
    row_count: int | None = None,
) -> None:
    """Rewrite a registered partition with a transform that must preserve its row count.

    ``files`` optionally sets the output file count. Pass a freshly computed ``row_count`` to avoid a recount.
    """
    table.check_writable()
    if table.registered_folders(day) != [table.folder_of(day)]:
        raise ValueError(f"{day} of {table.name} is registered outside its own folder")
    df = table.read([day])
    staging_dir = NewFolder(table.root / _STAGING_DIR, day)
    try:
        transform(df).write.mode("append").parquet(
            staging_dir.path, compression=settings.get_compression_codec(table.spark)
        )
        if _read_staged(table, staging_dir).count() != (
            df.count() if row_count is None else row_count
        ):
            raise RuntimeError(
                f"Rewriting {day} of {table.name} would change its number of rows"
            )
    except Exception:
        staging_dir.release()
        raise
    staging_dir.write_text(_VERIFIED, "")
    table.point_day(day, staging_dir.path)
    _commit_staged_day(table, day, staging_dir, files)
    table.point_day(day, table.folder_of(day))
    staging_dir.release()


def recover_interrupted_rewrites(table: DayTable) -> list[str]:
    """Restore partitions that interrupted runs left in staging to their original locations.

    Returns the paths of the leftover staging directories, which the table owner can now delete.
    """
    staging_dirs = {
        name: table.root / _STAGING_DIR / name
        for name in (table.root / _STAGING_DIR).names()
    }
    for name, staging_dir in staging_dirs.items():
        day = name.partition("_")[0]
        if (
            staging_dir.has(_VERIFIED)
            and not staging_dir.has(_FINISHED)
            and day >= table.kept_from()
        ):
            if not table.is_complete(day):
                _commit_staged_day(table, day, staging_dir, files=None)
            table.register_days([day])
            table.point_day(day, table.folder_of(day))
            staging_dir.write_text(_FINISHED, "")
        log.warning(
            "A stopped run left a copy of %s in %s, which is no longer needed",
            day,
            staging_dir.path,
        )
    return [staging_dir.path for staging_dir in staging_dirs.values()]


def _commit_staged_day(
    table: DayTable, day: str, staging_dir: Folder, files: int | None
) -> None:
    df = _read_staged(table, staging_dir)
    table.overwrite_day(df.repartition(files) if files else df, day)


def _read_staged(table: DayTable, staging_dir: Folder) -> DataFrame:
    return table.spark.read.schema(table.schema).parquet(staging_dir.path)
