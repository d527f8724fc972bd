"""Redact owner accounts from all published partitions to fulfil an erasure request. No snapshots are needed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    get,
    get_json_object,
    instr,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
    when,
)

from catalog_press.functions.strict_json import JSON_STRING_PATTERN
from catalog_press.functions.text import NULL_TEXT, ascii_lower
from catalog_press.operators.parallel import run_in_parallel
from catalog_press.sinks.day_rewrites import recover_interrupted_rewrites, rewrite_day
from catalog_press.sinks.day_table import DayTable
from catalog_press.sources.snapshots import count_rows_by_day

# Quotes within JSON values are escaped, so this only matches the actual key.
_OWNER_PATTERN = rf'("(?<!\\")owner_name"\s*:\s*){JSON_STRING_PATTERN}'
_NULL_OWNER_JSON = f',"owner_name":"{NULL_TEXT}"'


def redact_owners(resources: DataFrame, accounts: Sequence[str]) -> DataFrame:
    """Set each ``owner_name`` that matches an account, ignoring ASCII case, to ``NULL``. Nothing else changes."""
    redacted = regexp_replace("json_detail", _OWNER_PATTERN, f'$1"{NULL_TEXT}"')
    return resources.withColumn(
        "json_detail",
        when(_is_owned_by(accounts), redacted).otherwise(col("json_detail")),
    )


def erase_owners(
    table: DayTable, accounts: Sequence[str], days_at_once: int = 3
) -> DataFrame:
    """Redact the accounts from each registered partition where they own a resource, and return the whole table.

    An interrupted job loses no rows; rerun it to finish. Expired partition folders and staging folders left by
    interrupted runs are not part of the table; delete them separately to erase their data.
    """
    recover_interrupted_rewrites(table)
    row_counts = _find_days_with_owners(table.read(), accounts)

    def redact_day(day: str) -> None:
        rewrite_day(
            table,
            day,
            lambda df: redact_owners(df, accounts),
            row_count=row_counts[day],
        )

    run_in_parallel(table.spark, redact_day, row_counts, days_at_once)
    return table.read()


def _find_days_with_owners(
    resources: DataFrame, accounts: Sequence[str]
) -> dict[str, int]:
    """Return the total row count of each day in which the accounts own a resource, using a single scan."""
    observation = Observation()
    flagged = resources.select(
        "p_day", when(_is_owned_by(accounts), col("p_day")).alias("owned_day")
    )
    row_counts = count_rows_by_day(
        flagged.observe(observation, collect_set("owned_day").alias("days"))
    )
    affected_days = sorted(observation.get["days"]) if row_counts else []
    return {day: row_counts[day] for day in affected_days}


def _is_owned_by(accounts: Sequence[str]) -> Column:
    """Check if a document's first ``owner_name`` is in ``accounts``. Most documents have no owner and skip parsing."""
    start = instr("json_detail", "owner_name") - _NULL_OWNER_JSON.index("owner_name")
    may_have_owner = (
        substring("json_detail", start, len(_NULL_OWNER_JSON)) != _NULL_OWNER_JSON
    )
    # Extract the first match up front to avoid scanning a table's long column lists.
    raw_owners = regexp_extract_all(
        regexp_extract("json_detail", _OWNER_PATTERN, 0), lit(_OWNER_PATTERN), 2
    )
    owner = get_json_object(concat(lit('["'), get(raw_owners, 0), lit('"]')), "$[0]")
    matches_account = ascii_lower(nullif(owner, lit(NULL_TEXT))).isin(
        [ascii_lower(lit(name)) for name in accounts]
    )
    return when(may_have_owner, matches_account)
