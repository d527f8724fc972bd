"""Match captured URLs against block and allow lists as of each fetch time (a point-in-time join)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    date_trunc,
    element_at,
    lag,
    lead,
    lit,
    lower,
    min_by,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    unix_micros,
)

from catalog_press.llm.carried import (
    unwrap_passthrough_columns,
    wrap_passthrough_columns,
)
from catalog_press.operators.skew import lookup_join
from catalog_press.sources.workspace import store

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# Scheme, user and port are skipped; the capture groups are the host and the path.
_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+(\[[^\]/?#]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
_MAX_TIMESTAMP = 2**63 - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated entries to intervals: ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    An entry has ``list_name``, ``pattern``, ``effective_at`` and an ``action`` of block, allow or remove. It is valid
    from ``effective_at`` (inclusive) to the list's next change for the pattern (exclusive); ``valid_to`` is null if
    there is none. A pattern is a domain, optionally with a path, and is normalised like a URL.

    An entry with a null date has no lower bound. Entries without a host or a known action are ignored, and
    duplicates are dropped. At the same timestamp, block takes precedence over allow, and allow over remove.
    """
    labels, segments = _split_url("pattern")
    strictness = array_position(lit([REMOVE, ALLOW, BLOCK]), lower("action"))
    valid_entries = entries.filter((size(labels) > 0) & (strictness > 0)).select(
        "list_name",
        _build_pattern(labels, segments).alias("pattern"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        strictness.cast("int").alias("strictness"),
    )
    action = element_at(lit([REMOVE, ALLOW, BLOCK]), F.max("strictness"))
    events = valid_entries.groupBy("list_name", "pattern", "valid_from").agg(
        action.alias("action")
    )

    # Drop unchanged entries within each month first, so frequently republished lists are reduced in parallel.
    history_window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    month_window = Window.partitionBy(
        "list_name", "pattern", date_trunc("month", "valid_from")
    ).orderBy("valid_from")
    for window in (month_window, history_window):
        events = events.withColumn("before", lag("action").over(window)).filter(
            "before IS DISTINCT FROM action"
        )
    intervals = events.withColumn(
        "valid_to", lead("valid_from").over(history_window)
    ).filter(col("action") != REMOVE)
    return intervals.select("list_name", "pattern", "action", "valid_from", "valid_to")


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked``, ``matched_list`` and ``matched_pattern`` to rows with ``url`` and ``fetched_at``.

    A pattern matches its domain and all subdomains, and its path and everything below it. Among the entries valid
    at fetch time, precedence goes to the longest host, then the longest path, then block over allow, then the list
    name. Hosts are case-insensitive; scheme, user, port, query and fragment are ignored.

    An unmatched capture, such as one with a null or empty URL, is not blocked and has null match columns. A null
    fetch time uses the lists' latest state. Every row is evaluated independently, including duplicates. Empty lists
    block nothing, and empty ``captures`` gives an empty result.
    """
    labels, segments = _split_url("pattern")
    intervals = store(
        build_validity_intervals(entries),
        labels=F.max(size(labels)),
        segments=F.max(size(segments)),
    )
    max_labels, max_segments = (
        intervals.measures[name] or 0 for name in ("labels", "segments")
    )

    fetched_micros = coalesce(
        unix_micros(col("fetched_at").cast("timestamp")), lit(_MAX_TIMESTAMP)
    )
    labels, segments = _split_url("url")
    # Truncate URLs: labels and segments beyond those of the longest patterns cannot affect a match.
    truncated_url = _build_pattern(
        _take_last(labels, lit(max_labels)), F.slice(segments, 1, max_segments)
    )
    keyed_captures = wrap_passthrough_columns(
        captures, site=truncated_url, moment=fetched_micros
    )

    candidates = _with_covering_patterns(
        keyed_captures.select("site", "moment").distinct()
    )
    matches = lookup_join(candidates, intervals.rows, ["pattern"]).filter(
        "coalesce(unix_micros(valid_from) <= moment, true) AND coalesce(moment < unix_micros(valid_to), true)"
    )
    precedence = struct(
        -col("labels"), -col("segments"), col("action") != BLOCK, "list_name"
    )
    decision = struct(
        (col("action") == BLOCK).alias("blocked"),
        col("list_name").alias("matched_list"),
        col("pattern").alias("matched_pattern"),
    )
    decisions = matches.groupBy("site", "moment").agg(
        min_by(decision, precedence).alias("verdict")
    )
    joined = lookup_join(
        keyed_captures,
        decisions.select("site", "moment", "verdict.*"),
        ["site", "moment"],
        "left",
    )
    return unwrap_passthrough_columns(
        joined.fillna({"blocked": False}), "blocked", "matched_list", "matched_pattern"
    )


def _with_covering_patterns(sites: DataFrame) -> DataFrame:
    """Explode each ``site`` into every matching ``pattern``, with its host ``labels`` and path ``segments`` counts."""
    df = sites.withColumns(dict(zip(("host", "path"), _split_url("site")))).filter(
        "size(host) > 0"
    )
    df = df.selectExpr("*", "explode(sequence(1, size(host))) AS labels")
    df = df.selectExpr("*", "explode(sequence(0, size(path))) AS segments")
    pattern = _build_pattern(
        _take_last(col("host"), col("labels")), F.slice("path", 1, col("segments"))
    )
    return df.withColumn("pattern", pattern).drop("host", "path")


def _split_url(url_col: str) -> tuple[Column, Column]:
    """Split a URL into its host labels and path segments."""
    host, path = (
        regexp_extract(coalesce(url_col, lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return array_remove(split(lower(host), r"[.*]"), ""), array_remove(
        split(path, "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _take_last(values: Column, count: Column) -> Column:
    return reverse(F.slice(reverse(values), 1, count))
