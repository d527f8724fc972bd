"""Command-line interface. Run ``python -m catalog_press <command> --help`` for usage."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from catalog_press.functions.days import (
    EARLIEST_DAY,
    LATEST_DAY,
    check_day,
    resolve_day,
)
from catalog_press.plans.capacity.census import approx_distinct_columns
from catalog_press.plans.discovery.search import (
    SEARCH_INDEX_SCHEMA,
    query_search_index,
    keyword_search,
    search_index,
)
from catalog_press.plans.history.change_feed import CHANGE_FEED_SCHEMA, publish_changes
from catalog_press.plans.history.current import current_catalog_upsert
from catalog_press.plans.history.periods import table_history
from catalog_press.plans.learning.categories import predict_table_category, score_tables
from catalog_press.plans.publishing.adoption import REJECTED_SCHEMA, import_resources
from catalog_press.plans.publishing.backfill import publish_days
from catalog_press.plans.publishing.carry_forward import (
    CARRIED_RESOURCE_SCHEMA,
    publish_completed_day,
)
from catalog_press.plans.publishing.compaction import TARGET_FILE_BYTES, compact_days
from catalog_press.plans.publishing.daily import publish_day
from catalog_press.plans.publishing.erasure import erase_owners
from catalog_press.plans.publishing.maintenance import (
    expire_days,
    register_complete_days,
)
from catalog_press.plans.publishing.quarantine import (
    QUARANTINE_SCHEMA,
    publish_screened_day,
)
from catalog_press.plans.publishing.readback import parse_documents, unnest_column_lists
from catalog_press.plans.publishing.reconcile import reconcile_day
from catalog_press.plans.reports import REPORTS
from catalog_press.settings import FAST_PLANNING_CONF
from catalog_press.sinks.day_table import DayTable
from catalog_press.sinks.versioned_table import VersionedTable
from catalog_press.sources.schemas import RESOURCE_SCHEMA
from catalog_press.sources.snapshots import Snapshots, filter_day
from catalog_press.streaming.current_tables import CurrentTableStream
from catalog_press.streaming.delivery_counts import DeliveryCountStream
from catalog_press.streaming.job import read_landing_streams
from catalog_press.streaming.resources import CatalogStream, ColumnDocumentStream
from catalog_press.streaming.type_changes import TypeChangeStream

_SCHEMAS = {
    "resources": RESOURCE_SCHEMA,
    "carried": CARRIED_RESOURCE_SCHEMA,
    "feed": CHANGE_FEED_SCHEMA,
}
_READERS = {"documents": parse_documents, "column_lists": unnest_column_lists}
_STORED_JOBS = {
    job.__name__: job
    for job in (current_catalog_upsert, table_history, approx_distinct_columns)
}
_STREAMS = {
    "catalog": CatalogStream,
    "column_documents": ColumnDocumentStream,
    "current_tables": CurrentTableStream,
    "delivery_counts": DeliveryCountStream,
    "type_changes": TypeChangeStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("catalog_press").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"catalog-press {args.command}").config(
        map=FAST_PLANNING_CONF
    )
    spark = (builder.enableHiveSupport() if args.hive else builder).getOrCreate()
    if "day" in args:
        args.day = resolve_day(spark, args.day)

    result = args.run(spark, args)
    if "output" in args and args.output:
        result.write.parquet(args.output)
    elif "output" in args:
        result.show(50, truncate=80)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish one day of the resource table, overwriting only that partition."""
    lacks_source_day = (
        spark.catalog.tableExists(args.table)
        and "source_day" not in spark.table(args.table).columns
    )
    schema = (
        CARRIED_RESOURCE_SCHEMA
        if args.carry_forward and not lacks_source_day
        else RESOURCE_SCHEMA
    )
    snapshots = _load_snapshots(spark, args)
    target = DayTable(spark, args.table, args.location, schema)
    if args.quarantine:
        return publish_screened_day(
            snapshots,
            target,
            DayTable(spark, *args.quarantine, QUARANTINE_SCHEMA),
            args.day,
        )
    return (publish_completed_day if args.carry_forward else publish_day)(
        snapshots, target, args.day
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill a date range, skipping completed partitions."""
    target = DayTable(spark, args.table, args.location)
    return publish_days(
        _load_snapshots(spark, args), target, args.first_day, args.last_day, args.redo
    )


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register complete partition directories that are missing from the table metadata."""
    return register_complete_days(
        DayTable(spark, args.table, args.location, _SCHEMAS[args.holds])
    )


def _expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Unregister partitions past the retention period and print their directories, which can then be deleted."""
    table = DayTable(spark, args.table, args.location, _SCHEMAS[args.holds])
    return expire_days(table, args.keep_days, discard=print, day=args.day)


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact small files and report each partition's file count and size before and after."""
    table = DayTable(spark, args.table, args.location, _SCHEMAS[args.holds])
    return compact_days(table, args.file_bytes, args.first_day, args.last_day)


def _erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove owner accounts from every published partition."""
    return erase_owners(
        DayTable(spark, args.table, args.location, _SCHEMAS[args.holds]), args.accounts
    )


def _adopt(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import valid rows from another writer's resource table and quarantine the rest."""
    quarantine = VersionedTable(spark, args.quarantine, REJECTED_SCHEMA)
    return import_resources(
        spark.table(args.other_table),
        DayTable(spark, args.table, args.location),
        quarantine,
    )


def _read_back(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse one day's published documents into a flat table."""
    return _READERS[args.what](filter_day(spark.table(args.table), args.day))


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the differences between a partition published by any writer and its source snapshots."""
    return reconcile_day(
        _load_snapshots(spark, args), spark.table(args.table), args.day
    )


def _feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the change feed for a date range."""
    feed = DayTable(spark, args.table, args.location, CHANGE_FEED_SCHEMA)
    return publish_changes(
        _load_snapshots(spark, args), feed, args.first_day, args.last_day
    )


def _index(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write one day's search index."""
    target = DayTable(spark, args.table, args.location, SEARCH_INDEX_SCHEMA)
    return search_index(spark, _load_snapshots(spark, args), args.day, target)


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the resources that best match each search query."""
    return keyword_search(
        spark, _load_snapshots(spark, args), args.day, args.searches, args.top
    )


def _look_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query an existing search index without reading the snapshots."""
    index = DayTable(spark, args.table, args.location, SEARCH_INDEX_SCHEMA).read_folder(
        args.day
    )
    return query_search_index(index, args.searches, args.top)


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update a cumulative table with new days, or reprocess a date range."""
    job = _STORED_JOBS[args.name]
    day_range = (
        (args.first_day, args.last_day)
        if "first_day" in inspect.signature(job).parameters
        else ()
    )
    return job(spark, _load_snapshots(spark, args), args.location, *day_range)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a table category classifier on one day's snapshots and save the model."""
    return predict_table_category(
        spark, _load_snapshots(spark, args), args.day, args.model
    )


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict one day's table categories with a saved model."""
    snapshots = _load_snapshots(spark, args).on(args.day)
    return score_tables(args.model, snapshots.tables, snapshots.columns)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a read-only report. Reports that span all days ignore --day."""
    job = REPORTS[args.name]
    day_kwargs = {"day": args.day} if "day" in inspect.signature(job).parameters else {}
    return job(spark, _load_snapshots(spark, args), **day_kwargs)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream collector files from the landing directory, resuming from the last checkpoint."""
    table_kwargs = {"table": args.table} if args.name == "catalog" else {}
    job = _STREAMS[args.name](spark, args.location, **table_kwargs)
    job.start(
        read_landing_streams(spark, args.landing, args.files_per_batch), args.every
    ).awaitTermination()
    return job.read()


def _load_snapshots(spark: SparkSession, args: Namespace) -> Snapshots:
    if args.source_tables:
        return Snapshots.from_tables(spark, *args.source_tables)
    return Snapshots.from_folder(spark, args.source)


def _build_parser() -> ArgumentParser:
    source, target, schema, published, day, days, model, output = (
        ArgumentParser(add_help=False) for _ in range(8)
    )
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source",
        metavar="FOLDER",
        help="folder with meta_db.parquet and its two siblings",
    )
    source_group.add_argument(
        "--source-tables",
        nargs=3,
        metavar=("DATABASES", "TABLES", "COLUMNS"),
        help="catalog tables",
    )
    target.add_argument(
        "--table",
        required=True,
        help="name of the target table; created if it doesn't exist",
    )
    target.add_argument(
        "--location",
        required=True,
        help="folder that holds the target table's day folders",
    )
    schema.add_argument(
        "--holds",
        choices=_SCHEMAS,
        default="resources",
        help="which kind of rows the table has",
    )
    published.add_argument("--table", required=True, help="name of the resource table")
    day.add_argument(
        "--day",
        type=check_day,
        help="yyyy-MM-dd (default: today in the session's time zone)",
    )
    days.add_argument("--first-day", type=check_day, default=EARLIEST_DAY)
    days.add_argument("--last-day", type=check_day, default=LATEST_DAY)
    model.add_argument(
        "--model", required=True, metavar="FOLDER", help="folder of the model"
    )
    output.add_argument(
        "--output",
        metavar="FOLDER",
        help="new folder for the result (default: print some rows)",
    )

    parser = ArgumentParser(
        prog="catalog-press",
        description="Publish and analyse the snapshots of a data catalog.",
    )
    parser.add_argument(
        "--hive", action="store_true", help="keep tables in the Hive metastore"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        name: str,
        run: Callable[[SparkSession, Namespace], DataFrame],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        command = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    publish = add(
        "publish", _publish, source, target, day
    ).add_mutually_exclusive_group()
    publish.add_argument(
        "--quarantine",
        nargs=2,
        metavar=("TABLE", "LOCATION"),
        help="set unusable rows aside there",
    )
    publish.add_argument(
        "--carry-forward",
        action="store_true",
        help="stand in for silent databases; see source_day",
    )
    add("backfill", _backfill, source, target, days).add_argument(
        "--redo", action="store_true", help="skip no day"
    )
    add("repair", _repair, target, schema, output)
    add("expire", _expire, target, schema, day).add_argument(
        "--keep-days", type=int, required=True
    )
    compact = add("compact", _compact, target, schema, days, output)
    compact.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size that a file should have",
    )
    add("erase", _erase, target, schema).add_argument(
        "accounts", nargs="+", metavar="ACCOUNT"
    )
    adopt = add("adopt", _adopt, target)
    adopt.add_argument(
        "other_table",
        metavar="TABLE",
        help="the other writer's table, which stays unchanged",
    )
    adopt.add_argument(
        "--quarantine",
        required=True,
        metavar="FOLDER",
        help="where rejected rows are kept",
    )

    add("read-back", _read_back, published, day, output).add_argument(
        "what", choices=_READERS
    )
    add("reconcile", _reconcile, source, published, day, output)

    add("feed", _feed, source, target, days)
    add("index", _index, source, target, day)
    for search in (
        add("search", _search, source, day, output),
        add("look-up", _look_up, target, day, output),
    ):
        search.add_argument("searches", nargs="+", metavar="TEXT")
        search.add_argument("--top", type=int, default=20)

    update = add("update", _update, source, output)
    update.add_argument("name", choices=_STORED_JOBS)
    update.add_argument(
        "--location", required=True, help="folder in which the table is kept"
    )
    update.add_argument(
        "--first-day", type=check_day, help="first of the days to take in again"
    )
    update.add_argument(
        "--last-day", type=check_day, help="last of the days to take in again"
    )

    add("train", _train, source, day, model, output)
    add("score", _score, source, day, model, output)

    report = add("report", _report, source, day, output)
    report.add_argument("name", choices=REPORTS, metavar="NAME")
    report.formatter_class = RawDescriptionHelpFormatter
    report.epilog = "reports:\n" + "\n".join(
        f"  {name:28}{job.__doc__}" for name, job in REPORTS.items()
    )

    stream = add("stream", _stream, output)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder whose meta_db, meta_table and meta_column get files",
    )
    stream.add_argument(
        "--location", required=True, help="folder for the job's checkpoint and output"
    )
    stream.add_argument(
        "--table",
        default="streamed_resources",
        help="name of the table that 'catalog' publishes",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes' (default: catch up, then stop)",
    )
    return parser
