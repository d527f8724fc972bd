"""Tests that each stream matches its reference SQL regardless of arrival order, batch boundaries and restarts."""

import random
import uuid
from collections.abc import Iterable

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from catalog_press.plans.publishing.maintenance import expire_days
from catalog_press.plans.publishing.plain_sql import CATALOG_OF_ALL_DAYS_SQL
from catalog_press.sinks.upsert_table import UpsertTable
from catalog_press.sources.schemas import RESOURCE_KINDS, RESOURCE_SCHEMA
from catalog_press.sources.snapshots import count_rows_by_day
from catalog_press.streaming import plain_sql, resources
from catalog_press.streaming.current_tables import CurrentTableStream
from catalog_press.streaming.delivery_counts import DeliveryCountStream
from catalog_press.streaming.job import read_landing_streams
from catalog_press.streaming.resources import CatalogStream, ColumnDocumentStream
from catalog_press.streaming.type_changes import TypeChangeStream
from tests.messy_catalog import generate_messy_rows
from tests.small_catalog import COLUMNS, DATABASES, TABLES
from tests.support import (
    DAY,
    make_snapshot_table,
    assert_matches_sql,
    get_file_mtimes,
    measured,
    to_sorted_tuples,
    write_catalog,
)

EXPECTED_SQL = {
    CatalogStream: CATALOG_OF_ALL_DAYS_SQL,
    ColumnDocumentStream: plain_sql.COLUMN_DOCUMENTS_OF_ALL_DAYS_SQL,
    CurrentTableStream: plain_sql.CURRENT_TABLES_SQL,
    DeliveryCountStream: plain_sql.DELIVERY_COUNTS_SQL,
    TypeChangeStream: plain_sql.TYPE_CHANGES_SQL,
}


class StreamHarness:
    """Manage a landing folder and job location. By default, each run creates a new job to simulate a restart."""

    def __init__(self, spark, folder, job_class):
        self.spark = spark
        self.folder = folder
        self.job_class = job_class
        self.options = (
            {"table": f"table_{uuid.uuid4().hex}"} if job_class is CatalogStream else {}
        )

    def deliver(
        self,
        databases: Iterable[dict] = (),
        tables: Iterable[dict] = (),
        columns: Iterable[dict] = (),
    ):
        for kind, rows in zip(RESOURCE_KINDS, (databases, tables, columns)):
            landing_dir = self.folder / "landing" / kind.source_table
            landing_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(make_snapshot_table(kind, rows), landing_dir / "_incomplete")
            (landing_dir / "_incomplete").rename(
                landing_dir / f"{uuid.uuid4().hex}.parquet"
            )

    def job(self):
        return self.job_class(self.spark, self.folder / "job", **self.options)

    def forget_table(self):
        segments = self.job().segments
        self.spark.sql(f"DROP VIEW {self.options['table']}")
        self.spark.sql(f"DROP TABLE {segments.name}")

    def run(self, job=None):
        return (job or self.job()).catch_up(
            read_landing_streams(self.spark, self.folder / "landing", files_per_batch=1)
        )


@pytest.mark.parametrize("job_class", EXPECTED_SQL)
def test_out_of_order_data_matches_sql_across_restarts(spark, tmp_path, job_class):
    rows = generate_messy_rows(seed=3)
    harness = StreamHarness(spark, tmp_path, job_class)
    for batch_index in range(3):
        harness.deliver(*(source_rows[batch_index::3] for source_rows in rows))
        if batch_index:
            result = harness.run()
    assert_matches_sql(
        result, EXPECTED_SQL[job_class], write_catalog(tmp_path / "whole", *rows)
    )


@pytest.mark.parametrize(
    "job_class",
    [job_class for job_class in EXPECTED_SQL if hasattr(job_class, "apply")],
)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, either_route, tmp_path, job_class
):
    rows = generate_messy_rows(seed=4)
    harness = StreamHarness(spark, tmp_path, job_class)
    for batch_index in range(2):
        harness.deliver(*(source_rows[batch_index::2] for source_rows in rows))

    class FailingStream(job_class):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        harness.run(FailingStream(spark, tmp_path / "job", **harness.options))
    assert_matches_sql(
        harness.run(), EXPECTED_SQL[job_class], write_catalog(tmp_path / "whole", *rows)
    )


def test_late_column_updates_its_table_without_rewriting_other_partitions(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, CatalogStream)
    harness.deliver(DATABASES, TABLES, COLUMNS[:1])
    assert "bigint" not in harness.run().filter("gdid = 't1'").first().json_detail
    mtimes_before = get_file_mtimes(f"{tmp_path}/job/resources")

    harness.deliver(columns=COLUMNS[1:2])
    assert "bigint" in harness.run().filter("gdid = 't1'").first().json_detail
    changed_files = (
        mtimes_before.items() ^ get_file_mtimes(f"{tmp_path}/job/resources").items()
    )
    segments = {
        name.rsplit("/", 1)[0] for name, _ in changed_files if name.endswith(".parquet")
    }
    assert len(segments) == 2 and all(
        segment.startswith(f"p_day={DAY}/") for segment in segments
    )


def test_recovers_table_dropped_from_metastore(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CatalogStream)
    harness.deliver(DATABASES, TABLES, COLUMNS)
    published_rows = to_sorted_tuples(harness.run())
    harness.forget_table()
    assert to_sorted_tuples(harness.job().read()) == published_rows


def test_view_has_resource_schema_and_expired_partitions_are_not_restored(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, CatalogStream)
    discarded_folders = []
    harness.deliver(DATABASES, TABLES, COLUMNS)
    harness.run()
    assert spark.table(harness.options["table"]).schema == RESOURCE_SCHEMA

    segments = harness.job().segments
    report = expire_days(segments, 1, discarded_folders.append, DAY)
    assert to_sorted_tuples(report) == [
        ("2024-01-01", "dropped", 1, 0),
        (DAY, "kept", 6, 6),
    ]
    assert discarded_folders == [segments.folder_of("2024-01-01")]
    harness.forget_table()
    harness.deliver(DATABASES)
    assert count_rows_by_day(harness.run()) == {DAY: 7}


def make_column_rows(count: int, **fields) -> list[dict]:
    parents = (
        {"table_gdid": f"t{i % 500}", "db_name": f"d{i % 100}"} for i in range(count)
    )
    return [
        parent | {"gdid": f"c{i}", "column_type": "int"} | fields
        for i, parent in enumerate(parents)
    ]


def test_table_documents_are_rebucketed_when_partition_grows(spark, tmp_path):
    tables = [{"gdid": "t2"}]
    columns = make_column_rows(5000)
    harness = StreamHarness(spark, tmp_path, CatalogStream)
    harness.deliver(tables=tables)
    harness.run()
    harness.deliver(columns=columns)
    assert_matches_sql(
        harness.run(),
        EXPECTED_SQL[CatalogStream],
        write_catalog(tmp_path / "whole", [], tables, columns),
    )
    assert (
        not spark.table(harness.job().segments.name)
        .filter("gdid = 't2'")
        .first()
        .segment.endswith("-0")
    )


def test_fields_used_only_in_column_rows_are_written_once_and_not_shuffled(
    spark, tmp_path
):
    # The synthetic hashes are long enough to dominate the byte counts.
    rng = random.Random(0)
    tables = [{"gdid": f"t{i}"} for i in range(500)]
    columns = [
        row | {"gdid_md5": rng.randbytes(2000).hex()} for row in make_column_rows(1000)
    ]
    hash_bytes = sum(len(row["gdid_md5"]) for row in columns)
    harness = StreamHarness(spark, tmp_path, CatalogStream)
    harness.deliver(tables=tables, columns=columns)
    with measured(spark) as metrics:
        result = harness.run()
    assert (
        0 < metrics["shuffled_bytes"] < hash_bytes / 4
        and 0 < metrics["written_bytes"] < hash_bytes
    )
    assert_matches_sql(
        result,
        EXPECTED_SQL[CatalogStream],
        write_catalog(tmp_path / "whole", [], tables, columns),
    )


def test_avoids_redundant_batch_and_journal_scans(spark, tmp_path):
    tables = [{"gdid": f"t{i}"} for i in range(50)]
    columns = make_column_rows(10_000)
    harness = StreamHarness(spark, tmp_path, CatalogStream)
    harness.deliver(DATABASES, tables, columns[:5000])
    with measured(spark) as first_run_metrics:
        harness.run()
    harness.deliver(columns=columns[5000:])
    with measured(spark) as second_run_metrics:
        result = harness.run()

    # The batch and the journal are each scanned three times; an incremental update adds one scan of each.
    assert 5000 < first_run_metrics["read_rows"] < 6.5 * 5000
    assert 5000 < second_run_metrics["read_rows"] < 4.5 * 5000 + 4 * 10_000
    assert_matches_sql(
        result,
        EXPECTED_SQL[CatalogStream],
        write_catalog(tmp_path / "whole", DATABASES, tables, columns),
    )


def test_journal_compaction_preserves_null_empty_and_duplicate_ids(spark, tmp_path):
    # The synthetic IDs are shared by all three resource kinds.
    edge_case_rows = [
        {"gdid": gdid} for gdid in (None, None, "NULL", "", "x", "x", '"\t')
    ] + [{"gdid": "x", "p_day": "never"}]
    columns = [row | {"table_gdid": row["gdid"]} for row in edge_case_rows]
    harness = StreamHarness(spark, tmp_path, CatalogStream)
    job = harness.job()
    job._journal._max_parts = 2
    for batch in [
        (edge_case_rows, [], []),
        (edge_case_rows, edge_case_rows, columns[:3]),
        ([], [], columns[3:5]),
        (),
        ([], [], columns[5:]),
    ]:
        harness.deliver(*batch)
        result = harness.run(job)
    assert_matches_sql(
        result,
        EXPECTED_SQL[CatalogStream],
        write_catalog(tmp_path / "whole", edge_case_rows * 2, edge_case_rows, columns),
    )


def test_compacts_segment_with_too_many_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resources, "_FILES_PER_SEGMENT", 2)
    harness = StreamHarness(spark, tmp_path, CatalogStream)
    harness.deliver(tables=[{"gdid": f"t{i}"} for i in range(3)])
    harness.run()
    for column in make_column_rows(2):
        harness.deliver(columns=[column])
        tables = harness.run().filter("resource_type = 'table'")
    assert (
        tables.count() == 3
        and tables.selectExpr("input_file_name()").distinct().count() == 2
    )


def test_existing_job_location_keeps_original_bucket_layout(
    spark, tmp_path, monkeypatch
):
    tables = [{"gdid": f"t{i}"} for i in range(500)]
    columns = make_column_rows(2000)
    harness = StreamHarness(spark, tmp_path, CatalogStream)
    harness.deliver(tables=tables, columns=columns[20:])
    with monkeypatch.context() as patch:
        patch.setattr(resources, "_JOURNAL_LAYOUT", resources._LEGACY_JOURNAL_LAYOUT)
        harness.run()
    harness.deliver(columns=columns[:20])
    conf_before = spark.conf.getAll
    assert_matches_sql(
        harness.run(),
        EXPECTED_SQL[CatalogStream],
        write_catalog(tmp_path / "whole", [], tables, columns),
    )
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize(
    "job_class", [CatalogStream, DeliveryCountStream, TypeChangeStream]
)
def test_late_row_reads_and_writes_only_its_bucket(
    spark, tmp_path, monkeypatch, job_class
):
    tables = [{"gdid": f"t{i}"} for i in range(500)]
    columns = make_column_rows(20_000)
    harness = StreamHarness(spark, tmp_path, job_class)
    harness.deliver(tables=tables, columns=columns)
    harness.run()
    mtimes_before = get_file_mtimes(f"{tmp_path}/job")
    read_counts = []
    rendered_counts = []

    def record_row_counts(func, counts):
        return lambda *args, **kwargs: counts.append(
            func(*args, **kwargs).count()
        ) or func(*args, **kwargs)

    harness.deliver(columns=make_column_rows(1, column_type="bigint", p_day=DAY))
    with monkeypatch.context() as patch:
        patch.setattr(
            UpsertTable,
            "read_uncombined",
            record_row_counts(UpsertTable.read_uncombined, read_counts),
        )
        patch.setattr(
            resources,
            "table_rows",
            record_row_counts(resources.table_rows, rendered_counts),
        )
        harness.job().start(
            read_landing_streams(spark, tmp_path / "landing")
        ).awaitTermination()

    written_files = [
        name
        for name, _ in get_file_mtimes(f"{tmp_path}/job").items()
        - mtimes_before.items()
        if name.endswith(".parquet")
    ]
    assert 0 < sum(read_counts) < len(columns) / 4
    assert (
        sum(
            pq.read_metadata(tmp_path / "job" / name).num_rows for name in written_files
        )
        < len(tables) / 4
    )
    assert rendered_counts == ([1] if job_class is CatalogStream else [])


@pytest.mark.parametrize("job_class", [CurrentTableStream, TypeChangeStream])
def test_running_query_matches_sql_after_compaction(spark, tmp_path, job_class):
    rows = generate_messy_rows(seed=5)
    batch_count = 18
    harness = StreamHarness(spark, tmp_path, job_class)
    harness.deliver()
    job = harness.job()
    query = job.start(
        read_landing_streams(spark, tmp_path / "landing", files_per_batch=1),
        every="100 milliseconds",
    )
    try:
        for batch_index in range(batch_count):
            harness.deliver(
                *(source_rows[batch_index::batch_count] for source_rows in rows)
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        job.read(), EXPECTED_SQL[job_class], write_catalog(tmp_path / "whole", *rows)
    )


def test_late_row_updates_or_retracts_type_change_alert(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TypeChangeStream)

    def ingest_and_get_alerts(*observations):
        harness.deliver(
            columns=[
                {"gdid": "c", "p_day": day, "column_type": data_type}
                for day, data_type in observations
            ]
        )
        return to_sorted_tuples(harness.run().drop("gdid"))

    assert ingest_and_get_alerts(("day 1", "int"), ("day 3", "text")) == [
        ("day 3", "day 1", "int", "text")
    ]
    assert ingest_and_get_alerts(("day 2", "text")) == [
        ("day 2", "day 1", "int", "text")
    ]
    assert ingest_and_get_alerts(("day 2", "int"), ("day 3", "int")) == []
