"""Helpers for building small test catalogs and comparing results."""

import io
import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from catalog_press import Snapshots, settings
from catalog_press.sources.schemas import RESOURCE_KINDS, ResourceKind

DAY = settings.REPORT_DAY

# Force a small catalog through the code paths intended for large datasets.
LARGE_SCALE_CONF = {
    settings.HOT_KEY_ROWS: "4",
    settings.BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_sample_folder(scale: str) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def make_snapshot_table(kind: ResourceKind, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow snapshot table. Missing fields are null, except p_day, which defaults to DAY."""
    return pa.Table.from_pylist(
        [{"p_day": DAY, **row} for row in rows], to_arrow_schema(kind.schema)
    )


def catalog(spark: SparkSession, databases=(), tables=(), columns=()) -> Snapshots:
    dfs = (
        spark.createDataFrame(make_snapshot_table(kind, rows))
        for kind, rows in zip(RESOURCE_KINDS, (databases, tables, columns))
    )
    return Snapshots.of(*dfs)


def write_catalog(folder: Path, databases=(), tables=(), columns=()) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for kind, rows in zip(RESOURCE_KINDS, (databases, tables, columns)):
        pq.write_table(
            make_snapshot_table(kind, rows), folder / f"{kind.source_table}.parquet"
        )
    return folder


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Sum the metrics of stages run by any thread during the block. The counter is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read_rows=stage.inputRecords(),
                shuffled_rows=stage.shuffleWriteRecords(),
                shuffled_bytes=stage.shuffleWriteBytes(),
                written_bytes=stage.outputBytes(),
                driver_bytes=stage.resultSize(),
            )


def run_sql(sql: str, folder: Path) -> pa.Table:
    with duckdb.connect() as conn:
        for path in folder.glob("*.parquet"):
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(conn.sql(sql))


def get_file_mtimes(folder: str) -> dict[str, int]:
    """Return the modification time of each file under a local folder."""
    root = Path(folder.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*")
        if path.is_file()
    }


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def group_by_label(labels: Iterable[tuple]) -> set[frozenset]:
    """Group (member, label) pairs into sets of members that share a label."""
    members_by_label = defaultdict(set)
    for member, label in labels:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def assert_matches_sql(result_df: DataFrame, sql: str, folder: Path) -> None:
    """Assert that the schema and rows, including duplicates, match the SQL result, ignoring row order and float rounding."""
    expected = run_sql(sql, folder)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = _get_sorted_rows(result_df.toArrow())
    expected_rows = _get_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
