"""End-to-end tests that invoke the CLI commands as a scheduler would."""

import uuid

import pytest

from catalog_press.cli import main
from catalog_press.plans.reports import REPORTS
from catalog_press.sources.schemas import RESOURCE_KINDS
from catalog_press.sources.snapshots import count_rows_by_day
from tests.small_catalog import make_rows_for_days
from tests.support import (
    DAY,
    make_snapshot_table,
    get_sample_folder,
    to_sorted_tuples,
    write_catalog,
)

EARLIER_DAY = "2023-12-01"


@pytest.fixture
def source(spark, tmp_path):
    return [
        "--source",
        str(write_catalog(tmp_path / "source", *make_rows_for_days(EARLIER_DAY, DAY))),
    ]


@pytest.fixture
def table():
    return f"table_{uuid.uuid4().hex}"


@pytest.fixture
def target(table, tmp_path):
    return ["--table", table, "--location", str(tmp_path / "target")]


def test_resource_table_lifecycle(spark, source, table, target, tmp_path, capsys):
    main(["publish", *source, *target, "--day", DAY])
    assert count_rows_by_day(spark.table(table)) == {DAY: 6}
    main(["backfill", *source, *target])
    assert count_rows_by_day(spark.table(table)) == {EARLIER_DAY: 6, DAY: 6}

    main(["expire", *target, "--day", DAY, "--keep-days", "7"])
    assert capsys.readouterr().out == f"file:{tmp_path}/target/p_day={EARLIER_DAY}\n"
    assert count_rows_by_day(spark.table(table)) == {DAY: 6}
    spark.sql(f"DROP TABLE {table}")
    main(["repair", *target])
    assert "registered" in capsys.readouterr().out
    assert count_rows_by_day(spark.table(table)) == {DAY: 6}

    main(
        [
            "reconcile",
            *source,
            "--table",
            table,
            "--day",
            DAY,
            "--output",
            str(tmp_path / "differences"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "differences")).isEmpty()
    main(
        [
            "read-back",
            "column_lists",
            "--table",
            table,
            "--day",
            DAY,
            "--output",
            str(tmp_path / "lists"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "lists")).count() == 3


def test_compact_erase_and_adopt_commands(
    spark, source, table, target, tmp_path, capsys
):
    main(["publish", *source, *target, "--day", DAY])
    main(["compact", *target])
    assert (
        "files_before" in capsys.readouterr().out
        and len(spark.table(table).inputFiles()) == 1
    )
    main(["erase", "ann", "bo", *target])
    assert (
        spark.table(table)
        .filter("""json_detail NOT LIKE '%"owner_name":"NULL"%'""")
        .isEmpty()
    )
    path_args = [
        "--location",
        str(tmp_path / "adopted"),
        "--quarantine",
        str(tmp_path / "rejected"),
    ]
    main(["adopt", table, "--table", f"{table}_adopted", *path_args])
    assert to_sorted_tuples(spark.table(f"{table}_adopted")) == to_sorted_tuples(
        spark.table(table)
    )


def test_publish_quarantines_invalid_rows(spark, source, table, target, tmp_path):
    main(
        [
            "publish",
            *source,
            *target,
            "--day",
            DAY,
            "--quarantine",
            f"{table}_rejects",
            str(tmp_path / "rejects"),
        ]
    )
    assert (spark.table(table).count(), spark.table(f"{table}_rejects").count()) == (
        5,
        1,
    )


def test_carry_forward_records_source_day(spark, table, target, tmp_path):
    source_path = write_catalog(
        tmp_path / "source",
        make_rows_for_days(DAY)[0],
        *make_rows_for_days(EARLIER_DAY)[1:],
    )
    main(
        [
            "publish",
            "--source",
            str(source_path),
            *target,
            "--day",
            DAY,
            "--carry-forward",
        ]
    )
    source_day_by_id = dict(spark.table(table).select("gdid", "source_day").collect())
    assert source_day_by_id == {
        "d1": DAY,
        "t1": EARLIER_DAY,
        "c1": EARLIER_DAY,
        "c2": EARLIER_DAY,
    }


def test_reindexing_overwrites_day_partition(spark, source, table, target):
    for day in (EARLIER_DAY, DAY, DAY):
        main(["index", *source, *target, "--day", day])
    assert count_rows_by_day(spark.table(table)) == {EARLIER_DAY: 10, DAY: 10}


def test_index_lookup_matches_snapshot_search(spark, target, tmp_path):
    source_args = ["--source", str(get_sample_folder("sf0.01"))]
    search_args = ["parcel route", "发票金额", "--day", DAY]
    main(["index", *source_args, *target, "--day", DAY])
    main(["search", *search_args, *source_args, "--output", str(tmp_path / "searched")])
    main(["look-up", *search_args, *target, "--output", str(tmp_path / "looked_up")])
    search_results, lookup_results = (
        to_sorted_tuples(
            spark.read.parquet(str(tmp_path / name)).selectExpr(
                "* EXCEPT (score)", "round(score, 9)"
            )
        )
        for name in ("searched", "looked_up")
    )
    assert search_results == lookup_results and len(search_results) == 40


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["report", "largest_tables", "--day", EARLIER_DAY], "2048"),
        (["report", "orphan_columns"], "t9"),
        (["search", "订单", "--day", DAY], "t1"),
    ],
)
def test_prints_results_when_output_is_omitted(source, capsys, command, shown):
    main([*command, *source])
    assert shown in capsys.readouterr().out


def test_update_is_idempotent(source, tmp_path, capsys):
    for _ in range(2):
        main(
            [
                "update",
                "table_history",
                *source,
                "--location",
                str(tmp_path / "history"),
            ]
        )
        assert capsys.readouterr().out.count(EARLIER_DAY) == 2


def test_publishes_change_feed_for_single_day(spark, table, target, tmp_path):
    databases, tables, columns = make_rows_for_days(EARLIER_DAY, DAY)
    source_path = write_catalog(tmp_path / "source", databases[:1], tables, columns)
    main(["feed", "--source", str(source_path), *target, "--first-day", DAY])
    spark.sql(f"DROP TABLE {table}")
    main(["repair", *target, "--holds", "feed"])
    assert to_sorted_tuples(
        spark.table(table).select("p_day", "gdid", "change_type")
    ) == [(DAY, "d1", "removed")]


def test_trained_model_scores_another_day(spark, tmp_path):
    source_args = ["--source", str(get_sample_folder("sf0.001"))]
    model_args = ["--model", str(tmp_path / "model")]
    main(["train", *source_args, *model_args, "--day", DAY])
    main(
        [
            "score",
            *source_args,
            *model_args,
            "--day",
            "2024-01-03",
            "--output",
            str(tmp_path / "scores"),
        ]
    )
    scores_df = spark.read.parquet(str(tmp_path / "scores"))
    assert (
        scores_df.count()
        == scores_df.dropna(subset=["predicted", "confidence"]).count()
        > 0
    )


def test_stream_processes_backlog_and_is_idempotent(spark, table, tmp_path):
    for kind, rows in zip(RESOURCE_KINDS, make_rows_for_days(EARLIER_DAY, DAY)):
        spark.createDataFrame(make_snapshot_table(kind, rows)).write.parquet(
            f"{tmp_path}/landing/{kind.source_table}"
        )
    path_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--location",
        str(tmp_path / "job"),
    ]
    for _ in range(2):
        main(["stream", "catalog", *path_args, "--table", table])
        assert count_rows_by_day(spark.table(table)) == {EARLIER_DAY: 6, DAY: 6}


def test_invalid_day_exits_with_usage_error(source, target):
    with pytest.raises(SystemExit, match="2"):
        main(["publish", *source, *target, "--day", "tomorrow"])


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ in help_text for name, job in REPORTS.items()
    )
