"""End-to-end tests of the CLI commands, run in the order a user would run them, from downloads to reports."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from railclock.cli import build_parser
from railclock.plans import dashboard
from railclock.plans.warehouse import FINAL_STOPS, Warehouse
from railclock.queries.sql import statement
from railclock.schemas import STAR_TABLES
from railclock.sources.scratch import get_checkpoint_dir
from tests.builders import (
    as_feed,
    at,
    read_lake_contents,
    write_lake_file,
    collect_sorted_tuples,
    make_sample_snapshots,
)
from tests.comparison import assert_matches_sql, assert_same_table, run_sql


@pytest.fixture(scope="module")
def run(spark):
    def run_command(*argv) -> None:
        args = build_parser().parse_args(map(str, argv))
        args.run(spark, args)

    return run_command


@pytest.fixture(scope="module")
def site(run, tmp_path_factory):
    """Return a directory populated by running collect, refresh and the snapshot export on sample downloads."""
    base_dir = tmp_path_factory.mktemp("site")
    documents = defaultdict(dict)
    for record in map(as_feed, make_sample_snapshots()):
        documents[record.pop("collected_at")][record.pop("train_id")] = record
    (base_dir / "downloads").mkdir()
    for timestamp, document in documents.items():
        (base_dir / f"downloads/feed_{timestamp}.json").write_text(json.dumps(document))

    run("collect", base_dir / "downloads", "--lake", base_dir / "lake")
    run(
        "refresh",
        "--lake",
        base_dir / "lake",
        "--warehouse",
        base_dir / "warehouse",
        "--cycle",
        "2025-08-17",
    )
    run(
        "snapshots",
        "--lake",
        base_dir / "lake",
        "--output",
        base_dir / "train_snapshots.parquet",
    )
    return base_dir


@pytest.mark.parametrize("name", dashboard.REPORTS)
def test_mart_report_matches_snapshot_report(spark, site, name):
    report = dashboard.report(Warehouse.under(spark, str(site / "warehouse")), name)
    assert_matches_sql(
        report if name == "station_delays" else report.drop("station"), name, site
    )


@pytest.mark.parametrize(
    ("since", "rows"), [("2025-08-16", ["1;C;A", "2;A;C"]), ("2025-08-17", [])]
)
def test_report_filters_by_date_and_writes_csv(run, site, tmp_path, since, rows):
    csv_args = ["--output", tmp_path / "routes", "--format", "csv", "--option", "sep=;"]
    run(
        "report",
        "worst_routes",
        "--warehouse",
        site / "warehouse",
        "--since",
        since,
        *csv_args,
    )
    (file,) = (tmp_path / "routes").glob("*.csv")
    assert [line[:5] for line in file.read_text().splitlines()] == rows


def test_sql_command_can_query_every_layer(run, site, capsys):
    counts = ", ".join(
        f"(SELECT count(*) FROM {view})"
        for view in ("staging_time_fact", "core_station_dim")
    )
    run(
        "sql",
        f"SELECT array({counts}, count(*)) FROM marts_final_stops",
        "--warehouse",
        site / "warehouse",
    )
    assert "[12, 4, 2]" in capsys.readouterr().out


def test_query_writes_result_and_refuses_to_overwrite(run, site, tmp_path):
    command = ["query", "stop_delay_series", site, "--output", tmp_path / "series"]
    run(*command)
    with pytest.raises(Exception, match="already exists"):
        run(*command)
    assert_same_table(
        pq.read_table(tmp_path / "series"),
        run_sql(statement("stop_delay_series"), site),
    )


def test_archive_moves_prefix_and_saves_report_to_catalog_table(spark, run, lake):
    for path in ("datafiles/retry/a.json", "datafiles/b.json"):
        write_lake_file(lake, path, "[]")
    run(
        "archive",
        "--lake",
        lake.root,
        "--prefix",
        "datafiles/retry/",
        "--to",
        "attic",
        "--table",
        "moved_files",
    )
    assert collect_sorted_tuples(spark.table("moved_files")) == [
        ("attic/a.json", "datafiles/retry/a.json", 1)
    ]
    assert sorted(read_lake_contents(lake)) == ["attic/a.json", "datafiles/b.json"]


def test_ingest_and_board_streams_update_live_board(spark, run, lake, tmp_path):
    snapshots_dir = tmp_path / "snapshots"
    state_args = ["--state", tmp_path / "board"]
    for batch_id, records in enumerate(
        [make_sample_snapshots()[:3], make_sample_snapshots()[3:]]
    ):
        write_lake_file(lake, f"datafiles/{batch_id}.json", records)
        run(
            "ingest",
            "--lake",
            lake.root,
            "--state",
            tmp_path / "ingest",
            "--snapshots",
            snapshots_dir,
        )
        run("stream", "board", snapshots_dir, *state_args, "--batch-bytes", 1_000_000)
    run("live", "board", *state_args, "--output", tmp_path / "now")
    board = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "now")),
        "train_id",
        "collected_at",
        "latitude",
    )
    assert board == [
        ("60", at("14:45"), 45.1),
        ("61", at("14:45"), None),
        ("62", at("12:10"), None),
    ]
    assert (tmp_path / "lake/processed/1.json").exists()


def test_layer_commands_lose_no_data_after_incomplete_cycle(
    spark, run, lake, warehouse, tmp_path
):
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    write_lake_file(lake, "datafiles/first.json", make_sample_snapshots()[:3])
    run(
        "refresh",
        "--lake",
        lake.root,
        *warehouse_args,
        "--cycle",
        "2025-08-17T06:30",
        "--stages",
        "staging",
    )
    run("refresh", "--lake", lake.root, *warehouse_args, "--stages", "archive")
    assert (tmp_path / "lake/processed/first.json").exists() and not warehouse.core(
        "time_fact"
    ).exists()

    write_lake_file(lake, "datafiles/second.json", make_sample_snapshots()[3:])
    run("load", "--lake", lake.root, *warehouse_args)
    run("core", *warehouse_args)
    run("statistics", "core", *warehouse_args, "--output", tmp_path / "statistics")
    counts = spark.read.parquet(str(tmp_path / "statistics")).filter("n_rows = n_keys")
    assert dict(collect_sorted_tuples(counts, "table_name", "n_rows")) == dict(
        zip(STAR_TABLES, [12, 6, 2, 4, 1, 6])
    )


def test_merge_marts_and_expire_commands_run_standalone(
    spark, run, awkward_dir, tmp_path, capsys
):
    warehouse_args = ["--warehouse", tmp_path, "--marts", tmp_path / "elsewhere"]
    run("merge", awkward_dir, *warehouse_args)
    run("marts", *warehouse_args)
    expected = run_sql(statement("refresh_final_stop_mart"), awkward_dir)
    mart = Warehouse.under(
        spark, str(tmp_path), marts=str(tmp_path / "elsewhere")
    ).marts(FINAL_STOPS)
    assert_same_table(mart.read().select(expected.column_names).toArrow(), expected)

    run("expire", "--days", 1, *warehouse_args)
    assert "train_instance_date=2025-12-06" in capsys.readouterr().out


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)
