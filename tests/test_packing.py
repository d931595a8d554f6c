"""Tests for archive compaction, restore and backfill. The malformed contents are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

from railclock.cli import build_parser
from railclock.plans.archive import archive_prefix
from railclock.plans.backfill import backfill
from railclock.plans.packing import (
    compact_archive,
    find_redundant_originals,
    restore_files,
)
from railclock.plans.staging import read_lake_snapshots
from railclock.session import overridden
from railclock.sources import packed
from railclock.sources.lake import Lake
from railclock.sources.table import NULL_PARTITION, Table
from tests.builders import (
    read_lake_contents,
    write_lake_file,
    make_snapshot,
    stop,
    collect_sorted_tuples,
    make_sample_snapshots,
)

ARCHIVED_FILES = {
    "processed/a_2025-08-16_12_10.json": b"[]",
    "processed/b_2025-08-16_23_55.json": b"[]",
    "processed/old/_2025-08-17_00_00.json": b'[{"from": "\xe9"',
    "processed/a_2025-02-30_12_10.json": b"\0\xff" * 1_000_000,
    "processed/.json": b"",
}


@pytest.fixture
def elsewhere(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "elsewhere"))


def count_files_per_date(tmp_path: Path) -> Counter:
    return Counter(
        file.parent.name.partition("=")[2]
        for file in (tmp_path / "lake.annex").rglob("*.parquet")
    )


def test_pack_and_restore_round_trip_archived_files_byte_for_byte(
    spark, lake, elsewhere, tmp_path
):
    ignored_files = dict.fromkeys(
        [
            "datafiles/a.json",
            "processed/b.JSON",
            "processed/c.json.tmp",
            "processed2/d.json",
        ],
        b"[]",
    )
    for path, content in (ARCHIVED_FILES | ignored_files).items():
        write_lake_file(lake, path, content)
    for argv in (
        ["pack", "--lake", lake.root, "--output", str(tmp_path / "redundant")],
        ["restore", lake.packed().path, "--lake", elsewhere.root],
    ):
        args = build_parser().parse_args(argv)
        args.run(spark, args)

    assert read_lake_contents(elsewhere) == ARCHIVED_FILES
    assert read_lake_contents(lake) == ARCHIVED_FILES | ignored_files
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "redundant")), "file_path"
    ) == sorted((path,) for path in ARCHIVED_FILES)
    assert count_files_per_date(tmp_path) == {
        "2025-08-16": 1,
        "2025-08-17": 1,
        NULL_PARTITION: 1,
    }


def test_incremental_compaction_rewrites_only_affected_partitions_after_failure(
    lake, monkeypatch
):
    def raise_storage_error(*args):
        raise OSError("storage is down")

    for path, content in ARCHIVED_FILES.items():
        write_lake_file(lake, path, content)
    compact_archive(lake)
    write_lake_file(lake, "processed/c_2025-08-17_08_00.json", "[]")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(Table, "_publish", raise_storage_error)
        compact_archive(lake)
    assert find_redundant_originals(lake).count() == len(ARCHIVED_FILES)

    for _ in range(2):
        compact_archive(lake)
    assert lake.packed().version().number == 2
    assert lake.packed().changed_since(1) == {"2025-08-17"}
    assert lake.packed().read().count() == len(ARCHIVED_FILES) + 1


def test_reused_path_keeps_both_versions_without_duplicate_reads(lake, elsewhere):
    for train_id in ("9", "10"):
        write_lake_file(
            lake, "datafiles/a.json", [make_snapshot(train_id, "12:10", [stop("A")])]
        )
        archive_prefix(lake)
        assert not lake.packed().exists() or find_redundant_originals(lake).isEmpty()
        compact_archive(lake)
    assert lake.packed().read().count() == 2
    assert collect_sorted_tuples(read_lake_snapshots(lake), "train_id") == [
        ("10",),
        ("9",),
    ]
    restore_files(lake.packed(), elsewhere)
    assert read_lake_contents(elsewhere) == read_lake_contents(lake)


def test_restore_does_not_overwrite_and_restored_files_are_not_recompacted(
    spark, lake, elsewhere
):
    for name in ("a", "ab", "b"):
        write_lake_file(lake, f"processed/{name}.json", name)
    compact_archive(lake)
    write_lake_file(elsewhere, "processed/a.json", "newer")
    restore_files(lake.packed(), elsewhere, prefix="processed/a")
    assert read_lake_contents(elsewhere) == {
        "processed/a.json": b"newer",
        "processed/ab.json": b"ab",
    }
    compact_archive(Lake(spark, elsewhere.root, lake.annex))
    assert collect_sorted_tuples(lake.packed().read(), "string(body)") == [
        ("a",),
        ("ab",),
        ("b",),
        ("newer",),
    ]


def test_backfill_does_not_need_originals_after_compaction(
    spark, lake, elsewhere, warehouse
):
    write_lake_file(lake, "processed/a_2025-08-16_12_10.json", make_sample_snapshots())
    write_lake_file(lake, "processed/latin.json", b'[{"from": "\xe9"}]')
    from_originals = collect_sorted_tuples(
        backfill(lake, warehouse),
        "train_id",
        "n_records",
        "n_lost",
        "final_delay_minutes",
    )
    compact_archive(lake)
    from_compacted = backfill(Lake(spark, elsewhere.root, lake.annex), warehouse)
    assert (
        collect_sorted_tuples(
            from_compacted, "train_id", "n_records", "n_lost", "final_delay_minutes"
        )
        == from_originals
    )
    assert len(from_originals) == 2


def test_large_partition_is_split_into_files_by_size(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(packed, "_CONTENT_PER_FILE", 1000)
    for minute in range(60):
        write_lake_file(lake, f"processed/a_2025-08-16_12_{minute:02}.json", "x" * 100)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        compact_archive(lake)
    assert 1 < count_files_per_date(tmp_path)["2025-08-16"] <= 7
