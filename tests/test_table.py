"""Tests that table writes are atomic and affect only the targeted partitions."""

from datetime import date, timedelta
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest

from railclock.operators.high_water import HighWaterMark
from railclock.plans.retention import expire_partitions
from railclock.sources.table import NULL_PARTITION, Load, Table
from tests.builders import at, make_df, collect_sorted_tuples

FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "day date, id bigint", values)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "table"), "day", "id")
    table.replace(rows((FIRST, 3), (FIRST, 1), (FIRST, 2), (SECOND, 4), (None, 5)))
    return table


def ids(table: Table) -> list[int]:
    """Return the sorted IDs visible to a new reader of the table."""
    return [
        value
        for (value,) in collect_sorted_tuples(
            Table(table.spark, table.path, "day").read(), "id"
        )
    ]


def test_rows_are_partitioned_by_date_and_sorted_within_partitions(table):
    assert table.partitions() == {str(FIRST), str(SECOND), NULL_PARTITION}
    (file_uri,) = table.read([str(FIRST)]).inputFiles()
    assert pq.ParquetFile(unquote(urlsplit(file_uri).path)).read()[
        "id"
    ].to_pylist() == [1, 2, 3]
    assert collect_sorted_tuples(table.read([NULL_PARTITION])) == [(None, 5)]


def test_partition_overwrite_does_not_affect_other_partitions_or_existing_readers(
    table, rows
):
    original_files = table.read([str(FIRST)]).inputFiles()
    original_df = table.read()
    pinned_table = table.pinned()
    table.replace(rows((SECOND, 9)), [str(SECOND)])
    assert ids(table) == [1, 2, 3, 5, 9]
    assert table.read([str(FIRST)]).inputFiles() == original_files
    assert table.changed_since(1) == {str(SECOND)}
    assert (
        collect_sorted_tuples(original_df, "max(id)")
        == collect_sorted_tuples(pinned_table.read(), "max(id)")
        == [(5,)]
    )


def test_failed_write_leaves_table_unchanged(table, spark, rows):
    with pytest.raises(Exception, match="task failed"):
        table.replace(
            spark.range(3).selectExpr(
                "current_date() AS day", "bigint(raise_error('task failed')) AS id"
            )
        )
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace(rows((FIRST, 9)), [str(SECOND)])
    with pytest.raises(ValueError, match="differ in the columns"):
        table.replace(rows((FIRST, 9)).selectExpr("day", "string(id)"), [str(FIRST)])
    with pytest.raises(ValueError, match="differ in the columns"):
        table.append(rows((FIRST, 9)).selectExpr("*", "1 AS extra"))
    assert ids(table) == [1, 2, 3, 4, 5]


def test_stale_writer_fails_on_commit_conflict(table, rows):
    stale_table = table.pinned()
    table.append(rows((FIRST, 6)))
    with pytest.raises(FileExistsError):
        stale_table.append(rows((FIRST, 7)))
    assert ids(table) == [1, 2, 3, 4, 5, 6]


def test_load_is_idempotent_across_compaction(table, rows):
    table.append(rows((FIRST, 6)), Load("stream", 0))
    table.compact()
    table.append(rows((FIRST, 6)), Load("stream", 0))
    assert ids(table) == [1, 2, 3, 4, 5, 6]
    assert len(table.read([str(FIRST)]).inputFiles()) == 1


def test_retention_drops_only_expired_partitions(table, rows):
    table.append(rows((FIRST + timedelta(days=14), 6)))
    retained_files = table.read([str(SECOND)]).inputFiles()
    assert expire_partitions(table) == []
    assert expire_partitions(table, 14) == [FIRST]
    assert expire_partitions(table, 14) == []
    assert ids(table) == [4, 5, 6]
    assert table.read([str(SECOND)]).inputFiles() == retained_files
    assert [folder.rpartition("/")[2] for folder in table.unused_folders()] == [
        f"day={FIRST}"
    ]


def test_high_water_mark_reflects_overwritten_and_dropped_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "timed"), "day")

    def write_partition(day, timestamp):
        notes = HighWaterMark(table, "seen").notes
        table.replace(
            make_df(spark, "day date, seen timestamp", [(day, timestamp)]),
            [str(day)],
            notes=notes,
        )

    def get_high_water_mark_seconds():
        micros = HighWaterMark(table, "seen").micros
        return micros and micros / 1e6

    assert get_high_water_mark_seconds() is None
    write_partition(FIRST, at("12:00"))
    write_partition(SECOND, at("10:00"))
    assert get_high_water_mark_seconds() == at("12:00").timestamp()
    write_partition(FIRST, None)
    assert get_high_water_mark_seconds() == at("10:00").timestamp()
    table.drop_partitions([str(SECOND)])
    assert get_high_water_mark_seconds() is None


@pytest.mark.parametrize("n_versions", [1, 2, 3, 8, 13])
def test_new_reader_resolves_latest_version(spark, tmp_path, rows, n_versions):
    days = [FIRST + timedelta(offset) for offset in range(n_versions)]
    table = Table(spark, str(tmp_path), "day")
    table.replace(rows(*((day, 1) for day in days)))
    for day in days[1:]:
        table.drop_partitions([str(day)])
    assert Table(spark, str(tmp_path), "day").version().number == n_versions
