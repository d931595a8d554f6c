"""Tests for the storage requests that tasks issue against the lake."""

from unittest.mock import Mock

from pyarrow import fs

from railclock.sources.object_tasks import Store, move_files, put_files


def test_put_and_move_create_each_directory_once(tmp_path):
    filesystem = Mock(wraps=fs.LocalFileSystem())
    lake, annex = (
        Mock(open=Mock(return_value=(filesystem, str(tmp_path / name))))
        for name in ("lake", "annex")
    )
    put_files(lake, annex, [(f"datafiles/{n}.json", b"[]") for n in range(20)])
    assert filesystem.create_dir.call_count == 2

    listing = Store(lake).contents("datafiles", recursive=False)
    moves = [
        (path, mtime_us // 1000, size, path.replace("datafiles", "processed"))
        for path, mtime_us, size in listing
    ]
    move_files(lake, annex, moves)
    assert filesystem.create_dir.call_count == 3
    assert [file.read_bytes() for file in (tmp_path / "lake/processed").iterdir()] == [
        b"[]"
    ] * 20
