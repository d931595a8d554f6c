"""Executor-side file operations on the data lake. Every operation is safe to retry after executor loss."""

import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Row

from railclock.sources.address import StorageLocation

# Subdirectories of the lake's auxiliary directory, for staging files and for files replaced during archiving.
DRAFTS_DIR = "drafts"
SUPERSEDED_DIR = "superseded"

_MAX_BATCH_FILES = 10_000
_MAX_BATCH_BYTES = 8 << 20
_LISTING_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("modified_at", pa.timestamp("us", "UTC")),
        ("n_bytes", pa.int64()),
    ]
)


class Store:
    """File system client for the objects under one root, addressed by relative path."""

    def __init__(self, root: StorageLocation):
        self.fs, path = root.open()
        self.root = path.rstrip("/")
        self._last_made: str | None = None

    def locate(self, path: str) -> str:
        """Return an object's full path. Paths come from data, so traversal outside the root is rejected."""
        if ".." in path.split("/"):
            raise ValueError(f"{path!r} is not a path inside the lake")
        return f"{self.root}/{path}"

    def contents(
        self, folder: str, recursive: bool
    ) -> Iterator[tuple[str, int | None, int | None]]:
        """Yield the path, modification time and size of each file, plus subdirectory paths unless ``recursive``."""
        selector = fs.FileSelector(
            self.locate(folder).rstrip("/"), allow_not_found=True, recursive=recursive
        )
        for info in self.fs.get_file_info(selector):
            path = info.path[len(self.root) :].lstrip("/")
            if info.is_file:
                yield path, info.mtime_ns // 1000, info.size
            elif not recursive:
                yield f"{path}/", None, None

    def info(self, path: str) -> fs.FileInfo:
        """Return an object's type, size and modification time."""
        return self.fs.get_file_info(self.locate(path))

    def read(self, path: str) -> bytes:
        """Read an object's entire content."""
        with self.fs.open_input_stream(self.locate(path), compression=None) as stream:
            return stream.readall()

    def write(self, path: str, content: bytes) -> None:
        """Create an object."""
        self.make_parent(path)
        with self.fs.open_output_stream(self.locate(path), compression=None) as stream:
            stream.write(content)

    def move(self, source: str, target_store: "Store", target: str) -> None:
        """Rename an object within its file system. Object stores delete the source only after copying it."""
        target_store.make_parent(target)
        self.fs.move(self.locate(source), target_store.locate(target))

    def make_parent(self, path: str) -> None:
        """Create a path's parent directory. Consecutive calls for the same directory cost a single request."""
        if (parent_dir := posixpath.dirname(self.locate(path))) != self._last_made:
            self.fs.create_dir(parent_dir)
            self._last_made = parent_dir


def open_folders(
    root: StorageLocation, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand the directory entries of a listing (paths ending in '/') into their contents."""
    store = Store(root)
    for batch in batches:
        is_folder = pc.ends_with(batch["file_path"], "/")
        yield batch.filter(pc.invert(is_folder)).cast(_LISTING_SCHEMA)
        for folder in batch["file_path"].filter(is_folder).to_pylist():
            for rows in batched(store.contents(folder, recursive), _MAX_BATCH_FILES):
                yield pa.record_batch(list(zip(*rows)), schema=_LISTING_SCHEMA)


def read_files(
    root: StorageLocation, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the ``body`` of each ``file_path``, buffering only a few megabytes at a time."""
    store = Store(root)
    for batch in batches:
        bodies, buffered_bytes = [], 0
        for n_read, path in enumerate(batch["file_path"].to_pylist(), start=1):
            bodies.append(store.read(path))
            buffered_bytes += len(bodies[-1])
            if buffered_bytes >= _MAX_BATCH_BYTES or n_read == len(batch):
                yield batch[n_read - len(bodies) : n_read].append_column(
                    "body", pa.array(bodies, pa.binary())
                )
                bodies, buffered_bytes = [], 0


def put_files(
    root: StorageLocation, annex_root: StorageLocation, objects: Iterable[Row]
) -> None:
    """Atomically write each ``body`` to its ``file_path``. A path ending in '/' creates a directory."""
    store = Store(root)
    annex_store = Store(annex_root)
    for path, body in objects:
        if path.endswith("/"):
            store.make_parent(path)
        else:
            annex_store.write(staging_path := f"{DRAFTS_DIR}/{uuid.uuid4().hex}", body)
            annex_store.move(staging_path, store, path)


def move_files(
    root: StorageLocation, annex_root: StorageLocation, moves: Iterable[Row]
) -> None:
    """Move each file to its target if its modification time and size still match the listing.

    No data is lost: a file without a target, and any existing file at a target path, are kept as superseded.
    """
    store = Store(root)
    annex_store = Store(annex_root)
    superseded_dir = f"{SUPERSEDED_DIR}/{uuid.uuid4().hex}"
    for source, modified_millis, n_bytes, target in moves:
        source_info = store.info(source)
        if not source_info.is_file or (
            source_info.mtime_ns // 1_000_000,
            source_info.size,
        ) != (modified_millis, n_bytes):
            continue
        if target and store.info(target).is_file:
            store.move(target, annex_store, f"{superseded_dir}/{target}")
        store.move(
            source,
            store if target else annex_store,
            target or f"{superseded_dir}/{source}",
        )


# Pickle this module by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
