"""Column-wise construction of the suffix array and longest common prefix (LCP) array of a string collection.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation
sequencing datasets" (2012). All strings are scanned right to left in lockstep. Each pass inserts one more symbol of
every string into the collection's Burrows-Wheeler transform (BWT), which ranks each string's next longer suffix.
Between passes only one position per string stays in memory: the BWT, LCP array and suffix array are spilled
to a file that the next pass reads sequentially, merges with its insertions and rewrites.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs

from railclock.sources.address import StorageLocation

# A BWT entry packs its symbol into the high bits and its row into the low 32. Sorted entries follow the order of the
# suffixes that start with them, so the LF mapping (row to next longer suffix) is a binary search for any alphabet.
_ROW_MASK = 0xFFFFFFFF
_COLUMN_DTYPES = (np.int64, np.int32, np.uint16)
MAX_STRING_LENGTH = np.iinfo(np.uint16).max


class SpillFiles:
    """Manages the spill file that holds intermediate arrays between passes."""

    def __init__(self, filesystem: fs.FileSystem, spill_dir: str):
        self._system = filesystem
        self._path = f"{spill_dir}/columns"
        self._sizes: list[int] = []

    def write(self, *columns: np.ndarray) -> None:
        """Write the BWT, suffix array and LCP array to the spill file."""
        with self._system.open_output_stream(self._path, compression=None) as stream:
            self._sizes = [
                stream.write(column.astype(dtype, copy=False))
                for column, dtype in zip(columns, _COLUMN_DTYPES)
            ]

    def read(self) -> list[np.ndarray]:
        """Read the most recently written arrays and delete the spill file."""
        with self._system.open_input_stream(self._path, compression=None) as stream:
            columns = [
                np.frombuffer(stream.read_buffer(size), dtype)
                for size, dtype in zip(self._sizes, _COLUMN_DTYPES)
            ]
        self._system.delete_file(self._path)
        return columns


@contextmanager
def pass_files(place: StorageLocation) -> Iterator[SpillFiles]:
    """Yield ``SpillFiles`` in a unique temporary directory, so a retried task never sees a failed attempt's files."""
    filesystem, parent_dir = place.open()
    spill_dir = f"{parent_dir}/{uuid.uuid4().hex}"
    filesystem.create_dir(spill_dir)
    try:
        yield SpillFiles(filesystem, spill_dir)
    finally:
        filesystem.delete_dir(spill_dir)


def _merge_arrays(
    existing: np.ndarray,
    is_existing: np.ndarray,
    insert_idx: np.ndarray,
    new_values: np.ndarray | int,
) -> np.ndarray:
    merged = np.empty(len(is_existing), existing.dtype)
    merged[is_existing], merged[insert_idx] = existing, new_values
    return merged


def _common_prefix_lengths(
    prev_entries: np.ndarray, entries: np.ndarray, bwt: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of the suffixes that start with each pair of adjacent BWT entries.

    If the entries have the same symbol, this is one plus the minimum LCP between their rows. Otherwise it is zero.
    """
    prefix_lengths = np.zeros(len(prev_entries), lcp.dtype)
    same_symbol_idx = np.flatnonzero((prev_entries ^ entries) <= _ROW_MASK)
    start_rows = prev_entries[same_symbol_idx] & _ROW_MASK
    end_rows = entries[same_symbol_idx] & _ROW_MASK
    min_lcp = np.minimum(lcp[start_rows + 1], lcp[end_rows])
    scan_idx = np.flatnonzero((end_rows - start_rows > 2) & (min_lcp > 0))
    n_strings = len(lcp) - len(bwt)
    same_first_symbol = (
        bwt[start_rows[scan_idx] - n_strings] ^ bwt[end_rows[scan_idx] - n_strings]
    ) <= _ROW_MASK
    min_lcp[scan_idx[~same_first_symbol]] = 0
    # Sort ranges by descending start row so that reduceat does not also scan the gaps between them.
    scan_idx = scan_idx[same_first_symbol][
        np.argsort(-start_rows[scan_idx[same_first_symbol]])
    ]
    range_min = np.minimum.reduceat(
        lcp, np.column_stack((start_rows[scan_idx] + 1, end_rows[scan_idx])).ravel()
    )[::2]
    min_lcp[scan_idx] = np.minimum(min_lcp[scan_idx], range_min)
    prefix_lengths[same_symbol_idx] = min_lcp + 1
    return prefix_lengths


def sort_suffixes(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    stride: int,
    spill_files: SpillFiles,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of all non-empty suffixes.

    Each string consists of ``length`` symbols spaced ``stride`` apart from its start offset. Equal suffixes keep
    the order of their strings, and no common prefix extends past the end of a string.
    """
    n_strings = len(starts)
    rows = np.arange(n_strings)
    cursors = starts + lengths * stride
    spill_files.write(np.empty(0), cursors, np.zeros(n_strings))
    while (is_active := cursors > starts).any():
        rows = rows[is_active]
        cursors = cursors[is_active] - stride
        starts = starts[is_active]
        entries = symbols[cursors].astype(np.int64) << 32 | rows
        order = np.argsort(entries)
        entries = entries[order]
        cursors = cursors[order]
        starts = starts[order]

        bwt, suffixes, lcp = spill_files.read()
        insert_idx = np.searchsorted(bwt, entries) + np.arange(len(entries))
        rows = n_strings + insert_idx
        is_existing = np.ones(len(lcp) + len(rows), bool)
        is_existing[rows] = False
        merged_bwt = _merge_arrays(bwt, is_existing[n_strings:], insert_idx, entries)

        # An insertion changes the LCP of its own row and of the existing row that follows it.
        successor_idx = insert_idx[np.diff(insert_idx, append=len(merged_bwt)) > 1] + 1
        update_idx = np.concatenate((insert_idx[insert_idx > 0], successor_idx))
        prefix_lengths = _common_prefix_lengths(
            merged_bwt[update_idx - 1], merged_bwt[update_idx], bwt, lcp
        )
        lcp = _merge_arrays(lcp, is_existing, rows, 0)
        lcp[n_strings + update_idx] = prefix_lengths

        old_rows = merged_bwt & _ROW_MASK
        merged_bwt -= old_rows
        merged_bwt += np.flatnonzero(is_existing).take(old_rows)
        spill_files.write(
            merged_bwt, _merge_arrays(suffixes, is_existing, rows, cursors), lcp
        )
    _, suffixes, lcp = spill_files.read()
    return suffixes[n_strings:], lcp[n_strings:]
