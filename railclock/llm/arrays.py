"""The numpy and Arrow steps that tasks share: ragged arrays, runs of equal values and hashing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each start, all in one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of rows that are equal in all columns."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def sort_within_groups(values: np.ndarray, counts: np.ndarray) -> None:
    """Sort each of consecutive groups in place, which is several times faster than one sort by group and value."""
    for group in np.split(values, np.cumsum(counts[:-1])):
        group.sort()


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers or flags in each group."""
    return np.diff(counts_to_offsets(values)[offsets])


def find_in_sorted(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal stretches, in order, that spans cover. Spans that touch are joined."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)], ends[np.append(gaps, True)]


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flag the positions inside spans that are in order and do not overlap."""
    borders = np.column_stack((starts, ends)).ravel()
    return np.repeat(
        np.arange(len(borders) + 1) % 2 == 1, np.diff(borders, prepend=0, append=size)
    )


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive rows whose sizes fit a budget. A larger row is a slice of its own."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, budget: int) -> Iterator[slice]:
    """Consecutive texts of about ``budget`` bytes in all."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), budget)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``budget`` bytes of ``text``."""
    for batch in batches:
        yield from (batch[rows] for rows in slice_texts_by_bytes(batch["text"], budget))


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, first byte lowest; zeros follow the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The raw bytes of consecutive groups of values, one group to a row."""
    offsets = pa.py_buffer(counts_to_offsets(counts) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(counts), [None, offsets, data]
    ).cast(pa.binary())


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Consecutive groups of values, one group to a row."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The number of values in each list. Null counts as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_span_lists(starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive groups of spans, as lists of ``start`` and ``end``."""
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), counts
    )


def propagate_nulls(values: pa.Array, model: pa.Array) -> pa.Array:
    """The values, but null wherever the model is."""
    return (
        pc.if_else(model.is_valid(), values, pa.scalar(None, values.type))
        if model.null_count
        else values
    )
