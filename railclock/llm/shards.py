"""Shuffle small per-word entries of a corpus by packing many entries into each row.

With one row per entry, the shuffle would be several times the size of the text. Instead, each task sorts its entries
by destination and sends each destination's entries as a single row of packed columns.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railclock.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    runs,
    sort_within_groups,
    flatten_text_bytes,
)

Entries = dict[str, np.ndarray]
Emitter = Callable[[Iterable[pa.RecordBatch]], Iterable[Entries]]

SHARD_ENTRIES = 1 << 20
# Maximum destinations per task, which keeps packed rows large. Higher shard counts use extra shuffle stages.
FAN_OUT = 4096
_REPACK_BYTES = 32 << 20


def choose_shard_count(spark: SparkSession, n_entries: int, shard_entries: int) -> int:
    """Return a shard count large enough to keep each shard near ``shard_entries`` and to use every core."""
    return max(-(-n_entries // shard_entries), spark.sparkContext.defaultParallelism)


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard id using its upper 32 bits."""
    return ((hashes >> 32) * n_shards >> 32).astype(np.int32)


def _pack(
    entries: Entries, fields: Mapping[str, type], shards_per_route: int
) -> pa.RecordBatch:
    """Pack entries into one row per ``route``, a range of ``shards_per_route`` consecutive shards."""
    routes = entries["shard"] // shards_per_route
    order = np.argsort(routes.astype(np.uint16), kind="stable")
    starts, counts = runs(routes[order])
    packed = {
        name: to_binary_array(np.asarray(entries[name], dtype)[order], counts)
        for name, dtype in fields.items()
    }
    return pa.record_batch({"route": routes[order[starts]].astype(np.int32), **packed})


def _unpack(batches: list[pa.RecordBatch], fields: Mapping[str, type]) -> Entries:
    return {
        name: np.concatenate(
            [flatten_text_bytes(batch[name])[0] for batch in batches]
        ).view(dtype)
        for name, dtype in fields.items()
    }


def _unpack_in_chunks(
    fields: Mapping[str, type], batches: Iterable[pa.RecordBatch]
) -> Iterator[Entries]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _REPACK_BYTES:
            yield _unpack(buffer, fields)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _unpack(buffer, fields)


def _emit_packed_entries(
    df: DataFrame, emit: Emitter, fields: Mapping[str, type], shards_per_route: int
) -> DataFrame:
    schema = ", ".join(["route int", *(f"{name} binary" for name in fields)])
    return df.mapInArrow(
        lambda batches: (
            _pack(entries, fields, shards_per_route) for entries in emit(batches)
        ),
        schema,
    )


def _shuffle_to_shards(
    df: DataFrame,
    emit: Emitter,
    fields: Mapping[str, type],
    n_shards: int,
    fan_out: int,
) -> DataFrame:
    """Pack and shuffle the emitted entries into one partition per shard."""
    shards_per_route = 1
    while shards_per_route * fan_out < n_shards:
        shards_per_route *= fan_out
    while shards_per_route > 1:
        routed_fields = {**fields, "shard": np.int32}
        df = (
            _emit_packed_entries(df, emit, routed_fields, shards_per_route)
            .hint("rebalance", "route")
            .sortWithinPartitions("route")
        )
        emit = partial(_unpack_in_chunks, routed_fields)
        shards_per_route = shards_per_route // fan_out
    return _emit_packed_entries(df, emit, fields, 1).repartitionById(
        n_shards, col("route")
    )


def _read_shard(
    fields: Mapping[str, type], batches: Iterable[pa.RecordBatch]
) -> tuple[int, Entries] | None:
    non_empty = [batch for batch in batches if len(batch)]
    return (
        (non_empty[0]["route"][0].as_py(), _unpack(non_empty, fields))
        if non_empty
        else None
    )


def scatter_gather(
    df: DataFrame,
    emit: Emitter,
    fields: Mapping[str, type],
    n_shards: int,
    process_shard: Callable[[int, Entries], tuple[np.ndarray, np.ndarray]],
    result_dtype: type,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Shuffle document entries to shards, process each shard, and group the results by document key.

    ``emit`` yields the columns named in ``fields`` plus each entry's ``shard``, and must handle key skew itself.
    ``process_shard`` receives a shard id and all its entries, and returns document keys and integer results of
    ``result_dtype``, at most as many as there are entries. The output has one row per returned ``key``, with its
    sorted results in ``answers``.
    """
    result_fields = {"key": np.int64, "answer": result_dtype}
    n_gather_shards = n_shards // 2 + 1

    def emit_results(batches: Iterable[pa.RecordBatch]) -> Iterator[Entries]:
        if shard := _read_shard(fields, batches):
            keys, results = process_shard(*shard)
            order = np.argsort(keys, kind="stable")
            yield {
                "shard": hash_to_shard(mix64(keys[order]), n_gather_shards),
                "key": keys[order],
                "answer": results[order],
            }

    def group_results_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if shard := _read_shard(result_fields, batches):
            order = np.argsort(shard[1]["key"], kind="stable")
            keys, results = (column[order] for column in shard[1].values())
            starts, counts = runs(keys)
            sort_within_groups(results, counts)
            yield pa.record_batch(
                {"key": keys[starts], "answers": to_list_array(results, counts)}
            )

    gathered = _shuffle_to_shards(
        _shuffle_to_shards(df, emit, fields, n_shards, fan_out),
        emit_results,
        result_fields,
        n_gather_shards,
        fan_out,
    )
    return gathered.mapInArrow(
        group_results_by_key,
        f"key long, answers array<{'long' if result_dtype is np.int64 else 'int'}>",
    )
