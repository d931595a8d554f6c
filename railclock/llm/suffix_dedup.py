"""Exact substring deduplication: remove long byte strings that repeat in a corpus, using suffix arrays.

In a suffix array, occurrences of a repeated string are adjacent and share a long common prefix. A suffix array of the
whole corpus is too large for one task, so the corpus is partitioned into collections that co-locate equal strings:

* Every window of ``min_bytes`` has a content-defined *anchor* (its minimizer). Consecutive windows with the
  same anchor form a *segment*. Equal windows have equal anchors, so segments are partitioned by anchor,
  and anchors that occur only once are skipped.
* Segments are deduplicated by a 128-bit digest, so exact copies do not inflate a collection.
* If an anchor still has too much text for one collection, its segments are split again with longer anchors.

Each collection's suffix array and longest common prefix (LCP) array are built by the column-wise algorithm in ``bwt``.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    first,
    length,
    lit,
    pmod,
    struct,
)

from railclock.llm.arrays import (
    to_binary_array,
    sliding_uint64,
    group_sums,
    list_lengths,
    merge_spans,
    counts_to_offsets,
    concat_ranges,
    runs,
    slice_by_size,
    to_span_lists,
    span_mask,
    rebatch_by_text_bytes,
    flatten_text_bytes,
)
from railclock.llm.bwt import MAX_STRING_LENGTH, pass_files, sort_suffixes
from railclock.llm.corpus import Workspace, keyed, select_text_bytes
from railclock.operators.joins import null_safe_join, union_all
from railclock.sources.address import StorageLocation
from railclock.sources.folder import get_storage_location

COLLECTION_BYTES = 1 << 19
# Suffix array construction is quadratic in string length, so several bytes are packed into one symbol.
_MAX_SYMBOL_BYTES = 20
_BATCH_BYTES = 4 << 20
_SCAN_BYTES = 1 << 15
_SEGMENT_SCHEMA = "key long, origin int, start int, length int, anchor long, digest binary, copies long"
_SEGMENT_TEXT_SCHEMA = "key long, origin int, anchor long, crowded boolean, text binary"
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept binary"


def _find_anchor_changes(
    data: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows where the anchor changes and each new anchor's offset (the leftmost minimum n-gram hash)."""
    n_candidates = min_bytes - anchor_bytes + 1
    ngrams = sliding_uint64(data)
    multiplier = (0x9E3779B97F4A7C15 << 8 * max(0, 8 - anchor_bytes)) % 2**64
    windows, anchors = [], []
    for scan_start in range(0, len(data) - min_bytes + 1, _SCAN_BYTES):
        min_hashes = (
            ngrams[scan_start : scan_start + _SCAN_BYTES + n_candidates - 1]
            * multiplier
            & 0xFFFFFFFF00000000
        )
        min_hashes |= np.arange(
            scan_start, scan_start + len(min_hashes), dtype=np.uint64
        )
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        changes, _ = runs(min_hashes)
        windows.append(scan_start + changes)
        anchors.append(min_hashes[changes].astype(np.uint32))
    windows = np.concatenate(windows)
    anchors = np.concatenate(anchors)
    changes, _ = runs(anchors)
    return windows[changes], anchors[changes]


def _split_into_segments(
    min_bytes: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts, each starting at offset ``origin`` of document ``key``, so that every window is in one segment.

    Among duplicate segments in a batch, the first holds the count in ``copies``. The rest get 0 and are merged
    where consecutive.
    """
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        data, offsets = flatten_text_bytes(batch["text"])
        if len(data) < min_bytes:
            continue
        changes, anchors = _find_anchor_changes(data, min_bytes, anchor_bytes)
        boundaries = np.sort(np.concatenate((changes, offsets)))
        starts, stops = (
            boundaries[:-1][np.diff(boundaries) > 0],
            boundaries[1:][np.diff(boundaries) > 0],
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(stops + min_bytes - 1, offsets[rows + 1])
        rows, starts, ends = (
            column[ends - starts >= min_bytes] for column in (rows, starts, ends)
        )
        anchors, text = (
            anchors[np.searchsorted(changes, starts, "right") - 1],
            data.tobytes(),
        )
        anchors = b"".join(
            [
                xxhash.xxh3_64_digest(text[pos : pos + anchor_bytes])
                for pos in anchors.tolist()
            ]
        )
        digests = [
            xxhash.xxh3_128_digest(text[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        digests = pa.array(digests, pa.binary())
        copies = np.zeros(len(rows), np.int64)
        _, first_idx, counts = np.unique(
            digests.dictionary_encode().indices, return_index=True, return_counts=True
        )
        copies[first_idx] = counts
        run_starts, counts = runs(rows, np.where(copies > 0, starts, -1))
        rows, starts, ends = (
            rows[run_starts],
            starts[run_starts],
            ends[run_starts + counts - 1],
        )
        origins = batch["origin"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "origin": origins,
                "start": (origins + starts - offsets[rows]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "anchor": np.frombuffer(anchors, np.int64)[run_starts],
                "digest": digests.take(run_starts),
                "copies": copies[run_starts],
            }
        )


def _extract_segment_texts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract the text of each segment listed in the ``wanted`` column."""
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        data, offsets = flatten_text_bytes(batch["text"])
        segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        rows = np.repeat(np.arange(len(batch)), list_lengths(batch["wanted"]))
        starts = (
            offsets[rows]
            + segments["start"].to_numpy()
            - batch["origin"].to_numpy()[rows]
        )
        ends, buffer = starts + segments["length"].to_numpy(), data.tobytes()
        for chunk in slice_by_size(ends - starts, _BATCH_BYTES):
            texts = [
                buffer[start:end]
                for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
            ]
            columns = [
                batch["key"].take(rows[chunk]),
                *segments[chunk].drop_columns("length").columns,
                pa.array(texts),
            ]
            yield pa.record_batch(
                columns, names=["key", "origin", "anchor", "crowded", "text"]
            )


def _find_repeats_in_collection(
    min_bytes: int, location: StorageLocation, collection: pa.Table
) -> pa.Table:
    """Return the spans of windows whose suffix shares a ``min_bytes`` prefix with an adjacent suffix array entry.

    Each symbol packs ``stride`` bytes. A segment is added once per byte alignment, so that a suffix starts at
    every byte and the result is byte-exact.
    """
    data, offsets = flatten_text_bytes(collection["text"].combine_chunks())
    stride = max(
        n
        for n in range(1, _MAX_SYMBOL_BYTES + 1)
        if min_bytes % n == 0 and n * n <= min_bytes
    )
    ngrams = np.ndarray(len(data) - stride + 1, f"V{stride}", data, strides=(1,)).copy()
    ngrams = pa.Array.from_buffers(
        pa.binary(stride), len(ngrams), [None, pa.py_buffer(ngrams.view(np.uint8))]
    )
    symbols = ngrams.dictionary_encode().indices.to_numpy()
    n_alignments = np.minimum(np.diff(offsets) - min_bytes + 1, stride)
    starts = concat_ranges(offsets[:-1], n_alignments)
    with pass_files(location) as files:
        lengths = (np.repeat(offsets[1:], n_alignments) - starts) // stride
        suffixes, lcp = sort_suffixes(symbols, starts, lengths, stride, files)

    matches = np.flatnonzero(lcp >= min_bytes // stride)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes[matches]] = is_repeated[suffixes[matches - 1]] = True
    run_starts, counts = runs(is_repeated)
    run_starts, counts = (
        run_starts[is_repeated[run_starts]],
        counts[is_repeated[run_starts]],
    )
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    starts = (
        collection["origin"].to_numpy()[rows] + run_starts - offsets[rows]
    ).astype(np.int32)
    lengths = (counts + min_bytes - 1).astype(np.int32)
    return pa.table(
        {"key": collection["key"].take(rows), "start": starts, "length": lengths}
    )


def _find_repeated_spans(
    workspace: Workspace,
    texts: DataFrame,
    min_bytes: int,
    collection_bytes: int,
    location: StorageLocation,
) -> Iterator[DataFrame]:
    """Tables of ``key``, ``start`` and ``length`` that together cover exactly the repeated windows."""
    for anchor_bytes in sorted(
        {max(1, min_bytes // 3), min_bytes - min_bytes // 25, min_bytes}
    ):
        segments = workspace.store(
            texts.mapInArrow(
                partial(_split_into_segments, min_bytes, anchor_bytes), _SEGMENT_SCHEMA
            )
        )
        yield segments.filter("copies = 0").select("key", "start", "length")
        segments = segments.filter("copies > 0")
        repeated_anchors = (
            segments.groupBy("anchor").agg(F.sum("copies").alias("n")).filter("n > 1")
        )
        segments = workspace.store(
            null_safe_join(segments, repeated_anchors, ["anchor"], "left_semi")
        )

        position_aggs = [
            first(name).alias(name) for name in ("key", "origin", "start", "length")
        ]
        distinct_segments = workspace.store(
            segments.groupBy("anchor", "digest").agg(
                F.sum("copies").alias("copies"), *position_aggs
            )
        )
        duplicates = segments.join(
            distinct_segments.filter("copies > 1"), ["anchor", "digest"], "left_semi"
        )
        yield duplicates.select("key", "start", "length")

        # Only anchors with several distinct segments, at least one of them unduplicated, can yield more matches.
        anchor_stats = distinct_segments.groupBy("anchor").agg(
            expr("sum(length) AS load"), expr("min(copies) AS fewest")
        )
        is_oversized = (col("load") > collection_bytes) & lit(anchor_bytes < min_bytes)
        candidates = null_safe_join(
            distinct_segments, anchor_stats.filter("fewest = 1"), ["anchor"], "inner"
        ).withColumn("crowded", is_oversized)
        candidates = candidates.repartition("key", "origin").groupBy("key", "origin")
        candidates = candidates.agg(
            collect_list(struct("start", "length", "anchor", "crowded")).alias("wanted")
        )
        segment_texts = workspace.store(
            texts.join(candidates, ["key", "origin"]).mapInArrow(
                _extract_segment_texts, _SEGMENT_TEXT_SCHEMA
            )
        )

        sizes = dict(
            segment_texts.groupBy("crowded").agg(F.sum(length("text"))).collect()
        )
        collection_id = pmod("anchor", lit(sizes.get(False, 0) // collection_bytes + 1))
        collections = segment_texts.filter("NOT crowded").select(
            collection_id.alias("collection"), "key", "origin", "text"
        )
        yield collections.groupBy("collection").applyInArrow(
            lambda table: _find_repeats_in_collection(min_bytes, location, table),
            "key long, start int, length int",
        )
        if True not in sizes:
            return
        texts = segment_texts.filter("crowded").select("key", "origin", "text")


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        data, offsets = flatten_text_bytes(batch["text"])
        # Leave a gap of one position between texts so that spans from adjacent texts are not merged.
        origins = offsets[:-1] + np.arange(len(batch))
        spans = batch["spans"].flatten()
        starts = (
            np.repeat(origins, list_lengths(batch["spans"]))
            + spans.field("start").to_numpy()
        )
        starts, ends = merge_spans(starts, starts + spans.field("length").to_numpy())
        rows = np.searchsorted(origins, starts, "right") - 1
        n_spans = np.bincount(rows, minlength=len(batch))
        n_removed = group_sums(ends - starts, counts_to_offsets(n_spans))
        remaining_bytes = data[~span_mask(len(data), starts - rows, ends - rows)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": n_removed,
                "removed_spans": to_span_lists(
                    starts - origins[rows], ends - origins[rows], n_spans
                ),
                "kept": to_binary_array(remaining_bytes, np.diff(offsets) - n_removed),
            }
        )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    collection_bytes: int = COLLECTION_BYTES,
    work_uri: str | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also occurs at another position, within or across documents.

    All occurrences are removed, even overlapping ones. Returns each row's ``doc_id``, ``n_bytes``, ``n_removed``,
    ``removed_spans`` (maximal, in UTF-8 bytes, end exclusive) and ``kept`` bytes; a span may split a character.
    Temporary suffix array files are written to the shared folder. Set ``work_uri`` to use faster storage or if
    PyArrow cannot open that folder. ``collection_bytes`` controls suffix array size and does not affect the result.

    Null texts are treated as empty, and texts are never truncated. Each row is a separate document regardless of
    ``doc_id``, so duplicate rows count as repeated text. Matches never span documents. Other columns are ignored.
    """
    if not 2 <= min_bytes <= MAX_STRING_LENGTH // 2:
        raise ValueError(f"min_bytes must be between 2 and {MAX_STRING_LENGTH // 2}")
    texts = select_text_bytes(keyed(docs))
    with Workspace(docs.sparkSession, "suffixes") as workspace:
        full_texts = texts.select("key", lit(0).alias("origin"), "text")
        location = get_storage_location(
            docs.sparkSession, work_uri or workspace.folder.uri()
        )
        span_dfs = _find_repeated_spans(
            workspace, full_texts, min_bytes, collection_bytes, location
        )
        spans = union_all(span_dfs).repartition("key").groupBy("key")
        spans = workspace.finish(
            spans.agg(collect_list(struct("start", "length")).alias("spans"))
        )
    schema = f"{texts.select('doc_id').schema.toNullable().toDDL()}, {_RESULT_SCHEMA}"
    return texts.join(spans, "key", "left").mapInArrow(_remove_spans, schema)
