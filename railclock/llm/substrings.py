"""Remove passages that already appear in an earlier document, using a count-min sketch as a prefilter.

Most word windows occur once, and grouping them all by their full identity would shuffle several times the corpus
size. The first pass therefore only counts: each partition sketches its windows and the sketches are merged. A
count-min sketch never underestimates, so any window with an estimate of 1 is guaranteed to be unique. The second pass
groups the remaining candidates by 128-bit fingerprint and finds the earliest document for each.

A sketch small enough to broadcast would saturate on a large corpus and filter nothing. This one scales with the
corpus and stays distributed: it is sharded, all counters for a window are in one shard, and each partition sends
its sketch in sparse form, as the counters it updated and the window positions that need an estimate.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, size

from railclock.llm.arrays import (
    to_binary_array,
    group_sums,
    list_lengths,
    merge_spans,
    mix64,
    propagate_nulls,
    counts_to_offsets,
    concat_ranges,
    runs,
    to_span_lists,
    span_mask,
    rebatch_by_text_bytes,
)
from railclock.llm.corpus import MAX_ID, Workspace, keyed, select_text_bytes
from railclock.llm.shards import (
    SHARD_ENTRIES,
    Entries,
    scatter_gather,
    choose_shard_count,
    hash_to_shard,
)
from railclock.llm.words import Words

_BATCH_BYTES = 4 << 20
# Only used to size shards. A word plus its space takes at least two bytes, so a shard is at worst 3x its target size.
_BYTES_PER_WORD = 6
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text binary"


def count_min_estimates(
    probes: np.ndarray, counts: np.ndarray, depth: int, width: int
) -> np.ndarray:
    """Merge sparse sketches into ``depth`` rows of ``width`` counters and return each entry's minimum counter.

    A probe is the 32-bit hash that determines a window's counter in every row.
    """
    estimates = np.full(len(probes), np.iinfo(np.uint32).max, np.uint32)
    probes = mix64(probes)
    counts = counts.astype(np.uint32)
    for multiplier in mix64(np.arange(1, depth + 1)) | 1:
        cells = ((probes * multiplier >> 32) * width >> 32).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, cells, counts)
        np.minimum(estimates, counters[cells], out=estimates)
    return estimates


def _emit_sketch_entries(
    width: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Entries]:
    """Yield sparse sketch entries, with counts capped at 2.

    A window that repeats within a batch is sent to its own shard once. Its other occurrences are estimated as
    repeats in any shard, so they are partitioned by document key to keep common passages from causing skew.
    """
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        hashes, n_windows = Words(batch["text"]).windows(width)
        keys = np.repeat(batch["key"].to_numpy(), n_windows)
        order = np.argsort(hashes)
        same_as_next = np.flatnonzero(np.diff(hashes[order]) == 0)
        counts = np.ones(len(hashes), np.uint8)
        routing_hashes = hashes.copy()
        duplicates = order[same_as_next + 1]
        counts[order[same_as_next]] = counts[duplicates] = 2
        routing_hashes[duplicates] = mix64(keys[duplicates])
        shards = hash_to_shard(routing_hashes, n_shards)
        yield {
            "shard": shards,
            "probe": hashes,
            "count": counts,
            "key": keys,
            "place": concat_ranges(0, n_windows),
        }


def _find_candidate_repeats(
    depth: int, cells_per_window: float, _: int, entries: Entries
) -> tuple[np.ndarray, ...]:
    width = max(1, int(cells_per_window * len(entries["probe"])))
    is_candidate = (
        count_min_estimates(entries["probe"], entries["count"], depth, width) > 1
    )
    return entries["key"][is_candidate], entries["place"][is_candidate]


def _has_earlier_duplicate(
    high: np.ndarray, low: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the entries that share a fingerprint with an entry that has a smaller id."""
    order = np.lexsort((low, high))
    starts, counts = runs(high[order], low[order])
    is_duplicate = np.zeros(len(ids), bool)
    is_duplicate[order] = ids[order] > np.repeat(
        np.minimum.reduceat(ids[order], starts), counts
    )
    return is_duplicate


def _emit_fingerprints(
    width: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Entries]:
    """Yield candidate window fingerprints. Duplicates confirmed within their batch are partitioned by document key."""
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        words, n_candidates = Words(batch["text"]), list_lengths(batch["places"])
        (high, n_windows), (low, _) = words.windows(width, seed=2), words.windows(
            width, seed=3
        )
        positions = batch["places"].flatten().to_numpy()
        candidates = (
            np.repeat(counts_to_offsets(n_windows)[:-1], n_candidates) + positions
        )
        high, low = high[candidates], low[candidates]
        keys, ids = (
            np.repeat(batch[name].to_numpy(), n_candidates) for name in ("key", "id")
        )
        is_duplicate = _has_earlier_duplicate(high, low, ids)
        shards = hash_to_shard(np.where(is_duplicate, mix64(keys), high), n_shards)
        high[is_duplicate] = low[is_duplicate] = 0
        yield {
            "shard": shards,
            "high": high,
            "low": low,
            "id": ids,
            "later": is_duplicate,
            "key": keys,
            "place": positions,
        }


def _find_later_duplicates(_: int, entries: Entries) -> tuple[np.ndarray, ...]:
    is_duplicate = entries["later"]
    unresolved = ~entries["later"]
    is_duplicate[unresolved] = _has_earlier_duplicate(
        *(entries[name][unresolved] for name in ("high", "low", "id"))
    )
    return entries["key"][is_duplicate], entries["place"][is_duplicate]


def _rebuild_texts(words: Words, keep_mask: np.ndarray, keep_spacing: bool) -> pa.Array:
    """Rebuild the texts from the words in ``keep_mask``. Removing a word also removes its trailing whitespace."""
    if keep_spacing:
        text_ends = np.repeat(words.offsets[1:], words.counts)
        span_ends = np.minimum(np.append(words.starts, len(words.data))[1:], text_ends)
        sizes = np.diff(words.offsets) - group_sums(
            (span_ends - words.starts) * ~keep_mask, words.first
        )
        return to_binary_array(
            words.data[
                ~span_mask(
                    len(words.data), words.starts[~keep_mask], span_ends[~keep_mask]
                )
            ],
            sizes,
        )
    starts = words.starts[keep_mask]
    ends = words.ends[keep_mask]
    boundaries = counts_to_offsets(keep_mask)[words.first]
    needs_space = np.ones(len(starts) + 1, bool)
    needs_space[boundaries] = False
    data = words.data.copy()
    span_ends = ends + needs_space[1:]
    data[ends[needs_space[1:]]] = ord(" ")
    return to_binary_array(
        data[span_mask(len(data), starts, span_ends)],
        group_sums(span_ends - starts, boundaries),
    )


def _remove_windows(
    width: int, keep_spacing: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        words = Words(batch["text"])
        # Leave a gap of one position between texts so that spans from adjacent texts are never merged.
        offsets = words.first[:-1] + np.arange(len(batch))
        positions = (
            np.repeat(offsets, list_lengths(batch["places"]))
            + batch["places"].flatten().to_numpy()
        )
        starts, ends = merge_spans(positions, positions + width)
        rows = np.searchsorted(offsets, starts, "right") - 1
        removed = span_mask(len(words.starts), starts - rows, ends - rows)
        spans = to_span_lists(
            starts - offsets[rows],
            ends - offsets[rows],
            np.bincount(rows, minlength=len(batch)),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": group_sums(removed, words.first),
                "removed_spans": spans,
                "kept_text": propagate_nulls(
                    _rebuild_texts(words, ~removed, keep_spacing), batch["text"]
                ),
            }
        )


def remove_repeated_windows(
    docs: DataFrame,
    width: int = 13,
    keep_spacing: bool = True,
    sketch_depth: int = 4,
    cells_per_window: float = 4,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Remove every window of ``width`` words that also appears in a document with a smaller integer ``doc_id``.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (word offsets, end exclusive) and
    ``kept_text``. Whitespace is preserved if ``keep_spacing`` is set; otherwise words are joined by single spaces.
    Windows are matched against the original input. The sketch dimensions and ``shard_entries`` affect only
    performance, never the result.

    Null text has no words and stays null. Texts shorter than a window are kept whole, and long texts are never
    truncated. Repeats within one document, or between rows with the same ``doc_id``, are kept; null ids sort
    last. Other columns are ignored.
    """
    if width < 1 or sketch_depth < 1:
        raise ValueError("width and sketch_depth must be at least 1")
    spark = docs.sparkSession
    texts = select_text_bytes(keyed(docs))
    with Workspace(spark, "windows") as workspace:
        n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
        n_shards = choose_shard_count(spark, n_bytes // _BYTES_PER_WORD, shard_entries)
        # A window's shard depends on its batch. Sort the rows so that a retried task reproduces the same batches.
        estimated = scatter_gather(
            texts.select("key", "text").sortWithinPartitions("key"),
            partial(_emit_sketch_entries, width, n_shards),
            {"probe": np.uint32, "count": np.uint8, "key": np.int64, "place": np.int32},
            n_shards,
            partial(_find_candidate_repeats, sketch_depth, cells_per_window),
            np.int32,
        )
        candidates = workspace.store(estimated.withColumnRenamed("answers", "places"))

        n_shards = choose_shard_count(
            spark,
            candidates.agg(F.sum(size("places"))).first()[0] or 0,
            shard_entries // 2,
        )
        texts_with_id = texts.select(
            "key", coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("id"), "text"
        )
        confirmed = scatter_gather(
            texts_with_id.join(candidates, "key").sortWithinPartitions("key"),
            partial(_emit_fingerprints, width, n_shards),
            {
                "high": np.uint64,
                "low": np.uint64,
                "id": np.int64,
                "later": bool,
                "key": np.int64,
                "place": np.int32,
            },
            n_shards,
            _find_later_duplicates,
            np.int32,
        )
        duplicates = workspace.finish(confirmed.withColumnRenamed("answers", "places"))
    schema = f"{texts.select('doc_id').schema.toNullable().toDDL()}, {_RESULT_SCHEMA}"
    result = texts.join(duplicates, "key", "left").mapInArrow(
        partial(_remove_windows, width, keep_spacing), schema
    )
    return result.withColumn("kept_text", col("kept_text").cast("string"))
