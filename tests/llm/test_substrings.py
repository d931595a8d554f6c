"""Test substring deduplication against a reference implementation that indexes every word window."""

import math

import numpy as np
import pytest

from railclock.llm.shards import scatter_gather
from railclock.llm.substrings import count_min_estimates, remove_repeated_windows
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    sort_rows,
    generate_edge_case_rows,
    find_true_runs,
)


def reference_substring_dedup(rows, width):
    tokenized_docs = [
        (math.inf if doc_id is None else doc_id, WORD_PATTERN.findall(text or ""))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, words in sorted(tokenized_docs, reverse=True):
        min_rank_by_window |= {
            tuple(words[i : i + width]): rank for i in range(len(words) - width + 1)
        }
    for (doc_id, text), (rank, words) in zip(rows, tokenized_docs):
        removed_mask = [False] * len(words)
        for i in range(len(words) - width + 1):
            if min_rank_by_window[tuple(words[i : i + width])] < rank:
                removed_mask[i : i + width] = [True] * width
        kept_text = " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        yield doc_id, len(words), sum(removed_mask), find_true_runs(removed_mask), (
            None if text is None else kept_text
        )


@pytest.mark.parametrize(
    ("width", "sketch"),
    [
        (13, {}),
        (3, {"shard_entries": 3000}),
        (13, {"sketch_depth": 1, "cells_per_window": 0.001}),
    ],
    ids=["defaults", "short windows", "overfull sketch"],
)
def test_edge_case_rows_match_reference(spark, width, sketch):
    rows = generate_edge_case_rows(seed=width)
    result = remove_repeated_windows(
        documents(spark, rows), width, keep_spacing=False, **sketch
    ).collect()
    actual = [
        (*row[:3], [tuple(span) for span in row.removed_spans], row.kept_text)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, width))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a b c\n"),
        (2, "\tx\n\na b  c y \n z"),
        (3, "a b c"),
        (4, "a b"),
        (5, "A b c"),
    ]
    result = (
        remove_repeated_windows(documents(spark, rows), width=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in result] == [
        " a b c\n",
        "\tx\n\ny \n z",
        "",
        "a b",
        "A b c",
    ]


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    unique_hashes = (
        np.random.default_rng(0).permutation(1 << 20)[:100_000].astype(np.uint32)
    )
    hashes = np.concatenate((unique_hashes, unique_hashes[:5000]))
    estimates = count_min_estimates(
        hashes, np.ones(len(hashes)), depth=4, width=4 * len(hashes)
    )
    assert (estimates[:5000] >= 2).all()
    assert 0 < (estimates[5000:100_000] >= 2).mean() < 0.01


def test_scatter_gather_routes_entries_and_results_across_multiple_stages(spark):
    def emit_entries(batches):
        for values in (batch["id"].to_numpy() for batch in batches):
            yield {"shard": values % 11, "key": values % 100, "value": values}

    def sum_shard(shard, entries):
        assert (entries["value"] % 11 == shard).all()
        return entries["key"], np.full(len(entries["key"]), entries["value"].sum())

    result = scatter_gather(
        spark.range(1000),
        emit_entries,
        {"key": np.int64, "value": np.int16},
        11,
        sum_shard,
        np.int32,
        3,
    )
    totals = [sum(range(value % 11, 1000, 11)) for value in range(1000)]
    assert sorted(result.collect()) == [
        (key, sorted(totals[key::100])) for key in range(100)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, " ")]], ids=["no rows", "null", "blank"]
)
def test_handles_empty_null_and_blank_input(spark, rows):
    result = remove_repeated_windows(documents(spark, rows)).collect()
    assert [tuple(row) for row in result] == [(1, 0, 0, [], text) for _, text in rows]
