"""Test the column-wise suffix array against a naive sort, and deduplication against brute-force window counts."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from railclock.llm.bwt import pass_files, sort_suffixes
from railclock.llm.suffix_dedup import remove_repeated_bytes
from railclock.sources.address import StorageLocation
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
    find_true_runs,
)


def reference_suffix_dedup(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = [False] * len(text)
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                removed_mask[i : i + width] = [True] * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removed_mask), find_true_runs(
            removed_mask
        ), kept_bytes


def run_suffix_dedup(spark, rows, *dedup_args):
    result = remove_repeated_bytes(documents(spark, rows), *dedup_args).collect()
    return sort_rows(
        (*row[:3], [tuple(span) for span in row.removed_spans], bytes(row.kept))
        for row in result
    )


@pytest.mark.parametrize("alphabet", [1, 2, 3, 50])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, alphabet):
    rng = np.random.default_rng(alphabet)
    lengths = rng.integers(0, 30, 40)
    starts = np.cumsum(lengths) - lengths
    symbols = rng.integers(0, alphabet, lengths.sum())
    with pass_files(StorageLocation(tmp_path.as_uri())) as files:
        suffixes, lcp = sort_suffixes(symbols, starts, lengths, 1, files)
    ends = np.repeat(starts + lengths, lengths)
    expected = sorted(
        (symbols[offset:end].tolist(), offset) for offset, end in enumerate(ends)
    )
    assert suffixes.tolist() == [offset for _, offset in expected]
    assert lcp.tolist() == [
        0,
        *(
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(expected, expected[1:])
        ),
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("size", "collection_bytes"),
    [(400, 1 << 19), (400, 3000), (23, 20_000)],
    ids=["defaults", "crowded", "prime"],
)
def test_edge_case_rows_match_reference(spark, size, collection_bytes):
    rows = generate_edge_case_rows(seed=collection_bytes)
    assert run_suffix_dedup(spark, rows, size, collection_bytes) == sort_rows(
        reference_suffix_dedup(rows, size)
    )


def test_duplicate_span_must_reach_min_length_within_one_document(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text = (
        generate_text(rng, 200)[:size] for size in (400, 399, 600)
    )
    texts = [
        f"<{at_threshold}>",
        f"[[{at_threshold}",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        split_text,
        split_text[:300],
        split_text[300:],
    ]
    spans = [
        row[3]
        for row in run_suffix_dedup(spark, enumerate([*texts, "y" * 400, "z" * 401]))
    ]
    assert spans == [[(1, 401)], [(2, 402)], [], [], [], [], [], [], [(0, 401)]]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "null"])
def test_handles_empty_and_null_input(spark, rows):
    assert run_suffix_dedup(spark, rows) == [(1, 0, 0, [], b"")] * len(rows)
