"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from railclock.llm import jaccard
from railclock.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    replace_random_words,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
)

COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def make_shingles(text, width):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_components(rows, threshold=Fraction(3, 4), width=5):
    shingle_sets = [make_shingles(text, width) for _, text in rows]
    adjacency = [[] for _ in rows]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (overlap := len(left & right)) and Fraction(
                overlap, len(left) + len(right) - overlap
            ) >= threshold:
                adjacency[i].append(j)
                adjacency[j].append(i)
    component_ids = {}
    for start in range(len(rows)):
        if start not in component_ids:
            visited, stack = {start}, [start]
            while stack:
                unvisited = set(adjacency[stack.pop()]) - visited
                visited |= unvisited
                stack += unvisited
            doc_ids = [rows[row][0] for row in visited if rows[row][0] is not None]
            component_ids |= dict.fromkeys(visited, min(doc_ids, default=None))
    return sort_rows(
        (rows[row][0], len(shingle_sets[row]), component_ids[row], len(adjacency[row]))
        for row in range(len(rows))
    )


@pytest.mark.parametrize(
    ("threshold", "width", "sizes"),
    [
        (Fraction(3, 4), 5, {}),
        (Fraction(3, 5), 2, {"block_entries": 1500, "shard_entries": 3000}),
        (Fraction(1, 5), 8, {}),
    ],
)
def test_edge_case_rows_match_brute_force(spark, threshold, width, sizes):
    rows = generate_edge_case_rows(seed=width)
    result = jaccard_join(documents(spark, rows), float(threshold), width, **sizes)
    assert sort_rows(result.select(COLUMNS).collect()) == brute_force_components(
        rows, threshold, width
    )


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = [f"w{i}" for i in range(400)]
    chain = [
        (100 - step, " ".join(words[5 * step : 5 * step + 39])) for step in range(30)
    ]
    below_threshold = [(200, " ".join(words[300:339])), (201, " ".join(words[305:345]))]
    result = {
        row.doc_id: row
        for row in jaccard_join(documents(spark, chain + below_threshold)).collect()
    }
    assert {result[doc_id].component_id for doc_id, _ in chain} == {71}
    assert [result[doc_id].n_links for doc_id in (100, 99, 71, 200, 201)] == [
        1,
        2,
        1,
        0,
        0,
    ]
    assert [
        doc_id for doc_id in sorted(result) if result[doc_id].is_representative
    ] == [71, 200, 201]


def test_finds_all_links_in_large_near_duplicate_cluster(spark):
    rng = random.Random(3)
    base_text = generate_text(rng, 60)
    rows = list(
        enumerate(
            replace_random_words(rng, base_text, rng.randrange(4)) for _ in range(1200)
        )
    )
    result = jaccard_join(documents(spark, rows), block_entries=1 << 16)
    assert sort_rows(result.select(COLUMNS).collect()) == brute_force_components(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_components_without_link_counts_match_brute_force(spark, seed):
    # Two clusters whose overlap is below the threshold, plus outliers. Seed 2 adds a document that bridges them.
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(140)]
    base_texts = [" ".join(words[:120]), " ".join(words[20:])]
    texts = [
        replace_random_words(
            rng, rng.choice(base_texts), rng.choice([1, 1, 1, 2, 3, 5])
        )
        for _ in range(700)
    ]
    texts += [" ".join(words[10:130])] * (seed - 1)
    rows = list(enumerate(texts, start=10_000)) + generate_edge_case_rows(seed)
    result = jaccard_join(
        documents(spark, rows), count_links=False, block_entries=1 << 13
    )
    assert "n_links" not in result.columns
    assert sort_rows(result.select(COLUMNS[:3]).collect()) == sort_rows(
        row[:3] for row in brute_force_components(rows)
    )


def test_tile_count_is_linear_in_cluster_size_without_link_counts(spark, monkeypatch):
    def forest_spy(tiles, blocks, threshold):
        tile_counts.append(tiles.count())
        return original_forest(tiles, blocks, threshold)

    rng = random.Random(4)
    original_forest = jaccard._forest
    tile_counts = []
    n_blocks = 100
    base_text = " ".join(f"w{i}" for i in range(200))
    rows = list(
        enumerate(replace_random_words(rng, base_text, 2) for _ in range(32 * n_blocks))
    )
    monkeypatch.setattr(jaccard, "_forest", forest_spy)
    result = jaccard_join(
        documents(spark, rows), count_links=False, block_entries=1 << 14
    )
    assert {row.component_id for row in result.collect()} == {0}
    assert sum(tile_counts) < 5 * n_blocks


def test_templated_documents_link_directly_or_transitively(spark):
    def make_templated_texts(template, n_unique_words, count):
        body = " ".join(f"{template}{word}" for word in range(84))
        return [
            " ".join(
                [
                    body,
                    *(f"{template}-{variant}-{word}" for word in range(n_unique_words)),
                ]
            )
            for variant in range(count)
        ]

    rows = list(
        enumerate(
            make_templated_texts("a", 13, 5)
            + make_templated_texts("b", 14, 5)
            + make_templated_texts("c", 14, 5)
            + make_templated_texts("c", 0, 1)
        )
    )
    result = jaccard_join(documents(spark, rows)).select(COLUMNS).collect()
    assert sort_rows(result) == brute_force_components(rows)
    assert [row.n_links for row in sorted(result)] == [4] * 5 + [0] * 5 + [1] * 5 + [5]


def test_overlap_counts_sum_sparse_and_dense_columns_across_panels():
    rng = np.random.default_rng(0)
    densities = np.where(np.arange(9000) % 50 == 0, 0.6, 0.02)
    left = rng.random((120, 9000)) < densities
    right = rng.random((90, 9000)) < densities
    blocks = [
        pa.array([np.flatnonzero(row) for row in matrix]) for matrix in (left, right)
    ]
    assert (jaccard._count_overlaps(*blocks) == left.astype(float) @ right.T).all()


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            (2, "a b c"),
            (1, "A b  c"),
            (1, "A b  c"),
            (3, None),
            (4, None),
            (None, "a b c"),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_rows(deduplicated.select("doc_id", "text", "key").collect()) == [
        (1, "A b  c", "extra"),
        (3, None, "extra"),
        (4, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
