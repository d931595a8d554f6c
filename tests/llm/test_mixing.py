"""Test Pfair mixing: in every prefix of the stream, each source is within one block of its target share."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies

from railclock.llm.mixing import (
    mix_sources,
    build_mixing_schedule,
    compute_temperature_weights,
)
from railclock.llm.pfair import count_blocks_before, iter_schedule, to_integer_shares
from tests.llm.corpora import documents

SCHEMA = "doc_id long, text string, source string"


def assert_proportional_mix(sources, weights):
    block_counts = Counter()
    for n_slots, source in enumerate(sources, start=1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * n_slots) < 1
            for name, weight in weights.items()
        )


def reference_edf_schedule(shares, n_slots):
    """Yield each entry of a naive earliest-deadline-first schedule with the per-source block counts before its slot."""
    weights = [Fraction(share, sum(shares)) for share in shares]
    block_counts = [0] * len(shares)
    for slot in range(n_slots):
        windows = [
            (math.ceil((block_counts[n] + 1) / weight), n, block_counts[n] // weight)
            for n, weight in enumerate(weights)
        ]
        deadline, source, release = min(
            window for window in windows if window[2] <= slot
        )
        yield (slot, source, block_counts[source], release, deadline), list(
            block_counts
        )
        block_counts[source] += 1


@settings(database=None, deadline=None)
@given(strategies.lists(strategies.integers(1, 60), min_size=1, max_size=8))
def test_each_source_stays_within_one_block_of_target(shares):
    weights = {
        source: Fraction(share, sum(shares)) for source, share in enumerate(shares)
    }
    assert_proportional_mix(
        [entry[1] for entry in iter_schedule(shares, 0, 2 * sum(shares))], weights
    )


@settings(database=None, deadline=None)
@given(
    strategies.lists(
        strategies.integers(1, 9) | strategies.integers(1, 500), min_size=1, max_size=12
    ),
    strategies.integers(1, 40),
)
def test_schedule_can_start_at_any_slot(shares, step):
    expected_schedule, expected_counts = zip(*reference_edf_schedule(shares, 240))
    assert (
        tuple(count_blocks_before(shares, slot, step) for slot in range(240))
        == expected_counts
    )
    segments = (
        iter_schedule(shares, start, min(start + step, 240))
        for start in range(0, 240, step)
    )
    assert (
        tuple(entry for segment in segments for entry in segment) == expected_schedule
    )


def test_irrational_and_tiny_weights_do_not_drift_in_ten_billion_slots():
    weights = [math.sqrt(size) for size in (2, 3, 1000, 10**9 + 7)] + [1e-9]
    slot = 10**10
    shares = to_integer_shares(weights)
    start_counts = count_blocks_before(shares, slot)
    end_counts = count_blocks_before(shares, slot + 50_000)
    assert all(
        abs(count - slot * weight / sum(weights)) < 1
        for count, weight in zip(start_counts, weights)
    )
    segment_counts = Counter(
        entry[1] for entry in iter_schedule(shares, slot, slot + 50_000)
    )
    assert [
        count + segment_counts[source] for source, count in enumerate(start_counts)
    ] == end_counts


def test_integer_shares_are_exact_for_simple_weights_and_nonzero_for_tiny_weights():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_shares([2**0.5] * 3) == [1, 1, 1]
    assert to_integer_shares([1, 1e-20]) == [2**40, 1]


def test_distributed_schedule_matches_sequential_with_many_sources(spark):
    docs = spark.range(45_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id DIV 2)) AS source"
    )
    weights = compute_temperature_weights(docs)
    schedule = (
        build_mixing_schedule(docs, weights)
        .orderBy("position")
        .select("doc.source")
        .toArrow()
    )
    source_names = list(weights)
    shares = to_integer_shares(list(weights.values()))
    assert len(source_names) > 20_000
    assert schedule["source"].to_pylist() == [
        source_names[entry[1]] for entry in iter_schedule(shares, 0, 45_000)
    ]


def test_last_block_can_be_partial(spark):
    docs = documents(spark, [(n, "text", "a") for n in range(20)], SCHEMA)
    schedule = build_mixing_schedule(docs, {"a": 1}, n_draws=10, block_docs=4)
    assert sorted((draw.position, draw.slot) for draw in schedule.collect()) == [
        (n, n // 4) for n in range(10)
    ]


@pytest.mark.parametrize("block_docs", [1, 4])
def test_schedule_follows_weights_and_samples_documents_evenly(spark, block_docs):
    source_sizes = {"hot": 700, "small": 30, None: 50, "unweighted": 20}
    rows = list(
        enumerate(source for source, size in source_sizes.items() for _ in range(size))
    )
    docs = documents(spark, [(doc_id, None, source) for doc_id, source in rows], SCHEMA)
    schedule = build_mixing_schedule(
        docs,
        {"hot": 5, "small": 3, None: 2, "absent": 9},
        n_draws=1000,
        block_docs=block_docs,
    )
    draws = schedule.orderBy("position").collect()

    assert [draw.position for draw in draws] == list(range(1000))
    assert all(draw.release <= draw.slot < draw.deadline for draw in draws)
    assert (
        len({(draw.slot, draw.doc.source, draw.block) for draw in draws})
        == 1000 // block_docs
    )
    weights = {"hot": Fraction(1, 2), "small": Fraction(3, 10), None: Fraction(1, 5)}
    assert_proportional_mix([draw.doc.source for draw in draws[::block_docs]], weights)
    draw_counts = Counter((draw.doc.source, draw.epoch) for draw in draws)
    assert draw_counts == {("hot", 0): 500} | {("small", n): 30 for n in range(10)} | {
        (None, n): 50 for n in range(4)
    }
    assert len({(draw.doc.doc_id, draw.epoch) for draw in draws}) == 1000


def test_order_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, [(n, "text", f"s{n % 3}") for n in range(90)], SCHEMA)
    weights = compute_temperature_weights(docs)
    mixed = mix_sources(docs, weights).collect()
    assert sorted(mixed) == docs.collect()
    assert [row.source for row in mixed] == ["s0", "s1", "s2"] * 30
    assert (
        mix_sources(docs.repartition(7), weights).collect()
        == mixed
        != mix_sources(docs, weights, seed=1).collect()
    )


def test_preserves_null_and_duplicate_rows(spark):
    rows = [
        (None, None, None),
        (None, None, None),
        (1, "", "a"),
        (1, "x" * 2_000_000, "a"),
    ]
    docs = documents(spark, rows, SCHEMA)
    assert Counter(
        mix_sources(docs, compute_temperature_weights(docs)).collect()
    ) == Counter(docs.collect())


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(documents(spark, [], SCHEMA), {"a": 1}, n_draws=5).collect() == []
    )
