"""Tests that compare operators on ordered rows with brute-force results."""

import math
from collections import Counter
from random import Random

import pytest

from railclock.operators.range_count import count_in_range
from railclock.operators.sequences import (
    join_as_of,
    build_change_log,
    get_distinct_timestamps,
    stratified_sample,
)
from railclock.queries.delays import sample_runs_by_route
from railclock.queries.sql import statement
from railclock.schemas import ROUTE_KEY, RUN_KEY
from tests.builders import make_df, collect_sorted_tuples
from tests.comparison import run_sql


@pytest.mark.parametrize("length", [0, 59, 1500])
def test_range_counts_match_brute_force(spark, length):
    rng = Random(length)

    def generate_rows(n):
        timestamps = (
            60 * rng.randrange(-30, 30) + rng.choice([0, 0, 1, 30, 59])
            for _ in range(n)
        )
        return [
            (rng.choice(["hub", "hub", "a", None]), second, rng.randrange(4))
            for second in timestamps
        ]

    probes = generate_rows(300)
    events = generate_rows(500)
    expected = set()
    for key, start, bound in probes:
        if values := [
            value
            for event_key, second, value in events
            if event_key == key and start <= second <= start + length
        ]:
            expected.add(
                (key, start, bound, len(values), sum(value < bound for value in values))
            )

    counts_df = count_in_range(
        make_df(spark, "key string, start bigint, bound int", probes),
        make_df(spark, "key string, second bigint, value int", events),
        ["key"],
        length,
    )
    assert expected and Counter(collect_sorted_tuples(counts_df)) == Counter(expected)


def test_previous_timestamp_is_found_across_day_boundaries_and_gaps(spark):
    rows = [
        ("a", -1, "z"),
        ("a", 86_399, "y"),
        ("a", 86_399, "x"),
        ("a", 86_400, "w"),
        ("a", 900_000, "v"),
    ]
    events_df = make_df(
        spark, "key string, second bigint, who string", [*rows, ("b", 5, "u")]
    )
    assert collect_sorted_tuples(
        get_distinct_timestamps(events_df, ["key"], "second", "who"),
        "second",
        "leader",
        "previous.*",
    ) == [
        (-1, "z", None, None),
        (5, "u", None, None),
        (86_399, "x", -1, "z"),
        (86_400, "w", 86_399, "x"),
        (900_000, "v", 86_400, "w"),
    ]


def test_as_of_join_matches_latest_event_with_same_key(spark):
    df = make_df(
        spark, "key string, at int", [("a", 1), ("a", 2), ("a", 2), ("a", 9), ("b", 9)]
    )
    events_df = make_df(
        spark,
        "key string, at int, n int",
        [("a", 2, 7), ("a", 2, 8), ("a", 5, None), ("c", 0, 1)],
    )
    joined_df = join_as_of(
        df, events_df.selectExpr("key", "at", "struct(n, at) AS event"), ["key"], "at"
    )
    assert collect_sorted_tuples(
        joined_df, "key", "at", "event.n", "event.at AS since"
    ) == [
        ("a", 1, None, None),
        ("a", 2, 8, 2),
        ("a", 2, 8, 2),
        ("a", 9, None, 5),
        ("b", 9, None, None),
    ]


def test_change_log_creates_versions_for_null_and_recurring_states(spark):
    df = make_df(
        spark,
        "key int, at int, state string",
        [(1, at, s) for at, s in enumerate([None, None, "x", None])],
    )
    change_log_df = build_change_log(df, ["key"], "at", ["state"]).drop("key")
    assert collect_sorted_tuples(change_log_df) == [
        (1, None, 0, 2, 2),
        (2, "x", 2, 3, 1),
        (3, None, 3, None, 1),
    ]


def test_stratified_sample_is_exact_uniform_and_deterministic(spark):
    sizes = {"hub": 20_001, None: 11, "ten": 10, "one": 1}
    rows = [(stratum, n) for stratum, size in sizes.items() for n in range(size)]

    def draw_sample(rows, seed):
        population_df = make_df(spark, "stratum string, n int", rows)
        return collect_sorted_tuples(
            stratified_sample(
                population_df, ["stratum"], ["stratum", "n"], one_in=10, seed=seed
            )
        )

    sample = draw_sample(rows, seed=0)
    assert Counter(stratum for stratum, *_ in sample) == {
        "hub": 2001,
        None: 2,
        "ten": 1,
        "one": 1,
    }
    assert len(set(sample)) == len(sample)
    assert sample == draw_sample(rows[::-1], seed=0) != draw_sample(rows, seed=1)
    quartile_counts = Counter(
        4 * n // sizes["hub"] for stratum, n, *_ in sample if stratum == "hub"
    )
    assert [quartile_counts[quartile] for quartile in range(4)] == pytest.approx(
        [500] * 4, abs=75
    )


def test_sampled_runs_are_unchanged_and_weights_sum_to_route_run_count(
    spark, awkward_dir
):
    columns = [*ROUTE_KEY, *RUN_KEY, "delay_minutes"]
    final_stops = run_sql(statement("final_stop_per_run"), awkward_dir).select(columns)
    runs = {tuple(row.values()) for row in final_stops.to_pylist()}
    sample = collect_sorted_tuples(
        sample_runs_by_route(spark, awkward_dir), *columns, "stratum_runs", "weight"
    )

    assert {row[:-2] for row in sample} <= runs
    for route, size in Counter(run[:2] for run in runs).items():
        n_sampled = math.ceil(size / 10)
        assert [row[-2:] for row in sample if row[:2] == route] == [
            (size, size / n_sampled)
        ] * n_sampled
