"""Tests that compare estimates from stored sketches with exact results."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from railclock.analytics import sketches
from railclock.queries.quality import (
    approx_distinct_runs,
    approx_station_delay_quantiles,
)
from railclock.queries.sql import statement
from tests.builders import SERVICE_DATE, make_snapshot, snapshots, collect_sorted_tuples
from tests.comparison import run_sql


def assert_quantiles(
    rows: list[tuple], delays_by_station: dict[str, list[int]]
) -> None:
    """Assert that counts are exact and each estimate is an observed value within 1% of the requested rank."""
    assert {code: n for code, n, *_ in rows} == {
        code: len(observed) for code, observed in delays_by_station.items()
    }
    for code, _, *estimates in rows:
        observed = np.array(delays_by_station[code])
        for rank, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            assert estimate in observed
            assert (
                np.mean(observed < estimate) - 0.01
                <= rank
                <= np.mean(observed <= estimate) + 0.01
            )


def test_station_quantiles_over_dirty_records(spark, awkward_dir):
    delays_by_station = defaultdict(list)
    for row in run_sql(statement("reported_delays"), awkward_dir).to_pylist():
        delays_by_station[row["station_code"]].append(row["diff_min"])
    assert_quantiles(
        collect_sorted_tuples(approx_station_delay_quantiles(spark, awkward_dir)),
        delays_by_station,
    )


def test_high_volume_station_sketches_stay_small_and_accurate(spark):
    daily_delays = [
        np.random.default_rng(n).geometric(0.001 / (n + 1), 20_000).tolist()
        for n in range(3)
    ]
    records = [
        make_snapshot(
            str(start),
            "10:00",
            [
                {"code": "HUB", "diff_min": value}
                for value in values[start : start + 20]
            ],
            day,
        )
        for day, values in zip(
            (SERVICE_DATE + timedelta(days=n) for n in range(3)), daily_delays
        )
        for start in range(0, len(values), 20)
    ]
    sketches_df = sketches.build_daily_delay_sketches(
        snapshots(spark, records + records[:100])
    )
    assert all(
        size < 24_000
        for (size,) in collect_sorted_tuples(sketches_df, "length(sketch)")
    )
    assert_quantiles(
        collect_sorted_tuples(sketches.estimate_delay_quantiles(sketches_df)),
        {"HUB": sum(daily_delays, [])},
    )


def test_distinct_ids_are_counted_once_across_loads(spark, awkward_dir):
    exact = run_sql(statement("distinct_ids_per_load"), awkward_dir).to_pylist()
    estimates = {
        load: counts
        for load, *counts in collect_sorted_tuples(
            approx_distinct_runs(spark, awkward_dir)
        )
    }
    assert len(estimates) == len(exact)
    for load, n_rows, *counts in map(dict.values, exact):
        assert estimates[load] == [
            n_rows,
            *(pytest.approx(count, abs=1) for count in counts),
        ]


def test_high_cardinality_estimates_are_within_three_percent(spark):
    id_exprs = [
        "id div 1000 AS train_instance_id",
        "id % 50000 AS train_stop_id",
        "xxhash64(id) AS train_stop_record_id",
    ]
    loads_df = spark.range(300_000).selectExpr(
        f"DATE '{SERVICE_DATE}' + int(id div 100000) AS load_date", *id_exprs
    )
    overall, first_load, *_ = collect_sorted_tuples(
        sketches.estimate_distinct_ids(sketches.build_id_sketches_per_load(loads_df))
    )
    assert (overall[:2], first_load[:2]) == ((None, 300_000), (SERVICE_DATE, 100_000))
    assert overall[2:] == pytest.approx((300, 50_000, 300_000), rel=0.03)
    assert first_load[2:] == pytest.approx((100, 50_000, 100_000), rel=0.03)
