"""Tests for the ML models, including holdout accuracy and data leakage checks."""

import math
from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from railclock.models import final_delay, late_run
from railclock.models.holdout import label_arrivals
from railclock.models.station_kinds import FEATURES, cluster_stations
from railclock.queries import learning
from tests.builders import (
    SERVICE_DATE,
    format_clock_time,
    make_finished_run,
    make_df,
    make_snapshot,
    snapshots,
    stop,
    collect_sorted_tuples,
)
from tests.comparison import assert_matches_sql


def test_final_delay_model_beats_persistence_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = learning.predict_final_delay(spark, data_dir)
    assert (
        assert_matches_sql(
            predictions.drop("predicted_minutes"), "held_out_arrivals", data_dir
        )
        >= 2000
    )
    current, final, predicted = np.array(
        collect_sorted_tuples(predictions, *predictions.columns[-3:])
    ).T
    mean_absolute_errors = (
        np.abs(predicted - final).mean(),
        np.abs(current - final).mean(),
    )
    assert mean_absolute_errors[0] < 0.9 * mean_absolute_errors[1]
    assert final_delay.evaluate_predictions(predictions)[1:] == pytest.approx(
        mean_absolute_errors
    )


def test_late_run_model_beats_base_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = learning.predict_late_run(spark, data_dir)
    assert (
        assert_matches_sql(
            predictions.drop("late_probability"), "held_out_runs", data_dir
        )
        >= 1000
    )
    labels, probabilities = np.array(
        collect_sorted_tuples(predictions, "is_late", "late_probability")
    ).T
    assert (
        np.mean(probabilities[labels == 1, None] > probabilities[None, labels == 0])
        > 0.65
    )
    # The label variance is the lowest mean squared error a constant prediction can achieve.
    assert np.mean((probabilities - labels) ** 2) < labels.var()


def test_predictions_ignore_holdout_labels_and_cover_unseen_trains(spark):
    def collect_predictions(ending: float) -> tuple[list, list]:
        training_runs = [
            make_finished_run(str(n), day, [n, 2 * n, 3 * n + day % 3])
            for n in range(4)
            for day in range(8)
        ]
        holdout_runs = [
            make_finished_run(train_id, day, [1, 2, ending])
            for train_id in ("0", "3", "new")
            for day in (8, 14)
        ]
        arrivals = label_arrivals(snapshots(spark, training_runs + holdout_runs))
        return (
            collect_sorted_tuples(
                final_delay.predict_holdout(arrivals),
                "train_id",
                "round(predicted_minutes, 6)",
            ),
            collect_sorted_tuples(
                late_run.holdout_predictions(arrivals),
                "train_id",
                "round(late_probability, 6)",
            ),
        )

    minutes, probabilities = collect_predictions(ending=0)
    assert (minutes, probabilities) == collect_predictions(ending=50)
    assert (len(minutes), len(probabilities)) == (12, 6)
    assert dict(minutes)["0"] < dict(minutes)["3"] and math.isfinite(
        dict(minutes)["new"]
    )
    assert (
        0
        < dict(probabilities)["0"]
        < dict(probabilities)["new"]
        < dict(probabilities)["3"]
        < 1
    )


def test_predictions_fall_back_to_baselines_without_training_data(spark):
    arrivals = label_arrivals(snapshots(spark, [make_finished_run("1", 0, [4, 9])]))
    assert collect_sorted_tuples(
        final_delay.predict_holdout(arrivals), "predicted_minutes"
    ) == [(4.0,)]
    assert collect_sorted_tuples(
        late_run.holdout_predictions(arrivals), "late_probability"
    ) == [(0.5,)]


def test_station_clusters_are_compact_and_ordered_by_mean_delay(spark, data_root):
    stations = learning.cluster_station_profiles(spark, str(data_root / "sf0.01"))
    rows = np.array(collect_sorted_tuples(stations, *FEATURES, "cluster_id"))
    features = rows[:, :-1]
    cluster_ids = rows[:, -1].astype(int)
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[cluster_ids == n].mean(axis=0) for n in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).all()
    assert squared_distances.min(axis=1).sum() < 0.55 * (scaled_features**2).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize("sizes", [[3], [200, 1, 1]])
def test_few_distinct_station_profiles_each_form_a_cluster(spark, sizes):
    schema = f"station_code string, n_known bigint, {' double, '.join(FEATURES)} double"
    rows = [
        (f"{cluster}-{n}", 5, cluster, 0.1, 0.1, 0.1)
        for cluster, size in enumerate(sizes)
        for n in range(size)
    ]
    clusters = cluster_stations(
        make_df(spark, schema, [*rows, ("rarely served", 4, 9, 9, 9, 1)])
    )
    assert Counter(collect_sorted_tuples(clusters, "mean_delay", "cluster_id")) == {
        (cluster, cluster): n for cluster, n in enumerate(sizes)
    }


def test_flags_only_injected_incidents_and_feed_faults_as_unusual(spark, data_folder):
    rng, records = Random(3), []
    injected_delays = {
        ("prompt", 3): [1, 45, 45],
        ("slow", 5): [40, 40, -30],
        ("new", 0): [1, 1, 200],
    }
    baseline_delays = {"prompt": 1, "steady": 2, "calm": 0, "slow": 40}
    for train_id, day in [
        *((train_id, day) for train_id in baseline_delays for day in range(12)),
        ("new", 0),
    ]:
        delays = injected_delays.get((train_id, day)) or [
            baseline_delays[train_id] + rng.randrange(3) for _ in range(3)
        ]
        records.append(make_finished_run(train_id, day, delays))
        for step in range(4):
            lat = 45 + step / 15 + 5 * ((train_id, day, step) == ("steady", 7, 2))
            speed = 20.0 if (train_id, day) == ("steady", 9) else rng.uniform(85, 95)
            records.append(
                make_snapshot(
                    train_id,
                    format_clock_time(5 * step),
                    None,
                    SERVICE_DATE + timedelta(day),
                    lat=lat,
                    lng=9.0,
                    speed=speed,
                )
            )

    scores = learning.detect_unusual_runs(spark, data_folder(train_snapshots=records))
    assert set(collect_sorted_tuples(scores, "train_id = 'new'", "train_weight")) == {
        (True, 0),
        (False, 11 / 13),
    }
    day_offset_expr = f"datediff(train_instance_date, DATE '{SERVICE_DATE}')"
    results = collect_sorted_tuples(
        scores,
        "train_id",
        day_offset_expr,
        "likely_cause",
        "compared_with",
        "is_unusual",
    )
    assert len(results) == 49
    assert [row[:-1] for row in results if row[-1]] == [
        ("new", 0, "incident", "network"),
        ("prompt", 3, "incident", "train"),
        ("slow", 5, "feed_fault", "train"),
        ("steady", 7, "feed_fault", "train"),
        ("steady", 9, "incident", "train"),
    ]


# Trains are observed at only 60 positions, so a few of the longer track's 48 segments have no point.
@pytest.mark.parametrize(("width", "n_points"), [(1, [34]), (1.5, range(44, 51))])
def test_reconstructs_curved_track_despite_halts_and_position_outliers(
    spark, data_folder, width, n_points
):
    def get_track_position(progress: float) -> tuple[float, float]:
        return 45 + 0.3 * width * math.sin(math.pi * progress), 9 + width * progress

    rng, records = Random(4), []
    for run_index in range(30):
        # Odd-numbered runs travel from B to A. Any delay comes from a halt between the stations.
        day = SERVICE_DATE + timedelta(run_index)
        halt_minute = rng.randrange(60)
        delay = rng.choice([0, 10, 50])
        origin, destination = "BA" if run_index % 2 else "AB"
        stops = [
            stop(origin, None, ("12:00", "12:00"), day=day),
            stop(destination, ("13:00", format_clock_time(60 + delay)), day=day),
        ]
        records.append(make_snapshot("1", "23:00", stops, day))
        for minute in range(run_index % 5, 60 + delay, 5):
            progress = (minute - min(max(minute - halt_minute, 0), delay)) / 60
            positions = [
                get_track_position(1 - progress if run_index % 2 else progress),
                (10.0, 10.0),
                (0.0, 0.0),
            ]
            lat, lng = rng.choices(positions, [30, 1, 1])[0]
            records.append(
                make_snapshot(
                    "1", format_clock_time(minute), None, day, lat=lat, lng=lng
                )
            )

    path = learning.reconstruct_track_paths(spark, data_folder(train_snapshots=records))
    n_outliers = sum(
        record.get("lat") == 10 and not record["collected_at"].endswith("12_00")
        for record in records
    )
    assert set(collect_sorted_tuples(path, "n_stray_fixes")) == {(n_outliers,)}
    point_numbers, lats, lngs, path_km = np.array(
        collect_sorted_tuples(path, "point_number", "latitude", "longitude", "path_km")
    ).T
    assert (
        list(point_numbers) == list(range(1, len(point_numbers) + 1))
        and len(point_numbers) in n_points
    )
    assert (lngs[0], lngs[-1]) == (9, 9 + width) and list(lngs) == sorted(lngs)
    assert list(lats) == pytest.approx(
        [get_track_position((lng - 9) / width)[0] for lng in lngs], abs=0.01
    )
    assert path_km[-1] == pytest.approx(106 * width, rel=0.01)
