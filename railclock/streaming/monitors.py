"""Streaming monitors: delay by origin, delay alerts and tracking sessions."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, when, window

from railclock.functions.times import seconds_between, utc_date
from railclock.operators.merge import replace_groups
from railclock.operators.records import next_stop, get_valid_records
from railclock.operators.sequences import assign_sequence_ids
from railclock.schemas import RUN_KEY
from railclock.session import cached, run_concurrently
from railclock.sources.table import Load
from railclock.streaming.job import BatchHistory, StreamJob


def extract_live_delays(snapshots: DataFrame) -> DataFrame:
    """Return valid records with a non-null ``live_delay``, the delay the feed reports for the next stop."""
    return (
        get_valid_records(snapshots)
        .withColumn("live_delay", next_stop("diff_min"))
        .filter("live_delay IS NOT NULL")
    )


def detect_delay_alerts(
    readings: DataFrame, open_threshold: int = 15, close_threshold: int = 10
) -> DataFrame:
    """Return one row per delay alert, given each run's deduplicated ``extract_live_delays`` output.

    An alert opens when the delay reaches ``open_threshold`` minutes and closes when it drops below
    ``close_threshold``. This hysteresis prevents repeated alerts when a delay fluctuates around a threshold.
    """
    run_window = Window.partitionBy(*RUN_KEY).orderBy("collected_at")
    is_delayed = col("live_delay") >= close_threshold
    sequences = assign_sequence_ids(
        readings, RUN_KEY, "collected_at", continues=is_delayed
    )
    last_alert_sequence_id = F.max(
        when(col("live_delay") >= open_threshold, col("stretch"))
    ).over(run_window)
    return (
        sequences.withColumns(
            {
                "alarmed_stretch": last_alert_sequence_id,
                "next_at": lead("collected_at").over(run_window),
            }
        )
        .filter("stretch = alarmed_stretch")
        .groupBy(*RUN_KEY, "stretch")
        .agg(
            expr("min(collected_at) AS opened_at"),
            expr("max_by(next_at, collected_at) AS closed_at"),
            expr("count(*) AS n_records"),
            expr("max(live_delay) AS peak_delay_minutes"),
        )
        .drop("stretch")
    )


def sessionize_runs(records: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Group each run's deduplicated records into sessions, splitting on gaps longer than ``max_gap_minutes``."""
    prev_collected_at = lag("collected_at").over(
        Window.partitionBy(*RUN_KEY).orderBy("collected_at")
    )
    is_within_gap = (
        seconds_between(prev_collected_at, "collected_at") <= max_gap_minutes * 60
    )
    return (
        assign_sequence_ids(records, RUN_KEY, "collected_at", continues=is_within_gap)
        .groupBy(*RUN_KEY, "stretch")
        .agg(
            expr("min(collected_at) AS first_collected_at"),
            expr("max(collected_at) AS last_collected_at"),
            expr("count(*) AS n_records"),
            expr("count_if(arrived) > 0 AS saw_arrival"),
        )
        .drop("stretch")
    )


class RunMonitor(StreamJob):
    """Base class for monitors whose findings depend on the order of a run's readings.

    A late-arriving reading can change any finding for its run, so each micro-batch recomputes the findings
    of all affected runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = BatchHistory(self.table("readings", "train_instance_date"))
        self.findings = self.table("findings", "train_instance_date")

    @abstractmethod
    def derive(self, readings: DataFrame) -> DataFrame:
        """Compute findings from the complete, deduplicated readings of a set of runs."""

    def process(self, batch: DataFrame, load: Load) -> None:
        with cached(batch.distinct()) as readings:
            partition_dates = self.findings.partitions_of(readings)
            affected_runs = readings.select(*RUN_KEY).distinct()
            prior_readings = self.history.before(load, partition_dates, readings).join(
                affected_runs, RUN_KEY, "left_semi"
            )
            findings = self.derive(prior_readings.unionByName(readings).distinct())
            if self.findings.exists():
                findings = replace_groups(
                    self.findings.read(partition_dates), affected_runs, findings
                )
            write_findings = partial(
                self.findings.replace, findings, partition_dates, load
            )
            run_concurrently(
                self.spark, [write_findings, partial(self.history.add, readings, load)]
            )

    def result(self) -> DataFrame:
        return self.findings.read()


class DelayAlerts(RunMonitor):
    """Incrementally maintain the output of ``detect_delay_alerts``."""

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        return extract_live_delays(snapshots).select(
            *RUN_KEY, "collected_at", "live_delay"
        )

    def derive(self, readings: DataFrame) -> DataFrame:
        return detect_delay_alerts(readings)


class TrackingSessions(RunMonitor):
    """Incrementally maintain the output of ``sessionize_runs``. A late-arriving record may merge two sessions."""

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        return get_valid_records(snapshots).select(*RUN_KEY, "collected_at", "arrived")

    def derive(self, readings: DataFrame) -> DataFrame:
        return sessionize_runs(readings)


class OriginDelayWindows(StreamJob):
    """Aggregate live delays of departed trains by origin, in one-hour windows sliding every 15 minutes.

    Only previously unseen records are added to the stored totals, so a window is never recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = BatchHistory(self.table("seen", "collection_date"))
        self.windows = self.table("windows", "window_date")

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        readings = extract_live_delays(snapshots.filter("departed")).withColumn(
            "collection_date", utc_date("collected_at")
        )
        return readings.select(
            "train_id", "collected_at", "collection_date", "from_loc", "live_delay"
        )

    def process(self, batch: DataFrame, load: Load) -> None:
        dedup_key = ["train_id", "collected_at", "collection_date"]
        with cached(batch.distinct()) as readings:
            # A record's last window starts on its collection date, so the window dates cover all record dates.
            partition_dates = self.windows.partitions_of(self._in_windows(readings))
            new_readings = readings.join(
                self.seen.before(load, partition_dates, readings).select(*dedup_key),
                dedup_key,
                "left_anti",
            )
            totals = (
                self.windows.together_with(
                    self._in_windows(new_readings), partition_dates
                )
                .groupBy("from_loc", "window_start", "window_date")
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("n_records", "n_delayed", "total_delay")
                    ),
                    F.max("max_delay_minutes").alias("max_delay_minutes"),
                )
            )
            write_totals = partial(self.windows.replace, totals, partition_dates, load)
            run_concurrently(
                self.spark,
                [
                    write_totals,
                    partial(self.seen.add, new_readings.select(*dedup_key), load),
                ],
            )

    @staticmethod
    def _in_windows(readings: DataFrame) -> DataFrame:
        windowed = readings.withColumn(
            "window", window("collected_at", "60 minutes", "15 minutes")
        )
        return windowed.withColumn("window_date", utc_date("window.start")).selectExpr(
            "from_loc",
            "window.start AS window_start",
            "window_date",
            "1L AS n_records",
            "bigint(live_delay > 0) AS n_delayed",
            "double(live_delay) AS total_delay",
            "live_delay AS max_delay_minutes",
        )

    def result(self) -> DataFrame:
        mean_delay_expr = "total_delay / n_records AS mean_delay_minutes"
        return self.windows.read().selectExpr(
            "from_loc",
            "window_start",
            "n_records",
            "n_delayed",
            mean_delay_expr,
            "max_delay_minutes",
        )
