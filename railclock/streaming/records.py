"""Streaming jobs that load snapshots into record, stop and train tables."""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from railclock.functions.geo import is_valid_position
from railclock.functions.times import collection_time, utc_date
from railclock.operators.joins import prefilter_by_keys
from railclock.operators.merge import upsert
from railclock.operators.records import (
    STOP_TIME_COLUMNS,
    entry_count,
    next_stop,
    parse_records,
    parse_stop_times,
    explode_raw_entries,
    get_rejected_snapshots,
    get_valid_records,
)
from railclock.schemas import RUN_KEY, STOP_KEY
from railclock.session import cached, run_concurrently
from railclock.sources.scratch import Scratch
from railclock.sources.table import Load
from railclock.streaming.job import StreamJob

_RECORD_KEY = ["train_id", "collected_at"]
_STOP_STATE_COLUMNS = ["eta", "diff_min", *STOP_TIME_COLUMNS]


def _summarize_records(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    return parse_records(snapshots).select(
        *_RECORD_KEY,
        "train_instance_date",
        "from_loc",
        "to_loc",
        "lat",
        "lng",
        entry_count().alias("n_entries"),
        "landed_at",
        utc_date("collected_at").alias("collection_date"),
        *extra_columns,
    )


class RecordDeduplicator(StreamJob):
    """Deduplicate and append records with no lateness limit. Rows without a collection time are quarantined."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = self.table("records", "collection_date")

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        # Column pruning no longer applies inside a micro-batch, so only rejected rows keep their full payload.
        rejected_payload = when(
            collection_time("collected_at").isNull(),
            expr("struct(*, 'bad_stamp' AS reason)"),
        )
        return _summarize_records(
            snapshots.withColumn("unstamped", rejected_payload), "unstamped"
        )

    def process(self, batch: DataFrame, load: Load) -> None:
        with cached(batch):
            append_valid = partial(
                self._append_new,
                batch.filter("unstamped IS NULL").drop("unstamped"),
                load,
            )
            quarantine_rejected = partial(
                self.set_aside,
                batch.filter("unstamped IS NOT NULL").select("unstamped.*"),
                load,
            )
            run_concurrently(self.spark, [append_valid, quarantine_rejected])

    def _append_new(self, records: DataFrame, load: Load) -> None:
        new_records = records.groupBy(*records.drop("landed_at").columns).agg(
            expr("min(landed_at) AS landed_at")
        )
        if self.records.exists():
            new_records = new_records.join(
                self.records.read(self.records.partitions_of(records)),
                _RECORD_KEY,
                "left_anti",
            )
        self.records.append(new_records, load)

    def result(self) -> DataFrame:
        return self.records.read().drop("collection_date")


class WatermarkDeduplicator(StreamJob):
    """Deduplicate and append records, tracking recent keys in Spark's state store instead of reading the table.

    This is cheaper when the feed has a known ``max_lateness``. A record is too late if it was collected more than
    ``max_lateness`` before a record in an earlier batch. Such rows, and those without a collection time, are
    quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str, max_lateness: timedelta):
        super().__init__(spark, folder)
        self.lateness_seconds = int(max_lateness.total_seconds())
        self.records = self.table("records", "collection_date")

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        records = _summarize_records(
            snapshots.withColumn("stamp", col("collected_at")), "stamp"
        )

        def deduplicate_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                    []
                ).to_batches()

        # Deduplicate map-side first, or all duplicates of a record would be shuffled to one state store. Spark drops
        # late rows silently, so its watermark lags ours and every row also bypasses it for validation in process().
        deduplicated = (
            records.filter("collected_at IS NOT NULL")
            .mapInArrow(deduplicate_batches, records.schema)
            .withWatermark("collected_at", f"{self.lateness_seconds + 1} seconds")
            .dropDuplicatesWithinWatermark(_RECORD_KEY)
        )
        return deduplicated.withColumn("is_first", lit(True)).unionByName(
            records.withColumn("is_first", lit(False))
        )

    def process(self, batch: DataFrame, load: Load) -> None:
        with cached(batch):
            # This also runs for replayed batches, because the state store is only updated when a batch is consumed.
            prev_max_event_time = self.records.version().notes.get("newest")
            (max_event_time,) = batch.select(
                greatest(F.max(unix_seconds("collected_at")), lit(prev_max_event_time))
            ).first()
            is_late = unix_seconds("collected_at") + self.lateness_seconds < lit(
                prev_max_event_time
            )
            classified = batch.withColumn(
                "reason",
                when(isnull("collected_at"), "bad_stamp").when(is_late, "too_late"),
            )
            self.set_aside(
                classified.filter("NOT is_first AND reason IS NOT NULL").drop(
                    "is_first"
                ),
                load,
            )
            new_records = classified.filter("is_first AND reason IS NULL").drop(
                "stamp", "is_first", "reason"
            )
            self.records.append(new_records, load, notes={"newest": max_event_time})

    def result(self) -> DataFrame:
        return self.records.read().drop("collection_date")


def _get_latest_records(records: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the latest record for each run and stop list. Only these can contain a stop's latest entry.

    Selecting a full record requires a sort in Spark. To sort less data, first aggregate only the timestamps,
    which needs no sort, and use them to prefilter the candidate records and their stop lists.
    """
    record_hash = xxhash64(*RUN_KEY, "collected_at").alias("record")
    latest_times = records.groupBy(*RUN_KEY, "times.code").agg(
        expr("max(collected_at) AS collected_at")
    )
    latest_keys = scratch.store(latest_times.select(record_hash))
    candidates = prefilter_by_keys(
        records.select(*RUN_KEY, "collected_at", "times", record_hash),
        latest_keys,
        "record",
        latest_keys.count(),
    )
    latest_record = expr("max_by(struct(collected_at, times), collected_at) AS latest")
    return (
        candidates.groupBy(*RUN_KEY, "times.code")
        .agg(latest_record)
        .select(*RUN_KEY, "latest.*")
    )


class StopStateUpserter(StreamJob):
    """Upsert the latest entry for each stop of each run. Late-arriving records never overwrite newer data."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.stops = self.table("stops", "train_instance_date")

    def process(self, batch: DataFrame, load: Load) -> None:
        quarantine_rejected = partial(
            self.set_aside, get_rejected_snapshots(batch), load
        )
        run_concurrently(
            self.spark, [partial(self._merge, batch, load), quarantine_rejected]
        )

    def _merge(self, batch: DataFrame, load: Load) -> None:
        with Scratch(batch.sparkSession, "latest") as scratch:
            records = _get_latest_records(get_valid_records(batch), scratch)
            stops = (
                explode_raw_entries(records)
                .filter("is_first_visit")
                .select(*STOP_KEY, "collected_at", *_STOP_STATE_COLUMNS)
            )
            with cached(parse_stop_times(stops)) as stops:
                upsert(
                    self.stops,
                    stops,
                    STOP_KEY,
                    ["collected_at"],
                    self.stops.partitions_of(stops),
                    load,
                )

    def result(self) -> DataFrame:
        return self.stops.read()


class LiveBoard(StreamJob):
    """Maintain each train's latest status, next stop and delay, plus its last valid position, which may be older."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.board = self.table("board")

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        status = struct(
            "collected_at",
            "train_instance_date",
            expr(
                "CASE WHEN arrived THEN 'arrived' WHEN departed THEN 'running' ELSE 'waiting' END AS train_status"
            ),
            next_stop("code").alias("next_code"),
            next_stop("diff_min").alias("live_delay_minutes"),
        )
        position = when(is_valid_position(), struct("collected_at", "lat", "lng"))
        return get_valid_records(snapshots).select(
            "train_id", status.alias("status"), position.alias("fix")
        )

    def process(self, batch: DataFrame, load: Load) -> None:
        latest_aggs = [F.max(name).alias(name) for name in ("status", "fix")]
        self.board.replace(
            self.board.together_with(batch).groupBy("train_id").agg(*latest_aggs),
            load=load,
        )

    def result(self) -> DataFrame:
        return self.board.read().selectExpr(
            "train_id",
            "status.train_instance_date",
            "status.collected_at",
            "status.train_status",
            "status.next_code",
            "status.live_delay_minutes",
            "fix.lat AS latitude",
            "fix.lng AS longitude",
            "fix.collected_at AS position_at",
        )
