"""Exactly-once ingestion of files as they land in the data lake."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from railclock.operators.lake_records import get_landed_snapshots, parse_lake_files
from railclock.operators.records import (
    parse_records,
    parse_stop_times,
    explode_raw_entries,
)
from railclock.plans.archive import archive_consumed
from railclock.session import cached, run_concurrently
from railclock.sources.folder import Folder
from railclock.sources.lake import LANDING_DIR, Lake
from railclock.sources.table import Load
from railclock.streaming.job import StreamJob, create_file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Spark's file source skips empty files and files that it treats as hidden.
_SKIPPED_FILE_PREDICATE = "(n_bytes = 0 OR file_path RLIKE '/[_.]')"
# Ingested files are moved out of the landing directory, so Spark need not track their names for long.
_MAX_FILE_AGE = "1d"


def _flatten_stops(parsed_df: DataFrame) -> DataFrame:
    return parse_stop_times(explode_raw_entries(parse_records(parsed_df))).selectExpr(
        "file_path",
        "record_position",
        "entry_position",
        "train_id",
        "collected_at",
        "train_instance_date",
        "station_code AS code",
        "eta",
        "arrival_eta",
        "arrival_scheduled",
    )


class LakeIngest(StreamJob):
    """Append the flattened stops of each landed file to a table, then archive the file.

    Each micro-batch first persists its file listing and then works from that listing alone. A replay
    therefore processes the same files, even if some of them have already been archived.

    If ``snapshots_dir`` is set, the records are also written there as Parquet for downstream streaming
    jobs. A replay may write some records twice, which those jobs deduplicate.
    """

    def __init__(self, lake: Lake, folder: str, snapshots_dir: str | None = None):
        super().__init__(lake.spark, folder)
        self.lake = lake
        self.snapshots_dir = snapshots_dir
        self.stops = self.table("stops", "train_instance_date")
        self._claimed = self.table("claimed_files")
        self._sweeps = Folder(self.spark, f"{folder}/sweeps")

    def landing_stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Return a streaming listing of files that arrive directly in the landing directory, to pass to ``start``."""
        landing_dir = Folder(self.spark, f"{self.lake.root}/{LANDING_DIR}")
        landing_dir.make()
        reader = (
            create_file_stream_reader(self.spark, _MAX_FILE_AGE, max_bytes_per_batch)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
        )
        depth = sum(1 for part in landing_dir.uri().split("/") if part) + 1
        return (
            reader.load(
                landing_dir.path,
                pathGlobFilter="*.json",
                recursiveFileLookup=True,
                ignoreMissingFiles=True,
            )
            .filter(f"regexp_count(path, '[^/]+') = {depth}")
            .selectExpr(
                "substring_index(path, '/', -2) AS file_path",
                "modificationTime AS modified_at",
                "length AS n_bytes",
            )
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        if self._claimed.holds(self._next_sweep()):
            self._sweep()
        return super().start(*streams, every=every)

    def ingest_available(self, max_bytes_per_batch: int | None = None) -> None:
        """Ingest and archive every file that has landed, then stop."""
        self.drain(self.landing_stream(max_bytes_per_batch))
        if not self.stops.exists() or not self.lake.scan_landed().isEmpty():
            self._sweep()

    def process(self, batch_df: DataFrame, load: Load) -> None:
        # Spark delivers files oldest first, so every pending file up to the batch's latest modification time is due,
        # including those that Spark ignores as too old or because it has already seen the name.
        (max_mtime_millis,) = batch_df.selectExpr(
            "max(unix_millis(modified_at))"
        ).first()
        is_due = expr(_SKIPPED_FILE_PREDICATE) | (
            unix_millis("modified_at") <= lit(max_mtime_millis)
        )
        self._consume(self.lake.scan_landed().filter(is_due), load)

    def result(self) -> DataFrame:
        return self.stops.read()

    def _consume(self, listing_df: DataFrame, load: Load) -> None:
        self._claimed.replace(listing_df, load=load)
        files_df = self._claimed.read()
        with cached(parse_lake_files(self.lake.read(files_df))) as parsed_df:
            if self.snapshots_dir and not self.stops.holds(load):
                get_landed_snapshots(parsed_df).drop("file_path").write.mode(
                    "append"
                ).parquet(self.snapshots_dir)
            append_stops = partial(self.stops.append, _flatten_stops(parsed_df), load)
            corrupt_df = parsed_df.filter("corrupt").select(*files_df.columns)
            run_concurrently(
                self.spark, [append_stops, partial(self.set_aside, corrupt_df, load)]
            )
        archive_consumed(self.lake, files_df)

    def _next_sweep(self) -> Load:
        return Load("sweep", self._sweeps.count("finished"))

    def _sweep(self) -> None:
        """Ingest files that no micro-batch picked up, such as a new file under a name Spark has already seen."""
        load = self._next_sweep()
        self._consume(self.lake.scan_landed(), load)
        self._sweeps.publish(f"finished/{load.number}", "")
