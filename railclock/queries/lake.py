"""File-based jobs. Each first restores a lake from the ``lake_files`` table or populates a new one."""

import logging
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

from railclock.operators.lake_records import parse_lake_files
from railclock.operators.records import STOP_TIME_COLUMNS, entry_count
from railclock.operators.star import denormalize_time_fact
from railclock.plans import collector, dashboard, staging
from railclock.plans.archive import archive_prefix
from railclock.plans.backfill import backfill
from railclock.plans.history import join_core_facts
from railclock.plans.packing import (
    read_files_with_metadata,
    compact_archive,
    restore_files,
)
from railclock.plans.reconciliation import COUNT_COLUMNS, reconcile
from railclock.plans.warehouse import FINAL_STOPS, STOP_SERIES, Warehouse
from railclock.plans.weekly import Cycle, next_cycle_date
from railclock.schemas import STAR_TABLES, STOP_KEY
from railclock.sources.datasets import read_dataset
from railclock.sources.lake import LANDING_DIR, Lake, is_landed_file
from railclock.sources.scratch import new_scratch_path
from railclock.sources.table import Table

log = logging.getLogger(__name__)

_TEXT_FIELDS = ["train_id", "collected_at", "instance", "from_loc", "to_loc"]


def _restore_lake(objects_df: DataFrame) -> Lake:
    lake = Lake(
        objects_df.sparkSession, new_scratch_path(objects_df.sparkSession, "lake")
    )
    lake.put(objects_df)
    return lake


def _group_objects_by_cycle(objects_df: DataFrame) -> dict[date, DataFrame]:
    """Map each cycle date with files to ingest to the objects that landed in the preceding week, in date order."""
    cycle_date_col = next_cycle_date("modified_at")
    cycle_dates = sorted(
        day
        for (day,) in objects_df.filter(is_landed_file())
        .select(cycle_date_col)
        .distinct()
        .collect()
    )
    return {
        day: objects_df.filter(cycle_date_col == day)
        for day in cycle_dates or [date.today()]
    }


def collect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on all downloads and return the records parsed from its output files."""
    output_dir = new_scratch_path(spark, "collector")
    lake = Lake(spark, f"{output_dir}/lake")
    rejected_table = Table(spark, f"{output_dir}/rejected_downloads")
    rejected_table.replace(
        collector.collect(read_dataset(spark, data_dir, "feed_documents"), lake)
    )
    log.info("Rejected downloads are listed in %s", rejected_table.path)
    file_name = substr("file_path", lit(len(LANDING_DIR) + 2)).alias("file_name")
    fields = [*_TEXT_FIELDS, "lat", "lng"]
    return parse_lake_files(lake.read(lake.files(LANDING_DIR))).select(
        file_name, *fields, entry_count().alias("n_entries")
    )


def rejected_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloads rejected by the collector, with the rejection reason."""
    downloads_df = collector.prepare_downloads(
        read_dataset(spark, data_dir, "feed_documents")
    )
    return downloads_df.filter("reason IS NOT NULL").select("file_name", "reason")


def read_lake_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed files with the declared schema, emitting one flagged row per corrupt file."""
    lake = _restore_lake(read_dataset(spark, data_dir, "lake_files"))
    fields = [*_TEXT_FIELDS, "departed", "arrived", "lat", "lng", "speed", "direction"]
    records_df = parse_lake_files(lake.read(lake.landed_files()))
    return records_df.select(
        "file_path",
        "record_position",
        "corrupt",
        *fields,
        entry_count().alias("n_entries"),
    )


def load_lake_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files into staging as one batch and return the denormalized time fact."""
    warehouse = Warehouse.under(spark, new_scratch_path(spark, "warehouse"))
    staging.load_lake_to_staging(
        _restore_lake(read_dataset(spark, data_dir, "lake_files")), warehouse
    )
    return denormalize_time_fact(
        {name: warehouse.staging(name).read() for name in STAR_TABLES}
    )


def archive_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all JSON files under the landing prefix and list every lake file with its source path."""
    lake = _restore_lake(read_dataset(spark, data_dir, "lake_files"))
    archived_df = archive_prefix(lake)
    lineage_exprs = [
        "coalesce(source_path, file_path) AS source_path",
        "coalesce(n_moved, 0) AS n_moved",
    ]
    return (
        lake.files()
        .join(archived_df, "file_path", "left")
        .selectExpr("file_path", *lineage_exprs, "n_bytes")
    )


def compact_lake_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the lake, compact it into a few files per day, then restore the originals and return their metadata."""
    lake = _restore_lake(read_dataset(spark, data_dir, "lake_files"))
    archive_prefix(lake)
    compact_archive(lake)
    restored_lake = Lake(spark, new_scratch_path(spark, "restored"))
    restore_files(lake.packed(), restored_lake)
    return read_files_with_metadata(restored_lake, restored_lake.files()).select(
        "file_path", "stamp_date", "n_bytes", "content_sha256"
    )


def _run_weekly_cycles(objects_df: DataFrame) -> Warehouse:
    spark = objects_df.sparkSession
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    warehouse = replace(
        Warehouse.under(spark, new_scratch_path(spark, "warehouse")),
        reader_grace=timedelta(),
    )
    for cycle_date, batch_df in _group_objects_by_cycle(objects_df).items():
        lake.put(batch_df)
        Cycle(lake, warehouse, cycle_date).run()
    return warehouse


def weekly_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay file arrivals week by week, run each Sunday's cycle, and return the final-stop mart."""
    warehouse = _run_weekly_cycles(read_dataset(spark, data_dir, "lake_files"))
    return warehouse.marts(FINAL_STOPS).read().drop("train_instance_id")


def maintain_keyed_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly cycles and join the two core fact tables, using the record ID as the only join key."""
    return join_core_facts(
        _run_weekly_cycles(read_dataset(spark, data_dir, "lake_files"))
    )


def reconcile_lake_with_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly cycles and report each lake file's status and record counts by outcome."""
    objects_df = read_dataset(spark, data_dir, "lake_files")
    files_df = objects_df.select("file_path").filter("NOT endswith(file_path, '/')")
    reconciliation_df = files_df.join(
        reconcile(_run_weekly_cycles(objects_df)), "file_path", "left"
    )
    return reconciliation_df.fillna(
        {"file_status": "ignored"} | dict.fromkeys(COUNT_COLUMNS, 0)
    )


def resume_interrupted_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly cycles with two simulated interruptions and restarts, and return the stop-series mart.

    The first cycle is interrupted before archiving, and the last after merging only the time fact into core.
    """
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    warehouse_root = new_scratch_path(spark, "warehouse")

    def load_cycle(cycle_date: date) -> Cycle:
        return Cycle(lake, Warehouse.under(spark, warehouse_root), cycle_date)

    objects_by_cycle = _group_objects_by_cycle(
        read_dataset(spark, data_dir, "lake_files")
    )
    for cycle_date, batch_df in objects_by_cycle.items():
        lake.put(batch_df)
        if cycle_date == min(objects_by_cycle):
            load_cycle(cycle_date).run(["staging"])
        if cycle_date == max(objects_by_cycle):
            interrupted_cycle = load_cycle(cycle_date)
            interrupted_cycle.run(["staging", "archive"])
            interrupted_cycle.merge_core(["time_fact"])
        load_cycle(cycle_date).run()
    delay_columns = ["delay_minutes", "previous_delay_minutes", "delay_diff_minutes"]
    series_df = Warehouse.under(spark, warehouse_root).marts(STOP_SERIES).read()
    return series_df.select(
        *STOP_KEY, "stop_number", "collected_at", *STOP_TIME_COLUMNS, *delay_columns
    )


def station_delays_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one end-to-end cycle over all landed files and return the dashboard's station report from the marts."""
    warehouse = Warehouse.under(spark, new_scratch_path(spark, "warehouse"))
    Cycle(
        _restore_lake(read_dataset(spark, data_dir, "lake_files")),
        warehouse,
        date.today(),
    ).run()
    return dashboard.report(warehouse, "station_delays")


def backfill_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from all raw files and report, per run, the data missed by the weekly cycles."""
    objects_df = read_dataset(spark, data_dir, "lake_files")
    warehouse = Warehouse.under(spark, new_scratch_path(spark, "warehouse"))
    landing_times_df = objects_df.select("file_path", "modified_at")
    return backfill(_restore_lake(objects_df), warehouse, landing_times_df).drop(
        "n_lost"
    )
