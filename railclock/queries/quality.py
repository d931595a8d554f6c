"""Data quality checks and persisted sketches for the feed and staging loads."""

from pyspark.sql import DataFrame, SparkSession

from railclock.analytics import feed_quality, load_quality, sketches
from railclock.queries.star import quarantine_unusable
from railclock.sources.datasets import (
    read_dataset,
    snapshots,
    read_staged_table,
    read_staged_loads,
)
from railclock.sources.lake import is_landed_file
from railclock.sources.scratch import new_scratch_path
from railclock.sources.table import Table


def validate_snapshots(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return records that fail validation, with the reason, and quarantine those that cannot be loaded."""
    snapshots_df = snapshots(spark, data_dir)
    quarantine_unusable(snapshots_df, quarantine)
    return feed_quality.find_snapshot_violations(snapshots_df)


def collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed collection slots, the longest gap, duplicates and late-arriving files per day."""
    return feed_quality.compute_collection_health(snapshots(spark, data_dir))


def lake_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types in landed files with the declared schema."""
    return feed_quality.detect_schema_drift(
        read_dataset(spark, data_dir, "lake_files").filter(is_landed_file())
    )


def surrogate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surrogate key collisions in the staging loads."""
    return load_quality.audit_surrogate_keys(
        read_staged_loads(spark, data_dir, "time_fact", "route_stop_dim")
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged rows with orphaned foreign keys in the star schema, per load."""
    return load_quality.audit_referential_integrity(read_staged_loads(spark, data_dir))


def approx_station_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's median and upper quantiles of reported delay from persisted daily sketches."""
    sketch_table = Table(
        spark,
        new_scratch_path(spark, "delay-sketches"),
        "train_instance_date",
        "station_code",
    )
    sketch_table.replace(
        sketches.build_daily_delay_sketches(snapshots(spark, data_dir))
    )
    return sketches.estimate_delay_quantiles(sketch_table.read())


def approx_distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of runs, route stops and records, per load and overall, from persisted sketches."""
    sketch_table = Table(spark, new_scratch_path(spark, "id-sketches"), "load_date")
    sketch_table.replace(
        sketches.build_id_sketches_per_load(
            read_staged_table(spark, data_dir, "time_fact")
        )
    )
    return sketches.estimate_distinct_ids(sketch_table.read())
