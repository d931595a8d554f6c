"""Readers for input datasets, each stored as a Parquet file or directory under a shared data directory.

Schemas are declared explicitly rather than inferred, so columns missing from a file are read as null.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from railclock.schemas import COLUMN_RENAMES, FEED_ENTRY_SCHEMA, STAR_TABLES
from railclock.session import apply_tuning_defaults

_ENTRY_TYPES = {
    COLUMN_RENAMES.get(field.name, field.name): field.dataType.simpleString()
    for field in FEED_ENTRY_SCHEMA
}


def build_snapshot_schema(entry_fields: Iterable[str] = tuple(_ENTRY_TYPES)) -> str:
    """Build the snapshot schema as a DDL string, limiting the nested ``times`` structs to ``entry_fields``."""
    entry_ddl = ", ".join(f"{name}: {_ENTRY_TYPES[name]}" for name in entry_fields)
    return f"""
        train_id string, collected_at string, instance string, from_loc string, to_loc string, departed boolean,
        arrived boolean, lat double, lng double, speed double, direction double, times array<struct<{entry_ddl}>>,
        landed_at timestamp"""


SCHEMAS = {
    "feed_documents": "file_name string, body string",
    "lake_files": "file_path string, modified_at timestamp, body string",
    "train_snapshots": build_snapshot_schema(),
    "staged_time_fact": """
        train_stop_record_id bigint, train_id string, arrived boolean, departed boolean, train_instance_date date,
        estimated string, scheduled timestamp, eta string, diff string, diff_min bigint,
        departure_estimated timestamp, departure_scheduled timestamp, arrival_eta timestamp,
        arrival_scheduled timestamp, train_instance_id bigint, collected_at timestamp, train_stop_id bigint,
        load_date date""",
    "staged_position_fact": """
        train_stop_record_id bigint, train_instance_id bigint, train_id string, train_instance_date date,
        collected_at_t timestamp, latitude double, longitude double, speed double, direction double, load_date date""",
    "staged_train_dim": "train_id string, from_loc string, to_loc string, load_date date",
    "staged_station_dim": "code string, station string, load_date date",
    "staged_date_dim": """
        train_instance_date string, year_text string, month_text string, day_text string, day_of_week string,
        load_date date""",
    "staged_route_stop_dim": """
        train_id string, station_code string, stop_number int, train_stop_id bigint, load_date date""",
}


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, or with a pruned ``schema`` if provided."""
    return (
        apply_tuning_defaults(spark)
        .read.schema(schema or SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def snapshots(
    spark: SparkSession,
    data_dir: str,
    entry_fields: Iterable[str] = tuple(_ENTRY_TYPES),
) -> DataFrame:
    """Read the train snapshots: one row per train and collection, with stops nested in ``times``."""
    return read_dataset(
        spark, data_dir, "train_snapshots", build_snapshot_schema(entry_fields)
    )


def read_staged_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all weekly staging loads for one star schema table, each identified by ``load_date``."""
    return read_dataset(spark, data_dir, f"staged_{table_name}")


def read_staged_loads(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read the staging loads for the given star schema tables, defaulting to all six."""
    return {
        table_name: read_staged_table(spark, data_dir, table_name)
        for table_name in table_names or STAR_TABLES
    }
