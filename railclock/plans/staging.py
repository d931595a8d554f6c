"""Batch load the lake's JSON files into the six staging tables."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, regexp_replace

from railclock.operators.joins import union_all
from railclock.operators.lake_records import get_landed_snapshots, parse_lake_files
from railclock.operators.records import get_rejected_snapshots
from railclock.operators.star import (
    get_first_fact_rows,
    numbered_tables,
    plain_dimensions,
)
from railclock.plans.archive import archive_consumed
from railclock.plans.warehouse import Warehouse
from railclock.schemas import LAKE_RECORD_SCHEMA, STAR_TABLES
from railclock.session import run_concurrently
from railclock.sources.lake import Lake, decode_file_bodies
from railclock.sources.packed import LISTING_COLUMNS
from railclock.sources.scratch import materialize, temporary_results
from railclock.sources.table import Load

log = logging.getLogger(__name__)

CORRUPT_FILES = "corrupt_files"
UNUSABLE_RECORDS = "unusable_records"


def read_files(lake: Lake, listing: DataFrame) -> DataFrame:
    """Parse the listed files once and materialize them as Parquet, so each table reads only the columns it needs."""
    return materialize(parse_lake_files(lake.read(listing)), "records")


def read_lake_snapshots(lake: Lake) -> DataFrame:
    """Apply ``get_landed_snapshots`` to all ``.json`` files in the lake: pending, archived, superseded or compacted."""

    def read_json_files(source: Lake, path_prefix: str) -> tuple[DataFrame, DataFrame]:
        listing = source.files().filter("endswith(file_path, '.json')")
        return listing, source.read(listing).withColumn(
            "file_path", concat(lit(path_prefix), "file_path")
        )

    jobs = [
        partial(read_json_files, lake, ""),
        partial(read_json_files, lake.superseded(), "superseded/"),
    ]
    (current, superseded), contents = zip(*run_concurrently(lake.spark, jobs))
    if (compacted := lake.packed()).exists():
        # A superseded file keeps its original path, nested under one extra folder.
        uncompacted = current.unionByName(
            superseded.withColumn(
                "file_path", regexp_replace("file_path", r"\A[^/]*/", "")
            )
        )
        contents += (
            decode_file_bodies(
                compacted.read()
                .join(uncompacted, LISTING_COLUMNS, "left_anti")
                .select(*LISTING_COLUMNS, "body")
            ),
        )
    return get_landed_snapshots(
        materialize(parse_lake_files(union_all(contents)), "records")
    )


def write_staging(
    parsed: DataFrame, warehouse: Warehouse, load: Load | None = None
) -> None:
    """Overwrite staging with the star schema built from ``parsed``; quarantine corrupt files and unusable records."""
    spark = warehouse.spark
    snapshots = parsed.filter("NOT corrupt").drop("corrupt")
    rejected = {
        CORRUPT_FILES: parsed.filter("corrupt").select(
            "file_path", "modified_at", "n_bytes"
        ),
        UNUSABLE_RECORDS: get_rejected_snapshots(snapshots),
    }

    def write_tables(build_tables: Callable[[DataFrame], dict[str, DataFrame]]) -> None:
        metadata = {"load": load and list(load)}
        tables = build_tables(snapshots).items()
        run_concurrently(
            spark,
            [
                partial(warehouse.staging(name).replace, rows, notes=metadata)
                for name, rows in tables
            ],
        )

    quarantine_writes = [
        partial(warehouse.quarantine(name).append, rows, load)
        for name, rows in rejected.items()
    ]
    run_concurrently(
        spark,
        [
            partial(write_tables, numbered_tables),
            partial(write_tables, plain_dimensions),
            *quarantine_writes,
        ],
    )


def is_load_fully_staged(warehouse: Warehouse, load: Load) -> bool:
    """Return whether all six staging tables were written by ``load``."""
    return all(
        warehouse.staging(name).version().notes.get("load") == list(load)
        for name in STAR_TABLES
    )


def load_lake_to_staging(lake: Lake, warehouse: Warehouse) -> None:
    """Stage all landed files and, once every table is written, archive exactly those files."""
    log.info("Reading %s as\n%s", lake.root, LAKE_RECORD_SCHEMA.treeString())
    with temporary_results(lake.spark, "staging"):
        listing = lake.landed_files()
        write_staging(read_files(lake, listing), warehouse)
        preview = get_first_fact_rows(warehouse.staging("time_fact").read()).selectExpr(
            "to_json(struct(*))"
        )
        for (row,) in run_concurrently(
            lake.spark, [preview.collect, partial(archive_consumed, lake, listing)]
        )[0]:
            log.info("Staged %s", row)
