"""Command-line entry point for the jobs and reports. Exits with a non-zero status on any error."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railclock.operators.star import compute_table_statistics
from railclock.plans import collector, dashboard
from railclock.plans.archive import archive_prefix
from railclock.plans.backfill import backfill
from railclock.plans.core import read_load_metrics, merge_loads
from railclock.plans.history import merge_star
from railclock.plans.marts import merge_and_refresh, refresh_marts
from railclock.plans.packing import (
    compact_archive,
    find_redundant_originals,
    restore_files,
)
from railclock.plans.reconciliation import reconcile
from railclock.plans.retention import expire_partitions
from railclock.plans.staging import read_lake_snapshots, load_lake_to_staging
from railclock.plans.storage import (
    reclaim_storage,
    build_storage_report,
    unused_folders,
)
from railclock.plans.warehouse import Warehouse
from railclock.plans.weekly import STAGE_DEPENDENCIES, Cycle, get_latest_cycle_start
from railclock.queries.catalog import discover_queries
from railclock.schemas import STAR_TABLES
from railclock.session import build_session
from railclock.sources.datasets import SCHEMAS, read_staged_loads
from railclock.sources.lake import ARCHIVE_DIR, LANDING_DIR, Lake
from railclock.sources.packed import CompactedArchive
from railclock.sources.table import READER_GRACE_PERIOD
from railclock.streaming.forecast_positions import ForecastPositionJoiner
from railclock.streaming.job import read_parquet_stream
from railclock.streaming.lake_ingest import LakeIngest
from railclock.streaming.marts import DelayMarts
from railclock.streaming.monitors import (
    DelayAlerts,
    OriginDelayWindows,
    TrackingSessions,
)
from railclock.streaming.records import (
    LiveBoard,
    RecordDeduplicator,
    StopStateUpserter,
    WatermarkDeduplicator,
)

Args = argparse.Namespace

STREAM_JOBS = {
    "dedupe": RecordDeduplicator,
    "stops": StopStateUpserter,
    "marts": DelayMarts,
    "board": LiveBoard,
    "windows": OriginDelayWindows,
    "alerts": DelayAlerts,
    "sessions": TrackingSessions,
    "forecast-positions": ForecastPositionJoiner,
}


def _build_warehouse(spark: SparkSession, args: Args) -> Warehouse:
    warehouse = Warehouse.under(
        spark, args.warehouse, staging=args.staging, core=args.core, marts=args.marts
    )
    return replace(
        warehouse, namespace=args.namespace, reader_grace=args.reader_minutes
    )


def _build_lake(spark: SparkSession, args: Args) -> Lake:
    return Lake(spark, args.lake, args.annex)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _write_or_show(df: DataFrame, args: Args) -> None:
    writer = df.write.format(args.format).options(
        **dict(option.split("=", 1) for option in args.option)
    )
    if args.table:
        writer.saveAsTable(args.table)
    elif args.output:
        writer.save(args.output)
    else:
        df.show(args.show, truncate=False)


def _cmd_collect(spark: SparkSession, args: Args) -> None:
    """Convert a directory of downloads into lake files and report the rejected downloads."""
    download_dir = Lake(spark, args.downloads)
    downloads_df = download_dir.read(download_dir.files()).withColumnRenamed(
        "file_path", "file_name"
    )
    _write_or_show(collector.collect(downloads_df, _build_lake(spark, args)), args)


def _load(spark: SparkSession, args: Args) -> None:
    """Overwrite the staging star schema with data from all landed files, then archive the files."""
    lake = _build_lake(spark, args)
    warehouse = _build_warehouse(spark, args)
    if cycle_start := get_latest_cycle_start(warehouse):
        # An unfinished cycle still needs the staging tables that are about to be overwritten.
        Cycle(lake, warehouse, cycle_start).run()
    load_lake_to_staging(lake, warehouse)


def _archive(spark: SparkSession, args: Args) -> None:
    """Move all JSON files under a prefix to the archive directory."""
    _write_or_show(archive_prefix(_build_lake(spark, args), args.prefix, args.to), args)


def _cmd_pack(spark: SparkSession, args: Args) -> None:
    """Compact the archive into a few files per day and list the originals that become redundant."""
    lake = _build_lake(spark, args)
    compact_archive(lake)
    _write_or_show(find_redundant_originals(lake), args)


def _cmd_restore(spark: SparkSession, args: Args) -> None:
    """Restore files missing from the lake using a compacted archive."""
    restore_files(
        CompactedArchive(spark, args.packed), _build_lake(spark, args), args.prefix
    )


def _cmd_refresh(spark: SparkSession, args: Args) -> None:
    """Run or resume a cycle of the scheduled job, from the lake to the marts."""
    warehouse = _build_warehouse(spark, args)
    resumed_start = (
        None if "staging" in args.stages else get_latest_cycle_start(warehouse)
    )
    cycle_start = args.cycle or resumed_start or datetime.now(UTC)
    Cycle(_build_lake(spark, args), warehouse, cycle_start, args.accept_late).run(
        args.stages
    )


def _cmd_core(spark: SparkSession, args: Args) -> None:
    """Merge the staging tables into core."""
    merge_star(_build_warehouse(spark, args), accept_late=args.accept_late)


def _merge(spark: SparkSession, args: Args) -> None:
    """Merge externally produced, dated staging loads into core and report their load metrics."""
    warehouse = _build_warehouse(spark, args)
    merge_fn = merge_and_refresh if args.with_marts else merge_loads
    merge_fn(
        warehouse, read_staged_loads(spark, args.loads), accept_late=args.accept_late
    )
    reclaim_storage(warehouse)
    _write_or_show(
        read_load_metrics(warehouse).orderBy("table_name", "load_date"), args
    )


def _marts(spark: SparkSession, args: Args) -> None:
    """Refresh both marts from core."""
    refresh_marts(_build_warehouse(spark, args))


def _cmd_backfill(spark: SparkSession, args: Args) -> None:
    """Rebuild core and marts from all lake files and report what was recovered."""
    _write_or_show(
        backfill(
            _build_lake(spark, args),
            _build_warehouse(spark, args),
            allow_loss=args.allow_loss,
        ),
        args,
    )


def _cmd_expire(spark: SparkSession, args: Args) -> None:
    """Expire old service date partitions of the core fact tables and print the unused directories."""
    for name in ("time_fact", "position_fact"):
        table = _build_warehouse(spark, args).core(name)
        expire_partitions(table, args.days)
        for path in table.unused_folders():
            print(path)


def _cmd_unused(spark: SparkSession, args: Args) -> None:
    """Print the directories that are no longer referenced by any table, across all layers."""
    for path in unused_folders(_build_warehouse(spark, args)):
        print(path)


def _cmd_storage(spark: SparkSession, args: Args) -> None:
    """Compare each table's current row count with the total across all its stored files."""
    _write_or_show(
        build_storage_report(_build_warehouse(spark, args)).orderBy(
            "layer", "table_name"
        ),
        args,
    )


def _cmd_reconcile(spark: SparkSession, args: Args) -> None:
    """Reconcile all files and records consumed by cycles, failing if an accepted record is missing from core."""
    _write_or_show(reconcile(_build_warehouse(spark, args), args.since), args)


def _cmd_statistics(spark: SparkSession, args: Args) -> None:
    """Count the rows and merge keys in a layer's six star schema tables."""
    get_table = getattr(_build_warehouse(spark, args), args.layer)
    _write_or_show(
        compute_table_statistics(
            {name: get_table(name).read() for name in STAR_TABLES}
        ),
        args,
    )


def _cmd_report(spark: SparkSession, args: Args) -> None:
    """Run a dashboard report against the marts."""
    _write_or_show(
        dashboard.report(
            _build_warehouse(spark, args), args.name, args.since, args.until
        ),
        args,
    )


def _cmd_snapshots(spark: SparkSession, args: Args) -> None:
    """Export all lake records as the train_snapshots dataset used by queries and streaming jobs."""
    _write_or_show(
        read_lake_snapshots(_build_lake(spark, args)).drop("file_path"), args
    )


def _cmd_sql(spark: SparkSession, args: Args) -> None:
    """Run a SQL statement with the warehouse tables registered as <layer>_<table> views."""
    _build_warehouse(spark, args).register_views()
    _write_or_show(spark.sql(args.statement), args)


def _cmd_query(spark: SparkSession, args: Args) -> None:
    """Run a named query over a directory of datasets."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def _cmd_ingest(spark: SparkSession, args: Args) -> None:
    """Stream the lake's landed files into a stops table and archive them."""
    job = LakeIngest(_build_lake(spark, args), args.state, args.snapshots)
    job.ingest_available(args.batch_bytes)
    if args.every:
        job.start(
            job.landing_stream(args.batch_bytes), every=args.every
        ).awaitTermination()


def _cmd_stream(spark: SparkSession, args: Args) -> None:
    """Run a streaming job over directories of incoming Parquet files."""
    job_factory = STREAM_JOBS[args.job]
    if job_factory is RecordDeduplicator and args.max_lateness:
        job_factory = partial(WatermarkDeduplicator, max_lateness=args.max_lateness)
    datasets = (
        ["staged_time_fact", "staged_position_fact"]
        if job_factory is ForecastPositionJoiner
        else ["train_snapshots"]
    )
    sources = zip(args.sources, datasets, strict=True)
    streams = [
        read_parquet_stream(spark, path, SCHEMAS[name], args.batch_bytes)
        for path, name in sources
    ]
    job_factory(spark, args.state).start(*streams, every=args.every).awaitTermination()


def _cmd_live(spark: SparkSession, args: Args) -> None:
    """Output the current result of a streaming job, which may still be running."""
    _write_or_show(STREAM_JOBS[args.job](spark, args.state).result(), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    lake_opts, warehouse_opts, output_opts, late_opts, stream_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake_opts.add_argument("--lake", required=True, help="root folder of the lake")
    lake_opts.add_argument(
        "--annex",
        help="folder of its unfinished and superseded files, if not <lake>.annex",
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    for layer in ("staging", "core", "marts"):
        warehouse_opts.add_argument(
            f"--{layer}", help=f"folder of that layer, if not <warehouse>/{layer}"
        )
    warehouse_opts.add_argument(
        "--namespace",
        help="namespace of the catalog in which refreshes publish the marts",
    )
    warehouse_opts.add_argument(
        "--reader-minutes",
        type=_parse_minutes,
        default=READER_GRACE_PERIOD,
        help="how long replaced data stays",
    )
    target_group = output_opts.add_mutually_exclusive_group()
    target_group.add_argument(
        "--output", help="write the whole result to this new folder"
    )
    target_group.add_argument(
        "--table",
        help="write the whole result to this new table of the session's catalog",
    )
    target_group.add_argument(
        "--show", type=int, default=40, help="rows to print instead"
    )
    output_opts.add_argument(
        "--format",
        default="parquet",
        help="any Spark data source, such as csv, json or orc",
    )
    output_opts.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option of that source",
    )
    late_opts.add_argument(
        "--accept-late",
        action="store_true",
        help="also take rows at or before the high-water mark",
    )
    stream_opts.add_argument(
        "--state", required=True, help="folder of the job's progress and tables"
    )
    stream_opts.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )
    stream_opts.add_argument(
        "--batch-bytes",
        type=int,
        help="most input per batch; by default all that is waiting",
    )

    parser = argparse.ArgumentParser(prog="railclock", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("collect", _cmd_collect, lake_opts, output_opts).add_argument(
        "downloads", help="folder of downloaded documents"
    )
    add_command("load", _load, lake_opts, warehouse_opts)
    archive_parser = add_command("archive", _archive, lake_opts, output_opts)
    archive_parser.add_argument(
        "--prefix", default=LANDING_DIR, help="start of the paths to move"
    )
    archive_parser.add_argument(
        "--to", default=ARCHIVE_DIR, help="folder to move them to"
    )
    add_command("pack", _cmd_pack, lake_opts, output_opts)
    restore_parser = add_command("restore", _cmd_restore, lake_opts)
    restore_parser.add_argument(
        "packed",
        help="folder of the packed table, <annex>/packed of the lake that it came from",
    )
    restore_parser.add_argument(
        "--prefix", default="", help="start of the paths to restore; by default all"
    )
    refresh_parser = add_command(
        "refresh", _cmd_refresh, lake_opts, warehouse_opts, late_opts
    )
    refresh_parser.add_argument(
        "--cycle", type=datetime.fromisoformat, help="its start in UTC; by default now"
    )
    refresh_parser.add_argument(
        "--stages",
        nargs="+",
        choices=STAGE_DEPENDENCIES,
        default=list(STAGE_DEPENDENCIES),
        help="without staging, the last cycle is continued",
    )
    add_command("core", _cmd_core, warehouse_opts, late_opts)
    merge_parser = add_command("merge", _merge, warehouse_opts, late_opts, output_opts)
    merge_parser.add_argument(
        "loads", help="folder of the staged_<table>.parquet datasets"
    )
    merge_parser.add_argument(
        "--with-marts", action="store_true", help="refresh both marts after each load"
    )
    add_command("marts", _marts, warehouse_opts)
    backfill_parser = add_command(
        "backfill", _cmd_backfill, lake_opts, warehouse_opts, output_opts
    )
    backfill_parser.add_argument(
        "--allow-loss",
        action="store_true",
        help="go on if core has records that no file has",
    )
    reconcile_parser = add_command(
        "reconcile", _cmd_reconcile, warehouse_opts, output_opts
    )
    reconcile_parser.add_argument(
        "--since", type=date.fromisoformat, help="day of the first cycle to account for"
    )
    add_command("storage", _cmd_storage, warehouse_opts, output_opts)
    add_command("unused", _cmd_unused, warehouse_opts)
    add_command("expire", _cmd_expire, warehouse_opts).add_argument(
        "--days", type=int, help="days to keep; by default all"
    )
    add_command(
        "statistics", _cmd_statistics, warehouse_opts, output_opts
    ).add_argument("layer", choices=["staging", "core"])
    report_parser = add_command("report", _cmd_report, warehouse_opts, output_opts)
    report_parser.add_argument(
        "name", choices=dashboard.REPORTS, metavar="name", help="one of: %(choices)s"
    )
    report_parser.add_argument(
        "--since", type=date.fromisoformat, help="first service date"
    )
    report_parser.add_argument(
        "--until", type=date.fromisoformat, help="last service date"
    )
    add_command("snapshots", _cmd_snapshots, lake_opts, output_opts)
    add_command("sql", _cmd_sql, warehouse_opts, output_opts).add_argument("statement")
    query_parser = add_command("query", _cmd_query, output_opts)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("data", help="folder of the input datasets")
    add_command("ingest", _cmd_ingest, lake_opts, stream_opts).add_argument(
        "--snapshots", help="folder in which to pass records on"
    )
    stream_parser = add_command("stream", _cmd_stream, stream_opts)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "sources",
        nargs="+",
        help="folder of snapshots; for forecast-positions those of both facts",
    )
    stream_parser.add_argument(
        "--max-lateness",
        type=_parse_minutes,
        help="for dedupe: set aside records so many minutes late",
    )
    live_parser = add_command("live", _cmd_live, output_opts)
    live_parser.add_argument("job", choices=STREAM_JOBS)
    live_parser.add_argument(
        "--state", required=True, help="folder of the job's progress and tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("railclock").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        args.run(spark, args)
