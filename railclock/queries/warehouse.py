"""Core and mart jobs over the weekly staging loads. Each populates a new warehouse incrementally."""

import uuid
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from railclock.operators.joins import null_safe_join, union_all
from railclock.plans.core import read_load_metrics, get_load_dates, merge_loads
from railclock.plans.dashboard import summarize_published_routes
from railclock.plans.marts import merge_and_refresh, refresh_marts
from railclock.plans.publishing import PUBLISHED_COLUMNS, PUBLISHED_NAMES
from railclock.plans.retention import expire_partitions
from railclock.plans.storage import reclaim_storage, build_storage_report
from railclock.plans.warehouse import FINAL_STOPS, STOP_SERIES, Warehouse
from railclock.session import run_concurrently
from railclock.sources.datasets import read_staged_table, read_staged_loads
from railclock.sources.scratch import materialize, new_scratch_path


def _create_temp_warehouse(
    spark: SparkSession, namespace: str | None = None
) -> Warehouse:
    """Create a temporary warehouse. It has no other readers, so superseded data needs no grace period."""
    return replace(
        Warehouse.under(spark, new_scratch_path(spark, "warehouse")),
        namespace=namespace,
        reader_grace=timedelta(),
    )


def _build_core_table(
    spark: SparkSession, data_dir: str, name: str, accept_late: bool = False
) -> DataFrame:
    warehouse = _create_temp_warehouse(spark)
    merge_loads(
        warehouse, read_staged_loads(spark, data_dir, name), accept_late=accept_late
    )
    return warehouse.core(name).read()


def merge_staging_into_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all loads into the six core tables and return load metrics covering every staged row."""
    warehouse = _create_temp_warehouse(spark)
    merge_loads(warehouse, read_staged_loads(spark, data_dir))
    return read_load_metrics(warehouse)


def core_time_fact_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the core time fact, adding only rows collected after the high-water mark from each load."""
    return _build_core_table(spark, data_dir, "time_fact").drop(
        "first_load_date", "n_candidates"
    )


def core_time_fact_accept_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the core time fact by key alone, retaining late-arriving rows and corrections."""
    return _build_core_table(spark, data_dir, "time_fact", accept_late=True).drop(
        "n_candidates"
    )


def core_position_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the core position fact: one row per record ID."""
    return _build_core_table(spark, data_dir, "position_fact").drop(
        "first_load_date", "n_candidates"
    )


def core_train_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the core train dimension: one route per train, with the candidate count from its latest load."""
    return _build_core_table(spark, data_dir, "train_dim").drop("first_load_date")


def core_station_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the core station dimension: one name per station code."""
    return _build_core_table(spark, data_dir, "station_dim").select(
        "code", "station", "first_load_date", "load_date"
    )


def core_route_stop_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the core route-stop dimension: one row per ID, with the candidate count from its latest load."""
    return _build_core_table(spark, data_dir, "route_stop_dim")


def core_date_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the core date dimension: one row per raw service date string in the loads."""
    return _build_core_table(spark, data_dir, "date_dim")


def refresh_stop_series_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stop-series mart from core after each load and return the result."""
    warehouse = _create_temp_warehouse(spark)
    merge_and_refresh(
        warehouse,
        read_staged_loads(spark, data_dir, "time_fact", "route_stop_dim"),
        [STOP_SERIES],
    )
    return (
        warehouse.marts(STOP_SERIES).read().selectExpr(*PUBLISHED_COLUMNS[STOP_SERIES])
    )


def refresh_final_stop_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the final-stop mart from the stop series and core after each load and return the result."""
    warehouse = _create_temp_warehouse(spark)
    merge_and_refresh(
        warehouse,
        read_staged_loads(spark, data_dir, "time_fact", "route_stop_dim", "train_dim"),
    )
    return (
        warehouse.marts(FINAL_STOPS).read().selectExpr(*PUBLISHED_COLUMNS[FINAL_STOPS])
    )


def _snapshot_at_load(rows: DataFrame, day: date) -> DataFrame:
    """Materialize a snapshot of ``rows`` with a ``load_date``. The no-load sentinel ``date.min`` yields no rows."""
    return materialize(
        rows.selectExpr(f"DATE '{day}' AS load_date", "*").filter(lit(day != date.min)),
        "report",
    )


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both marts after each load and summarize each route, querying only the published names."""
    warehouse = _create_temp_warehouse(spark, namespace=f"marts_{uuid.uuid4().hex}")
    summaries = []
    loads = read_staged_loads(
        spark, data_dir, "time_fact", "route_stop_dim", "train_dim"
    )

    def capture_summary(day: date) -> None:
        summaries.append(
            _snapshot_at_load(
                summarize_published_routes(spark, warehouse.namespace), day
            )
        )

    merge_and_refresh(warehouse, loads, after_refresh=capture_summary)
    return union_all(summaries)


def reclaim_warehouse_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each load through staging, core and marts, vacuum superseded data, and compare stored and live rows."""
    warehouse = _create_temp_warehouse(spark)
    loads = read_staged_loads(spark, data_dir)
    reports = []
    for load_date in get_load_dates(loads):
        current_load = {
            name: df.filter(f"load_date = DATE '{load_date}'")
            for name, df in loads.items()
        }
        run_concurrently(
            spark,
            [
                partial(warehouse.staging(name).replace, df)
                for name, df in current_load.items()
            ],
        )
        merge_loads(
            warehouse,
            {name: warehouse.staging(name).read() for name in loads},
            [load_date],
        )
        refresh_marts(warehouse)
        bytes_freed_sql = ", ".join(
            f"'{layer} {name}', {n_bytes}L"
            for (layer, name), n_bytes in reclaim_storage(warehouse).items()
        )
        report_df = build_storage_report(warehouse).selectExpr(
            "*", f"map({bytes_freed_sql})[layer || ' ' || table_name] AS bytes_freed"
        )
        reports.append(_snapshot_at_load(report_df, load_date))
    return union_all(reports).replace(PUBLISHED_NAMES, subset="table_name")


def expire_fact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the time fact by service date, apply 14-day retention, and compare counts per date before and after."""
    partition_column = "train_instance_date"
    table = _create_temp_warehouse(spark).core("time_fact")
    table.replace(read_staged_table(spark, data_dir, "time_fact"))
    counts_before_df = materialize(
        table.read().groupBy(partition_column).agg(expr("count(*) AS n_rows_written")),
        "written",
    )
    expire_partitions(table, retention_days=14, grace=timedelta())
    n_runs = expr("count(DISTINCT train_instance_id) AS n_runs")
    counts_after_df = (
        table.read().groupBy(partition_column).agg(expr("count(*) AS n_rows"), n_runs)
    )
    return null_safe_join(
        counts_before_df, counts_after_df, [partition_column]
    ).selectExpr(
        partition_column,
        "n_rows_written",
        "n_rows IS NULL AS expired",
        "coalesce(n_rows, 0) AS n_rows_left",
        "coalesce(n_runs, 0) AS n_runs_left",
    )
