"""Incrementally refresh the stop series and final stops marts so they match a full rebuild from core.

Each mart records the source table version it was built from. A refresh upserts the runs of the service
dates that have changed since that version. Rows made stale by a dimension change are located through
a small index and recomputed from the mart itself, without rereading the fact tables.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode

from railclock.operators import core_delays
from railclock.operators.delays import with_routes
from railclock.operators.dimension_use import DimensionUsageIndex
from railclock.plans.core import get_load_dates, merge_loads
from railclock.plans.publishing import publish_mart
from railclock.plans.warehouse import FINAL_STOPS, MARTS, STOP_SERIES, Warehouse
from railclock.session import run_concurrently
from railclock.sources.table import Table

_RUN_DATE_COLUMNS = ["train_instance_id", "train_instance_date"]


class MartDefinition(NamedTuple):
    """The two steps that build a mart: reduce the source to one row per key, then enrich it from a dimension."""

    one_row_per_key: Callable[[DataFrame], DataFrame]
    complete: Callable[[DataFrame, DataFrame | None], DataFrame]


_MART_DEFINITIONS = {
    STOP_SERIES: MartDefinition(
        core_delays.first_arrivals, core_delays.series_of_arrivals
    ),
    FINAL_STOPS: MartDefinition(core_delays.last_stops, with_routes),
}


def _find_run_id_collision_dates(
    mart: Table, runs: DataFrame, settled: Collection[str]
) -> set[str]:
    """Return all dates of the ids in ``runs`` that occur on more than one date. Empty unless ids collide."""
    runs = runs.select(*_RUN_DATE_COLUMNS).distinct()
    if settled:
        runs = runs.union(
            mart.read(settled)
            .select(*_RUN_DATE_COLUMNS)
            .join(runs, "train_instance_id", "left_semi")
        )
    dates_by_run = runs.groupBy("train_instance_id").agg(
        collect_set(mart.partition_name()).alias("dates")
    )
    return {
        name
        for (name,) in dates_by_run.filter("size(dates) > 1")
        .select(explode("dates"))
        .distinct()
        .collect()
    }


def _refresh_mart(
    warehouse: Warehouse,
    name: str,
    source: Table,
    dimension: DataFrame | None,
    ids_may_collide: bool = False,
) -> list[Callable[[], None]]:
    """Create a mart or merge source changes into it, and return the follow-up publishing and index update tasks.

    Dates that share a run id must be rebuilt together. All other dates are independent of each other,
    so the source's unchanged history is never read.
    """
    mart = warehouse.marts(name)
    definition = _MART_DEFINITIONS[name]
    usage_index = (
        None
        if dimension is None
        else DimensionUsageIndex(warehouse.dimension_use(name), mart, dimension)
    )
    previous_metadata = mart.version().notes
    changed_dates = source.changed_since(previous_metadata.get("source_version", 0))
    rebuild_dates = changed_dates | set(previous_metadata.get("tied_dates", []))
    unchanged_dates = mart.partitions() - changed_dates
    find_collisions = (
        partial(
            _find_run_id_collision_dates,
            mart,
            source.read(rebuild_dates),
            unchanged_dates,
        )
        if ids_may_collide
        else set
    )
    collision_dates, stale_dates = run_concurrently(
        mart.spark,
        [
            find_collisions,
            (
                partial(usage_index.outdated_dates, unchanged_dates)
                if usage_index
                else set
            ),
        ],
    )

    if changed_dates or stale_dates or not mart.exists():
        rebuild_dates |= collision_dates
        rows = definition.one_row_per_key(source.read(rebuild_dates))
        if correction_dates := stale_dates - rebuild_dates:
            rows = rows.unionByName(
                mart.read(correction_dates).selectExpr(*rows.columns)
            )
        metadata = {
            "source_version": source.version().number,
            "tied_dates": sorted(collision_dates),
        }
        mart.replace(
            definition.complete(rows, dimension),
            rebuild_dates | correction_dates,
            notes=metadata,
        )
    pending_tasks = (
        [partial(publish_mart, warehouse, name)] if warehouse.namespace else []
    )
    return [*pending_tasks, usage_index.update] if usage_index else pending_tasks


def refresh_marts(
    warehouse: Warehouse,
    marts: Collection[str] = MARTS,
    core: Mapping[str, Table] | None = None,
) -> None:
    """Refresh the given marts and their published views from ``core``, which defaults to the current snapshot."""
    core = core or warehouse.pinned_core()

    def refresh_final_stops() -> None:
        # The stop series rewrites dates that share a run id together, so they all count as changed here.
        series = warehouse.marts(STOP_SERIES).pinned()
        routes = core_delays.routes(core["train_dim"].read())
        run_concurrently(
            warehouse.spark, _refresh_mart(warehouse, FINAL_STOPS, series, routes)
        )

    pending_tasks = [refresh_final_stops] if FINAL_STOPS in marts else []
    if STOP_SERIES in marts and core_delays.is_native_time_fact(
        core["time_fact"].read([])
    ):
        pending_tasks += _refresh_mart(warehouse, STOP_SERIES, core["time_fact"], None)
    elif STOP_SERIES in marts:
        route_stops = (
            core["route_stop_dim"]
            .read()
            .selectExpr("train_stop_id", "station_code", "stop_number")
        )
        pending_tasks += _refresh_mart(
            warehouse, STOP_SERIES, core["time_fact"], route_stops, ids_may_collide=True
        )
    run_concurrently(warehouse.spark, pending_tasks)


def merge_and_refresh(
    warehouse: Warehouse,
    loads: Mapping[str, DataFrame],
    marts: Collection[str] = MARTS,
    accept_late: bool = False,
    after_refresh: Callable[[date], None] | None = None,
) -> None:
    """For each staging load in order, merge it into core, refresh the marts and call ``after_refresh`` with its date.

    The marts read a snapshot of core pinned after each load, so the next load can be merged while they refresh.
    """

    def refresh(load_date: date, core: Mapping[str, Table]) -> None:
        refresh_marts(warehouse, marts, core)
        if after_refresh:
            after_refresh(load_date)

    pending_tasks = []
    for load_date in get_load_dates(loads):
        run_concurrently(
            warehouse.spark,
            [
                partial(merge_loads, warehouse, loads, [load_date], accept_late),
                *pending_tasks,
            ],
        )
        pending_tasks = [partial(refresh, load_date, warehouse.pinned_core())]
    run_concurrently(warehouse.spark, pending_tasks)
