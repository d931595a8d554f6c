"""Merge the star schema staged by this package into core, keeping stop numbers consistent within each run.

Each core fact table has one row per record and station code. ``train_stop_record_id`` is derived from that key alone,
so the two fact tables join on it one-to-one. A load numbers only the stops it contains, so a run that spans two loads
may be numbered differently in each; runs on the affected dates are therefore renumbered. Route stops added under an
earlier numbering remain in their dimension.

Late-arriving positions are always accepted. They keep their load's stop numbers until the time fact has their stops.
"""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when, xxhash64

from railclock.functions.keys import surrogate_key_columns, surrogate_key
from railclock.operators.high_water import HighWaterMark
from railclock.operators.joins import transform_where, build_bloom_filter
from railclock.operators.merge import deduplicate_by_key
from railclock.operators.records import is_reached
from railclock.operators.star import MERGE_KEYS, build_route_stops
from railclock.operators.stops import stored_numbering
from railclock.plans.warehouse import Warehouse
from railclock.schemas import STAR_TABLES, STOP_KEY
from railclock.session import run_concurrently
from railclock.sources.scratch import materialize, temporary_results
from railclock.sources.table import Load

_STOP_NUMBERED_TABLES = ("time_fact", "position_fact", "route_stop_dim")


def _with_first_arrival(time_fact: DataFrame) -> DataFrame:
    """Add the ``first_arrival`` struct that the marts need, since core keeps only the first visit to a station."""
    arrival_columns = [
        "arrival_scheduled",
        "entry_position",
        "arrival_eta",
        "departure_estimated",
        "departure_scheduled",
    ]
    return time_fact.withColumn(
        "first_arrival", when(is_reached(), struct(*arrival_columns))
    )


def _deduplicate_and_key_times(entries: DataFrame) -> DataFrame:
    """Keep the first listed entry per record and station code, and add its surrogate key."""
    key = [*STOP_KEY, "collected_at"]
    ranked = entries.withColumns(
        {
            "train_stop_record_id": surrogate_key(*key),
            "earliness": -col("entry_position"),
        }
    )
    return deduplicate_by_key(
        ranked, key, ["earliness"], first_arrival=F.min("first_arrival")
    ).drop("earliness")


def _deduplicate_and_key_positions(positions: DataFrame) -> DataFrame:
    key = [*STOP_KEY, "collected_at_t"]
    return deduplicate_by_key(
        positions.withColumn("train_stop_record_id", surrogate_key(*key)), key
    )


def _update_stop_numbers(rows: DataFrame, stops: DataFrame) -> DataFrame:
    joined = rows.join(
        stops.selectExpr(*STOP_KEY, "stop_number AS new_number"), STOP_KEY, "left"
    )
    return joined.withColumn(
        "stop_number", coalesce("new_number", "stop_number")
    ).select(rows.columns)


def _rekey_fact_rows(
    rows: DataFrame,
    time_column: str,
    deduplicate: Callable[[DataFrame], DataFrame],
    stops: DataFrame,
) -> DataFrame:
    """Deduplicate fact rows, apply the stop numbers from ``stops`` and recompute the surrogate key.

    A row that is unique for its record and stop and is already numbered correctly only needs its id. Key hashes
    identify these rows, so only the remaining rows are sorted, shuffled and joined with all their columns.
    """
    stop_hash = xxhash64("train_instance_id", "station_code")
    rows = rows.withColumns(
        {
            "stop": stop_hash,
            "sighting": xxhash64("train_instance_id", "station_code", time_column),
        }
    )
    duplicates = rows.groupBy("sighting").count().filter("count > 1").select("sighting")
    new_numbers = (
        stops.withColumns(surrogate_key_columns("train_instance_id"))
        .select(stop_hash, "stop_number")
        .toDF("stop", "new_number")
    )
    compared = rows.select("stop", "stop_number").distinct().join(new_numbers, "stop")
    misnumbered = compared.filter("NOT stop_number <=> new_number").select("stop")
    affected_hashes = materialize(
        duplicates.union(misnumbered).toDF("hash"), "unsettled"
    )
    if n_hashes := affected_hashes.count():
        might_contain = build_bloom_filter(affected_hashes, "hash", n_hashes)
        rows = transform_where(
            rows,
            might_contain("sighting") | might_contain("stop"),
            lambda df: _update_stop_numbers(deduplicate(df), stops),
        )
    return rows.drop("stop", "sighting").withColumn(
        "train_stop_record_id", surrogate_key(*STOP_KEY, time_column)
    )


def _filter_current_rows(name: str, rows: DataFrame) -> DataFrame:
    """Filter the staged train and station dimensions to current rows, since core keeps no dimension history."""
    return (
        rows.filter("is_current").drop("is_current")
        if name in ("train_dim", "station_dim")
        else rows
    )


def _latest(name: str, rows: DataFrame) -> DataFrame:
    """Return the most recently collected row per dimension key, regardless of load order."""
    recency_columns = [
        column for column in rows.columns if column == "last_collected_at"
    ]
    return deduplicate_by_key(rows, [MERGE_KEYS[name]], prefer=recency_columns)


def _merge_dimension(
    warehouse: Warehouse, name: str, rows: DataFrame, load: Load | None
) -> None:
    table = warehouse.core(name)
    table.replace(
        _latest(name, table.together_with(_filter_current_rows(name, rows))), load=load
    )


def _merge_stop_numbered_tables(
    warehouse: Warehouse, names: Collection[str], load: Load | None, accept_late: bool
) -> None:
    """Merge the tables in ``names`` whose keys depend on the stop numbering."""
    time_fact = warehouse.core("time_fact")
    position_fact = warehouse.core("position_fact")
    staged = warehouse.staging("time_fact")
    dates = staged.partitions()
    # If this load is already in the time fact, the high-water mark now excludes it, so the entries are the same.
    high_water_mark = HighWaterMark(time_fact, "collected_at")
    accepted = _with_first_arrival(
        staged.read().filter("true" if accept_late else high_water_mark.is_passed())
    )
    entries = time_fact.together_with(accepted, dates)
    number_stops = partial(stored_numbering, entries)
    advance_mark = partial(high_water_mark.advanced_by, accepted)
    stops, (affected_dates, metadata) = run_concurrently(
        warehouse.spark, [number_stops, advance_mark]
    )

    def merge_time_fact() -> None:
        rows = _rekey_fact_rows(
            time_fact.together_with(accepted, affected_dates),
            "collected_at",
            _deduplicate_and_key_times,
            stops,
        )
        time_fact.replace(
            rows.withColumns(surrogate_key_columns("train_stop_id")),
            affected_dates,
            load,
            metadata,
        )

    def merge_positions() -> None:
        positions = position_fact.together_with(
            warehouse.staging("position_fact").read(), dates
        )
        position_fact.replace(
            _rekey_fact_rows(
                positions, "collected_at_t", _deduplicate_and_key_positions, stops
            ),
            dates,
            load,
        )

    def merge_route_stops() -> None:
        _merge_dimension(
            warehouse, "route_stop_dim", build_route_stops(entries, stops), load
        )

    merges = zip(
        _STOP_NUMBERED_TABLES, (merge_time_fact, merge_positions, merge_route_stops)
    )
    run_concurrently(
        warehouse.spark, [merge for name, merge in merges if name in names]
    )


def merge_star(
    warehouse: Warehouse,
    load: Load | None = None,
    tables: Collection[str] = STAR_TABLES,
    accept_late: bool = False,
) -> None:
    """Merge the stored staging tables into core. The merge is idempotent, whether rerun fully or in part.

    Unless ``accept_late`` is set, the time fact only accepts records collected after its high-water mark.
    """
    pending_tables = [name for name in tables if not warehouse.core(name).holds(load)]
    if not warehouse.staging("time_fact").partitions():
        # Staging is empty, so only create the core tables that are missing.
        pending_tables = [
            name for name in pending_tables if not warehouse.core(name).exists()
        ]
    independent_dims = [
        name for name in pending_tables if name not in _STOP_NUMBERED_TABLES
    ]
    merges = [
        partial(_merge_dimension, warehouse, name, warehouse.staging(name).read(), load)
        for name in independent_dims
    ]
    if len(independent_dims) < len(pending_tables):
        merges.append(
            partial(
                _merge_stop_numbered_tables,
                warehouse,
                pending_tables,
                load,
                accept_late,
            )
        )
    with temporary_results(warehouse.spark, "core"):
        run_concurrently(warehouse.spark, merges)


def replace_core(warehouse: Warehouse, star: Mapping[str, DataFrame]) -> None:
    """Overwrite all core tables with a newly built star schema."""
    core = {name: _filter_current_rows(name, rows) for name, rows in star.items()}
    core["time_fact"] = _deduplicate_and_key_times(
        _with_first_arrival(star["time_fact"])
    )
    core["position_fact"] = _deduplicate_and_key_positions(star["position_fact"])
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.core(name).replace, rows) for name, rows in core.items()],
    )


def join_core_facts(warehouse: Warehouse) -> DataFrame:
    """Full outer join the core fact tables on record id, as a user would, and add the route stop number."""
    join_key = "train_stop_record_id"
    time_columns = ["eta", "arrival_eta", "arrival_scheduled"]
    stop_numbers = (
        warehouse.core("route_stop_dim").read().select("train_stop_id", "stop_number")
    )
    time_fact = (
        warehouse.core("time_fact")
        .read()
        .drop("stop_number")
        .join(stop_numbers, "train_stop_id", "left")
    )
    position_fact = (
        warehouse.core("position_fact")
        .read()
        .withColumnRenamed("collected_at_t", "collected_at")
    )
    shared_columns = ["train_id", "train_instance_date", "collected_at", "station_code"]
    return (
        time_fact.alias("t")
        .join(position_fact.alias("p"), join_key, "full")
        .selectExpr(
            join_key,
            *(f"coalesce(t.{name}, p.{name}) AS {name}" for name in shared_columns),
            "t.train_stop_id IS NOT NULL AS in_time_fact",
            "t.stop_number",
            *time_columns,
            "latitude",
            "longitude",
        )
    )
