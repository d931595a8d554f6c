"""Rebuild core and marts from all raw files to recover records dropped by the high-water mark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, expr, lit, unix_micros

from railclock.operators.records import get_records_with_stops
from railclock.operators.star import build_star_schema
from railclock.plans.history import replace_core
from railclock.plans.marts import refresh_marts
from railclock.plans.staging import read_lake_snapshots
from railclock.plans.storage import reclaim_storage
from railclock.plans.warehouse import FINAL_STOPS, STOP_SERIES, Warehouse
from railclock.plans.weekly import next_cycle_date
from railclock.schemas import RUN_KEY
from railclock.sources.lake import Lake, is_landed_file
from railclock.sources.scratch import temporary_results

_RECORD_KEY = [*RUN_KEY, "collected_at"]


def filter_accepted_records(records: DataFrame, landings: DataFrame) -> DataFrame:
    """Return the keys of records that weekly cycles accept, given each ``file_path``'s landing time ``modified_at``."""
    file_cycles = landings.filter(is_landed_file()).select(
        "file_path", next_cycle_date("modified_at").alias("cycle")
    )
    candidates = records.select("file_path", *_RECORD_KEY).join(
        file_cycles, "file_path"
    )
    latest_per_cycle = (
        candidates.groupBy("cycle")
        .agg(expr("max(unix_micros(collected_at))"))
        .collect()
    )
    # One row per week. Each cycle's high-water mark is the latest collection time of all earlier cycles.
    cycle_marks, high_water_mark = [], -(2**63)
    for cycle, micros in sorted(latest_per_cycle):
        cycle_marks += [lit(cycle), lit(high_water_mark)]
        high_water_mark = max(high_water_mark, micros)
    is_on_time = (
        unix_micros("collected_at") > create_map(*cycle_marks)[col("cycle")]
        if cycle_marks
        else lit(False)
    )
    return candidates.filter(is_on_time).select(*_RECORD_KEY)


def _compare_record_counts(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Count, per run, the records in the files, those missing from ``existing``, and those only in ``existing``."""
    combined = records.selectExpr(*_RECORD_KEY, "true AS in_file").union(
        existing.selectExpr(*_RECORD_KEY, "false AS in_file")
    )
    presence = combined.groupBy(*_RECORD_KEY).agg(
        expr("any(in_file) AS in_file"), expr("any(NOT in_file) AS was_held")
    )
    conditions = {
        "n_records": "in_file",
        "n_recovered": "NOT was_held",
        "n_lost": "NOT in_file",
    }
    return presence.groupBy(*RUN_KEY).agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )


def backfill(
    lake: Lake,
    warehouse: Warehouse,
    landings: DataFrame | None = None,
    allow_loss: bool = False,
) -> DataFrame:
    """Rebuild core and both marts from all ``.json`` files in the lake, including superseded ones.

    Returns one row per run with its total, recovered and lost record counts, its arrival count and its final
    delay. A record is recovered if it was missing from core. If core no longer exists, pass the lake's ``landings``;
    a record is then recovered if the weekly cycles would not have accepted it. A record is lost if it is in core
    but in no file. Unless ``allow_loss`` is set, that raises an error before anything changes. No files are moved.
    """
    with temporary_results(lake.spark, "backfill") as scratch:
        snapshots = read_lake_snapshots(lake)
        records = get_records_with_stops(snapshots)
        time_fact = warehouse.core("time_fact")
        if landings is not None:
            existing = filter_accepted_records(records, landings)
        else:
            existing = time_fact.read() if time_fact.exists() else records.limit(0)
        counts = scratch.store(_compare_record_counts(records, existing))
        if not allow_loss and (
            runs_with_loss := counts.filter("n_lost > 0").select(*RUN_KEY).take(5)
        ):
            raise ValueError(
                f"core holds records that no file has, as of the runs {[tuple(run) for run in runs_with_loss]}"
            )
        replace_core(warehouse, build_star_schema(snapshots))
        scratch.keep(counts)
    refresh_marts(warehouse)
    reclaim_storage(warehouse)

    arrival_counts = (
        warehouse.marts(STOP_SERIES)
        .read()
        .groupBy(*RUN_KEY)
        .agg(expr("count(*) AS n_arrivals"))
    )
    final_delays = (
        warehouse.marts(FINAL_STOPS)
        .read()
        .selectExpr(*RUN_KEY, "delay_minutes AS final_delay_minutes")
    )
    return (
        counts.join(arrival_counts, RUN_KEY, "left")
        .join(final_delays, RUN_KEY, "left")
        .fillna({"n_arrivals": 0})
    )
