"""Upsert staging loads, identified by ``load_date``, into keyed core tables that retain history.

The job makes no assumptions about the loads: ids are opaque, may be duplicated, and may reappear under another
service date. Every staged row is counted as rejected, skipped or accepted ('taken').
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from railclock.operators.high_water import HighWaterMark
from railclock.operators.joins import (
    transform_where,
    build_bloom_filter,
    prefilter_by_keys,
    union_all,
)
from railclock.operators.merge import deduplicate_by_key
from railclock.operators.star import MERGE_KEYS
from railclock.plans.warehouse import Warehouse
from railclock.session import run_concurrently
from railclock.sources.scratch import Scratch
from railclock.sources.table import UNPARTITIONED, Load, Table

log = logging.getLogger(__name__)

# Up to this many loads, shuffling all historical keys is cheaper than building a filter for them.
_SHORT_HISTORY_LOAD_THRESHOLD = 8


class LoadMetrics(NamedTuple):
    """Metrics for one load into one table: three staged row counts, two key counts and the final row count."""

    n_staged: int
    n_rejected: int
    n_skipped: int
    n_inserted: int
    n_matched: int
    n_core: int


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging staged rows into a core table.

    Rows with a null ``key`` or ``time_column`` are rejected. With ``drop_late``, rows are skipped unless they
    were collected after the table's high-water mark.
    """

    key: str
    time_column: str | None = None
    drop_late: bool = False


def build_merge_rules(accept_late: bool = False) -> dict[str, MergeRule]:
    """Build each star table's merge rule. Only the time fact uses a high-water mark, which ``accept_late`` disables."""
    rules = {name: MergeRule(key) for name, key in MERGE_KEYS.items()}
    rules["time_fact"] = replace(
        rules["time_fact"], time_column="collected_at", drop_late=not accept_late
    )
    rules["position_fact"] = replace(
        rules["position_fact"], time_column="collected_at_t"
    )
    return rules


def _count_by_partition(*dfs: DataFrame) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for outcome, partition, n in (
        union_all(dfs).groupBy("outcome", "part").sum("n").collect()
    ):
        counts[outcome][partition] = n
    return counts


def _profile_load(
    table: Table,
    classified: DataFrame,
    key: str,
    previous_metrics: LoadMetrics,
    scratch: Scratch,
) -> tuple[dict[str, Counter], DataFrame]:
    """Return a load's counts per table partition, and its conflicting keys (duplicated or already in the table).

    The counts cover each ``outcome`` of the staged rows, conflicting keys ('contested'), their extra rows in the load
    ('surplus') and the existing rows they match ('matched'). An id may reappear from any date, so the key column of
    the whole table is scanned. If the table is much larger than a load, it is prefiltered before the shuffle.
    """
    partition = table.partition_name().alias("part")
    accepted = classified.filter("outcome = 'taken'")
    pending_dfs = [classified.select("outcome", partition, expr("1L AS n"))]
    counts = defaultdict(Counter)
    existing = table.read() if table.exists() else accepted.limit(0)
    if (
        previous_metrics.n_core
        > _SHORT_HISTORY_LOAD_THRESHOLD * previous_metrics.n_staged
    ):
        pending_dfs, counts = [], _count_by_partition(*pending_dfs)
        existing = prefilter_by_keys(existing, accepted, key, counts["taken"].total())
    staged_keys = accepted.groupBy(key).agg(expr("count(*) - 1 AS surplus"))
    conflicts = staged_keys.join(existing.select(key, partition), key, "left").filter(
        "surplus > 0 OR part IS NOT NULL"
    )
    if table.partition_by:
        conflicts = scratch.store(conflicts)
    distinct_conflicts = conflicts.select(key, "surplus").distinct()
    key_counts = distinct_conflicts.selectExpr(
        "stack(2, 'contested', '', 1L, 'surplus', '', surplus) AS (outcome, part, n)"
    )
    matched = conflicts.filter("part IS NOT NULL").selectExpr(
        "'matched' AS outcome", "part", "1L AS n"
    )
    return counts | _count_by_partition(*pending_dfs, key_counts, matched), conflicts


def _get_latest_load_metrics(table: Table) -> LoadMetrics:
    """Return the latest load's metrics, recomputing ``n_core`` if another job has since modified the table."""
    version = table.version()
    metrics_by_date = version.notes.get("accounts")
    latest = (
        LoadMetrics(**metrics_by_date[max(metrics_by_date)])
        if metrics_by_date
        else LoadMetrics(0, 0, 0, 0, 0, 0)
    )
    is_unchanged = version.notes.get("accounted_version", 0) == version.number
    return latest if is_unchanged else latest._replace(n_core=table.read().count())


def _build_load_metrics(
    counts: Mapping[str, Counter], previous_metrics: LoadMetrics
) -> LoadMetrics:
    totals = Counter(
        {
            outcome: partition_counts.total()
            for outcome, partition_counts in counts.items()
        }
    )
    n_inserted = totals["taken"] - totals["surplus"] - totals["matched"]
    return LoadMetrics(
        n_staged=totals["rejected"] + totals["skipped"] + totals["taken"],
        n_rejected=totals["rejected"],
        n_skipped=totals["skipped"],
        n_inserted=n_inserted,
        n_matched=totals["matched"],
        n_core=previous_metrics.n_core + n_inserted,
    )


def _merge_partitions(
    table: Table,
    accepted: DataFrame,
    key: str,
    may_conflict: Column,
    affected_partitions: set[str],
    matched_partitions: set[str],
) -> DataFrame:
    """Return the new contents of ``affected_partitions``, of which ``matched_partitions`` contain matched keys.

    Only rows satisfying ``may_conflict`` are deduplicated and joined. All other rows pass through unchanged.
    """

    def resolve_conflicts(candidates: DataFrame) -> DataFrame:
        deduplicated = deduplicate_by_key(
            candidates, [key], n_candidates=F.sum("n_candidates")
        )
        if not matched_partitions:
            return deduplicated
        existing = table.read(matched_partitions)
        upserts = deduplicated.join(
            existing.filter(may_conflict).selectExpr(
                key, "first_load_date AS known_since"
            ),
            key,
            "left",
        )
        upserts = upserts.withColumn(
            "first_load_date", least("known_since", "first_load_date")
        ).select(deduplicated.columns)
        return upserts.unionByName(
            transform_where(
                existing, may_conflict, lambda df: df.join(candidates, key, "left_anti")
            )
        )

    incoming = accepted.selectExpr(
        "*", "load_date AS first_load_date", "1L AS n_candidates"
    )
    return table.together_with(
        transform_where(incoming, may_conflict, resolve_conflicts),
        affected_partitions - matched_partitions,
    )


def merge_load(
    table: Table, quarantine: Table, staged: DataFrame, rule: MergeRule, load_date: date
) -> None:
    """Upsert one load into one table. Does nothing if this load or a newer one has already been merged.

    The load is deduplicated by key, keeping the greatest row by column order, which replaces any existing row.
    Adds ``first_load_date`` and ``n_candidates``, the key's row count in its latest load. The load's
    metrics are committed together with its rows.
    """
    load = Load.at("staging", load_date)
    if table.holds(load):
        return
    high_water_mark = HighWaterMark(table, rule.time_column) if rule.drop_late else None
    is_incomplete = " OR ".join(
        f"{name} IS NULL" for name in (rule.key, rule.time_column) if name
    )
    is_on_time = high_water_mark.is_passed() if high_water_mark else "true"
    outcome = f"CASE WHEN {is_incomplete} THEN 'rejected' WHEN {is_on_time} THEN 'taken' ELSE 'skipped' END AS outcome"
    load_rows = staged.filter(f"load_date = DATE '{load_date}'")

    previous_metrics = _get_latest_load_metrics(table)
    with Scratch(table.spark, "merge") as scratch:
        counts, conflicts = _profile_load(
            table,
            load_rows.selectExpr("*", outcome),
            rule.key,
            previous_metrics,
            scratch,
        )
        metrics = _build_load_metrics(counts, previous_metrics)
        if metrics.n_rejected:
            reason = f"if({rule.key} IS NULL, 'no_key', 'no_collection_time') AS reason"
            quarantine.append(
                load_rows.filter(is_incomplete).selectExpr("*", reason), load
            )

        accepted = load_rows.filter(f"NOT ({is_incomplete}) AND {is_on_time}")
        metrics_by_date = table.version().notes.get("accounts", {}) | {
            load_date.isoformat(): metrics._asdict()
        }
        notes = {
            "accounts": metrics_by_date,
            "accounted_version": table.version().number + 1,
        } | (high_water_mark.notes if high_water_mark else {})
        # A key may have moved to another date, so its previous partition must be rewritten as well.
        affected_partitions = (
            {*counts["taken"], *counts["matched"]}
            if table.partition_by
            else {UNPARTITIONED}
        )
        # Most dimension keys recur in every load, so a Bloom filter would not help those tables.
        n_conflicts = counts["contested"].total()
        may_conflict = (
            build_bloom_filter(conflicts, rule.key, n_conflicts)(rule.key)
            if n_conflicts and table.partition_by
            else lit(n_conflicts > 0)
        )
        table.replace(
            _merge_partitions(
                table,
                accepted,
                rule.key,
                may_conflict,
                affected_partitions,
                set(counts["matched"]),
            ),
            affected_partitions,
            load,
            notes,
        )
    log.info("Merged the load of %s into %s: %s", load_date, table.path, metrics)


def get_load_dates(loads: Mapping[str, DataFrame]) -> list[date]:
    """Return all load dates in ascending order. Falls back to ``date.min`` so an empty load still creates the tables."""
    load_dates = union_all(df.select("load_date") for df in loads.values()).distinct()
    return sorted(load_date for (load_date,) in load_dates.collect()) or [date.min]


def merge_loads(
    warehouse: Warehouse,
    loads: Mapping[str, DataFrame],
    days: Collection[date] = (),
    accept_late: bool = False,
) -> None:
    """Merge the loads for ``days`` (all by default) into the core tables named in ``loads``.

    The tables are independent and are merged concurrently, each in load date order.
    """
    rules = build_merge_rules(accept_late)
    days = sorted(days or get_load_dates(loads))

    def merge_table(name: str) -> None:
        for load_date in days:
            merge_load(
                warehouse.core(name),
                warehouse.quarantine(name),
                loads[name],
                rules[name],
                load_date,
            )

    run_concurrently(warehouse.spark, [partial(merge_table, name) for name in loads])


def read_load_metrics(warehouse: Warehouse) -> DataFrame:
    """Return one row of metrics per core table and non-empty load."""
    rows = [
        {"table_name": name, "load_date": date.fromisoformat(load_date), **metrics}
        for name, table in warehouse.pinned_core().items()
        for load_date, metrics in table.version().notes.get("accounts", {}).items()
        if metrics["n_staged"]
    ]
    column_types = {
        "table_name": pa.string(),
        "load_date": pa.date32(),
    } | dict.fromkeys(LoadMetrics._fields, pa.int64())
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(column_types))
    )
