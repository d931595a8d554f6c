"""Audits of staging loads, run before a merge or join can mask data quality issues.

``loads`` maps each star schema table name to its staged rows across all loads. ``load_date`` identifies the load.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from railclock.operators.joins import union_all


class SurrogateKeyCheck(NamedTuple):
    """A table's surrogate key column and the natural key columns (``meaning``) it should uniquely identify."""

    table: str
    key: str
    meaning: tuple[str, ...]


class ForeignKeyCheck(NamedTuple):
    """A foreign key and the target table column it references."""

    name: str
    table: str
    value: str
    target_table: str
    target_value: str


SURROGATE_KEY_CHECKS = (
    SurrogateKeyCheck(
        "time_fact", "train_instance_id", ("train_id", "train_instance_date")
    ),
    SurrogateKeyCheck(
        "time_fact",
        "train_stop_record_id",
        ("train_instance_id", "train_stop_id", "collected_at", "arrival_scheduled"),
    ),
    SurrogateKeyCheck(
        "route_stop_dim", "train_stop_id", ("train_id", "stop_number", "station_code")
    ),
)

FOREIGN_KEY_CHECKS = (
    ForeignKeyCheck(
        "route_stop", "time_fact", "train_stop_id", "route_stop_dim", "train_stop_id"
    ),
    ForeignKeyCheck("train", "time_fact", "train_id", "train_dim", "train_id"),
    ForeignKeyCheck(
        "date",
        "time_fact",
        "string(train_instance_date)",
        "date_dim",
        "string(train_instance_date)",
    ),
    ForeignKeyCheck(
        "record",
        "position_fact",
        "train_stop_record_id",
        "time_fact",
        "train_stop_record_id",
    ),
    ForeignKeyCheck("station", "route_stop_dim", "station_code", "station_dim", "code"),
)


def _find_key_collisions(df: DataFrame, check: SurrogateKeyCheck) -> DataFrame:
    key_pairs = df.select(check.key, *check.meaning).distinct()
    natural_key_counts = key_pairs.groupBy(check.key).agg(
        expr("count(*) AS n_meanings")
    )
    # Pre-aggregate both sides to one row per key to avoid join skew, even if a third of all rows share a key.
    key_usage = df.groupBy(check.key).agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT train_id) AS n_trains"),
        expr("min(load_date) AS first_load_date"),
    )
    collisions = (
        natural_key_counts.filter("n_meanings > 1")
        .join(key_usage, check.key)
        .withColumnRenamed(check.key, "key_value")
    )
    return collisions.select(lit(check.key).alias("key_name"), "*")


def audit_surrogate_keys(loads: Mapping[str, DataFrame]) -> DataFrame:
    """Find surrogate keys that map to multiple natural keys. Duplicate rows do not count as collisions."""
    return union_all(
        _find_key_collisions(loads[check.table], check)
        for check in SURROGATE_KEY_CHECKS
    )


def _count_orphan_rows(
    loads: Mapping[str, DataFrame], check: ForeignKeyCheck
) -> DataFrame:
    key_counts = (
        loads[check.table]
        .groupBy(expr(f"{check.value} AS value"), "load_date")
        .agg(expr("count(*) AS n"))
    )
    targets = loads[check.target_table].selectExpr(
        f"{check.target_value} AS value", "load_date"
    )
    target_keys = targets.groupBy("value").agg(expr("min(load_date) AS since"))
    is_orphan = "value IS NOT NULL AND (since IS NULL OR since > load_date)"
    return (
        key_counts.join(target_keys, "value", "left")
        .groupBy(lit(check.name).alias("link_name"), "load_date")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(value IS NULL, n, 0)) AS n_null"),
            expr(f"sum(if({is_orphan}, n, 0)) AS n_orphan_rows"),
            expr(f"count_if({is_orphan}) AS n_orphan_keys"),
        )
    )


def audit_referential_integrity(loads: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan rows per foreign key and load: those with no match in the same or an earlier load."""
    return union_all(_count_orphan_rows(loads, check) for check in FOREIGN_KEY_CHECKS)
