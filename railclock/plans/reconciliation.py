"""Reconcile every file and record consumed by the cycles, to verify that everything archived is accounted for.

During staging, a cycle writes one narrow audit row (a *receipt*) per record. Receipts are retained after the staging
tables are overwritten and the landing folder is cleared, and are checked against the contents of the core time fact.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from railclock.operators.high_water import HighWaterMark
from railclock.operators.joins import null_safe_join
from railclock.operators.records import entry_count, parse_records
from railclock.plans.warehouse import Warehouse
from railclock.sources.scratch import materialize
from railclock.sources.table import Load, Table

OUTCOMES = ("unusable", "empty", "repeated", "late", "accepted")
COUNT_COLUMNS = ["n_records", *(f"n_{outcome}" for outcome in OUTCOMES), "n_in_core"]

_RECORD_KEY = ["train_id", "collected_at"]


def _get_receipts_table(warehouse: Warehouse) -> Table:
    return warehouse.control("receipts")


def write_receipts(
    warehouse: Warehouse,
    listing: DataFrame,
    parsed: DataFrame,
    cycle: Load,
    accept_late: bool,
) -> None:
    """Record a cycle's files and each record's expected outcome. Must run before the cycle is merged into core."""
    on_time = (
        "true"
        if accept_late
        else HighWaterMark(warehouse.core("time_fact"), "collected_at").is_passed()
    )
    outcome = f"""CASE
        WHEN corrupt THEN 'corrupt'
        WHEN collected_at IS NULL OR train_instance_date IS NULL THEN 'unusable'
        WHEN coalesce(n_entries, 0) = 0 THEN 'empty'
        WHEN {on_time} THEN 'accepted'
        ELSE 'late'
    END AS outcome"""
    records = parse_records(parsed).withColumn("n_entries", entry_count())
    receipts = records.selectExpr("file_path", "record_position", *_RECORD_KEY, outcome)
    receipts = receipts.unionByName(
        listing.selectExpr("file_path", "0 AS record_position"),
        allowMissingColumns=True,
    )
    _get_receipts_table(warehouse).append(
        receipts.withColumn("cycle", lit(cycle.number)), cycle
    )


def reconcile(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    """Return the ``file_status`` and the record count for each of the ``OUTCOMES``, per consumed file and cycle.

    A record is ``repeated`` if it duplicates one consumed earlier. Raises ``ValueError`` if an accepted record is
    missing from core. After partitions have expired, set ``since`` to the date of the first unaffected cycle.
    """
    receipts = (
        _get_receipts_table(warehouse)
        .read()
        .selectExpr("*", "struct(cycle, file_path, record_position) AS turn")
    )
    valid_receipts = receipts.filter("outcome IN ('accepted', 'late')")
    first_occurrences = valid_receipts.groupBy(*_RECORD_KEY).agg(
        F.min("turn").alias("first_turn")
    )
    core_keys = (
        warehouse.core("time_fact")
        .read()
        .selectExpr(*_RECORD_KEY, "true AS in_core")
        .distinct()
    )
    outcome = expr(
        "if(outcome IN ('accepted', 'late') AND turn > first_turn, 'repeated', outcome)"
    )
    report = (
        null_safe_join(
            receipts,
            null_safe_join(first_occurrences, core_keys, _RECORD_KEY),
            _RECORD_KEY,
        )
        .filter(col("cycle") >= Load.at("cycle", since or date.min).number)
        .withColumn("outcome", outcome)
        .groupBy("file_path", "cycle")
        .agg(
            expr("if(any(outcome = 'corrupt'), 'corrupt', 'loaded') AS file_status"),
            expr("count_if(record_position > 0) AS n_records"),
            *(expr(f"count_if(outcome = '{name}') AS n_{name}") for name in OUTCOMES),
            expr("count_if(outcome = 'accepted' AND in_core) AS n_in_core"),
        )
        .selectExpr(
            "file_path",
            "file_status",
            "to_date(left(string(cycle), 8), 'yyyyMMdd') AS cycle_date",
            *COUNT_COLUMNS,
        )
    )
    report = materialize(report, "accounts")
    if mismatches := report.filter("n_in_core != n_accepted").take(5):
        raise ValueError(
            f"core lacks accepted records, as of the files {[row.file_path for row in mismatches]}"
        )
    return report
