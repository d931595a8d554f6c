"""Reclaim storage left behind by overwrites and merges, and report storage usage per table."""

from pyspark.sql import DataFrame

from railclock.operators.joins import union_all
from railclock.plans.warehouse import MARTS, Warehouse
from railclock.sources.table import Table


def _get_reclaimable_tables(warehouse: Warehouse) -> dict[tuple[str, str], Table]:
    return warehouse.tables() | {
        ("control", mart): warehouse.dimension_use(mart) for mart in MARTS
    }


def reclaim_storage(warehouse: Warehouse) -> dict[tuple[str, str], int]:
    """Delete data this process wrote and replaced, after the reader grace period. Return the bytes freed per table.

    This changes no rows, is safe to interrupt, and does not touch quarantine tables or files from other writers.
    """
    return {
        table_key: table.reclaim(warehouse.reader_grace)
        for table_key, table in _get_reclaimable_tables(warehouse).items()
    }


def unused_folders(warehouse: Warehouse) -> list[str]:
    """List folders that no table references, regardless of writer. They are safe to delete while no job is running."""
    return [
        folder
        for table in _get_reclaimable_tables(warehouse).values()
        for folder in table.unused_folders()
    ]


def build_storage_report(warehouse: Warehouse) -> DataFrame:
    """Count live rows (``n_rows``) and rows across all files (``n_rows_stored``) per ``layer`` and ``table_name``."""

    def tag_rows(
        rows: DataFrame, layer: str, name: str, live: int, stored: int
    ) -> DataFrame:
        return rows.selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS name",
            f"{live} AS live",
            f"{stored} AS stored",
        )

    tagged_dfs = []
    for table_key, table in warehouse.tables().items():
        tagged_dfs.append(
            tag_rows(warehouse.spark.range(1, numPartitions=1), *table_key, 0, 0)
        )
        tagged_dfs.append(tag_rows(table.stored_rows(), *table_key, 0, 1))
        if table.exists():
            tagged_dfs.append(tag_rows(table.read(), *table_key, 1, 0))
    totals = union_all(tagged_dfs).groupBy("layer", "name").sum("live", "stored")
    return totals.toDF("layer", "table_name", "n_rows", "n_rows_stored")
