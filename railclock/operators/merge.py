"""Deduplicate and upsert rows into stored tables by key."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from railclock.sources.table import Load, Table


def deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    prefer: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Keep one whole row per key: the maximum by ``prefer``, with ties broken by the other columns in order.

    Nulls sort lowest. Columns named in ``aggregates`` are aggregated over the key's rows instead. Partial
    aggregation runs before the shuffle, so skewed keys add no extra cost.
    """
    columns = rows.columns
    order_by = [
        *prefer,
        *(name for name in columns if name not in {*key, *prefer, *aggregates}),
    ]
    max_row = expr(
        f"max(struct({', '.join(f'`{name}`' for name in order_by)})) AS greatest"
    )
    deduplicated = rows.groupBy(*key).agg(
        max_row, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return deduplicated.selectExpr(
        *(f"greatest.`{name}`" if name in order_by else f"`{name}`" for name in columns)
    )


def upsert(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    prefer: Sequence[str] = (),
    partitions: Collection[str] | None = None,
    load: Load | None = None,
) -> None:
    """Upsert rows into a table, resolving conflicts between existing and new rows with ``deduplicate_by_key``.

    Only ``partitions`` are read and rewritten; they must contain every row of the affected keys.
    """
    table.replace(
        deduplicate_by_key(table.together_with(rows, partitions), key, prefer),
        partitions,
        load,
    )


def replace_groups(
    existing: DataFrame, keys: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Replace all existing rows matching ``keys`` with ``new_rows``, which may have fewer rows for a key, or none."""
    return (
        existing.join(keys, keys.columns, "left_anti")
        .unionByName(new_rows)
        .selectExpr(*new_rows.columns)
    )


def find_stale_rows(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the rows whose denormalised attributes differ from ``dimension``, whose first column is the join key."""
    key, *attributes = dimension.columns
    current = dimension.select(key, struct(*attributes).alias("current"))
    is_stale = " OR ".join(f"NOT {name} <=> current.{name}" for name in attributes)
    return rows.join(current, key, "left").filter(is_stale).drop("current")
