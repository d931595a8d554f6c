"""Operators over ordered rows. Those intended for unbounded groups never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    floor,
    lag,
    last,
    lead,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from railclock.functions.times import SECONDS_PER_DAY
from railclock.operators.joins import null_safe_join

_SAMPLE_BUCKET_BITS = 12


def build_change_log(
    df: DataFrame, keys: Sequence[str], time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive rows with equal ``state_cols`` into one row, per group and ordered by ``time_col``.

    Adds ``version_number``, ``valid_from``, ``valid_to`` (null for the latest version) and ``n_rows``. A group
    must have at most one row per value of ``time_col``, so its size is bounded by the time range.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(time_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_state = struct(*state_cols)
    flagged = df.withColumns(
        {
            "place": row_number().over(ordered_window),
            "end_place": count("*").over(full_window) + 1,
            "unchanged": current_state.eqNullSafe(
                lag(current_state).over(ordered_window)
            ),
        }
    )
    return flagged.filter("NOT unchanged").select(
        *keys,
        row_number().over(ordered_window).alias("version_number"),
        *state_cols,
        col(time_col).alias("valid_from"),
        lead(time_col).over(ordered_window).alias("valid_to"),
        (
            coalesce(lead("place").over(ordered_window), "end_place") - col("place")
        ).alias("n_rows"),
    )


def assign_sequence_ids(
    df: DataFrame, keys: Sequence[str], order_col: str, continues: Column
) -> DataFrame:
    """Add a sequence id, ``stretch``, that increments in ``order_col`` order wherever ``continues`` is false or null."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged = df.withColumn("stretch", when(continues, 0).otherwise(1))
    return flagged.withColumn("stretch", F.sum("stretch").over(running_window))


def join_as_of(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row to its group's latest ``event`` at or before ``time_col``, or null if there is none.

    ``events`` must have the keys, ``time_col`` and a non-null struct ``event``. Ties go to the greatest event.
    Both sides are unioned and sorted per group, which avoids a range join.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(
        time_col, asc_nulls_last("event")
    )
    latest_event = last("event", ignorenulls=True).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    combined = df.unionByName(events, allowMissingColumns=True).withColumn(
        "latest", latest_event
    )
    return combined.filter("event IS NULL").selectExpr(*df.columns, "latest AS event")


def get_distinct_timestamps(
    df: DataFrame, keys: Sequence[str], seconds_col: str, id_col: str
) -> DataFrame:
    """Return one row per group and distinct ``seconds_col``, linked to the previous timestamp.

    ``leader`` is the minimum ``id_col`` at the timestamp. ``previous`` holds the group's preceding timestamp
    and its leader, and is null for the first. The window is partitioned by day, so it sorts at most 86,400
    rows at a time. A second, much smaller window carries each day's last timestamp over to the next day.
    """
    timestamps = df.groupBy(*keys, seconds_col).agg(F.min(id_col).alias("leader"))
    with_day = timestamps.withColumn("day", floor(col(seconds_col) / SECONDS_PER_DAY))
    current = struct(seconds_col, "leader")
    last_per_day = with_day.groupBy(*keys, "day").agg(F.max(current).alias("carried"))
    carryover = last_per_day.withColumn(
        "carried", lag("carried").over(Window.partitionBy(*keys).orderBy("day"))
    )
    within_day = with_day.withColumn(
        "previous",
        lag(current).over(Window.partitionBy(*keys, "day").orderBy(seconds_col)),
    )
    return null_safe_join(within_day, carryover, [*keys, "day"]).selectExpr(
        *keys, seconds_col, "leader", "coalesce(previous, carried) AS previous"
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_cols: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample exactly one in ``one_in`` rows from each stratum, rounding up.

    Selects the rows with the lowest hashes of ``id_cols``, so the sample is uniform and deterministic. Each
    stratum is bucketed by the hash's leading bits, and the bucket counts determine each bucket's quota, so
    ranking a large stratum is spread over thousands of tasks. Adds ``stratum_size`` and ``n_drawn``.
    """
    hashed = df.withColumn("lot", xxhash64(lit(seed), *id_cols))
    bucketed = hashed.withColumn("bucket", shiftright("lot", 64 - _SAMPLE_BUCKET_BITS))
    stratum_window = Window.partitionBy(*strata)
    quotas = (
        bucketed.groupBy(*strata, "bucket")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("n_drawn", expr(f"(stratum_size + {one_in - 1}) div {one_in}"))
        .withColumn(
            "quota",
            col("n_drawn")
            + col("count")
            - F.sum("count").over(stratum_window.orderBy("bucket")),
        )
        .filter("quota > 0")
    )
    bucket_rank = row_number().over(
        Window.partitionBy(*strata, "bucket").orderBy("lot", *id_cols)
    )
    ranked = null_safe_join(bucketed, quotas, [*strata, "bucket"], "inner").withColumn(
        "place", bucket_rank
    )
    return ranked.filter("place <= quota").select(
        *df.columns, "stratum_size", "n_drawn"
    )
