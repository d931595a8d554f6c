"""Bounded-size sketches that can be stored per day or load and merged later without rescanning the source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from railclock.operators.records import get_valid_records
from railclock.schemas import RUN_KEY

# KLL sketches of this size retain about 2,400 values and have a rank error below 0.4% (99% confidence).
QUANTILE_SKETCH_SIZE = 800
# HyperLogLog sketches of 2**14 buckets have a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

_DISTINCT_ID_COLUMNS = {
    "runs": "train_instance_id",
    "route_stops": "train_stop_id",
    "records": "train_stop_record_id",
}


def build_daily_delay_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a quantile sketch of feed-reported delays per station and service date from deduplicated records."""
    records = (
        get_valid_records(snapshots)
        .selectExpr(*RUN_KEY, "collected_at", "times.code", "times.diff_min")
        .distinct()
    )
    return (
        records.selectExpr(
            "train_instance_date",
            "inline(arrays_zip(code, diff_min)) AS (station_code, minutes)",
        )
        .filter("station_code IS NOT NULL AND minutes IS NOT NULL")
        .groupBy("station_code", "train_instance_date")
        .agg(kll_sketch_agg_bigint("minutes", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )


def estimate_delay_quantiles(
    sketches: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Merge any subset of daily sketches into an exact count and approximate percentiles per station."""
    merge_agg = kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    merged = sketches.groupBy("station_code").agg(merge_agg.alias("sketch"))
    return merged.select(
        "station_code",
        kll_sketch_get_n_bigint("sketch").alias("n_values"),
        *(
            kll_sketch_get_quantile_bigint("sketch", lit(n / 100)).alias(f"p{n}")
            for n in percentiles
        ),
    )


def build_id_sketches_per_load(staged_time_fact: DataFrame) -> DataFrame:
    """Compute each load's row count and HyperLogLog sketches of its run, route stop and record ids."""
    return staged_time_fact.groupBy("load_date").agg(
        expr("count(*) AS n_rows"),
        *(
            hll_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
            for name, column in _DISTINCT_ID_COLUMNS.items()
        ),
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct id counts per load, plus a grand total row with a null ``load_date``."""
    unions = [f"hll_union_agg({name}) AS {name}" for name in _DISTINCT_ID_COLUMNS]
    estimates = [
        f"hll_sketch_estimate({name}) AS approx_{name}" for name in _DISTINCT_ID_COLUMNS
    ]
    overall = sketches.selectExpr("sum(n_rows) AS n_rows", *unions)
    return sketches.unionByName(overall, allowMissingColumns=True).selectExpr(
        "load_date", "coalesce(n_rows, 0) AS n_rows", *estimates
    )
