"""Data quality checks for feed content and collection reliability."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    create_map,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    try_element_at,
)
from pyspark.sql.types import ArrayType, StructType

from railclock.functions.geo import is_valid_position
from railclock.functions.json_values import (
    VARIANT_MAP_TYPE,
    expected_json_type,
    json_type,
)
from railclock.functions.times import (
    SECONDS_PER_DAY,
    collection_time,
    seconds_between,
    parse_service_date,
    stop_time,
    utc_date,
    utc_second_of_day,
)
from railclock.operators.lake_records import split_records
from railclock.operators.records import entry_count, parse_records
from railclock.schemas import LAKE_RECORD_SCHEMA
from railclock.sources.scratch import materialize

COLLECTION_INTERVAL_SECONDS = 300


def _record_validation_rules() -> dict[str, Column]:
    codes = "array_compact(times.code)"
    return {
        "bad_stamp": isnull(collection_time("collected_at")),
        "bad_date": isnull(parse_service_date("instance")),
        "no_stops": coalesce(entry_count(), lit(0)) == 0,
        "null_code": expr(f"array_size({codes})") < entry_count(),
        "repeated_code": expr(
            f"array_size(array_distinct({codes})) < array_size({codes})"
        ),
        "bad_position": expr("(lat IS NULL) != (lng IS NULL)") | ~is_valid_position(),
    }


def _is_malformed_stop_time(column: str) -> Column:
    return isnotnull(column) & stop_time(column).isNull()


def find_snapshot_violations(snapshots: DataFrame) -> DataFrame:
    """Validate snapshots against the load's assumptions, returning one row per distinct snapshot and failed rule."""
    rules = _record_validation_rules()
    records = (
        snapshots.withColumns(rules)
        .selectExpr(
            "*",
            "posexplode_outer(concat(times.arrival, times.departure)) AS (place, event)",
        )
        .groupBy("train_id", "collected_at", *rules)
        .agg(
            expr("min(landed_at) AS landed_at"),
            bool_or(
                _is_malformed_stop_time("event.estimated")
                | _is_malformed_stop_time("event.scheduled")
            ).alias("bad_time"),
            expr("count_if(coalesce(place, 0) = 0) AS n_copies"),
        )
        .withColumn("copied", col("n_copies") > 1)
    )
    id_columns = ["train_id", "collected_at", "n_copies", "landed_at"]
    rule_results = records.unpivot(
        id_columns, [*rules, "bad_time", "copied"], "problem", "found"
    )
    return rule_results.filter("found").select(
        "train_id", "collected_at", "problem", "n_copies", "landed_at"
    )


def compute_collection_health(
    snapshots: DataFrame, late_seconds: int = COLLECTION_INTERVAL_SECONDS
) -> DataFrame:
    """Report five-minute slot coverage, longest gap, duplicates and late records per UTC day, including empty days."""
    slots_per_day = SECONDS_PER_DAY // COLLECTION_INTERVAL_SECONDS
    records = (
        parse_records(snapshots)
        .filter("collected_at IS NOT NULL")
        .groupBy("train_id", "collected_at")
        .agg(expr("count(*) AS n_copies"), expr("min(landed_at) AS landed_at"))
    )
    slot = (utc_second_of_day("collected_at") / COLLECTION_INTERVAL_SECONDS).cast("int")
    daily_stats = records.groupBy(
        utc_date("collected_at").alias("collection_date")
    ).agg(
        sort_array(collect_set(slot)).alias("slots"),
        expr("count(*) AS n_records"),
        expr("sum(n_copies - 1) AS n_extra_copies"),
        expr(
            f"count_if(unix_micros(landed_at) - unix_micros(collected_at) > {late_seconds * 1_000_000}) AS n_late"
        ),
        F.max(seconds_between("collected_at", "landed_at")).alias("max_lag_seconds"),
    )
    daily_stats = materialize(daily_stats, "collection-days")
    date_spine = daily_stats.selectExpr(
        "explode(sequence(min(collection_date), max(collection_date))) AS collection_date"
    )
    gaps = f"zip_with(array_prepend(slots, -1), array_append(slots, {slots_per_day}), (seen, next) -> next - seen - 1)"
    return date_spine.join(daily_stats, "collection_date", "left").selectExpr(
        "collection_date",
        "coalesce(array_size(slots), 0) AS n_slots_seen",
        f"coalesce(array_max({gaps}), {slots_per_day}) AS longest_gap_slots",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_records", "n_extra_copies", "n_late")
        ),
        "max_lag_seconds",
    )


def _iter_schema_paths(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, str]]:
    for field in schema:
        yield prefix + field.name, expected_json_type(field.dataType)
        inner_type = (
            field.dataType.elementType
            if isinstance(field.dataType, ArrayType)
            else field.dataType
        )
        if isinstance(inner_type, StructType):
            yield from _iter_schema_paths(inner_type, f"{prefix}{field.name}.")


def _flatten_json_fields(files: DataFrame) -> DataFrame:
    """Flatten records and their nested entries and events into ``field_path`` and ``value`` rows."""
    entries = f"coalesce(try_cast(try_element_at(record, 'times') AS array<{VARIANT_MAP_TYPE}>), array())"
    events = [
        f"'times.{event}.', if(place > 0, try_cast(try_element_at(parent, '{event}') AS {VARIANT_MAP_TYPE}), NULL)"
        for event in ("arrival", "departure")
    ]
    return (
        split_records(files, VARIANT_MAP_TYPE)
        .selectExpr(
            "*", f"posexplode(concat(array(record), {entries})) AS (place, parent)"
        )
        .selectExpr(
            "*",
            f"stack(3, if(place > 0, 'times.', ''), parent, {', '.join(events)}) AS (prefix, object)",
        )
        .selectExpr("*", "explode(object) AS (name, value)")
        .selectExpr(
            "file_path", "modified_at", "concat(prefix, name) AS field_path", "value"
        )
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Check fields and JSON types in lake files against the schema, labelling each 'ok', 'mistyped' or 'unknown'."""
    observed = (
        _flatten_json_fields(files)
        .groupBy("field_path", json_type("value").alias("json_type"))
        .agg(
            expr("count(*) AS n_values"),
            expr("count(DISTINCT file_path) AS n_files"),
            expr("min(modified_at) AS first_modified_at"),
        )
    )
    expected_types = create_map(
        *(lit(item) for pair in _iter_schema_paths(LAKE_RECORD_SCHEMA) for item in pair)
    )
    status = """CASE
        WHEN declared IS NULL THEN 'unknown'
        WHEN json_type IN ('null', declared) THEN 'ok'
        ELSE 'mistyped'
    END AS verdict"""
    return observed.withColumn(
        "declared", try_element_at(expected_types, "field_path")
    ).selectExpr(*observed.columns, status)
