"""The star schema: two fact tables and four dimensions built from snapshots."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, date_format, desc, explode, expr

from railclock.functions.keys import NATURAL_KEY_COLUMNS, surrogate_key_columns
from railclock.functions.times import weekday_name
from railclock.operators.joins import null_safe_join, union_all
from railclock.operators.merge import deduplicate_by_key
from railclock.operators.records import (
    ENTRY_VALUE_COLUMNS,
    explode_raw_entries,
    get_records_with_stops,
    explode_typed_entries,
    get_valid_entries,
    get_valid_records,
)
from railclock.operators.stops import (
    number_stops_with_names,
    number_stops,
    stored_numbering,
)
from railclock.schemas import RUN_KEY, STOP_KEY
from railclock.sources.scratch import materialize

MERGE_KEYS = {
    "time_fact": "train_stop_record_id",
    "position_fact": "train_stop_record_id",
    "train_dim": "train_id",
    "station_dim": "code",
    "date_dim": "train_instance_date",
    "route_stop_dim": "train_stop_id",
}

_TIME_FACT_COLUMNS = [
    "train_stop_record_id",
    "train_id",
    "arrived",
    "departed",
    "train_instance_date",
    *ENTRY_VALUE_COLUMNS,
    "train_instance_id",
    "collected_at",
    "train_stop_id",
    "station_code",
    "stop_number",
    "entry_position",
]
_POSITION_COLUMNS = ["latitude", "longitude", "speed", "direction"]
_RECORD_SORT_COLUMNS = ["train_instance_date", "train_id", "collected_at"]

# A week of collections yields fewer entries per stop than this, so only duplicates can exceed it.
_SKEW_ENTRY_THRESHOLD = 2500
# Caps the broadcast at a few megabytes. Any stop beyond the top N has less than 1/N of all entries.
_MAX_SKEWED_STOPS = 100_000


def _add_stop_numbers_and_keys(
    entries: DataFrame, stops: DataFrame, *keys: str
) -> DataFrame:
    numbered = entries.drop("stop_number").join(
        stops.selectExpr(*STOP_KEY, "stop_number"), STOP_KEY, "left"
    )
    return numbered.withColumns(surrogate_key_columns(*keys))


def assign_time_fact_keys(entries: DataFrame, stops: DataFrame) -> DataFrame:
    """Assign stop numbers from ``stops`` and the derived surrogate keys to typed entries or existing time fact rows."""
    return _add_stop_numbers_and_keys(entries, stops, *NATURAL_KEY_COLUMNS).selectExpr(
        *_TIME_FACT_COLUMNS
    )


def assign_position_fact_keys(positions: DataFrame, stops: DataFrame) -> DataFrame:
    """Assign stop numbers from ``stops`` and the derived surrogate keys to positions or existing position fact rows."""
    keys = ["train_stop_record_id", "train_instance_id"]
    numbered = _add_stop_numbers_and_keys(
        positions.selectExpr("*", "collected_at_t AS collected_at"), stops, *keys
    )
    return numbered.selectExpr(
        *keys,
        *RUN_KEY,
        "collected_at_t",
        "station_code",
        "stop_number",
        *_POSITION_COLUMNS,
    )


def time_fact(snapshots: DataFrame, stops: DataFrame) -> DataFrame:
    """Build one row per entry of each valid record, with its three surrogate keys. Duplicates are kept.

    ``stops`` is the output of ``stored_numbering``. Duplicates of one record can dominate a load and would all be
    shuffled to one join task. The most skewed stops are therefore broadcast, so their entries join without a shuffle.
    """
    entries = explode_typed_entries(get_valid_records(snapshots))
    skewed_stops = stops.filter(col("n_entries") > _SKEW_ENTRY_THRESHOLD)
    if skewed_stops.isEmpty():
        return assign_time_fact_keys(entries, stops)
    skewed_stops = broadcast(
        materialize(
            skewed_stops.orderBy(desc("n_entries")).limit(_MAX_SKEWED_STOPS), "crowded"
        )
    )
    return assign_time_fact_keys(
        entries.join(skewed_stops, STOP_KEY, "left_anti"), stops
    ).unionByName(
        assign_time_fact_keys(
            entries.join(skewed_stops, STOP_KEY, "left_semi"), skewed_stops
        )
    )


def get_first_fact_rows(facts: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` time fact rows, ordered deterministically by run, collection time and entry position."""
    return facts.orderBy(*_RECORD_SORT_COLUMNS, "entry_position").limit(n)


def preview_time_fact(snapshots: DataFrame, n: int = 5) -> DataFrame:
    """Compute ``get_first_fact_rows`` without building the full time fact. Only the previewed runs are numbered."""
    records = materialize(
        get_records_with_stops(snapshots).orderBy(*_RECORD_SORT_COLUMNS).limit(n),
        "preview",
    )
    run_records = get_valid_records(snapshots).join(
        broadcast(records.select(*RUN_KEY)), RUN_KEY, "left_semi"
    )
    return get_first_fact_rows(
        assign_time_fact_keys(
            explode_typed_entries(records),
            number_stops(explode_raw_entries(run_records)),
        ),
        n,
    )


def position_fact(snapshots: DataFrame, stops: DataFrame) -> DataFrame:
    """Build one row per reported position and stop in its record. Implausible positions are kept."""
    records = get_valid_records(
        snapshots.filter("lat IS NOT NULL AND lng IS NOT NULL")
    ).selectExpr(
        *RUN_KEY,
        "collected_at AS collected_at_t",
        "lat AS latitude",
        "lng AS longitude",
        "speed",
        "direction",
        "array_distinct(times.code) AS codes",
    )
    return assign_position_fact_keys(
        records.distinct().withColumn("station_code", explode("codes")), stops
    )


def _aggregate_last_seen(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(expr("max(collected_at) AS last_collected_at"))


def _mark_current(df: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Add ``is_current``, which flags the most recently seen attributes of each non-null key."""
    recency = f"struct(last_collected_at, {', '.join(attributes)})"
    latest = df.groupBy(key).agg(expr(f"max({recency}) AS latest"))
    is_current = f"{key} IS NOT NULL AND {recency} <=> latest AS is_current"
    return null_safe_join(df, latest, [key]).selectExpr(*df.columns, is_current)


def train_dim(snapshots: DataFrame) -> DataFrame:
    """Build one row per train, origin and destination, with each train's latest pair marked as current."""
    route_cols = ["train_id", "from_loc", "to_loc"]
    return _mark_current(
        _aggregate_last_seen(get_records_with_stops(snapshots), *route_cols),
        *route_cols,
    )


def _get_station_names(snapshots: DataFrame) -> DataFrame:
    return _aggregate_last_seen(
        get_valid_entries(snapshots).withColumnRenamed("station_code", "code"),
        "code",
        "station",
    )


def station_dim(snapshots: DataFrame) -> DataFrame:
    """Build one row per station code and name. The latest name is current, with ties going to the greatest."""
    return _mark_current(_get_station_names(snapshots), "code", "station")


def get_current_station_names(snapshots: DataFrame) -> DataFrame:
    """Return only the current rows of ``station_dim``."""
    return deduplicate_by_key(
        _get_station_names(snapshots).filter("code IS NOT NULL"),
        ["code"],
        prefer=["last_collected_at"],
    )


def date_dim(snapshots: DataFrame) -> DataFrame:
    """Build one row per observed service date, with its calendar fields as strings."""
    date_col = "train_instance_date"
    formats = {"year": "yyyy", "month": "MM", "day": "dd"}
    fields = {name: date_format(date_col, pattern) for name, pattern in formats.items()}
    return (
        get_records_with_stops(snapshots)
        .select(date_col)
        .distinct()
        .withColumns(fields | {"day_of_week": weekday_name(date_col)})
    )


def build_route_stops(entries: DataFrame, stops: DataFrame) -> DataFrame:
    """Build the route stops referenced by the keys that ``assign_time_fact_keys`` assigns to the same entries."""
    uncoded = entries.filter("station_code IS NULL").select("train_id")
    numbered = stops.select("train_id", "station_code", "stop_number")
    return (
        numbered.unionByName(uncoded, allowMissingColumns=True)
        .distinct()
        .withColumns(surrogate_key_columns("train_stop_id"))
    )


def route_stop_dim(snapshots: DataFrame, stops: DataFrame) -> DataFrame:
    """Build each train's numbered stops, plus one null stop for each train with entries that lack a station code."""
    return build_route_stops(get_valid_entries(snapshots), stops)


def plain_dimensions(snapshots: DataFrame) -> dict[str, DataFrame]:
    """Build the three dimensions that do not depend on stop numbers, keyed by table name."""
    return {
        "train_dim": train_dim(snapshots),
        "station_dim": station_dim(snapshots),
        "date_dim": date_dim(snapshots),
    }


def numbered_tables(snapshots: DataFrame) -> dict[str, DataFrame]:
    """Build the three tables whose surrogate keys depend on stop numbers, keyed by table name."""
    stops = stored_numbering(get_valid_entries(snapshots))
    return {
        "time_fact": time_fact(snapshots, stops),
        "position_fact": position_fact(snapshots, stops),
        "route_stop_dim": route_stop_dim(snapshots, stops),
    }


def build_star_schema(snapshots: DataFrame) -> dict[str, DataFrame]:
    """Build all six tables, keyed by table name."""
    return numbered_tables(snapshots) | plain_dimensions(snapshots)


def compute_table_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct merge keys of each star table. A difference indicates duplicate or null keys."""
    key_count_exprs = {
        name: f"count(DISTINCT {MERGE_KEYS[name]}) AS n_keys" for name in tables
    }
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name", "count(*) AS n_rows", key_count_exprs[name]
        )
        for name, df in tables.items()
    )


def compute_star_statistics(snapshots: DataFrame) -> DataFrame:
    """Return the result of ``compute_table_statistics`` without building the tables, using two narrow scans and no join.

    For each table it covers, a scan emits a ``key``, a ``variant`` that distinguishes rows with that key, and for the
    facts the row and key counts of a whole record. Duplicates increase the row count of the time fact only.
    """

    def build_stats_sql(
        table: str,
        key: str,
        variant: str = "NULL",
        row_count: str = "1",
        key_count: str = "1",
    ) -> str:
        fields = f"string({key}) AS key, string({variant}) AS variant, int({row_count}) AS n_rows, int({key_count}) AS n_keys"
        return f"struct('{table}' AS table_name, {fields})"

    record_key = (
        "concat_ws(' ', unix_seconds(collected_at), train_instance_date, train_id)"
    )
    n_positions = "if(lat IS NULL OR lng IS NULL, 0, n_codes)"
    record_stats = [
        build_stats_sql(
            "time_fact", record_key, row_count="size(times.code)", key_count="n_codes"
        ),
        build_stats_sql(
            "position_fact", record_key, row_count=n_positions, key_count=n_positions
        ),
        build_stats_sql("train_dim", "train_id", "to_json(struct(from_loc, to_loc))"),
        build_stats_sql("date_dim", "train_instance_date"),
    ]
    station_stats = build_stats_sql(
        "station_dim",
        "station_code",
        "name.station",
        key_count="station_code IS NOT NULL",
    )
    route_stop_stats = build_stats_sql(
        "route_stop_dim", "to_json(struct(train_id, station_code, stop_number))"
    )
    records = get_records_with_stops(snapshots).withColumn(
        "n_codes", expr("size(array_distinct(times.code))")
    )
    partial_stats = [
        records.selectExpr(f"inline(array({', '.join(record_stats)}))"),
        number_stops_with_names(get_valid_entries(snapshots)).selectExpr(
            f"inline(array_append(transform(names, name -> {station_stats}), {route_stop_stats}))"
        ),
        snapshots.sparkSession.sql(
            f"SELECT inline(array({', '.join(build_stats_sql(name, 'NULL', row_count='0', key_count='0') for name in MERGE_KEYS)}))"
        ),
    ]
    n_keys = expr("max(n_keys) AS n_keys")
    return (
        union_all(partial_stats)
        .groupBy("table_name", "key", "variant")
        .agg(
            expr("if(table_name = 'time_fact', sum(n_rows), max(n_rows)) AS n_rows"),
            n_keys,
        )
        .groupBy("table_name", "key")
        .agg(expr("sum(n_rows) AS n_rows"), n_keys)
        .groupBy("table_name")
        .agg(expr("sum(n_rows) AS n_rows"), expr("sum(n_keys) AS n_keys"))
    )


def denormalize_time_fact(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the time fact to its station, position and weekday using the star schema's keys."""
    record_id_col = "train_stop_record_id"
    arrival_cols = ["eta", "arrival_eta", "arrival_scheduled"]
    route_stops = tables["route_stop_dim"].select(
        "train_stop_id", "station_code", "stop_number"
    )
    positions = tables["position_fact"].select(
        record_id_col, *RUN_KEY, "latitude", "longitude"
    )
    return (
        tables["time_fact"]
        .select(record_id_col, "train_stop_id", *RUN_KEY, "collected_at", *arrival_cols)
        .join(route_stops, "train_stop_id", "left")
        .join(positions, [record_id_col, *RUN_KEY], "left")
        .join(tables["date_dim"], "train_instance_date", "left")
        .select(
            *RUN_KEY,
            "collected_at",
            "station_code",
            "stop_number",
            *arrival_cols,
            "latitude",
            "longitude",
            "day_of_week",
        )
    )
