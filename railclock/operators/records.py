"""Parse raw snapshots into typed records, stop entries and GPS fixes.

A *snapshot* is one train in one collection, with all timestamps still strings. It becomes a *record* when
``collected_at`` and the service date are parsed, and is *valid* if both parse successfully. An *entry* is an
element of its array of stops.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr, when

from railclock.functions.geo import is_valid_position
from railclock.functions.times import collection_time, parse_service_date, stop_time
from railclock.schemas import ETA_ARRIVED, RUN_KEY

# Maps each entry column, except the station code, to its field path within an element of ``times``.
_ENTRY_FIELDS = {
    "station": "station",
    "estimated": "estimated",
    "scheduled": "scheduled",
    "eta": "eta",
    "diff": "diff",
    "diff_min": "diff_min",
    "departure_estimated": "departure.estimated",
    "departure_scheduled": "departure.scheduled",
    "arrival_eta": "arrival.estimated",
    "arrival_scheduled": "arrival.scheduled",
}

STOP_TIME_COLUMNS = [
    "arrival_eta",
    "arrival_scheduled",
    "departure_estimated",
    "departure_scheduled",
]
ENTRY_VALUE_COLUMNS = [name for name in _ENTRY_FIELDS if name != "station"]


def is_reached() -> Column:
    """Return whether an entry's ``eta`` marks the stop as reached; never null."""
    return expr(f"eta <=> '{ETA_ARRIVED}'")


def entry_count() -> Column:
    """Return the size of a record's ``times`` array, or null if it is null. Reads only one nested column."""
    return array_size("times.code")


def next_stop(field: str) -> Column:
    """Return ``field`` from a record's first unreached entry, or null if all stops are reached."""
    position = (
        f"array_position(transform(times.eta, eta -> eta <=> '{ETA_ARRIVED}'), false)"
    )
    return expr(f"get(times.{field}, int({position}) - 1)")


def parse_records(snapshots: DataFrame) -> DataFrame:
    """Turn ``collected_at`` into an instant and add ``train_instance_date``; null where invalid."""
    return snapshots.withColumns(
        {
            "collected_at": collection_time("collected_at"),
            "train_instance_date": parse_service_date("instance"),
        }
    )


def get_valid_records(snapshots: DataFrame) -> DataFrame:
    """Return the records with a valid collection time and service date."""
    return parse_records(snapshots).filter(
        "collected_at IS NOT NULL AND train_instance_date IS NOT NULL"
    )


def get_rejected_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the raw snapshots that ``get_valid_records`` filters out, with a rejection ``reason`` added."""
    reason = when(collection_time("collected_at").isNull(), "bad_stamp")
    reason = reason.when(parse_service_date("instance").isNull(), "bad_date")
    return snapshots.withColumn("reason", reason).filter("reason IS NOT NULL")


def get_records_with_stops(snapshots: DataFrame) -> DataFrame:
    """Return the valid records that have at least one stop."""
    return get_valid_records(snapshots).filter(entry_count() > 0)


def explode_raw_entries(records: DataFrame) -> DataFrame:
    """Explode records into one row per entry, leaving stop times as strings so callers parse only what they need.

    ``entry_position`` is 1-based, and ``is_first_visit`` marks the first entry for each station code.
    """
    # Spark reads all nested columns when it explodes an array of structs. Exploding one field and
    # indexing the others lets it prune the nested columns that the caller does not use.
    passthrough_columns = [f"`{name}`" for name in records.columns if name != "times"]
    available_fields = records.schema["times"].dataType.elementType.names
    fields = {
        name: path
        for name, path in _ENTRY_FIELDS.items()
        if path.partition(".")[0] in available_fields
    }
    field_arrays = [f"times.{path} AS {name}" for name, path in fields.items()]
    return (
        records.selectExpr(*passthrough_columns, "times.code AS codes", *field_arrays)
        .selectExpr("*", "posexplode(codes) AS (place, station_code)")
        .selectExpr(
            *passthrough_columns,
            "place + 1 AS entry_position",
            "array_position(codes, station_code) = place + 1 AS is_first_visit",
            "station_code",
            *(f"get({name}, place) AS {name}" for name in fields),
        )
    )


def parse_stop_times(entries: DataFrame) -> DataFrame:
    """Parse any stop time columns that are still strings into timestamps."""
    unparsed = [
        name
        for name, dtype in entries.dtypes
        if dtype == "string" and name in ("scheduled", *STOP_TIME_COLUMNS)
    ]
    return entries.withColumns({name: stop_time(name) for name in unparsed})


def explode_typed_entries(records: DataFrame) -> DataFrame:
    """Explode records into one parsed row per entry, with its ``entry_position``. Use when all fields are needed."""
    entries = records.selectExpr(
        "* EXCEPT (times)", "posexplode(times) AS (place, entry)"
    ).selectExpr(
        "* EXCEPT (place, entry)",
        "place + 1 AS entry_position",
        "entry.code AS station_code",
        *(f"entry.{path} AS {name}" for name, path in _ENTRY_FIELDS.items()),
    )
    return parse_stop_times(entries)


def get_valid_entries(snapshots: DataFrame) -> DataFrame:
    """Apply ``explode_raw_entries`` to the valid records."""
    return explode_raw_entries(get_valid_records(snapshots))


def flatten_stop_times(snapshots: DataFrame) -> DataFrame:
    """Flatten all snapshots, valid or not, into one typed row per entry. Duplicates are preserved."""
    return explode_typed_entries(parse_records(snapshots)).selectExpr(
        "train_id",
        "from_loc",
        "to_loc",
        "arrived",
        "departed",
        "collected_at",
        "train_instance_date",
        "entry_position",
        "station",
        "station_code AS code",
        *ENTRY_VALUE_COLUMNS,
        "lat AS latitude",
        "lng AS longitude",
        "speed",
        "direction",
    )


def extract_gps_fixes(snapshots: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return the distinct run key, time, position and ``extra_columns`` of valid records with a valid position."""
    gps_records = get_valid_records(snapshots).filter(is_valid_position())
    coordinates = [col("lat").alias("latitude"), col("lng").alias("longitude")]
    return gps_records.select(
        *RUN_KEY, "collected_at", *coordinates, *extra_columns
    ).distinct()
