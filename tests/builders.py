"""Builders for small test inputs. All trains, stations and times are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SERVICE_DATE = date(2025, 8, 16)

TEXT = pa.string()
INSTANT = pa.timestamp("us", "UTC")
_STOP_TIMES_TYPE = pa.struct({"estimated": TEXT, "scheduled": TEXT})
_ENTRY_TYPE = pa.struct(
    dict.fromkeys(["station", "code", "estimated", "scheduled", "eta", "diff"], TEXT)
    | {
        "diff_min": pa.int64(),
        "departure": _STOP_TIMES_TYPE,
        "arrival": _STOP_TIMES_TYPE,
    }
)
SNAPSHOT_SCHEMA = pa.schema(
    dict.fromkeys(["train_id", "collected_at", "instance", "from_loc", "to_loc"], TEXT)
    | dict.fromkeys(["departed", "arrived"], pa.bool_())
    | dict.fromkeys(["lat", "lng", "speed", "direction"], pa.float64())
    | {"times": pa.list_(_ENTRY_TYPE), "landed_at": INSTANT}
)


def at(clock_time: str, day: date = SERVICE_DATE) -> datetime:
    """Return the UTC datetime for 'HH:mm' or 'HH:mm:ss' on ``day``."""
    return datetime.fromisoformat(f"{day}T{clock_time}").replace(tzinfo=UTC)


def stop(
    code, arrival=None, departure=None, eta="ARR", day=SERVICE_DATE, **overrides
) -> dict:
    """Build a stop entry. ``arrival`` and ``departure`` are (scheduled, estimated) clock times."""

    def make_stop_times(clock_times):
        timestamps = [
            clock_time and f"{at(clock_time, day):%Y-%m-%dT%H:%M:%SZ}"
            for clock_time in clock_times
        ]
        return dict(zip(["scheduled", "estimated"], timestamps))

    events = {
        "arrival": arrival and make_stop_times(arrival),
        "departure": departure and make_stop_times(departure),
    }
    return {"code": code, "station": f"Station {code}", "eta": eta} | events | overrides


def make_snapshot(
    train_id, clock_time, times=(), day=SERVICE_DATE, **overrides
) -> dict:
    """Build a train snapshot collected at ``clock_time`` on its service date."""
    time_fields = {
        "collected_at": f"{at(clock_time, day):%Y-%m-%d_%H_%M}",
        "instance": str(day),
        "landed_at": at(clock_time, day),
    }
    return (
        {
            "train_id": train_id,
            "from_loc": "A",
            "to_loc": "C",
            "times": times and list(times),
        }
        | time_fields
        | overrides
    )


def format_clock_time(minutes_after_noon: float) -> str:
    """Format an offset from noon as a clock time for ``at``, ``stop`` and ``make_snapshot``."""
    return f"{at('12:00') + timedelta(minutes=minutes_after_noon):%H:%M:%S}"


def make_finished_run(train_id: str, day_offset: int, delays: list[float]) -> dict:
    """Build a finished run that departed at noon, with hourly stops at B, C, etc. and ``delays`` in minutes."""
    day = SERVICE_DATE + timedelta(days=day_offset)
    stops = [stop("A", None, ("12:00", "12:00"), day=day)]
    for hour, (code, delay) in enumerate(zip("BCDEF", delays), start=1):
        times = (format_clock_time(60 * hour), format_clock_time(60 * hour + delay))
        stops.append(stop(code, times, times, day=day))
    return make_snapshot(train_id, "23:00", stops, day)


def snapshots(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from snapshot records."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records), SNAPSHOT_SCHEMA))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order, with timestamps in UTC."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = zip(*(column.to_pylist() for column in selected_df.toArrow().columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def as_feed(value):
    """Recursively convert a record to the feed's field names, dropping ``landed_at``."""
    field_mapping = {"from_loc": "from", "to_loc": "to", "diff_min": "diffMin"}
    if isinstance(value, dict):
        return {
            field_mapping.get(name, name): as_feed(item)
            for name, item in value.items()
            if name != "landed_at"
        }
    return (
        [as_feed(item) for item in value] if isinstance(value, list | tuple) else value
    )


def lake_path(lake) -> Path:
    """Return the lake's root as a local path."""
    return Path(lake.root.removeprefix("file:"))


def write_lake_file(lake, path: str, content: Iterable[dict] | str | bytes) -> None:
    """Write records (as feed JSON) or raw content to a file in the lake."""
    payload = (
        content
        if isinstance(content, str | bytes)
        else json.dumps(as_feed(list(content)))
    )
    target = lake_path(lake) / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(payload.encode() if isinstance(payload, str) else payload)


def read_lake_contents(lake) -> dict[str, bytes]:
    """Return the contents of every file under the lake's root, keyed by relative path."""
    root = lake_path(lake)
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def make_sample_snapshots() -> list[dict]:
    """Build three snapshots across train 60's run, one of train 61 after arrival and one of train 62 with no stops."""

    def make_train_60_snapshot(clock_time, etas, **position):
        stops = [
            stop("A", None, ("12:00", "12:02"), etas[0]),
            stop("B", ("12:30", "12:35:30"), ("12:32", "12:36"), etas[1]),
            stop("C", ("13:00", "12:59"), None, etas[2]),
        ]
        return make_snapshot("60", clock_time, stops, **position)

    return_stops = [
        stop("C", None, ("13:30", "13:30")),
        stop("X", ("14:00", None)),
        stop("A", ("14:30", "14:40")),
    ]
    return [
        make_train_60_snapshot(
            "12:10",
            ["ARR", "20 min", "50 min"],
            lat=45.5,
            lng=-73.5,
            speed=100.0,
            direction=250.0,
        ),
        make_snapshot("62", "12:10", []),
        make_train_60_snapshot(
            "12:40",
            ["ARR", "ARR", "19 min"],
            lat=45.1,
            lng=-74.7,
            speed=95.0,
            direction=251.0,
        ),
        make_train_60_snapshot("14:45", ["ARR", "ARR", "ARR"]),
        make_snapshot("61", "14:45", return_stops, from_loc="C", to_loc="A"),
    ]
