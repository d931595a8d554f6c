"""Generate seeded edge-case data for every dataset, with frequent ties, nulls, duplicates and key collisions.

All data is synthetic, including the deliberately malformed timestamps and JSON. A small set of stations and
coarse-grained times make runs overlap and put values exactly on thresholds.
"""

import json
from collections import defaultdict
from datetime import UTC, date, datetime, time, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import INSTANT, SNAPSHOT_SCHEMA, TEXT, as_feed

TRAINS = ["1", "11", "4", "04", "7 (b)", "é", "Z"]
CODES = ["HUB", "A", "a", "A ", "B", "2B", "É", "Ａ", "\U0001f686"]
# Runs start late in the evening around two weekends and New Year, so they cross day and weekly cycle boundaries.
DAYS = [date(2025, 12, 20) + timedelta(days=n) for n in (0, 6, 7, 11, 12, 14)]
LOADS = [date(2025, 11, 23), date(2025, 11, 30), date(2025, 12, 7)]
INVALID_TIMESTAMPS = [
    "",
    "TBD",
    "2025-02-30T10:00:00Z",
    "2025-12-27T24:00:00Z",
    "2025-12-27 10:00:00Z",
    "2025-12-27T10:00:00",
]
MALFORMED_FILE_BODIES = [
    "",
    "[",
    "{}",
    "[1]",
    "[null]",
    "[{}] trailing",
    "<html></html>",
]

ID = pa.int64()
DATE = pa.date32()
NUMBER = pa.float64()
SCHEMAS = {
    "train_snapshots": SNAPSHOT_SCHEMA,
    "feed_documents": pa.schema({"file_name": TEXT, "body": TEXT}),
    "lake_files": pa.schema({"file_path": TEXT, "modified_at": INSTANT, "body": TEXT}),
    "staged_time_fact": pa.schema(
        {
            "train_stop_record_id": ID,
            "train_id": TEXT,
            "arrived": pa.bool_(),
            "departed": pa.bool_(),
        }
        | {
            "train_instance_date": DATE,
            "estimated": TEXT,
            "scheduled": INSTANT,
            "eta": TEXT,
            "diff": TEXT,
        }
        | {
            "diff_min": ID,
            "departure_estimated": INSTANT,
            "departure_scheduled": INSTANT,
            "arrival_eta": INSTANT,
        }
        | {
            "arrival_scheduled": INSTANT,
            "train_instance_id": ID,
            "collected_at": INSTANT,
            "train_stop_id": ID,
        }
        | {"load_date": DATE}
    ),
    "staged_position_fact": pa.schema(
        {
            "train_stop_record_id": ID,
            "train_instance_id": ID,
            "train_id": TEXT,
            "train_instance_date": DATE,
        }
        | {
            "collected_at_t": INSTANT,
            "latitude": NUMBER,
            "longitude": NUMBER,
            "speed": NUMBER,
            "direction": NUMBER,
        }
        | {"load_date": DATE}
    ),
    "staged_train_dim": pa.schema(
        {"train_id": TEXT, "from_loc": TEXT, "to_loc": TEXT, "load_date": DATE}
    ),
    "staged_station_dim": pa.schema({"code": TEXT, "station": TEXT, "load_date": DATE}),
    "staged_route_stop_dim": pa.schema(
        {
            "train_id": TEXT,
            "station_code": TEXT,
            "stop_number": pa.int32(),
            "train_stop_id": ID,
            "load_date": DATE,
        }
    ),
    "staged_date_dim": pa.schema(
        dict.fromkeys(
            [
                "train_instance_date",
                "year_text",
                "month_text",
                "day_text",
                "day_of_week",
            ],
            TEXT,
        )
        | {"load_date": DATE}
    ),
}


class EdgeCaseRandom(Random):
    """A random generator that occasionally injects nulls and edge-case values."""

    def mostly(self, default, *edge_cases, chance=0.08):
        """Return None or one of ``edge_cases`` with probability ``chance``, otherwise ``default``."""
        return self.choice([None, *edge_cases]) if self.random() < chance else default

    def stop_time(self, timestamp: datetime, chance: float = 0.06) -> str | None:
        """Format a feed timestamp with a random UTC offset. It is null or invalid with probability ``chance``."""
        text = timestamp.astimezone(
            timezone(timedelta(hours=self.choice([0, 0, -5, 5.5])))
        ).isoformat()
        return self.mostly(
            text.replace("+00:00", "Z"), *INVALID_TIMESTAMPS, chance=chance
        )


def _minutes(n: float) -> timedelta:
    return timedelta(minutes=n)


def _generate_stop_entry(
    rng: EdgeCaseRandom,
    code: str,
    scheduled: datetime,
    delay: float,
    now: datetime,
    endpoint_flags: tuple[bool, bool],
) -> dict | None:
    has_arrived = scheduled + _minutes(delay) <= now
    delay += rng.choice([0, 0, 0, 0, 1]) if has_arrived else rng.choice([0, 5, -6])
    scheduled = (
        rng.mostly(scheduled, scheduled + _minutes(12), chance=0.04) or scheduled
    )

    def make_stop_times(dwell_minutes: int) -> dict:
        estimated = scheduled + _minutes(
            delay + dwell_minutes * rng.choice([0, 1, 1, 2])
        )
        return {
            "scheduled": rng.stop_time(scheduled + _minutes(dwell_minutes), 0.02),
            "estimated": rng.stop_time(estimated),
        }

    entry = {
        "code": rng.mostly(code, chance=0.04),
        "station": rng.mostly(f"Halt {code}", f"HALT {code}", " Halt"),
        "eta": rng.mostly("ARR" if has_arrived else "5 min", "arr", "ARR ", ""),
        "diff": rng.mostly("low"),
        "diff_min": rng.mostly(rng.choice([-1, 0, 9, 10, 14, 15, 30])),
        "arrival": None if endpoint_flags[0] else make_stop_times(0),
        "departure": None if endpoint_flags[1] else make_stop_times(5),
    }
    return rng.mostly(entry | make_stop_times(0), chance=0.02)


def _generate_run(
    rng: EdgeCaseRandom, train_id: str, day: date, route: list[str]
) -> list[dict]:
    start = datetime.combine(day, time(23, rng.choice([20, 20, 30])), UTC)
    scheduled_times = [
        start + _minutes(10 * n) + timedelta(seconds=rng.choice([0, 0, 0, 1, 59]))
        for n in range(len(route))
    ]
    delays = [rng.choice([-1, 0, 0.5, 5, 6, 10, 10, 20]) for _ in route]
    records, now = [], start - _minutes(5)
    for _ in range(rng.choice([1, 6, 10, 12, 12])):
        now += _minutes(rng.choice([5, 5, 5, 10, 11]))
        stop_specs = enumerate(zip(route, scheduled_times, delays))
        stops = [
            _generate_stop_entry(rng, *spec, now, (n == 0, n == len(route) - 1))
            for n, spec in stop_specs
        ]
        position = (rng.uniform(-0.1, 0.1), rng.uniform(-0.1, 0.1))
        lat, lng = rng.mostly(position, (0, 0), (999, 1), (1, None)) or (None, None)
        collected_at = f"{now:%Y-%m-%d_%H_%M}"
        records.append(
            {
                "train_id": train_id,
                "collected_at": rng.mostly(collected_at, f"{collected_at} ")
                or f"{now:%Y-%m-%d_%Hh%M}",
                "instance": rng.mostly(
                    str(day), "", "2025-13-40", f"{day} ", chance=0.04
                ),
                "from_loc": rng.mostly(route[0], "B"),
                "to_loc": rng.mostly(route[-1]),
                "departed": rng.mostly(now > start),
                "arrived": rng.mostly(now > scheduled_times[-1] + _minutes(delays[-1])),
                "lat": lat,
                "lng": lng,
                "speed": rng.mostly(rng.choice([0, 0, 1, 19, 20, 400]), -1, 401),
                "direction": rng.mostly(90),
                "times": rng.mostly(
                    stops, [], stops[::-1], stops[1:], stops[2:], chance=0.3
                ),
                "landed_at": now
                + timedelta(seconds=rng.choice([10.5, 300, 300.5, 10 * 86400])),
            }
        )
    return records


def _generate_snapshots(rng: EdgeCaseRandom) -> list[dict]:
    records = []
    for train_id in TRAINS:
        route = (
            ["X", "Y", "X", "W"]
            if train_id == "Z"
            else rng.sample([*rng.sample(CODES, 4), "HUB"], 5)
        )
        for day in DAYS:
            records += _generate_run(
                rng, train_id, day, rng.mostly(route, route[:3], chance=0.2) or route
            )
    records += rng.choices(records, k=40) + [records[3]] * 40
    rng.shuffle(records)
    return records


def _group_by_timestamp(records: list[dict]) -> dict[str, dict[str, dict]]:
    records_by_timestamp = defaultdict(dict)
    for record in records:
        records_by_timestamp[record["collected_at"]][record["train_id"]] = as_feed(
            record
        )
    return records_by_timestamp


def _inject_schema_drift(rng: EdgeCaseRandom, record: dict) -> dict:
    type_mismatches = [
        {"speed": "n/a"},
        {"lat": "1.5"},
        {"from": 7},
        {"arrived": "true"},
        {"times": {}},
    ]
    drift_overrides = [*type_mismatches, {"notes": [{"a": 1}]}, {"Lat": 2}]
    return record | (rng.mostly({}, *drift_overrides) or {})


def _generate_lake_files(rng: EdgeCaseRandom, records: list[dict]) -> list[dict]:
    saturday = datetime(2025, 12, 27, tzinfo=UTC)
    files = {
        f"datafiles/bad {n}.json": (saturday, body)
        for n, body in enumerate([*MALFORMED_FILE_BODIES, "[]"])
    }
    files["datafiles/retry/"] = (saturday, "")
    nonstandard_paths = [
        "datafiles/retry/{}.json",
        "datafiles_old/{}.json",
        "processed/{}.json",
        "datafiles/{}.JSON",
    ]
    path_templates = ["datafiles/{}.json"] * 12 + [
        "datafiles/_{}.json",
        "datafiles/é +%41[{}].json",
        *nonstandard_paths,
    ]
    for collected_at, trains in _group_by_timestamp(records).items():
        if "2025-12-27" <= collected_at < "2026-01-04":
            body = json.dumps(
                [_inject_schema_drift(rng, record) for record in trains.values()],
                indent=rng.mostly(None, 1),
            )
            for template in rng.sample(path_templates, rng.choice([1, 1, 3])):
                lag = timedelta(days=rng.choice([0] * 7 + [7]))
                modified_at = (
                    datetime.fromisoformat(collected_at[:10]).replace(tzinfo=UTC) + lag
                )
                files[template.format(collected_at)] = (modified_at, body)
    return [
        {"file_path": path, "modified_at": modified_at, "body": body}
        for path, (modified_at, body) in files.items()
    ]


def _generate_downloads(rng: EdgeCaseRandom, records: list[dict]) -> list[dict]:
    bodies = {
        f"feed_{collected_at}.json": json.dumps(
            {
                key: _inject_schema_drift(rng, row) | {"train_id": "?"}
                for key, row in trains.items()
            }
        )
        for collected_at, trains in sorted(_group_by_timestamp(records).items())[:30]
    }
    edge_case_bodies = [
        "",
        "{}",
        "[]",
        '{"1": null}',
        '{"1": 2}',
        '{"1": {"lat": 1}, "1": {"lat": 2}}',
        '{"1": {}} {}',
        '{"1": {',
    ]
    bodies |= {
        f"odd{n}_2025-12-27_10_00.json": body for n, body in enumerate(edge_case_bodies)
    }
    return [
        {"file_name": name, "body": body}
        for name, body in (bodies | {"short.json": "{}"}).items()
    ]


def _generate_staged_rows(
    rng: EdgeCaseRandom, table_name: str, rows_per_load: int
) -> list[dict]:
    """Generate rows with ID collisions across trains, dates and loads, and timestamps that overlap earlier loads."""

    def generate_value(column: pa.Field, load_date: date):
        offset = timedelta(days=rng.randrange(10), seconds=rng.choice([0, 0.7, 90]))
        timestamp = datetime.combine(load_date, time(), UTC) - offset
        non_null_values = {
            "load_date": load_date,
            "train_id": rng.choice(TRAINS),
            "train_stop_record_id": rng.choice(
                [42, rng.randrange(150), rng.randrange(150)]
            ),
            "train_instance_id": rng.randrange(8) + 4 * LOADS.index(load_date),
            "train_stop_id": rng.randrange(14),
            "latitude": rng.choice([1.0, 999.0]),
            "longitude": 2.0,
        }
        day = rng.choice(
            [load_date - timedelta(days=rng.randrange(3)), date(2025, 11, 23)]
        )
        service_date = day if column.type == DATE else str(day)
        defaults_by_name = {
            "eta": rng.choice(["ARR", "ARR", "arr"]),
            "train_instance_date": service_date,
        }
        defaults_by_type = {
            TEXT: rng.choice(CODES),
            INSTANT: timestamp,
            pa.bool_(): rng.random() < 0.5,
        }
        default = defaults_by_name.get(
            column.name, defaults_by_type.get(column.type, rng.randrange(1, 4))
        )
        return non_null_values.get(column.name, rng.mostly(default, chance=0.12))

    schema = SCHEMAS[table_name]
    rows = dict.fromkeys(
        tuple(generate_value(column, load_date) for column in schema)
        for load_date in LOADS
        for _ in range(rows_per_load)
    )
    return [dict(zip(schema.names, row)) for row in rows]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> None:
    """Write every dataset as Parquet. Datasets missing from ``tables`` are written as empty tables."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )


def write_datasets(folder: Path, seed: int) -> None:
    """Generate and write all nine datasets."""
    rng = EdgeCaseRandom(seed)
    records = _generate_snapshots(rng)
    sizes = dict(
        time_fact=120,
        position_fact=40,
        train_dim=5,
        station_dim=8,
        route_stop_dim=8,
        date_dim=4,
    )
    tables = {
        f"staged_{name}": _generate_staged_rows(rng, f"staged_{name}", size)
        for name, size in sizes.items()
    }
    facts = tables["staged_time_fact"]
    facts += rng.choices(facts, k=30)
    for n, fact in enumerate(rng.choices(facts, k=150)):
        position = {
            "collected_at_t": fact["collected_at"],
            "latitude": n,
            "longitude": 0,
        }
        tables["staged_position_fact"].append(fact | position)
    files = {
        "lake_files": _generate_lake_files(rng, records),
        "feed_documents": _generate_downloads(rng, records),
    }
    write_tables(folder, tables | files | {"train_snapshots": records})
