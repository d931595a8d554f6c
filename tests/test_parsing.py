"""Timestamp and JSON parsing is strict, and malformed input never fails a job. The malformed inputs are synthetic."""

import json
import re
from datetime import UTC, date, datetime, timedelta
from random import Random

from railclock.functions.times import (
    collection_time,
    seconds_between,
    parse_service_date,
    stop_time,
    utc_date,
)
from railclock.operators.lake_records import parse_lake_files
from railclock.plans.collector import prepare_downloads
from tests.builders import at, make_df, collect_sorted_tuples

JSON_ALPHABET = '[]{}"",: \n\\01e-.é'


def parsed(spark, texts, expression) -> dict:
    return dict(
        collect_sorted_tuples(
            make_df(spark, "text string", [(text,) for text in texts]).select(
                "text", expression
            )
        )
    )


def generate_mutations(text: str, alphabet: str, n: int) -> set[str]:
    """Return variants of `text` with up to three characters replaced, inserted or deleted."""
    rng, mutations = Random(text), set()
    for _ in range(n):
        chars = list(text)
        for index in rng.sample(range(len(text)), rng.choice([1, 1, 2, 3])):
            new_char = rng.choice(alphabet)
            chars[index] = rng.choice(
                [new_char, new_char, new_char, chars[index] + new_char, ""]
            )
        mutations.add("".join(chars))
    return mutations


def test_collection_time(spark):
    invalid = [
        None,
        "",
        "2025-08-16_08",
        "2025-08-16_8_30",
        "2025-08-16_24_00",
        "2025-02-29_10_00",
        "2025-08-16_08_30\n",
    ]
    expected = {
        "2025-08-16_08_30": at("08:30"),
        "2024-02-29_23_59": at("23:59", date(2024, 2, 29)),
    }
    expected |= dict.fromkeys(invalid)
    assert parsed(spark, expected, collection_time("text")) == expected


def test_service_date(spark):
    invalid = [
        None,
        "",
        "2025",
        "2025-8-16",
        " 2025-08-16",
        "2025-08-16T00",
        "2025-02-30",
        "0000-01-01",
        "２０２５-08-16",
    ]
    expected = {"2025-08-16": date(2025, 8, 16)} | dict.fromkeys(invalid)
    assert parsed(spark, expected, parse_service_date("text")) == expected


def test_stop_time(spark):
    expected = {
        "2025-08-16T12:00:00Z": at("12:00"),
        "2025-08-16T07:00:00-05:00": at("12:00"),
        "2025-08-17T01:30:00+13:30": at("12:00"),
        # This wall-clock time falls in the session time zone's DST gap.
        "2025-03-09T02:30:00Z": at("02:30", date(2025, 3, 9)),
        "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    suffixes = [
        "12:00:00",
        "12:00Z",
        "12:00:00.5Z",
        "24:00:00Z",
        "12:00:60Z",
        "12:00:00z",
        "12:00:00+0500",
    ]
    invalid = [
        None,
        "",
        "2025-02-30T12:00:00Z",
        "2025-08-16 12:00:00Z",
        "2025-08-16T12:00:00+05:60",
    ]
    expected |= dict.fromkeys(
        [*invalid, *(f"2025-08-16T{suffix}" for suffix in suffixes)]
    )
    assert parsed(spark, expected, stop_time("text")) == expected


def test_fuzzed_timestamps_match_python_parser(spark):
    def parse_epoch_seconds(text: str, masks: list[str], pattern: str) -> int | None:
        try:
            timestamp = datetime.strptime(text, pattern)
        except ValueError:
            return None
        offset = timestamp.utcoffset() or timedelta()
        if re.sub("[0-9]", "9", text) not in masks or abs(offset) > timedelta(hours=18):
            return None
        return int(
            (
                timestamp.replace(tzinfo=None) - datetime(1970, 1, 1) - offset
            ).total_seconds()
        )

    stop_time_masks = [
        f"9999-99-99T99:99:99{zone}" for zone in ("Z", "+99:99", "-99:99")
    ]
    for parser, example, masks, pattern in [
        (collection_time, "2024-02-29_23_55", ["9999-99-99_99_99"], "%Y-%m-%d_%H_%M"),
        (stop_time, "2025-10-31T20:00:50Z", stop_time_masks, "%Y-%m-%dT%H:%M:%S%z"),
        (
            stop_time,
            "2000-02-29T03:30:00-05:00",
            stop_time_masks,
            "%Y-%m-%dT%H:%M:%S%z",
        ),
    ]:
        texts = generate_mutations(example, "0123456789" * 3 + "+-:_. TZ", 4000)
        expected = {text: parse_epoch_seconds(text, masks, pattern) for text in texts}
        assert parsed(spark, expected, parser("text").cast("bigint")) == expected


def test_seconds_truncate_toward_zero_and_dates_use_utc(spark):
    start = at("01:00", date(2025, 3, 9))
    intervals = [
        (start, start + timedelta(seconds=seconds)) for seconds in (-1.1, 0.9, 86_400)
    ]
    df = make_df(spark, "start timestamp, end timestamp", intervals)
    result_df = df.select(seconds_between("start", "end"), utc_date("start"))
    assert collect_sorted_tuples(result_df) == [
        (seconds, start.date()) for seconds in (-1, 0, 86_400)
    ]


def lake_files(spark, *bodies):
    return parse_lake_files(make_df(spark, "file int, body string", enumerate(bodies)))


def test_valid_file_requires_single_complete_array_of_objects(spark):
    corrupt = [
        None,
        "",
        " ",
        "{}",
        "[{}",
        "[{}] x",
        "[{}],[{}]",
        "[{}]]",
        "[{},]",
        "[{}, 1]",
        "[null]",
        "[{'a': 1}]",
    ]
    df = lake_files(spark, *corrupt, "[]", "\n[ {},\n {} ]\n")
    last_file = len(corrupt) + 1
    expected = [(n, 0, True) for n in range(len(corrupt))] + [
        (last_file, 1, False),
        (last_file, 2, False),
    ]
    assert collect_sorted_tuples(df, "file", "record_position", "corrupt") == expected


def test_json_type_mismatch_nulls_field_and_keeps_record(spark):
    body = """[
        {"from": "5", "lat": 45, "speed": 1e2, "arrived": true, "times": [{"code": "A", "diffMin": -3}]},
        {"from": 5, "lat": "45", "speed": true, "arrived": "true", "times": [{"code": 1, "diffMin": "3"}]},
        {"from": {}, "lat": [1], "speed": {"a": 1}, "arrived": 1, "times": [7]},
        {"From": "x", "lat": 1, "lat": 2.5, "speed": null, "times": "none"}
    ]"""
    columns = [
        "record_position",
        "from_loc",
        "lat",
        "speed",
        "arrived",
        "times[0].code",
        "times[0].diff_min",
    ]
    assert collect_sorted_tuples(
        lake_files(spark, body), *columns, "array_size(times)"
    ) == [
        (1, "5", 45.0, 100.0, True, "A", -3, 1),
        (2, None, None, None, None, None, None, 1),
        (3, None, None, None, None, None, None, 1),
        (4, None, 2.5, None, None, None, None, None),
    ]


def loaded(text: str, container_type: type):
    """Return the parsed JSON if it is a `container_type` (list or dict) containing only objects, else None."""
    try:
        value = json.loads(text)
    except ValueError:
        return None
    members = value.values() if isinstance(value, dict) else value
    return (
        value
        if isinstance(value, container_type)
        and all(isinstance(member, dict) for member in members)
        else None
    )


def test_fuzzed_lake_files_match_python_parser(spark):
    example = '[{"from": "12", "lat": -45.5, "arrived": true, "times": [{"code": "34"}, null]}, {"lat": "5", "to": 7}]'
    bodies = sorted(generate_mutations(example, JSON_ALPHABET, 4000))

    def get_field(record, name, *allowed_types):
        return (
            record[name]
            if isinstance(record, dict) and type(record.get(name)) in allowed_types
            else None
        )

    expected = []
    for file, records in enumerate(loaded(body, list) for body in bodies):
        if records is None:
            expected.append((file, 0, None, None, None, None))
        for position, record in enumerate(records or [], start=1):
            times = get_field(record, "times", list)
            fields = (
                get_field(record, "from", str),
                get_field(record, "lat", int, float),
                get_field(record, "arrived", bool),
            )
            expected.append(
                (
                    file,
                    position,
                    *fields,
                    times and [get_field(entry, "code", str) for entry in times],
                )
            )
    columns = ["file", "record_position", "from_loc", "lat", "arrived", "times.code"]
    assert collect_sorted_tuples(lake_files(spark, *bodies), *columns) == expected


def test_prepare_downloads_matches_python_on_fuzzed_input(spark):
    collected_at = "2025-08-16_12_10"
    bodies = generate_mutations(
        '{"1": {"train_id": 1, "x": [2.50, "é\\n"]}, "11": {"y": {"z": null}}}',
        JSON_ALPHABET,
        3000,
    )
    downloads = {f"{n}_{collected_at}.json": body for n, body in enumerate(bodies)}
    prepared_df = prepare_downloads(
        make_df(spark, "file_name string, body string", downloads.items())
    )
    rows = collect_sorted_tuples(prepared_df, "file_name", "content")
    assert len(rows) == len(downloads)
    for name, content in rows:
        trains = loaded(downloads[name], dict)
        assert (content is None) == (trains is None), downloads[name]
        if content:
            assert json.loads(content) == [
                trains[n] | {"train_id": n, "collected_at": collected_at}
                for n in sorted(trains)
            ]
