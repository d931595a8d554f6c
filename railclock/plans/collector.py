"""Convert feed downloads, keyed by train, into timestamped JSON array files in the lake."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from railclock.functions.expressions import let_sql
from railclock.functions.json_values import VARIANT_MAP_TYPE, parse_object_records_sql
from railclock.functions.times import collection_time
from railclock.session import run_concurrently
from railclock.sources.lake import LANDING_DIR, Lake
from railclock.sources.scratch import Scratch

_REJECTION_REASON_EXPR = """CASE
    WHEN NOT has_stamp THEN 'bad_stamp'
    WHEN array_contains(split(file_name, '/'), '..') THEN 'unsafe_name'
    WHEN trains IS NULL THEN 'not_a_json_object'
    WHEN exists(trains, train -> train.value IS NULL) THEN 'record_not_an_object'
END"""

# Keep records as maps of JSON values so that fields outside the declared schema are also written to the lake.
_TIMESTAMPED_RECORDS_EXPR = """transform(
    trains,
    train -> map_concat(
        map('train_id', cast(train.name AS variant), 'collected_at', cast(stamp AS variant)),
        map_filter(train.value, (name, value) -> name NOT IN ('train_id', 'collected_at'))
    )
)"""


def prepare_downloads(downloads: DataFrame) -> DataFrame:
    """Validate each ``file_name`` and ``body``, returning either the lake file's ``content`` or a rejection ``reason``.

    A download must be named ``...<yyyy-MM-dd_HH_mm>.json`` and contain one JSON object mapping train ids to
    records. The train id and the file name's timestamp are added to each record, overwriting any existing values.
    Output records are sorted by train id.
    """
    records_sql = parse_object_records_sql(downloads.sparkSession, "body")
    trains_sql = f"try_cast({records_sql} AS array<struct<name: string, value: {VARIANT_MAP_TYPE}>>)"
    result_sql = f"struct(reason, if(reason IS NULL, to_json({_TIMESTAMPED_RECORDS_EXPR}), NULL) AS content)"
    return (
        downloads.select(
            "file_name",
            "body",
            regexp_extract("file_name", r"(.{16})\.json\z", 1).alias("stamp"),
        )
        .withColumn("has_stamp", collection_time("stamp").isNotNull())
        .selectExpr(
            "file_name",
            f"inline(array({let_sql('trains', trains_sql, let_sql('reason', _REJECTION_REASON_EXPR, result_sql))}))",
        )
    )


def collect(downloads: DataFrame, lake: Lake) -> DataFrame:
    """Write one lake file per valid download, and return the rejected downloads with their ``reason``.

    Each file keeps its download's name, so collecting the same downloads again creates no additional files.
    """
    with Scratch(lake.spark, "downloads") as scratch:
        prepared = scratch.store(prepare_downloads(downloads))
        accepted = prepared.filter("reason IS NULL")
        files = accepted.selectExpr(
            f"concat('{LANDING_DIR}/', file_name) AS file_path", "content AS body"
        )
        rejected = prepared.filter("reason IS NOT NULL").select("file_name", "reason")
        _, rejected = run_concurrently(
            lake.spark, [partial(lake.put, files), partial(scratch.store, rejected)]
        )
        return scratch.keep(rejected)
