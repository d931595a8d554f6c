"""Parse raw data lake files into typed records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from railclock.functions.json_values import (
    parse_array_records_sql,
    strict_cast_sql,
    to_variant_schema,
)
from railclock.schemas import COLUMN_RENAMES, LAKE_RECORD_SCHEMA


def split_records(files: DataFrame, record_type: str) -> DataFrame:
    """Explode each file's ``body`` into one row per ``record``, with a 1-based ``record_position``.

    A file is corrupt unless it is one complete JSON array of objects. A corrupt file yields a single row
    at position 0 with a null record.
    """
    # Derive corruption from the exploded record, so filtering on it cannot make Spark parse the JSON twice.
    explode_sql = "posexplode(if(forall(document, r -> r IS NOT NULL), document, array(NULL))) AS (place, record)"
    document = expr(parse_array_records_sql(files.sparkSession, "body")).try_cast(
        f"array<{record_type}>"
    )
    passthrough_columns = [name for name in files.columns if name != "body"]
    return (
        files.withColumn("document", document)
        .selectExpr(*passthrough_columns, explode_sql)
        .selectExpr(
            *passthrough_columns,
            "if(record IS NULL, 0, place + 1) AS record_position",
            "record",
        )
    )


def parse_lake_files(files: DataFrame) -> DataFrame:
    """Parse files with the declared schema into one snapshot per record, or one ``corrupt`` row per corrupt file.

    A field that is missing or has the wrong JSON type becomes null; unknown fields are ignored.
    """
    records = split_records(files, to_variant_schema(LAKE_RECORD_SCHEMA).simpleString())
    typed_records = records.withColumn(
        "record", expr(strict_cast_sql("record", LAKE_RECORD_SCHEMA, COLUMN_RENAMES))
    )
    return typed_records.selectExpr(
        "* EXCEPT (record)", "record_position = 0 AS corrupt", "record.*"
    )


def get_landed_snapshots(parsed: DataFrame) -> DataFrame:
    """Return the non-corrupt records parsed from listed files, with ``file_path`` and ``landed_at``."""
    snapshots = parsed.filter("NOT corrupt").drop(
        "n_bytes", "record_position", "corrupt"
    )
    return snapshots.withColumnRenamed("modified_at", "landed_at")
