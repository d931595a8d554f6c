"""Feed schemas and key column definitions."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

RUN_KEY = ["train_id", "train_instance_date"]
STOP_KEY = [*RUN_KEY, "station_code"]
ROUTE_KEY = ["departing_location", "final_arrival_destination"]

STAR_TABLES = (
    "time_fact",
    "position_fact",
    "train_dim",
    "station_dim",
    "date_dim",
    "route_stop_dim",
)

# The value of an entry's ``eta`` once the train has reached that stop.
ETA_ARRIVED = "ARR"

FEED_STOP_TIMES_SCHEMA = (
    StructType().add("estimated", StringType()).add("scheduled", StringType())
)

FEED_ENTRY_SCHEMA = (
    StructType()
    .add("station", StringType())
    .add("code", StringType())
    .add("estimated", StringType())
    .add("scheduled", StringType())
    .add("eta", StringType())
    .add("diff", StringType())
    .add("diffMin", LongType())
    .add("departure", FEED_STOP_TIMES_SCHEMA)
    .add("arrival", FEED_STOP_TIMES_SCHEMA)
)

# A lake file record for one train and collection: the feed fields plus two added by the collector.
LAKE_RECORD_SCHEMA = (
    StructType()
    .add("train_id", StringType())
    .add("collected_at", StringType())
    .add("instance", StringType())
    .add("from", StringType())
    .add("to", StringType())
    .add("departed", BooleanType())
    .add("arrived", BooleanType())
    .add("lat", DoubleType())
    .add("lng", DoubleType())
    .add("speed", DoubleType())
    .add("direction", DoubleType())
    .add("times", ArrayType(FEED_ENTRY_SCHEMA))
)

# Maps feed field names to column names. A record with these renames applied is called a *snapshot*.
COLUMN_RENAMES = {"from": "from_loc", "to": "to_loc", "diffMin": "diff_min"}
