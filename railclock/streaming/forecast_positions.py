"""A stream-stream join that tolerates unbounded lag between its inputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railclock.functions.times import utc_date
from railclock.operators.records import is_reached
from railclock.session import cached, run_concurrently
from railclock.sources.table import Load
from railclock.streaming.job import BatchHistory, StreamJob

_JOIN_KEYS = ["train_stop_record_id", "train_instance_id", "load_date", "collected_at"]
_FORECAST_COLUMNS = ["train_stop_id", "arrival_eta", "diff_min"]
_POSITION_COLUMNS = ["latitude", "longitude", "speed"]


def _join_forecasts_to_positions(
    forecasts_df: DataFrame, positions_df: DataFrame
) -> DataFrame:
    left_df = forecasts_df.filter("is_forecast").select(*_JOIN_KEYS, *_FORECAST_COLUMNS)
    return left_df.join(
        positions_df.filter("NOT is_forecast").select(*_JOIN_KEYS, *_POSITION_COLUMNS),
        _JOIN_KEYS,
    )


class ForecastPositionJoiner(StreamJob):
    """Join each arrival forecast in the time fact table to the train's position when the forecast was made.

    Each joined row is appended by the micro-batch in which the second of its two sides arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.halves = BatchHistory(self.table("halves", "collection_date"))
        self.pairs = self.table("pairs", "load_date")

    def prepare(
        self, time_fact_df: DataFrame, position_fact_df: DataFrame
    ) -> DataFrame:
        forecasts_df = time_fact_df.filter("arrival_eta IS NOT NULL").filter(
            ~is_reached()
        )
        positions_df = position_fact_df.withColumnRenamed(
            "collected_at_t", "collected_at"
        )
        combined_df = forecasts_df.selectExpr(
            *_JOIN_KEYS, *_FORECAST_COLUMNS, "true AS is_forecast"
        ).unionByName(
            positions_df.selectExpr(
                *_JOIN_KEYS, *_POSITION_COLUMNS, "false AS is_forecast"
            ),
            allowMissingColumns=True,
        )
        return combined_df.filter("collected_at IS NOT NULL").withColumn(
            "collection_date", utc_date("collected_at")
        )

    def process(self, batch_df: DataFrame, load: Load) -> None:
        with cached(batch_df):
            history_df = self.halves.before(
                load, self.halves.table.partitions_of(batch_df), batch_df
            )
            joined_df = _join_forecasts_to_positions(
                batch_df, history_df.unionByName(batch_df)
            ).unionByName(_join_forecasts_to_positions(history_df, batch_df))
            append_pairs = partial(self.pairs.append, joined_df, load)
            run_concurrently(
                self.spark, [append_pairs, partial(self.halves.add, batch_df, load)]
            )

    def result(self) -> DataFrame:
        id_columns = ["train_stop_record_id", "train_instance_id", "train_stop_id"]
        return self.pairs.read().select(
            *id_columns,
            "load_date",
            "collected_at",
            "arrival_eta",
            "diff_min",
            *_POSITION_COLUMNS
        )
