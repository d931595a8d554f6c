"""Incremental updates of both delay marts from streaming records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railclock.operators.delays import (
    get_current_routes,
    get_last_arrivals,
    build_series_from_stops,
    with_routes,
)
from railclock.operators.dimension_use import DimensionUsageIndex
from railclock.operators.merge import upsert
from railclock.operators.records import get_valid_entries
from railclock.operators.stops import (
    combine_stop_states,
    number_stop_states,
    stop_states,
)
from railclock.schemas import ROUTE_KEY
from railclock.session import cached, run_concurrently
from railclock.sources.table import Load, Table
from railclock.streaming.job import StreamJob


class DelayMarts(StreamJob):
    """Update the marts after each batch to match ``stop_delay_series`` and ``final_stop_per_run`` over all records.

    Raw records are not retained. One small state row per stop is enough for a late record to renumber
    a run, replace a stop's arrival or change the delay that the next stop is compared with.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.states = self.table("stop_states", "train_instance_date")
        self.routes = self.table("routes")
        self.stop_series = self.table("stop_series", "train_instance_date")
        self.final_stops = self.table("final_stops", "train_instance_date")
        self._route_use = self.table("route_use")

    def process(self, batch_df: DataFrame, load: Load) -> None:
        upsert_routes = partial(
            upsert,
            self.routes,
            get_current_routes(batch_df),
            ["train_id"],
            ["seen_at"],
            load=load,
        )
        run_concurrently(
            self.spark, [partial(self._merge_states, batch_df, load), upsert_routes]
        )
        run_concurrently(
            self.spark,
            [
                partial(self._refresh_series, load),
                partial(self._refresh_final_stops, load),
            ],
        )

    def _merge_states(self, batch_df: DataFrame, load: Load) -> None:
        with cached(stop_states(get_valid_entries(batch_df))) as states_df:
            dates = self.states.partitions_of(states_df)
            merged_df = combine_stop_states(self.states.together_with(states_df, dates))
            self.states.replace(merged_df, dates, load)

    def _changed_dates(self, mart: Table) -> set[str]:
        return self.states.changed_since(mart.version().notes.get("source_version", 0))

    def _series(self, dates: set[str]) -> DataFrame:
        return build_series_from_stops(number_stop_states(self.states.read(dates)))

    def _store(self, mart: Table, df: DataFrame, dates: set[str], load: Load) -> None:
        mart.replace(
            df, dates, load, notes={"source_version": self.states.version().number}
        )

    def _refresh_series(self, load: Load) -> None:
        dates = self._changed_dates(self.stop_series)
        self._store(self.stop_series, self._series(dates), dates, load)

    def _refresh_final_stops(self, load: Load) -> None:
        mart = self.final_stops
        routes_df = self.routes.read().select("train_id", *ROUTE_KEY)
        dates = self._changed_dates(mart)
        usage_index = DimensionUsageIndex(self._route_use, mart, routes_df)
        dates |= usage_index.outdated_dates(mart.partitions() - dates)
        self._store(
            mart,
            with_routes(get_last_arrivals(self._series(dates)), routes_df),
            dates,
            load,
        )
        usage_index.update()

    def result(self) -> DataFrame:
        return self.stop_series.read()
