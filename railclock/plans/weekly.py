"""The scheduled job that loads landed files through staging and core into both marts.

A *cycle* is one run of the job, identified by its start time to the minute. It first persists its list of input
files, then writes a completion marker after each stage. Every stage is idempotent, so after a failure either a
retry or the next cycle resumes using only the persisted state.
"""

import logging
from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import next_day

from railclock.functions.times import utc_date
from railclock.plans.archive import archive_consumed
from railclock.plans.history import merge_star
from railclock.plans.marts import refresh_marts
from railclock.plans.reconciliation import write_receipts
from railclock.plans.staging import is_load_fully_staged, read_files, write_staging
from railclock.plans.storage import reclaim_storage
from railclock.plans.warehouse import Warehouse
from railclock.schemas import STAR_TABLES
from railclock.session import run_concurrently
from railclock.sources.folder import Folder
from railclock.sources.lake import Lake
from railclock.sources.scratch import temporary_results
from railclock.sources.table import Load

log = logging.getLogger(__name__)

# Maps each stage to the upstream stage that must finish first.
STAGE_DEPENDENCIES = {
    "staging": None,
    "archive": "staging",
    "core": "staging",
    "marts": "core",
}

_CYCLE_NAME_FORMAT = "%Y-%m-%d_%H_%M"


def next_cycle_date(timestamp: Column | str) -> Column:
    """Return the date of the first weekly cycle (Sundays at 00:00 UTC) strictly after ``timestamp``."""
    return next_day(utc_date(timestamp), "Sunday")


def _get_cycles_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.control_dir}/cycles")


def get_latest_cycle_start(warehouse: Warehouse) -> datetime | None:
    """Return the start time of the latest cycle, finished or not, or ``None`` if no cycle has started."""
    cycle_names = [
        name for name in _get_cycles_folder(warehouse).names() if name[0].isdigit()
    ]
    return (
        datetime.strptime(max(cycle_names), _CYCLE_NAME_FORMAT) if cycle_names else None
    )


class Cycle:
    """One run of the job and its persisted progress. A ``start`` date without a time is treated as midnight."""

    def __init__(
        self,
        lake: Lake,
        warehouse: Warehouse,
        start: date | datetime,
        accept_late: bool = False,
    ):
        self.lake = lake
        self.warehouse = warehouse
        self.name = start.strftime(_CYCLE_NAME_FORMAT)
        self.accept_late = accept_late
        self._load = Load.at("cycle", start)
        self._cycles = _get_cycles_folder(warehouse)
        self._files = warehouse.control(f"cycles/{self.name}/files")

    def finished_stages(self) -> list[str]:
        """Return the stages that have a completion marker."""
        markers = self._cycles.names(self.name)
        return [stage for stage in STAGE_DEPENDENCIES if f"{stage}.done" in markers]

    def consumed_files(self) -> DataFrame:
        """Return the input file listing persisted when the cycle started."""
        return self._files.read()

    def run(self, stages: Collection[str] = tuple(STAGE_DEPENDENCIES)) -> None:
        """Run the given stages, skipping finished ones. An unfinished earlier cycle is completed first."""
        if unknown := set(stages) - STAGE_DEPENDENCIES.keys():
            raise ValueError(
                f"unknown stages {sorted(unknown)}; choose from {list(STAGE_DEPENDENCIES)}"
            )
        self._finish_previous()
        actions = {
            "staging": self._stage,
            "archive": self._archive,
            "core": self.merge_core,
            "marts": self._marts,
        }
        finished = self.finished_stages()
        for stage, dependency in STAGE_DEPENDENCIES.items():
            if stage in stages and stage not in finished:
                if dependency and dependency not in finished:
                    raise ValueError(
                        f"cycle {self.name} cannot run {stage} before {dependency}"
                    )
                actions[stage]()
                self._cycles.publish(f"{self.name}/{stage}.done", "")
                finished.append(stage)
                log.info("Cycle %s finished %s", self.name, stage)

    def merge_core(self, tables: Collection[str] = STAR_TABLES) -> None:
        """Merge this cycle's staged data into some or all core tables."""
        if not is_load_fully_staged(self.warehouse, self._load):
            raise ValueError(f"the staging tables are not those of cycle {self.name}")
        merge_star(self.warehouse, self._load, tables, self.accept_late)

    def _finish_previous(self) -> None:
        start = get_latest_cycle_start(self.warehouse)
        if start is None or self._cycles.exists(self.name):
            return
        latest = Cycle(self.lake, self.warehouse, start, self.accept_late)
        if latest.name > self.name:
            raise ValueError(
                f"cycle {self.name} cannot begin after cycle {latest.name}"
            )
        latest.run()

    def _stage(self) -> None:
        if not self._files.exists():
            self._files.replace(self.lake.scan_landed())
        spark = self.warehouse.spark
        listing = self.consumed_files()
        with temporary_results(spark, "staging"):
            parsed = read_files(self.lake, listing)
            write_cycle_receipts = partial(
                write_receipts,
                self.warehouse,
                listing,
                parsed,
                self._load,
                self.accept_late,
            )
            run_concurrently(
                spark,
                [
                    partial(write_staging, parsed, self.warehouse, self._load),
                    write_cycle_receipts,
                ],
            )

    def _archive(self) -> None:
        archive_consumed(self.lake, self.consumed_files())

    def _marts(self) -> None:
        refresh_marts(self.warehouse)
        reclaim_storage(self.warehouse)
