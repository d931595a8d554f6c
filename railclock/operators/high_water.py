"""Track the high-water mark of a stored table: the latest timestamp it contains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from railclock.sources.table import Table

_METADATA_KEY = "high_water"


class HighWaterMark:
    """The high-water mark of a table at its current version.

    Writers commit the ``notes`` metadata along with their rows. It stores the latest timestamp per date partition,
    so computing the next mark reads only the partitions written since, regardless of the table's history.
    """

    def __init__(self, table: Table, time_column: str):
        self._table = table.pinned()
        self._time_column = time_column
        version = self._table.version()
        stored = version.notes.get(_METADATA_KEY, {"version": 0, "latest": {}})
        changed = self._table.changed_since(stored["version"])
        self._latest = {
            partition: micros
            for partition, micros in stored["latest"].items()
            if partition not in changed
        }
        if changed:
            self._latest |= self._latest_of(self._table.read(changed))
        self.micros: int | None = max(self._latest.values(), default=None)
        self.notes = {
            _METADATA_KEY: {"version": version.number, "latest": self._latest}
        }

    def advanced_by(self, new_rows: DataFrame) -> tuple[set[str], dict]:
        """Return the partitions of ``new_rows`` and the metadata for an append-only write of them, avoiding a rescan."""
        added = self._latest_of(new_rows)
        latest = self._latest | {
            name: max(micros, self._latest.get(name, micros))
            for name, micros in added.items()
        }
        return set(added), {
            _METADATA_KEY: {
                "version": self._table.version().number + 1,
                "latest": latest,
            }
        }

    def is_passed(self) -> str:
        """Return a SQL predicate matching rows strictly after the mark, or all rows if there is no mark."""
        return (
            "true"
            if self.micros is None
            else f"{self._time_column} > timestamp_micros({self.micros}L)"
        )

    def _latest_of(self, df: DataFrame) -> dict[str, int]:
        by_partition = df.filter(f"{self._time_column} IS NOT NULL").groupBy(
            self._table.partition_name()
        )
        return dict(by_partition.agg(F.max(unix_micros(self._time_column))).collect())
