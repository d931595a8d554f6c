"""Storage locations and table layouts for the warehouse layers."""

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import SparkSession

from railclock.schemas import STAR_TABLES
from railclock.sources.table import READER_GRACE_PERIOD, Table

STOP_SERIES = "stop_series"
FINAL_STOPS = "final_stops"
MARTS = (STOP_SERIES, FINAL_STOPS)

_LAYER_TABLES = {"staging": STAR_TABLES, "core": STAR_TABLES, "marts": MARTS}
_DATE_PARTITIONED_TABLES = {"time_fact", "position_fact", *MARTS}


@dataclass(frozen=True)
class Warehouse:
    """The staging, core and marts folders, plus a control folder for quarantined rows and cycle state.

    If ``namespace`` is set, every refresh publishes the marts there. Replaced data is retained for ``reader_grace``.
    """

    spark: SparkSession
    staging_dir: str
    core_dir: str
    marts_dir: str
    control_dir: str
    namespace: str | None = None
    reader_grace: timedelta = READER_GRACE_PERIOD
    _open: dict[str, Table] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, **overrides: str | None
    ) -> "Warehouse":
        """Create a warehouse with its folders under ``root``, unless overridden by keyword, e.g. ``core="..."``."""
        return cls(
            spark,
            *(
                overrides.get(name) or f"{root}/{name}"
                for name in (*_LAYER_TABLES, "control")
            ),
        )

    def __post_init__(self):
        folders = [self.staging_dir, self.core_dir, self.marts_dir, self.control_dir]
        if len({folder.rstrip("/") for folder in folders}) < len(folders):
            raise ValueError("each layer of the warehouse needs a folder of its own")

    def staging(self, name: str) -> Table:
        """Return a staging table, which holds only the latest load."""
        return self._layer_table(self.staging_dir, name)

    def core(self, name: str) -> Table:
        """Return a core table, which holds the history of all loads."""
        return self._layer_table(self.core_dir, name)

    def pinned_core(self) -> dict[str, Table]:
        """Return all core tables pinned to their current versions, unaffected by later merges."""
        return {name: self.core(name).pinned() for name in STAR_TABLES}

    def marts(self, name: str) -> Table:
        """Return one of the two delay marts."""
        return self._layer_table(self.marts_dir, name)

    def dimension_use(self, mart: str) -> Table:
        """Return the index table of the dimension keys that a mart references on each date."""
        return self.control(f"dimension_use/{mart}")

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table of rejected rows or files, with the rejection reason."""
        return self.control(f"quarantine/{name}")

    def control(self, name: str) -> Table:
        """Return a control table, which holds internal warehouse metadata."""
        path = f"{self.control_dir}/{name}"
        return self._open.setdefault(path, Table(self.spark, path))

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return the tables of all three layers keyed by layer and name, including those not yet created."""
        return {
            (layer, name): getattr(self, layer)(name)
            for layer, names in _LAYER_TABLES.items()
            for name in names
        }

    def register_views(self) -> list[str]:
        """Register the current version of each existing table as the temp view ``<layer>_<table>``."""
        views = {
            "_".join(table_key): table
            for table_key, table in self.tables().items()
            if table.exists()
        }
        for view, table in views.items():
            table.read().createOrReplaceTempView(view)
        return list(views)

    def _layer_table(self, folder: str, name: str) -> Table:
        path = f"{folder}/{name}"
        layout = (
            ("train_instance_date", "train_instance_id")
            if name in _DATE_PARTITIONED_TABLES
            else ()
        )
        return self._open.setdefault(path, Table(self.spark, path, *layout))
