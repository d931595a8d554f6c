"""Find the date partitions of a mart that have stale dimension attributes, without scanning the mart."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_except, collect_set, explode, lit, split

from railclock.operators.merge import find_stale_rows
from railclock.sources.table import Table


class DimensionUsageIndex:
    """An index from each dimension key and its denormalised attributes to the mart ``dates`` that contain them.

    The index is the size of the dimension, whose first column must be its key. It records the mart version it
    covers, so if a job stops before ``update``, partitions written since then are read directly from the mart.
    """

    def __init__(self, index: Table, mart: Table, dimension: DataFrame):
        self._index = index
        self._mart = mart
        self._dimension = dimension

    def outdated_dates(self, candidate_dates: Collection[str]) -> set[str]:
        """Return the candidate dates with rows that differ from the dimension, including previously unmatched rows."""
        if not candidate_dates:
            return set()
        stale_dates = (
            find_stale_rows(self._uses(), self._dimension)
            .select(explode("dates"))
            .distinct()
        )
        return {date for (date,) in stale_dates.collect()}.intersection(candidate_dates)

    def update(self) -> None:
        """Reindex the mart partitions that changed since the last update."""
        if self._unseen_dates():
            usage = (
                self._uses()
                .withColumn("date", explode("dates"))
                .groupBy(*self._dimension.columns)
            )
            metadata = {"mart_version": self._mart.version().number}
            self._index.replace(
                usage.agg(collect_set("date").alias("dates")), notes=metadata
            )

    def _unseen_dates(self) -> set[str]:
        return self._mart.changed_since(
            self._index.version().notes.get("mart_version", 0)
        )

    def _uses(self) -> DataFrame:
        changed_dates = self._unseen_dates()
        dates = array(self._mart.partition_name()).alias("dates")
        new_usage = self._mart.read(changed_dates).select(
            *self._dimension.columns, dates
        )
        if not self._index.exists():
            return new_usage
        unchanged_dates = array_except(
            "dates", split(lit(" ".join(changed_dates)), " ")
        )
        return (
            self._index.read()
            .withColumn("dates", unchanged_dates)
            .unionByName(new_usage)
        )
