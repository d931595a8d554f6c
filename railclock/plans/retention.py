"""Apply retention by dropping old service date partitions from a table."""

from datetime import date, timedelta

from railclock.sources.table import READER_GRACE_PERIOD, NULL_PARTITION, Table


def expire_partitions(
    table: Table,
    retention_days: int | None = None,
    grace: timedelta = READER_GRACE_PERIOD,
) -> list[date]:
    """Drop partitions at least ``retention_days`` older than the table's latest partition, and return their dates.

    Nothing expires by default, and the null partition never expires. Remaining files are not rewritten. Expired
    folders are reclaimed like any other replaced data, after the ``grace`` period for active readers.
    """
    if retention_days is None:
        return []
    if retention_days < 1:
        raise ValueError("retention must be at least one day")
    partition_dates = sorted(
        date.fromisoformat(name) for name in table.partitions() - {NULL_PARTITION}
    )
    expired = [
        day
        for day in partition_dates
        if (partition_dates[-1] - day).days >= retention_days
    ]
    table.drop_partitions({day.isoformat() for day in expired})
    table.reclaim(grace)
    return expired
