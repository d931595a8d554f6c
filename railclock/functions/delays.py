"""Aggregate expressions for delays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, rint

# An arrival is classified as late only when its delay exceeds this many minutes.
LATE_THRESHOLD_MINUTES = 5


def to_whole_seconds(minutes: Column | str) -> Column:
    """Convert a delay from minutes to whole seconds, its original precision, so that sums are exact."""
    return rint((col(minutes) if isinstance(minutes, str) else minutes) * 60)


def mean_minutes(minutes: Column | str) -> Column:
    """Return the mean delay in minutes. Summing whole seconds keeps ties exact regardless of row order."""
    return avg(to_whole_seconds(minutes)) / 60


def total_minutes(minutes: Column | str) -> Column:
    """Return the total delay in minutes, summed as whole seconds."""
    return F.sum(to_whole_seconds(minutes)) / 60


def share(condition: Column) -> Column:
    """Return the fraction of rows that satisfy a condition, ignoring rows where it is null."""
    return avg(condition.cast("int"))
