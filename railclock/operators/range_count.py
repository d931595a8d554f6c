"""Count the matches of a range join without materialising the joined pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from railclock.operators.joins import null_safe_join

_SECONDS_PER_MINUTE = 60


def count_in_range(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], length: int
) -> DataFrame:
    """For each distinct probe (``start``, ``bound``), count the events (``second``, ``value``) with the same key.

    ``n_in_range`` counts events with ``start <= second <= start + length``, and ``n_below`` the subset
    with ``value < bound``. Probes with no events in range are omitted.

    Events are pre-aggregated into one-minute and one-second buckets. A probe looks up the whole minutes in
    its range and the individual seconds at either end, so the work per probe is bounded even for hot
    keys. A running total ordered by value within each bucket then resolves all its lookups in one pass.
    """
    bucket_key = [*keys, "cell_start", "cell_width"]
    bucket_widths = explode(lit([1, _SECONDS_PER_MINUTE]))
    value_counts = (
        events.withColumn("cell_width", bucket_widths)
        .withColumn("cell_start", expr("second - pmod(second, cell_width)"))
        .groupBy(*bucket_key, "value")
        .agg(expr("count(*) AS n_events"))
    )
    buckets = value_counts.groupBy(*bucket_key).agg(
        expr("sum(n_events) AS cell_events")
    )

    # Binning into blocks turns the range join into an equi-join. A range's whole minutes span at most two blocks
    # of its own length, and its individual seconds fall in its first and last minute.
    block_length = f"if(cell_width = 1, {_SECONDS_PER_MINUTE}, {length + 1})"
    blocks = f"array_distinct(array(floor(start / {block_length}), floor((start + {length}) / {block_length})))"
    expanded_probes = (
        probes.select(*keys, "start", "bound")
        .distinct()
        .withColumn("cell_width", bucket_widths)
    )
    expanded_probes = expanded_probes.selectExpr("*", f"explode({blocks}) AS block")
    buckets = buckets.selectExpr("*", f"floor(cell_start / {block_length}) AS block")
    minute_start = expr(f"cell_start - pmod(cell_start, {_SECONDS_PER_MINUTE})")
    minute_in_range = minute_start.between(
        col("start"), col("start") + length + 1 - _SECONDS_PER_MINUTE
    )
    second_in_range = col("cell_start").between(col("start"), col("start") + length)
    lookups = (
        null_safe_join(
            expanded_probes, buckets, [*keys, "cell_width", "block"], "inner"
        )
        .filter(
            when(col("cell_width") == _SECONDS_PER_MINUTE, minute_in_range).otherwise(
                second_in_range & ~minute_in_range
            )
        )
        .selectExpr(
            *bucket_key, "bound AS value", "0L AS n_events", "start", "cell_events"
        )
    )

    # Lookup rows have n_events = 0, so they sort first on ties and count only strictly smaller values.
    value_window = (
        Window.partitionBy(*bucket_key)
        .orderBy("value", "n_events")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookups.unionByName(value_counts, allowMissingColumns=True)
        .withColumn("below", F.sum("n_events").over(value_window))
        .filter("start IS NOT NULL")
        .groupBy(*keys, "start", col("value").alias("bound"))
        .agg(expr("sum(cell_events) AS n_in_range"), expr("sum(below) AS n_below"))
    )
