"""Graph analytics and delay propagation on the rail network derived from train runs.

``stops`` is the output of ``build_run_stops``. It is read more than once, so callers should materialize it first.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, struct

from railclock.analytics.journeys import get_run_stop_patterns
from railclock.functions.delays import LATE_THRESHOLD_MINUTES
from railclock.functions.times import seconds_between
from railclock.operators import graph
from railclock.operators.joins import null_safe_join
from railclock.operators.sequences import get_distinct_timestamps, assign_sequence_ids
from railclock.schemas import RUN_KEY
from railclock.sources.scratch import materialize


def _build_edges(stops: DataFrame) -> DataFrame:
    """Build an edge from each stop (``source``) to the run's next (``target``), with scheduled travel ``seconds``."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("stop_number")
    return stops.select(
        lag("station_code").over(run_window).alias("source"),
        col("station_code").alias("target"),
        seconds_between(
            lag("departure_scheduled").over(run_window), "arrival_scheduled"
        ).alias("seconds"),
    ).filter("source IS NOT NULL")


def _count_station_calls(stops: DataFrame) -> DataFrame:
    return stops.groupBy(expr("station_code AS node")).agg(expr("count(*) AS n_calls"))


def components(stops: DataFrame) -> DataFrame:
    """Label each station with its connected component's lowest station code and size."""
    # A run connects all its stations, so linking each to the run's lowest code yields the same components faster.
    min_code = F.min("station_code").over(Window.partitionBy(*RUN_KEY))
    labels = graph.connected_components(
        stops.select(col("station_code").alias("a"), min_code.alias("b"))
    )
    members = _count_station_calls(stops).join(labels, "node", "left")
    members = members.selectExpr(
        "node AS station_code", "coalesce(component, node) AS component_code"
    )
    non_root_counts = labels.groupBy(expr("component AS component_code")).agg(
        expr("count(*) AS n_others")
    )
    members_with_counts = null_safe_join(members, non_root_counts, ["component_code"])
    return members_with_counts.selectExpr(
        *members.columns, "1 + coalesce(n_others, 0) AS n_stations"
    )


def _build_weighted_paths(stops: DataFrame) -> DataFrame:
    """Weight distinct stop sequences by each edge's minimum positive travel time, splitting at edges with none."""
    edge_weights = (
        _build_edges(stops)
        .filter("seconds > 0")
        .groupBy("source", "target")
        .agg(expr("min(seconds) AS seconds"))
    )
    pattern_edges = (
        get_run_stop_patterns(stops)
        .groupBy("codes")
        .agg(F.min(struct(*RUN_KEY)).alias("pattern"))
        .selectExpr("*", "posexplode(codes) AS (line_hops, target)")
        .selectExpr(
            "pattern", "line_hops", "get(codes, line_hops - 1) AS source", "target"
        )
    )
    weighted_edges = null_safe_join(pattern_edges, edge_weights, ["source", "target"])
    subpaths = assign_sequence_ids(
        weighted_edges, ["pattern"], "line_hops", continues=expr("seconds IS NOT NULL")
    )
    elapsed = F.sum(expr("coalesce(seconds, 0)")).over(
        Window.partitionBy("pattern").orderBy("line_hops")
    )
    return subpaths.withColumn("line_cost", elapsed).selectExpr(
        "struct(pattern, stretch) AS line", "target AS node", "line_cost", "line_hops"
    )


def compute_fastest_ride_times(stops: DataFrame) -> DataFrame:
    """Compute the shortest scheduled travel time from the busiest station to each reachable one, excluding waits."""
    busiest_station = (
        _count_station_calls(stops).orderBy(desc("n_calls"), "node").limit(1)
    )
    path_costs = graph.shortest_paths(
        materialize(_build_weighted_paths(stops), "lines"), busiest_station
    )
    return path_costs.selectExpr(
        "node AS station_code", "cost AS ride_seconds", "hops AS n_rides"
    )


def compute_station_importance(stops: DataFrame) -> DataFrame:
    """Compute each station's PageRank, with edges weighted by the number of trips."""
    nodes = _count_station_calls(stops)
    weighted_edges = (
        _build_edges(stops).groupBy("source", "target").agg(expr("count(*) AS weight"))
    )
    return nodes.join(graph.page_rank(nodes, weighted_edges), "node").withColumnRenamed(
        "node", "station_code"
    )


def knock_on_chains(
    series: DataFrame,
    late_minutes: float = LATE_THRESHOLD_MINUTES,
    reach_minutes: int = 30,
) -> DataFrame:
    """Trace each late arrival back to the root arrival where its delay originated.

    A late arrival is attributed to its run's previous stop if that arrival was also late and occurred earlier.
    Otherwise, it is attributed to the most recent late arrival at the same station in the preceding ``reach_minutes``.
    """
    arrivals = series.selectExpr(
        "*",
        "struct(train_id, train_instance_date, station_code) AS node",
        "unix_seconds(arrival_eta) AS second",
    )
    run_window = Window.partitionBy(*RUN_KEY).orderBy("stop_number")
    prev_stop = lag(struct("node", "second", "delay_minutes")).over(run_window)
    is_late = f"delay_minutes > {late_minutes}"
    late_times = get_distinct_timestamps(
        arrivals.filter(is_late), ["station_code"], "second", "node"
    )
    parent = f"""CASE
        WHEN stop_before.{is_late} AND stop_before.second < second THEN stop_before.node
        WHEN second - previous.second <= {reach_minutes * 60} THEN previous.leader
    END AS parent"""
    late_arrivals = null_safe_join(
        arrivals.withColumn("stop_before", prev_stop).filter(is_late),
        late_times,
        ["station_code", "second"],
    )
    return graph.find_roots(
        late_arrivals.selectExpr("node", "delay_minutes", parent)
    ).selectExpr(
        "node.*",
        "delay_minutes",
        "root.train_id AS root_train_id",
        "root.train_instance_date AS root_date",
        "root.station_code AS root_station_code",
        "depth AS chain_depth",
    )
