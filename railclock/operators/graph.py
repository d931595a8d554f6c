"""Graph algorithms implemented as iterative joins.

Each runs until its result is exact or provably within tolerance. Every iteration is checkpointed to shared
storage, so query plans stay small and losing an executor reruns only tasks of the current iteration. Each
checkpoint is deleted as soon as the next one is complete.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from railclock.operators.joins import null_safe_join
from railclock.sources.scratch import Scratch

_PAGE_RANK_STEPS_PER_PASS = 8


def find_roots(forest: DataFrame) -> DataFrame:
    """Find each ``node``'s ``root`` and ``depth`` by following ``parent`` pointers (null for a root).

    Pointer jumping doubles the distance covered in each iteration, so a chain of a million nodes takes twenty.
    """
    state = forest.selectExpr(
        "* EXCEPT (parent)",
        "coalesce(parent, node) AS root",
        "if(parent IS NULL, 0L, 1L) AS depth",
        "parent IS NULL AS done",
    )
    pointer_jump = {
        "root": col("ahead.root"),
        "depth": expr("depth + ahead.depth"),
        "done": col("ahead.done"),
    }
    with Scratch(forest.sparkSession, "roots") as scratch:
        state = scratch.store(state)
        while not state.filter("NOT done").isEmpty():
            ancestors = state.selectExpr(
                "node AS root", "struct(root, depth, done) AS ahead"
            )
            updated = (
                state.filter("NOT done")
                .join(ancestors, "root")
                .withColumns(pointer_jump)
                .drop("ahead")
            )
            state = scratch.advance(state, state.filter("done").unionByName(updated))
        return scratch.keep(state).drop("done")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with the minimum node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which never increase the edge count and converge in few iterations even on long chains.
    The minimum node of each component is omitted from the result.
    """

    def get_min_neighbours(edges: DataFrame) -> DataFrame:
        return edges.groupBy("high").agg(expr("min(low) AS least"))

    edges = (
        links.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    with Scratch(links.sparkSession, "components") as scratch:
        edges = scratch.store(edges.withColumn("moved", lit(True)))
        while not edges.filter("moved").isEmpty():
            large_star = null_safe_join(
                edges,
                get_min_neighbours(edges).withColumnRenamed("high", "low"),
                ["low"],
            ).selectExpr(
                "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
            )
            small_star = null_safe_join(
                large_star, get_min_neighbours(large_star), ["high"]
            ).selectExpr(
                "if(low = least, high, low) AS high",
                "least AS low",
                "moved OR low != least AS moved",
            )
            edges = scratch.advance(
                edges,
                small_star.groupBy("high", "low").agg(expr("bool_or(moved) AS moved")),
            )
        return scratch.keep(edges).selectExpr("high AS node", "low AS component")


def shortest_paths(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the minimum ``cost`` from any source ``node`` to each reachable node, and the fewest ``hops`` at that cost.

    The graph is given as paths: each ``line`` lists its nodes with their cumulative ``line_cost`` and ``line_hops``.
    Each iteration scans every line onward from the nodes that improved in the previous one, as in
    Delling et al.'s RAPTOR (2012), so it takes one iteration per transfer rather than one per edge.
    """
    line_window = (
        Window.partitionBy("line")
        .orderBy("line_hops")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    boarding_offset = expr(
        "if(improved, struct(cost - line_cost AS cost, hops - line_hops AS hops), NULL)"
    )
    with Scratch(lines.sparkSession, "paths") as scratch:
        best = scratch.store(
            sources.selectExpr("node", "0L AS cost", "0 AS hops", "true AS improved")
        )
        while not best.filter("improved").isEmpty():
            candidates = (
                lines.join(best.filter("improved"), "node", "left")
                .withColumn("boarded", F.min(boarding_offset).over(line_window))
                .filter("boarded IS NOT NULL")
                .selectExpr(
                    "node",
                    "boarded.cost + line_cost AS cost",
                    "boarded.hops + line_hops AS hops",
                )
                .withColumn("improved", lit(True))
            )
            current = best.withColumn("improved", lit(False))
            relaxed = (
                current.unionByName(candidates)
                .groupBy("node")
                .agg(expr("min(struct(cost, hops, improved)) AS least"))
            )
            best = scratch.advance(best, relaxed.select("node", "least.*"))
        return scratch.keep(best).drop("improved")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` to within a relative ``tolerance``.

    ``edges`` has ``source``, ``target`` and ``weight``. A dangling node (no outgoing edges) distributes its score
    evenly across all nodes, which only scales the solution of ``mass = 1 + damping * inflow``, so that simpler
    system is solved and then normalised to sum to 1. If an iteration increases no mass by more than ``t``, every
    mass is within a relative error ``t`` of its limit.
    """
    out_weights = edges.groupBy("source").agg(expr("sum(weight) AS total"))
    share_sql = f"{damping}D * weight / total AS share"
    shares = null_safe_join(edges, out_weights, ["source"]).selectExpr(
        "source AS node", "target", share_sql
    )
    aggregates = [
        expr("1 + sum(share * mass) AS mass"),
        expr("max(if(node = target, mass, NULL)) AS before"),
    ]
    with Scratch(nodes.sparkSession, "ranks") as scratch:
        # A zero-weight self-loop keeps every node in each iteration and carries its previous mass forward.
        transitions = scratch.store(
            shares.unionByName(
                nodes.selectExpr("node", "node AS target", "0D AS share")
            )
        )
        self_loops = transitions.filter("node = target AND share = 0")
        checkpoint = masses = scratch.store(
            self_loops.selectExpr("node", "1D AS mass", "0D AS before")
        )
        while not masses.filter(expr("mass - before") > tolerance).isEmpty():
            for _ in range(_PAGE_RANK_STEPS_PER_PASS):
                masses = (
                    transitions.join(masses, "node")
                    .groupBy(expr("target AS node"))
                    .agg(*aggregates)
                )
            checkpoint = masses = scratch.advance(checkpoint, masses)
        scratch.keep(masses)
    return masses.select(
        "node", (col("mass") / masses.selectExpr("sum(mass)").scalar()).alias("score")
    )
