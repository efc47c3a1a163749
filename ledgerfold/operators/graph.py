"""Connected components and shortest paths, implemented as iterative joins that run until convergence.

Each iteration is materialized to shared scratch storage, which truncates lineage and limits the cost of a
lost executor to one iteration. Neighbours are always aggregated, never collected into lists, so a
high-degree node does not overload a task.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from ledgerfold.operators.combine import join_dimension
from ledgerfold.scratch import create_temp_folder, materialize
from ledgerfold.sources.buckets import Buckets

# Maximum number of BFS iteration results to read separately before compacting them into one table.
_PASSES_PER_MERGE = 8

_EDGES_PER_LANE = 200_000


def _materialize_iteration(
    rows: DataFrame, continue_condition: str
) -> tuple[DataFrame, bool]:
    """Materialize an iteration and observe, in the same job, whether any row matches the SQL condition."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, expr(f"count_if({continue_condition}) AS open")),
        "graph-pass",
    )
    return materialized_df, observation.get["open"] > 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`source`, `target`) with the smallest node in its `component`.

    Uses the large-star/small-star algorithm from Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Each iteration roughly halves the length of a chain, and the edge count never grows.
    Nodes that only have self-loops are excluded.
    """
    parent_edges = materialize(
        edges.filter("source != target")
        .selectExpr(
            "greatest(source, target) AS node", "least(source, target) AS parent"
        )
        .distinct(),
        "graph-links",
    )
    changed = True
    while changed:
        iteration_df, changed = _materialize_iteration(
            _small_star(_large_star(parent_edges)), "moved"
        )
        parent_edges = iteration_df.drop("moved")
    roots = parent_edges.selectExpr("parent AS node", "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its parent to that parent's smallest parent, if it has one."""
    grandparents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    return join_dimension(edges, grandparents, "parent", "left").selectExpr(
        "node",
        "coalesce(grandparent, parent) AS parent",
        "grandparent IS NOT NULL AS moved",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach its other parents to that parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    return (
        join_dimension(edges, min_parents, "node")
        .selectExpr(
            "if(parent = smallest, node, parent) AS node",
            "smallest AS parent",
            "moved OR parent != smallest AS moved",
        )
        .groupBy("node", "parent")
        .agg(F.max("moved").alias("moved"))
    )


def shortest_paths(
    edges: DataFrame, starts: DataFrame, hops_per_iteration: int = 6
) -> DataFrame:
    """Run a breadth-first search over the directed edges (`source`, `target`) from `starts` (`node`, `origin`).

    Returns each reachable `node` with its minimum `hops` (0 for a start node) and the smallest `origin`
    among the start nodes at that distance. Search depth is unlimited.

    Edges are bucketed by source, so each hop shuffles only the newly visited nodes. Whenever half of
    the edges have been traversed, they are rewritten without those that lead to visited nodes.
    """
    edge_store = _Links(edges.select("source", "target").dropna().distinct())
    start_nodes = starts.groupBy("node").agg(
        lit(0).alias("hops"), F.min("origin").alias("origin")
    )
    iteration_df = materialize(edge_store.with_fan_out(start_nodes), "graph-pass")
    depth = 0
    visited_dfs = [iteration_df]
    while True:
        discovered_df = iteration_df.filter(f"hops = {depth}")
        for hop in range(depth, depth + hops_per_iteration):
            discovered_df = edge_store.one_hop_further(discovered_df, hop)
        # A path through a node from an earlier iteration is never the shortest path to a new node,
        # so the anti join can be deferred until after the last hop.
        discovered_df = discovered_df.join(
            reduce(DataFrame.union, visited_dfs).select("node"), "node", "left_anti"
        )
        depth = depth + hops_per_iteration
        observation = Observation()
        frontier_size = count_if(col("hops") == depth)
        traversed_count = coalesce(F.sum("fan_out"), lit(0))
        iteration_df = materialize(
            discovered_df.observe(
                observation,
                frontier_size.alias("frontier"),
                traversed_count.alias("spent"),
            ),
            "graph-pass",
        )
        visited_dfs.append(iteration_df)
        if not observation.get["frontier"]:
            return reduce(DataFrame.union, visited_dfs).drop("fan_out")
        if len(visited_dfs) > _PASSES_PER_MERGE:
            visited_dfs = [
                materialize(reduce(DataFrame.union, visited_dfs), "graph-reached")
            ]
        edge_store = edge_store.spending(
            observation.get["spent"], reduce(DataFrame.union, visited_dfs)
        )


def _lanes() -> str:
    return f"coalesce(ceil(fan_out / {_EDGES_PER_LANE}), 0)"


class _Links:
    """Bucketed edge storage. Edges of high-degree nodes are salted by `lane` to avoid bucket skew."""

    def __init__(self, edges: DataFrame):
        edges = materialize(edges, "graph-edges")
        self._fan_outs = materialize(
            edges.groupBy("source").count().toDF("node", "fan_out"), "graph-fan-outs"
        )
        self._count, self._spent = edges.count(), 0
        self._buckets = Buckets.sized(["node", "lane"], self._count)

        salted_edges = join_dimension(
            edges.toDF("node", "target"), self._fan_outs, "node"
        ).selectExpr("node", f"pmod(xxhash64(target), {_lanes()}) AS lane", "target")
        salted_edges = join_dimension(
            salted_edges,
            self._fan_outs.toDF("target", "target_fan_out"),
            "target",
            "left",
        )
        folder = create_temp_folder(edges.sparkSession, "graph-links")
        self._buckets.write(salted_edges, folder)
        self._scan = self._buckets.read(edges.sparkSession, folder, salted_edges.schema)

    def with_fan_out(self, nodes: DataFrame) -> DataFrame:
        return nodes.join(self._fan_outs, "node", "left")

    def one_hop_further(self, discovered_df: DataFrame, hop: int) -> DataFrame:
        """Add the out-neighbours of the nodes at depth `hop`.

        `discovered_df` is referenced only once, so the query plan grows linearly when calls are chained.
        """
        # Salt value -1 matches no edges. It preserves every node discovered so far through the join.
        salt_expr = (
            f"explode(sequence(-1L, if(hops = {hop}, {_lanes()}, 0) - 1)) AS lane"
        )
        joined_df = self._buckets.join(
            self._scan, discovered_df.selectExpr("*", salt_expr), "right"
        )
        return (
            joined_df.filter("lane < 0 OR target IS NOT NULL")
            .selectExpr(
                "if(lane < 0, node, target) AS node",
                "if(lane < 0, hops, hops + 1) AS hops",
                "origin",
                "if(lane < 0, fan_out, target_fan_out) AS fan_out",
            )
            .groupBy("node")
            .agg(expr("min(struct(hops, origin, fan_out)) AS nearest"))
            .select("node", "nearest.*")
        )

    def spending(self, edges: int, visited_df: DataFrame) -> "_Links":
        """Add `edges` to the traversed count, and prune edges into visited nodes once it reaches the threshold.

        The threshold is half of the stored edge count or half of `_EDGES_PER_LANE`, whichever is larger.
        """
        self._spent += edges
        if 2 * self._spent < max(self._count, _EDGES_PER_LANE):
            return self
        visited_targets = visited_df.selectExpr("node AS target")
        return _Links(
            join_dimension(
                self._scan.selectExpr("node AS source", "target"),
                visited_targets,
                "target",
                "left_anti",
            )
        )
