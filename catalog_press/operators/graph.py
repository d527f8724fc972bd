"""Graph algorithms over a DataFrame of edges from ``src`` to ``dst``.

Each algorithm checkpoints its state to the shared work directory. This keeps query plans short and
limits recomputation after an executor failure to the current pass.
"""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit, zeroifnull

from catalog_press.operators.skew import HotKeys, Lookup
from catalog_press.sources.frames import union_all
from catalog_press.sources.workspace import store

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its connected ``component``, ignoring edge direction.

    A component is identified by one of its nodes. Each pass contracts every node into the node with the
    lowest hash among itself and its neighbours. Reseeding the hash on each pass shrinks any graph, even a
    long chain, by a constant factor on average (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    mappings: list[Lookup] = []
    remaining = store(_to_undirected_edges(edges))
    while remaining.count:
        endpoints = remaining.rows.selectExpr(
            "explode(array(src, dst)) AS node", "src", "dst"
        )
        src_hash, dst_hash = (
            f"xxhash64({len(mappings)}, {side})" for side in ("src", "dst")
        )
        min_hash_node_sql = f"min_by(if({src_hash} < {dst_hash}, src, dst), least({src_hash}, {dst_hash})) AS merged"
        mapping = Lookup(
            endpoints.groupBy("node").agg(expr(min_hash_node_sql)), ["node"]
        )
        mappings.append(mapping)
        contracted = _relabel(_relabel(remaining.rows, "src", mapping), "dst", mapping)
        previous = remaining
        remaining = store(_to_undirected_edges(contracted))
        previous.release()

    if not mappings:
        return remaining.rows.selectExpr("src AS node", "dst AS component")
    labels = mappings[0].rows.withColumnRenamed("merged", "component")
    for mapping in mappings[1:]:
        labels = _relabel(labels, "component", mapping)
    return labels.select("node", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to each distinct ``node``, running exactly the given number of iterations.

    Edges must be distinct. Scores start uniform, and dangling nodes distribute theirs evenly across all nodes.

    Each iteration propagates scores along the edges and then adds the same base score to every node. A
    node's score is therefore a weighted sum of its incoming flow over paths of each length, with weights
    derived from the flow totals. As a result, the loop needs neither a global sum nor a join with the
    nodes; it only propagates an increasingly sparse flow along the edges.
    """
    nodes = store(nodes)
    hot_sources = HotKeys.find(edges, ["src"])
    edge_weights = edges.groupBy("src").agg((damping / count("*")).alias("share"))
    weighted_edges = store(hot_sources.join(edges, edge_weights)).rows

    totals = [float(nodes.count)]
    checkpointed_flows = []
    flow = nodes.rows.selectExpr("node", "1D AS flow")
    for path_lengths in batched(range(1, iterations + 1), _CHECKPOINT_INTERVAL):
        batch_flows = []
        for length in path_lengths:
            messages = hot_sources.join(
                weighted_edges.filter("dst IS NOT NULL"),
                flow.selectExpr("node AS src", "flow"),
            )
            flow = messages.groupBy(col("dst").alias("node")).agg(
                expr("sum(flow * share) AS flow")
            )
            batch_flows.append(flow.withColumn("length", lit(length)))
        sum_exprs = {
            f"total_{length}": expr(f"sum(if(length = {length}, flow, 0))")
            for length in path_lengths
        }
        checkpoint = store(union_all(batch_flows), **sum_exprs)
        totals += [checkpoint.measures[name] or 0.0 for name in sum_exprs]
        checkpointed_flows.append(checkpoint.rows)
        flow = checkpoint.rows.filter(col("length") == path_lengths[-1])

    weights = _path_weights(totals)
    incoming_score = F.sum(col("flow") * get(lit(weights), "length")).alias("received")
    scored = nodes.rows.join(
        union_all(checkpointed_flows).groupBy("node").agg(incoming_score),
        "node",
        "left",
    )
    return scored.withColumn("score", zeroifnull("received") + weights[0]).drop(
        "received"
    )


def nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest ``target`` and its distance in ``hops`` for each ``node`` that can reach a target.

    Targets must be distinct. Ties are broken by the smallest target, and a target is 0 hops from itself.
    The search is breadth-first, and each pass writes only newly visited nodes.
    """
    hot_destinations = HotKeys.find(edges, ["dst"])
    frontiers = [store(targets.selectExpr("node", "0 AS hops", "node AS target"))]
    while True:
        frontier = frontiers[-1].rows
        visited = edges.sparkSession.read.schema(frontier.schema).parquet(
            *(level.folder.path for level in frontiers)
        )
        if not frontiers[-1].count:
            return visited
        incoming_edges = hot_destinations.join(
            edges, frontier.withColumnRenamed("node", "dst")
        )
        nearest = incoming_edges.groupBy(col("src").alias("node")).agg(
            F.min("target").alias("target")
        )
        unvisited = nearest.join(visited.select("node"), "node", "left_anti")
        frontiers.append(
            store(unvisited.select("node", lit(len(frontiers)).alias("hops"), "target"))
        )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _relabel(df: DataFrame, node_col: str, mapping: Lookup) -> DataFrame:
    return (
        mapping.join(df, "left", on=[node_col])
        .withColumn(node_col, coalesce("merged", node_col))
        .drop("merged")
    )


def _path_weights(totals: list[float]) -> list[float]:
    """Compute the weight of each path length k, which is the base score added k iterations before the end.

    Each iteration's base score is chosen so that all scores sum to 1.
    """
    node_count = totals[0] or 1.0
    flow_totals = totals[1:]
    weights: list[float] = []
    for _ in totals:
        propagated_score = sum(
            weight * total for weight, total in zip(weights, flow_totals)
        )
        weights.insert(0, (1 - propagated_score) / node_count)
    return weights
