"""Weighted PageRank over a directed edge list with ``src``, ``dst`` and ``weight`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when

from lakeprep.operators.joins import join_null_safe
from lakeprep.storage import checkpoint, stage

_STEPS_PER_CHECKPOINT = 7


class ConvergenceError(RuntimeError):
    """Raised when an algorithm does not converge within its iteration limit."""


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_steps: int = 500,
) -> DataFrame:
    """Return each non-null ``node`` with its ``weight_out``, ``weight_in`` and ``score``.

    With probability ``damping``, the random walk follows an edge in proportion to its positive
    weight. Otherwise, and always from a dangling node, it teleports to a random node. Scores sum
    to 1.

    Each power iteration is a join and a sum, with a checkpoint every few iterations. Raises
    :class:`ConvergenceError` if the scores do not converge to ``tolerance`` within ``max_steps``.
    """
    edges = stage(edges, "edges")
    nodes = stage(_node_weights(edges), "nodes")
    n_nodes = max(nodes.count(), 1)
    transitions = stage(_build_transitions(edges, nodes, n_nodes, damping), "moves")
    scores = nodes.select("node", lit(1 / n_nodes).alias("share"))
    for _ in range(max_steps // _STEPS_PER_CHECKPOINT):
        prev_scores = scores
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = _propagate_scores(scores, transitions)
        scores = checkpoint(scores)
        if _l1_distance(prev_scores, scores) < tolerance:
            scored_nodes = nodes.join(scores, "node")
            normalized_score = col("share") / scored_nodes.agg(F.sum("share")).scalar()
            return scored_nodes.withColumn("score", normalized_score).drop("share")
    raise ConvergenceError(
        f"PageRank did not converge to {tolerance} in {max_steps} steps"
    )


def _node_weights(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        "weight", posexplode(array("src", "dst")).alias("end", "node")
    )
    return endpoints.groupBy("node").agg(
        F.sum(when(col("end") == 0, col("weight")).otherwise(0)).alias("weight_out"),
        F.sum(when(col("end") == 1, col("weight")).otherwise(0)).alias("weight_in"),
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, n_nodes: int, damping: float
) -> DataFrame:
    """Return the transition probability (``chance``) from each ``node`` to ``dst``.

    Teleports go through a virtual null node, which needs two transitions per node instead of one
    per pair. Its self-loop, with probability ``1 - damping``, keeps the walk aperiodic.
    """
    node, virtual_node = col("node"), lit(None)
    out_edges = edges.withColumnRenamed("src", "node").join(nodes, "node")
    normalized_weight = col("weight") / col("weight_out")
    teleport_prob = when(col("weight_out") > 0, 1 - damping).otherwise(1.0)
    return (
        out_edges.select(node, "dst", (damping * normalized_weight).alias("chance"))
        .union(nodes.select(node, virtual_node, teleport_prob))
        .union(nodes.select(virtual_node, node, lit(damping / n_nodes)))
        .union(
            edges.sparkSession.range(1, numPartitions=1).select(
                virtual_node, virtual_node, lit(1 - damping)
            )
        )
    )


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    contributions = join_null_safe(scores, transitions, ["node"]).groupBy(
        col("dst").alias("node")
    )
    return contributions.agg(F.sum(col("share") * col("chance")).alias("share"))


def _l1_distance(prev_scores: DataFrame, scores: DataFrame) -> float:
    signed_scores = scores.union(prev_scores.withColumn("share", -col("share")))
    deltas = signed_scores.groupBy("node").agg(F.abs(F.sum("share")).alias("change"))
    return deltas.agg(F.sum("change")).first()[0] or 0.0
