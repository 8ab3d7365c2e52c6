"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.functions.numbers import zero_if_null, total
from arenalake.operators.joins import null_safe_join
from arenalake.scratch import materialize, release

_CHECKPOINT_INTERVAL = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute each node's `score` from materialized (`node`, `out`) and (`src`, `dst`, `weight`) tables.

    `out` is the total weight of a node's outgoing edges. Scores are initialized uniformly, and dangling
    nodes distribute their score evenly over all nodes.

    The teleport and dangling mass is the same for every node, so it is stored once in a virtual null
    node, and a score is the node's own value plus the virtual node's. Each iteration is then one join
    and sum with no global aggregate, and several run in one job that shuffles the edges only once.
    """
    uniform_share = 1 / max(nodes.count(), 1)
    virtual_node = F.lit(None).cast(nodes.schema["node"].dataType)

    edge_transitions = null_safe_join(edges, nodes.toDF("src", "out"), ["src"]).select(
        "src", "dst", (damping * F.col("weight") / F.col("out")).alias("share")
    )
    teleport_probability = F.when(F.col("out") > 0, 1 - damping).otherwise(1.0)
    transitions = edge_transitions.union(
        nodes.select("node", virtual_node, teleport_probability * uniform_share)
    )
    virtual_transitions = (
        transitions.groupBy("dst")
        .agg(F.sum("share").alias("share"))
        .select(virtual_node, "dst", "share")
    )
    transitions = materialize(transitions.union(virtual_transitions))

    checkpoint = scores = nodes.select("node", F.lit(uniform_share))
    for iteration in range(1, iterations + 1):
        contributions = null_safe_join(
            transitions, scores.toDF("src", "value"), ["src"], "inner"
        )
        scores = contributions.groupBy("dst").agg(
            F.sum(F.col("share") * F.col("value")).alias("value")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
            release(checkpoint)
            checkpoint = scores

    scores = scores.toDF("node", "value")
    base_score = scores.filter(F.col("node").isNull()).agg(total("value")).scalar()
    return nodes.join(scores, "node", "left").select(
        "node", (zero_if_null("value") + base_score).alias("score")
    )
