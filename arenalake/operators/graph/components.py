"""Connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.operators.joins import null_safe_join
from arenalake.scratch import materialize_with_metrics, release


def component_roots(links: DataFrame) -> DataFrame:
    """Map each `node` in undirected (`a`, `b`) links to its component's minimum node, `root`.

    The root itself has no row. Edges are reconnected to smaller nodes until each component is a star
    (large-star and small-star, Kiveris et al., 2014). The edge count never increases, and a path of
    length n converges in about log2(n) iterations.
    """
    edges = links.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges, metrics = materialize_with_metrics(edges.distinct(), moved=F.count("*"))
    while metrics["moved"]:
        previous_edges = edges
        edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges)), moved=F.count_if("moved")
        )
        release(previous_edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )
    return null_safe_join(edges, min_neighbours, [node_col])


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    return _with_min_neighbour(edges, "low").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    should_reconnect = F.col("low") != F.col("least")
    return (
        _with_min_neighbour(edges, "high")
        .select(
            F.when(should_reconnect, F.col("low"))
            .otherwise(F.col("high"))
            .alias("high"),
            F.col("least").alias("low"),
            (F.col("moved") | should_reconnect).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
