"""K-core decomposition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.numbers import total
from arenalake.operators.joins import broadcast_if_small, null_safe_join
from arenalake.scratch import materialize_with_metrics, release


def core_numbers(edges: DataFrame) -> DataFrame:
    """Compute each node's exact `core` number from materialized, symmetric (`node`, `neighbour`) edges.

    Estimates start at the degree and are replaced by the h-index of the neighbours' estimates (Lü et
    al., 2016). An estimate can decrease only after a neighbour's has, so each iteration recomputes only
    the neighbours of nodes that just changed. Once those are few, the scan skips the other edges.
    """
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    cores, active_edge_count = _materialize_estimates(
        degrees.withColumns({"core": F.col("degree"), "fell": F.lit(True)})
    )
    while active_edge_count:
        changed_nodes = broadcast_if_small(
            cores.filter("fell").select(F.col("node").alias("neighbour")),
            active_edge_count,
        )
        affected_nodes = (
            null_safe_join(edges, changed_nodes, ["neighbour"], "left_semi")
            .select("node")
            .distinct()
        )
        affected_edges = null_safe_join(
            edges,
            broadcast_if_small(affected_nodes, active_edge_count),
            ["node"],
            "left_semi",
        )
        revised = _h_index(
            affected_edges, cores.select("node", "core")
        ).withColumnRenamed("core", "revised")
        updates = {
            "core": F.least("core", "revised"),
            "fell": F.col("revised") < F.col("core"),
        }
        previous_cores = cores
        cores, active_edge_count = _materialize_estimates(
            cores.join(revised, "node", "left").withColumns(updates).drop("revised")
        )
        release(previous_cores)
    return cores.select("node", "core")


def _materialize_estimates(cores: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized estimates and the total degree of the nodes whose estimate decreased."""
    cores, metrics = materialize_with_metrics(
        cores, reach=total(F.when(F.col("fell"), F.col("degree")))
    )
    return cores, metrics["reach"]


def _h_index(edges: DataFrame, cores: DataFrame) -> DataFrame:
    """Compute the h-index of neighbour estimates, pre-aggregating so windows stay small even for hubs."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("core"))
    )
    return (
        null_safe_join(edges, cores.toDF("neighbour", "core"), ["neighbour"], "inner")
        .groupBy("node", "core")
        .count()
        .withColumn("supported", F.least("core", cumulative_count))
        .groupBy("node")
        .agg(F.max("supported").alias("core"))
    )
