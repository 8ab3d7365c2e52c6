"""Community detection using the Louvain method (Blondel et al., 2008) with synchronous node updates."""

from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.functions.hashing import is_sampled_at_rate, seeded_hash
from arenalake.functions.numbers import total
from arenalake.operators.joins import null_safe_join
from arenalake.scratch import materialize_with_metrics, materialize_step, release

# Probability of accepting a move to a smaller community. Stops neighbours from swapping indefinitely.
DOWNHILL_CHANCE = 0.25
# Simultaneous moves can temporarily cancel each other's gains, so measure progress over several iterations.
EARLY_STOPPING_ROUNDS = 4


@dataclass(frozen=True)
class _Level:
    """A coarsened graph whose nodes are the communities found so far.

    Every edge includes the `degree` of its node, and every node has a zero-weight self-loop.
    """

    nodes: DataFrame
    edges: DataFrame
    volume: float
    modularity: float


def detect_communities(
    edges: DataFrame, seed: int, tolerance: float = 0.002
) -> DataFrame:
    """Assign each `node` a `community`, given materialized, symmetric (`node`, `neighbour`, `weight`) edges.

    Nodes move to the community with the highest modularity gain; communities then become the nodes of
    the next, smaller level. Unlike label propagation, this keeps a hub from absorbing the whole graph.
    Iterations and levels both continue until the measured modularity gain is below `tolerance`.
    The result is materialized, and the intermediate tables of all levels are released.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    return materialize_step(
        edges.sparkSession, partial(_run_louvain, edges, seed, tolerance)
    )


def _run_louvain(edges: DataFrame, seed: int, tolerance: float) -> DataFrame:
    level = _materialize_level(
        edges.groupBy("node").agg(F.sum("weight").alias("degree")), edges
    )
    membership = level.nodes.select("node", F.col("node").alias("community"))
    for depth in count():
        assignments = _optimize_modularity(level, seed, depth, tolerance)
        if assignments is None:
            break
        next_level = _merge_communities(level, assignments)
        gain = next_level.modularity - level.modularity
        if gain > 0:
            membership = _relabel(membership, "community", assignments)
        if gain < tolerance:
            break
        level = next_level
    return membership


def _optimize_modularity(
    level: _Level, seed: int, depth: int, tolerance: float
) -> DataFrame | None:
    """Run local moves from singleton communities. Return the best assignment, or None if there is no gain.

    Stops when the total potential gain, or the gain over the last `EARLY_STOPPING_ROUNDS` iterations,
    is below `tolerance`.
    """
    assignments = level.nodes.withColumn("community", F.col("node"))
    current, best = F.col("own"), F.col("best")
    # Track the best gain after each iteration, the result that achieved it, and all earlier results.
    best_gains, best_choices, checkpoints = [0.0], None, []
    for iteration in count():
        choices, metrics = materialize_with_metrics(
            _best_communities(level, assignments),
            gained=total("gained"),
            on_offer=total("on_offer"),
        )
        if metrics["gained"] > best_gains[-1]:
            best_choices = choices
        release(
            *(
                checkpoint
                for checkpoint in checkpoints
                if checkpoint is not best_choices
            )
        )
        checkpoints.append(choices)
        best_gains.append(max(best_gains[-1], metrics["gained"]))
        has_stalled = (
            iteration > EARLY_STOPPING_ROUNDS
            and best_gains[-1] - best_gains[-1 - EARLY_STOPPING_ROUNDS] < tolerance
        )
        if metrics["on_offer"] < tolerance or has_stalled:
            break
        should_move = (best > current) | is_sampled_at_rate(
            seeded_hash(seed, f"move {depth}.{iteration}", "node"), DOWNHILL_CHANCE
        )
        assignments = choices.withColumn(
            "community", F.when(should_move, best).otherwise(current)["community"]
        )
    return (
        None
        if best_choices is None
        else best_choices.withColumn("community", current["community"])
    )


def _best_communities(level: _Level, placed: DataFrame) -> DataFrame:
    """Return each node's current (`own`) and `best` adjacent community as (volume, community) structs.

    Summed over all nodes, `gained` is the modularity gain of the assignment `placed` over the level's
    baseline. `on_offer` is the potential gain if only that node moved.
    """
    volumes = placed.groupBy("community").agg(F.sum("degree").alias("volume"))
    neighbours = null_safe_join(
        placed.select(F.col("node").alias("neighbour"), "community"),
        volumes,
        ["community"],
    )
    candidate = F.struct("volume", "community")
    is_current = F.col("is_own")
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    gain = F.col("ties") - F.col("degree") * (volume_without_node / level.volume)
    return (
        null_safe_join(level.edges, neighbours, ["neighbour"])
        .groupBy("node", "degree", "community", "volume")
        .agg(
            F.sum("weight").alias("ties"),
            F.bool_or(F.col("node") == F.col("neighbour")).alias("is_own"),
        )
        .groupBy("node", "degree")
        .agg(
            F.max_by(candidate, is_current).alias("own"),
            F.max_by(candidate, F.struct(gain, is_current, "community")).alias("best"),
            (F.max_by(gain, is_current) / level.volume).alias("gained"),
            (2 * (F.max(gain) - F.max_by(gain, is_current)) / level.volume).alias(
                "on_offer"
            ),
        )
    )


def _relabel(df: DataFrame, column: str, placed: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their community ids."""
    labelled = null_safe_join(
        df, placed.select("node", "community").toDF(column, "_label"), [column]
    )
    return labelled.withColumn(column, F.col("_label")).drop("_label")


def _merge_communities(level: _Level, placed: DataFrame) -> _Level:
    nodes = placed.groupBy(F.col("community").alias("node")).agg(
        F.sum("degree").alias("degree")
    )
    edges = (
        _relabel(_relabel(level.edges, "node", placed), "neighbour", placed)
        .filter(F.col("node") != F.col("neighbour"))
        .groupBy("node", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )
    return _materialize_level(nodes, edges)


def _materialize_level(nodes: DataFrame, edges: DataFrame) -> _Level:
    self_loops = nodes.select(
        "node", F.col("node").alias("neighbour"), F.lit(0).alias("weight"), "degree"
    )
    is_self_loop = F.col("node") == F.col("neighbour")
    degree = F.when(is_self_loop, F.col("degree").cast("double"))
    edges, metrics = materialize_with_metrics(
        null_safe_join(edges, nodes, ["node"]).unionByName(self_loops),
        between=total("weight"),
        volume=total(degree),
        squares=total(degree * degree),
    )
    volume = metrics["volume"] or 1.0
    modularity = 1 - metrics["between"] / volume - metrics["squares"] / volume**2
    return _Level(
        edges.filter(is_self_loop).select("node", "degree"), edges, volume, modularity
    )
