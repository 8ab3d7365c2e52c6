"""Find pairs of members that share several groups, without a full self-join of large groups.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) with groups ordered by size. To find pairs
with `t` groups in common, each member's `t - 1` largest groups can be pruned: such a pair still
co-occurs in its smallest common group. Pruned groups are then looked up for the candidate pairs, so
counts are exact. A large group is self-joined only for members who are also in `t - 1` larger groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.functions.numbers import ceil_div, zero_if_null
from arenalake.operators.joins import null_safe_join
from arenalake.operators.ranking import top_per_key
from arenalake.scratch import materialize

# Groups up to this size are cheaper to self-join than to prune and look up afterwards.
LARGE_GROUP_THRESHOLD = 128
TILE_SIZE = 1024


def overlapping_pairs(
    memberships: DataFrame,
    min_shared: int,
    size_threshold: int = LARGE_GROUP_THRESHOLD,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (`a`, `b`, `shared`) for all pairs a < b with at least `min_shared` groups in common.

    `memberships` must be a materialized table of distinct, non-null (`member`, `group`) rows.
    """
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    large_groups = group_sizes.filter(F.col("size") > size_threshold)
    with_sizes = materialize(null_safe_join(memberships, large_groups, ["group"]))
    large_group_members = with_sizes.filter(F.col("size").isNotNull())
    sort_key = F.struct("size", "group")
    pruned_groups = (
        top_per_key(
            large_group_members, ["member"], [sort_key.desc()], min_shared - 1, "place"
        )
        .groupBy("member")
        .agg(F.min(sort_key).alias("cut"), F.collect_list("group").alias("left_out"))
    )
    is_in_prefix = (
        F.col("size").isNull() | F.col("cut").isNull() | (sort_key < F.col("cut"))
    )
    prefixes = null_safe_join(with_sizes, pruned_groups, ["member"]).filter(
        is_in_prefix
    )
    pruned_count = zero_if_null(F.array_size("left_out")).alias("spare")
    prefixes = materialize(prefixes.select("member", "group", "size", pruned_count))
    candidates = (
        _generate_cooccurrences(prefixes, tile_size)
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("met"),
            F.max(F.greatest("a_spare", "b_spare")).alias("spare"),
        )
        .filter(F.col("met") + F.col("spare") >= min_shared)
    )
    return _add_pruned_overlaps(candidates, pruned_groups, large_group_members).filter(
        F.col("shared") >= min_shared
    )


def _generate_cooccurrences(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per pair and shared prefix group, tiling large groups to parallelize the self-join."""
    tile_count = F.coalesce(ceil_div(F.col("size"), tile_size), F.lit(1))
    member_tile = F.pmod(F.xxhash64("member"), tile_count)
    all_tiles = F.explode(F.sequence(F.lit(0).cast("bigint"), tile_count - 1))

    def build_join_side(side: str, tile_col: str, replica_col: str) -> DataFrame:
        member = F.col("member").alias(side)
        pruned_count = F.col("spare").alias(f"{side}_spare")
        return prefixes.select(
            "group",
            member,
            pruned_count,
            member_tile.alias(tile_col),
            all_tiles.alias(replica_col),
        )

    # The join output is far larger than its input, so avoid running it as a broadcast join in a few tasks.
    parallelism = prefixes.sparkSession.sparkContext.defaultParallelism
    join_keys = ["group", "row", "column"]
    left = build_join_side("a", "row", "column").repartition(
        4 * parallelism, *join_keys
    )
    return left.join(build_join_side("b", "column", "row"), join_keys).filter(
        F.col("a") < F.col("b")
    )


def _add_pruned_overlaps(
    candidates: DataFrame, pruned_groups: DataFrame, large_group_members: DataFrame
) -> DataFrame:
    """Add the shared groups that prefix filtering pruned to each candidate pair's count.

    They are all among the pruned groups of the member with the lower cutoff (`cut`).
    """
    pairs = candidates
    for side in ("a", "b"):
        pairs = null_safe_join(
            pairs, pruned_groups.toDF(side, f"{side}_cut", f"{side}_left_out"), [side]
        )
    a_has_lower_cutoff = F.col("b_cut").isNull() | (F.col("a_cut") <= F.col("b_cut"))
    probe_groups = F.when(a_has_lower_cutoff, F.col("a_left_out")).otherwise(
        F.col("b_left_out")
    )
    probe_member = F.when(a_has_lower_cutoff, F.col("b")).otherwise(F.col("a"))
    probes = pairs.select(
        "a",
        "b",
        "met",
        probe_member.alias("member"),
        F.explode_outer(probe_groups).alias("group"),
    )
    return (
        null_safe_join(probes, large_group_members, ["member", "group"])
        .groupBy("a", "b")
        .agg((F.max("met") + F.count("size")).alias("shared"))
    )
