"""Player graph analytics: rivals, co-players, PageRank, kill trading, communities and linked accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.analytics.duels import duel_graph, head_to_head
from arenalake.functions.numbers import zero_if_null, total
from arenalake.layers.silver import participants
from arenalake.operators.graph.communities import detect_communities
from arenalake.operators.graph.components import component_roots
from arenalake.operators.graph.cores import core_numbers
from arenalake.operators.graph.pagerank import pagerank
from arenalake.operators.joins import null_safe_join
from arenalake.operators.overlap import overlapping_pairs
from arenalake.scratch import materialize


def player_rivals(kills: DataFrame) -> DataFrame:
    """Find each duelling player's most frequent killer (nemesis) and most frequent victim (prey).

    Ties are broken by the smallest account id.
    """

    def top_opponent(count_col: str) -> Column:
        return F.min(
            F.when(F.col(count_col) > 0, F.struct(-F.col(count_col), "opponent"))
        )["opponent"]

    return (
        head_to_head(kills)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("opponent_count"),
            top_opponent("losses").alias("nemesis_account_id"),
            F.max("losses").alias("deaths_to_nemesis"),
            top_opponent("wins").alias("prey_account_id"),
            F.max("wins").alias("kills_of_prey"),
        )
    )


def frequent_coplayers(
    events: DataFrame, kills: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Find player pairs with at least `min_shared` matches in common, with kill counts in each direction."""
    match_players = participants(
        events.filter(F.col("match_id").isNotNull()), "match_id"
    ).distinct()
    match_players = materialize(match_players.toDF("member", "group"))
    match_counts = match_players.groupBy("member").count()
    pairs = overlapping_pairs(match_players, min_shared)
    for side in ("a", "b"):
        pairs = null_safe_join(
            pairs, match_counts.toDF(side, f"{side}_matches"), [side]
        )
    duel_records = head_to_head(kills).toDF("a", "b", "wins", "losses").filter("a < b")
    union_size = F.col("a_matches") + F.col("b_matches") - F.col("shared")
    return pairs.join(duel_records, ["a", "b"], "left").select(
        F.col("a").alias("account_a"),
        F.col("b").alias("account_b"),
        F.col("shared").alias("shared_matches"),
        (F.col("shared") / union_size).alias("overlap"),
        zero_if_null("wins").alias("a_kills_b"),
        zero_if_null("losses").alias("b_kills_a"),
    )


def kill_graph_rank(kills: DataFrame, iterations: int = 20) -> DataFrame:
    """Run PageRank on victim-to-killer edges, so kills of highly ranked players count more."""
    graph = duel_graph(head_to_head(kills))
    loss_edges = graph.records.filter("losses > 0").select(
        "node", "neighbour", "losses"
    )
    nodes = graph.accounts.select("node", F.col("loss_count").alias("out"))
    return graph.with_accounts(
        pagerank(nodes, loss_edges.toDF("src", "dst", "weight"), iterations)
    )


def kill_trading_cores(kills: DataFrame) -> DataFrame:
    """Compute each player's k-core number in the graph of partners (players who killed each other)."""
    graph = duel_graph(head_to_head(kills).filter("wins > 0 and losses > 0"))
    edges = graph.records.select("node", "neighbour")
    cores = edges.groupBy("node").count().join(core_numbers(edges), "node")
    return graph.with_accounts(cores).select(
        "account_id",
        F.col("count").alias("partner_count"),
        F.col("core").cast("int").alias("core_number"),
    )


def player_communities(kills: DataFrame, seed: int) -> DataFrame:
    """Assign each duelling player to a community, identified by its smallest account id.

    `inside_share` is the fraction of the player's duels that are within the community, and
    `community_inside_share` is the same fraction across all members. Values near 1 indicate an
    isolated group or player pool.
    """
    graph = duel_graph(head_to_head(kills))
    edges = graph.records.select(
        "node", "neighbour", (F.col("wins") + F.col("losses")).alias("weight")
    )
    labels = detect_communities(edges, seed)
    labelled_edges = null_safe_join(
        null_safe_join(edges, labels, ["node"]),
        labels.toDF("neighbour", "theirs"),
        ["neighbour"],
    )
    players = graph.with_accounts(
        labelled_edges.groupBy("node", "community").agg(
            F.sum("weight").alias("duel_count"),
            total(F.when(F.col("community") == F.col("theirs"), F.col("weight"))).alias(
                "inside"
            ),
        )
    )
    community_stats = players.groupBy("community").agg(
        F.min("account_id").alias("community_id"),
        F.count("*").alias("community_size"),
        (F.sum("inside") / F.sum("duel_count")).alias("community_inside_share"),
    )
    return null_safe_join(players, community_stats, ["community"]).select(
        "account_id",
        "community_id",
        "community_size",
        "duel_count",
        (F.col("inside") / F.col("duel_count")).alias("inside_share"),
        "community_inside_share",
    )


def linked_accounts(snapshots: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared nickname, identified by the smallest id.

    Each account is linked only to the smallest account id with the same nickname, so a popular
    nickname produces one edge per account instead of one per pair.
    """
    account_nicknames = snapshots.filter(F.col("account_id").isNotNull()).select(
        "account_id", "nickname"
    )
    valid_nicknames = account_nicknames.filter(F.col("nickname") != "").distinct()
    min_account_ids = valid_nicknames.groupBy("nickname").agg(
        F.min("account_id").alias("b")
    )
    edges = null_safe_join(valid_nicknames, min_account_ids, ["nickname"]).select(
        F.col("account_id").alias("a"), "b"
    )
    account_groups = (
        account_nicknames.select("account_id")
        .distinct()
        .join(component_roots(edges).toDF("account_id", "root"), "account_id", "left")
        .select("account_id", F.coalesce("root", "account_id").alias("group_id"))
    )
    group_sizes = account_groups.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    return null_safe_join(account_groups, group_sizes, ["group_id"])
