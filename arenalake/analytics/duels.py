"""Head-to-head records and the duel graph used by iterative ranking and rating algorithms."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.functions.hashing import seeded_hash
from arenalake.operators.joins import null_safe_join
from arenalake.scratch import materialize, materialize_with_metrics


def head_to_head(kills: DataFrame, *keys: str) -> DataFrame:
    """Count `wins` and `losses` for each (`account_id`, `opponent`) pair, in both directions.

    Only duels are counted: kills between two different non-null accounts.
    """
    attacker = F.col("attacker_account_id")
    victim = F.col("victim_account_id")
    sides = F.array(
        F.struct(attacker.alias("account_id"), victim.alias("opponent")),
        F.struct(victim.alias("account_id"), attacker.alias("opponent")),
    )
    return (
        kills.filter(attacker != victim)
        .select(*keys, F.posexplode(sides).alias("lost", "side"))
        .groupBy(*keys, "side.account_id", "side.opponent")
        .agg(F.sum(1 - F.col("lost")).alias("wins"), F.sum("lost").alias("losses"))
    )


@dataclass(frozen=True)
class DuelGraph:
    """Head-to-head records keyed by numeric node ids.

    Every iteration shuffles the records, and node ids are a fifth of the size of account ids.
    `records` has `node` and `neighbour` columns instead of account ids. `accounts` maps each `node`
    to its `account_id`, `win_count` and `loss_count`.
    """

    accounts: DataFrame
    records: DataFrame

    def with_accounts(self, df: DataFrame) -> DataFrame:
        """Replace the `node` column with the matching columns from `accounts`."""
        return null_safe_join(self.accounts, df, ["node"], "inner").drop("node")


def duel_graph(records: DataFrame, partition_by: str | None = None) -> DuelGraph:
    """Materialize head-to-head records and hash account ids to node ids, reseeding on collisions."""
    records = materialize(records, partition_by=partition_by)
    for seed in count():
        accounts, metrics = materialize_with_metrics(
            records.groupBy(_number(seed, "account_id").alias("node")).agg(
                F.min("account_id").alias("account_id"),
                F.max("account_id").alias("last_account_id"),
                F.sum("wins").alias("win_count"),
                F.sum("losses").alias("loss_count"),
            ),
            collisions=F.count_if(F.col("account_id") != F.col("last_account_id")),
        )
        if not metrics["collisions"]:
            break
    node_id_columns = {
        "node": _number(seed, "account_id"),
        "neighbour": _number(seed, "opponent"),
    }
    edges = records.withColumns(node_id_columns).drop("account_id", "opponent")
    return DuelGraph(accounts.drop("last_account_id"), edges)


def _number(seed: int, account_col: str) -> Column:
    return seeded_hash(seed, "account", account_col)
