"""Streaming kill count, death count and K/D ratio per player."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.functions.times import parse_micros, micros_to_timestamp_ntz
from arenalake.layers import gold, silver
from arenalake.layers.envelopes import decode_records
from arenalake.operators.joins import semi_join, anti_join
from arenalake.operators.unions import union_all
from arenalake.schemas import DELIVERY_ORDER, KILL
from arenalake.scratch import materialize, materialize_with_metrics
from arenalake.sources.table import KeyedTable, Progress
from arenalake.streaming.dedup import deduplicate_deliveries
from arenalake.streaming.runner import StreamJob

COUNTED_KILL_SCHEMA = (
    "event_id string, attacker_account_id string, victim_account_id string, time timestamp_ntz, "
    "first_seen date"
)
TOTALS_SCHEMA = (
    "account_id string, kill_count bigint, death_count bigint, kd_ratio double, "
    "last_fight_time timestamp_ntz, bucket int"
)


class LivePlayerTotals(StreamJob):
    """Aggregates the earliest delivery of each kill and upserts totals for the accounts in each batch.

    New kills are added and superseded kills are subtracted. Totals are hash-partitioned by account into
    `buckets` partitions, so each batch reads only the partitions for its accounts. The bucket count must
    never change. The kill history is scanned only when an account's latest fight is retracted.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 32) -> None:
        self.bucket = F.pmod(F.hash("account_id"), F.lit(buckets))
        self.kills = KeyedTable(
            spark, f"{folder}/kills", COUNTED_KILL_SCHEMA, ["event_id"], "first_seen"
        )
        self.totals = KeyedTable(
            spark, f"{folder}/totals", TOTALS_SCHEMA, ["account_id"], "bucket"
        )
        super().__init__(folder, self.totals, self.kills)

    def changes(self, records: DataFrame) -> DataFrame:
        deliveries = silver.nullify_other_types(decode_records(records), [KILL])
        events = silver.with_payload_fields(deliveries, [KILL]).select(
            "event_id",
            "event_type",
            "attacker_account_id",
            "victim_account_id",
            micros_to_timestamp_ntz(parse_micros("event_time")).alias("time"),
            *DELIVERY_ORDER,
        )
        deduplicated = deduplicate_deliveries(events, "event_id")
        return deduplicated.filter(silver.is_type(KILL) | F.col("displaces"))

    def apply(self, batch: DataFrame, progress: Progress) -> None:
        """Update totals before kills, so a retried batch still sees the previous state of the kills table."""
        new_kills = batch.filter(silver.is_type(KILL))
        replacements = batch.filter("displaces")
        superseded = semi_join(
            self.kills.read_partitions_of(replacements), replacements, ["event_id"]
        )
        retractions = _aggregate_player_totals(superseded).selectExpr(
            "account_id",
            "-kill_count AS kill_count",
            "-death_count AS death_count",
            "last_fight_time AS withdrawn",
        )
        additions = _aggregate_player_totals(new_kills).withColumn(
            "renewed", F.col("last_fight_time")
        )
        deltas = materialize(
            union_all([additions, retractions]).withColumn("bucket", self.bucket)
        )
        existing = semi_join(
            self.totals.read_partitions_of(deltas), deltas, ["account_id"]
        )
        latest = F.max("last_fight_time")
        is_stale = (latest == F.max("withdrawn")) & ~latest.eqNullSafe(F.max("renewed"))
        totals, metrics = materialize_with_metrics(
            union_all([existing, deltas])
            .groupBy("account_id", "bucket")
            .agg(
                *gold.kill_death_sum_aggs(),
                latest.alias("last_fight_time"),
                is_stale.alias("lost_latest"),
            ),
            lost_latest=F.count_if("lost_latest"),
        )
        upserts = totals
        if metrics["lost_latest"]:
            upserts = self._with_latest_fights(totals, new_kills, replacements)
        upserts = upserts.filter("kill_count + death_count > 0").select(
            "*", gold.kd_ratio()
        )
        self.totals.update(upserts, totals, progress)
        self.kills.update(new_kills, replacements, progress)

    def _with_latest_fights(
        self, totals: DataFrame, new_kills: DataFrame, replacements: DataFrame
    ) -> DataFrame:
        """Recompute `last_fight_time` for accounts whose latest fight was retracted."""
        stale = totals.filter("lost_latest")
        history = semi_join(
            gold.explode_kill_sides(self.kills.read(), "event_id", "time"),
            stale,
            ["account_id"],
        )
        valid_fights = union_all(
            [
                anti_join(history, replacements, ["event_id"]),
                gold.explode_kill_sides(new_kills, "time"),
            ]
        )
        latest = valid_fights.groupBy("account_id").agg(F.max("time").alias("time"))
        last_fight_time = F.when(F.col("lost_latest"), F.col("time")).otherwise(
            F.col("last_fight_time")
        )
        return totals.join(latest, "account_id", "left").withColumn(
            "last_fight_time", last_fight_time
        )

    def read(self) -> DataFrame:
        """Return the totals for each account as of the latest batch."""
        return self.totals.read().drop("bucket")


def _aggregate_player_totals(kills: DataFrame) -> DataFrame:
    per_account = gold.explode_kill_sides(kills, "time").groupBy("account_id")
    return per_account.agg(
        *gold.kill_death_count_aggs(), F.max("time").alias("last_fight_time")
    )
