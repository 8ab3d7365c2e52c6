"""Streaming join of kills to the damage events that preceded them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.functions.nulls import all_present
from arenalake.functions.times import (
    SECOND,
    parse_micros,
    utc_date,
    micros_to_timestamp_ntz,
)
from arenalake.layers.silver import is_type
from arenalake.operators.joins import semi_join, join_preceding, anti_join
from arenalake.operators.unions import union_all
from arenalake.schemas import DAMAGE, KILL
from arenalake.scratch import materialize
from arenalake.sources.table import KeyedTable, Progress
from arenalake.streaming.archive import HourlyArchive
from arenalake.streaming.dedup import deduplicate_events
from arenalake.streaming.runner import StreamJob

DAMAGE_LOOKBACK = 10 * SECOND
JOIN_KEYS = ("match_id", "attacker_account_id", "victim_account_id")
COMBAT_EVENT_SCHEMA = (
    "digest binary, event_id string, event_type string, match_id string, "
    "attacker_account_id string, victim_account_id string, damage double, batch bigint"
)
KILL_DAMAGE_PAIR_SCHEMA = (
    "kill_digest binary, damage_digest binary, kill_event_id string, match_id string, "
    "kill_micros bigint, damage_event_id string, damage_micros bigint, damage double, kill_date string"
)


class LiveKillDamagePairs(StreamJob):
    """Joins each kill to damage events with the same attacker and victim in the preceding ten seconds.

    An unmatched kill produces a row with null damage columns. That row is retracted as soon as a
    matching damage event arrives, which a stream-stream outer join cannot do.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.blows = HourlyArchive(spark, f"{folder}/blows", COMBAT_EVENT_SCHEMA)
        self.pairs = KeyedTable(
            spark,
            f"{folder}/pairs",
            KILL_DAMAGE_PAIR_SCHEMA,
            ["kill_digest", "damage_digest"],
            "kill_date",
        )
        super().__init__(folder, self.blows.table, self.pairs)

    def changes(self, records: DataFrame) -> DataFrame:
        columns = ["event_id", "event_type", "event_time", *JOIN_KEYS, "damage"]
        events = deduplicate_events(records, [KILL, DAMAGE], columns)
        return events.withColumn("micros", parse_micros("event_time")).filter(
            all_present("micros")
        )

    def apply(self, events: DataFrame, progress: Progress) -> None:
        batch_id = progress["batch"]
        batch = events.withColumn("batch", F.lit(batch_id).cast("bigint"))
        self.blows.add(batch.filter(all_present(*JOIN_KEYS)), progress)
        time = F.col("micros")
        candidates = semi_join(
            self.blows.during(batch, time - DAMAGE_LOOKBACK, time + DAMAGE_LOOKBACK),
            batch,
            JOIN_KEYS,
        )
        kill_date = utc_date("micros").cast("string").alias("kill_date")
        kills = _side(candidates, KILL, "kill", kill_date)
        damages = _side(candidates, DAMAGE, "damage", "damage")
        pairs = join_preceding(
            kills, damages, JOIN_KEYS, "kill_micros", "damage_micros", DAMAGE_LOOKBACK
        )
        pairs = materialize(
            pairs.filter(F.greatest("kill_batch", "damage_batch") == batch_id)
        )
        unmatched_kills = anti_join(
            _side(batch, KILL, "kill", kill_date), pairs, ["kill_digest"]
        )
        matched_prior_kills = pairs.filter(F.col("kill_batch") < batch_id).select(
            "kill_digest", "kill_date"
        )
        retractions = matched_prior_kills.withColumn(
            "damage_digest", F.lit(None).cast("binary")
        )
        self.pairs.update(union_all([pairs, unmatched_kills]), retractions, progress)

    def read(self) -> DataFrame:
        """Return the kill-damage pairs and currently unmatched kills, with timestamps in UTC."""
        return self.pairs.read().select(
            "kill_event_id",
            "match_id",
            micros_to_timestamp_ntz("kill_micros").alias("kill_time"),
            "damage_event_id",
            micros_to_timestamp_ntz("damage_micros").alias("damage_time"),
            "damage",
        )


def _side(
    events: DataFrame, event_type: str, prefix: str, *extra_cols: Column | str
) -> DataFrame:
    prefixed = [
        F.col(name).alias(f"{prefix}_{name}")
        for name in ("digest", "event_id", "micros", "batch")
    ]
    return events.filter(is_type(event_type)).select(*JOIN_KEYS, *prefixed, *extra_cols)
