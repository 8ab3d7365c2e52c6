"""Data lake directory layout and the Silver and Gold table definitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake import schemas
from arenalake.layers.profiles import SNAPSHOT_KEY, VERSION_KEY
from arenalake.layers.silver import fact_columns, is_type
from arenalake.operators.unions import union_all
from arenalake.sources.table import MergedTable, Table

OTHER_EVENTS_SCHEMA = (
    "event_id string, event_type string, match_id string, event_time string, "
    f"{schemas.to_ddl(schemas.payload_fields(*schemas.LIFECYCLE_TYPES))}"
)
MATCHES_SCHEMA = (
    "match_id string, match_start_time string, map_name string, mode string, team_size int, "
    "match_end_time string, duration_seconds int, survivor_count int, is_complete boolean"
)
SNAPSHOTS_SCHEMA = (
    "account_id string, snapshot_date string, nickname string, tier string"
)
HISTORY_SCHEMA = (
    "account_id string, nickname string, tier string, "
    "valid_from string, valid_to string, is_current boolean"
)
PLAYER_COUNTS_SCHEMA = (
    "account_id string, weapon string, kill_count bigint, death_count bigint"
)
MATCH_KILL_COUNTS_SCHEMA = "match_id string, total_kills bigint"
PLAYER_STATS_SCHEMA = (
    "account_id string, kill_count bigint, death_count bigint, kd_ratio double, "
    "favorite_weapon string, nickname string, current_tier string"
)
MATCH_SUMMARY_SCHEMA = (
    "match_id string, map_name string, mode string, team_size int, duration_seconds int, "
    "survivor_count int, is_complete boolean, total_kills bigint"
)
ITEM_CATEGORY_STATS_SCHEMA = "category string, pickup_count bigint"
ELO_RATINGS_SCHEMA = (
    "account_id string, rating_date date, duel_count bigint, rating double"
)
PLAYER_SKETCHES_SCHEMA = "activity_date date, sketch binary"
ACTIVE_PLAYERS_SCHEMA = (
    "grain string, period_start date, active_days bigint, player_estimate bigint"
)


class LakeLayout:
    """Storage paths for each pipeline stage under one root directory."""

    def __init__(self, root: str) -> None:
        self.root = root
        self.topic = f"{root}/topic"
        self.publish_report = f"{root}/publish_report"
        self.bronze = f"{root}/bronze"
        self.bronze_progress = f"{root}/bronze_progress"
        self.silver = f"{root}/silver"
        self.gold = f"{root}/gold"
        self.quality = f"{root}/quality"
        self.finished_stages = f"{root}/finished_stages"


class SilverTables:
    """The six published Silver tables, plus two internal tables that support incremental merges.

    `other_events` holds the deduplicated non-fact events: match starts, match ends (whose start may not have
    arrived yet) and unknown types. `snapshots` holds the deduplicated source rows of the profile history.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.other_events = Table(
            spark, f"{base_dir}/other_events", OTHER_EVENTS_SCHEMA
        )
        self.snapshots = MergedTable(
            spark, f"{base_dir}/snapshots", SNAPSHOTS_SCHEMA, SNAPSHOT_KEY
        )
        self.facts = {
            name: Table(
                spark, f"{base_dir}/{name}", schemas.to_ddl(fact_columns(event_type))
            )
            for name, event_type in schemas.FACT_TABLES.items()
        }
        self.matches = MergedTable(
            spark, f"{base_dir}/matches", MATCHES_SCHEMA, ["match_id"]
        )
        self.history = MergedTable(
            spark, f"{base_dir}/player_profile_scd", HISTORY_SCHEMA, VERSION_KEY
        )
        self.metrics = Table(
            spark, f"{base_dir}/quality_metrics", schemas.RUN_METRICS_SCHEMA
        )

    def event_tables(self) -> list[Table]:
        """Return the tables that together hold every event exactly once."""
        return [*self.facts.values(), self.other_events]

    def events(self, *event_types: str) -> DataFrame:
        """Read events of the given known types (default: all types), scanning only the relevant tables."""
        event_dfs = [
            self.facts[name].read().withColumn("event_type", F.lit(event_type))
            for name, event_type in schemas.FACT_TABLES.items()
            if event_type in event_types or not event_types
        ]
        if not event_types:
            event_dfs.append(self.other_events.read())
        elif len(event_dfs) < len(event_types):
            event_dfs.append(self.other_events.read().filter(is_type(*event_types)))
        return union_all(event_dfs)


class GoldTables:
    """The Gold summaries and ratings, plus the partial counts and sketches used for incremental updates."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.tallies = Table(spark, f"{base_dir}/player_tallies", PLAYER_COUNTS_SCHEMA)
        self.players = MergedTable(
            spark, f"{base_dir}/player_stats", PLAYER_STATS_SCHEMA, ["account_id"]
        )
        self.match_tallies = Table(
            spark, f"{base_dir}/match_tallies", MATCH_KILL_COUNTS_SCHEMA
        )
        self.matches = MergedTable(
            spark, f"{base_dir}/match_summary", MATCH_SUMMARY_SCHEMA, ["match_id"]
        )
        self.items = MergedTable(
            spark,
            f"{base_dir}/item_category_stats",
            ITEM_CATEGORY_STATS_SCHEMA,
            ["category"],
        )
        self.ratings = MergedTable(
            spark,
            f"{base_dir}/elo_ratings",
            ELO_RATINGS_SCHEMA,
            ["account_id", "rating_date"],
        )
        self.sketches = Table(
            spark, f"{base_dir}/player_sketches", PLAYER_SKETCHES_SCHEMA
        )
        self.activity = Table(
            spark, f"{base_dir}/active_players", ACTIVE_PLAYERS_SCHEMA
        )
