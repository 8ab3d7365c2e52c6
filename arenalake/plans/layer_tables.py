"""Queries that compute the Bronze, Silver and Gold tables."""

from pyspark.sql import DataFrame, SparkSession

from arenalake.layers import envelopes, gold, silver
from arenalake.plans.inputs import MATCH_COLUMNS, open_inputs
from arenalake.schemas import (
    DAMAGE,
    MATCH_END,
    KILL,
    LIFECYCLE_TYPES,
    PICKUP,
    MATCH_START,
)
from arenalake.sources.day_files import LandingFolder, file_envelopes
from arenalake.sources.row_files import read_snapshots


def json_event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every envelope in the valid daily landing files, with its source file and position.

    Previews what the publisher would send. A file that is truncated or contains non-object elements
    yields no rows.
    """
    landing = LandingFolder(spark, open_inputs(spark, data_dir).landing_folder())
    return file_envelopes(landing.parsed())


def json_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profile snapshots from their source JSON array files.

    Snapshots bypass the topic. They are read with an explicit schema, and a corrupt file fails the
    read instead of silently dropping accounts.
    """
    return read_snapshots(spark, open_inputs(spark, data_dir).snapshot_folder())


def item_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each picked-up item using the item lookup lists.

    The lists cover weapons, healing items and armour. Unlisted items default to ammunition, so
    `is_listed` shows where the lists are out of date.
    """
    inputs = open_inputs(spark, data_dir)
    return envelopes.classify_pickups(
        inputs.table("match_actions"), inputs.table("item_lists")
    )


def envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode typed game actions as envelopes with a deterministic ID, an ISO timestamp and a JSON payload.

    The ID is derived from the action, so re-encoding produces a duplicate that Silver drops. Each payload
    contains only the fields declared for its event type, with explicit nulls.
    """
    inputs = open_inputs(spark, data_dir)
    return envelopes.encode_actions(
        inputs.table("match_actions"), inputs.table("item_lists")
    )


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into envelope and lineage columns for inspection before ingestion.

    A value that is not a UTF-8 JSON object yields five null envelope fields. Payloads are not parsed.
    """
    return envelopes.decode_records(open_inputs(spark, data_dir).topic().read())


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full Bronze history, keeping the earliest delivery of each event.

    Producers retry and resend, sometimes days later and with different content. The entire first record
    is kept regardless of event type, so a redelivery never changes downstream results.
    """
    return silver.deduplicate(open_inputs(spark, data_dir).bronze())


def silver_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed fact table of kills.

    One row per event ID, with both players, the weapon and the distance. Anonymous kills and malformed
    payloads are retained with nulls to keep match totals correct.
    """
    return open_inputs(spark, data_dir).kills()


def silver_damages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed fact table of damage events.

    One row per event ID, with both accounts and the damage amount and type. Amounts are kept as sent,
    even if zero or negative.
    """
    return silver.damages(open_inputs(spark, data_dir).events(DAMAGE))


def silver_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed fact table of item pickups.

    One row per event ID, with the player, the item and the server-reported category.
    """
    return silver.pickups(open_inputs(spark, data_dir).events(PICKUP))


def match_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match start events with their match settings.

    A match with two distinct start event IDs has two rows.
    """
    return silver.match_starts(open_inputs(spark, data_dir).events(MATCH_START))


def match_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match end events with their outcomes, including those with no start event.

    Use this to find orphaned end events, which the join excludes from the match table.
    """
    return silver.match_ends(open_inputs(spark, data_dir).events(MATCH_END))


def silver_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join match start events to end events and flag matches with no end event.

    Missing end events are the lake's measure of log loss. Each start joins to every end of the same
    match, and matches still in progress also count as incomplete.
    """
    inputs = open_inputs(spark, data_dir)
    return silver.matches(
        inputs.reusable(inputs.events(*LIFECYCLE_TYPES), MATCH_COLUMNS)
    )


def player_profile_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each account's nickname and tier.

    Supports point-in-time lookups. A version is valid from `valid_from` (inclusive) to `valid_to`
    (exclusive), and each account's single open-ended version is its current one.
    """
    return open_inputs(spark, data_dir).profile_history()


def current_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's current nickname and tier, whether or not it has played.

    These are the open-ended versions in the profile history, one per account.
    """
    return open_inputs(spark, data_dir).current_profiles()


def kills_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kills per match, including matches with no start event.

    Anonymous kills are counted. Matches without kills are omitted.
    """
    return gold.kills_per_match(open_inputs(spark, data_dir).kills())


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's kills, deaths, K/D ratio, favourite weapon and current profile.

    Every player with a kill or death has a row, and events count even if the opponent is anonymous.
    With no deaths, the ratio equals the kill count. Nickname and tier come from the profile history,
    not from events.
    """
    return open_inputs(spark, data_dir).player_stats()


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each started match with its settings, outcome and total kills.

    Has the same grain as the match table. The duration is server-reported, and the total includes
    kills by unknown players.
    """
    inputs = open_inputs(spark, data_dir)
    events_df = inputs.reusable(inputs.events(*LIFECYCLE_TYPES, KILL), MATCH_COLUMNS)
    return gold.match_summary(
        silver.matches(events_df), events_df.filter(silver.is_type(KILL))
    )


def item_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per item category.

    Null categories form their own group, so the counts sum to the row count of the pickups table.
    """
    return gold.item_category_stats(silver_pickups(spark, data_dir))
