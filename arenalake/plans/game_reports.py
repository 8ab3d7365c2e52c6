"""Reports on players, weapons and matches."""

from pyspark.sql import DataFrame, SparkSession

from arenalake.analytics import (
    activity,
    combat,
    matches,
    network,
    sketches,
    survival,
    tiers,
    weapons,
)
from arenalake.layers.silver import is_type
from arenalake.plans.inputs import MATCH_COLUMNS, SEED, Inputs, open_inputs
from arenalake.schemas import (
    ACCOUNT_FIELDS,
    DAMAGE,
    KILL,
    KNOWN_TYPES,
    LIFECYCLE_TYPES,
    PICKUP,
)
from arenalake.scratch import scratch_path
from arenalake.sources.table import stored


def _read_kills_and_events(
    other_type: str, inputs: Inputs, columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    events_df = inputs.reusable(
        inputs.events(KILL, other_type), ["attacker_account_id", *columns]
    )
    return events_df.filter(is_type(KILL)), events_df.filter(is_type(other_type))


def weapon_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage, kill distance and pickup statistics for each weapon.

    Used for weapon balancing. Includes kill share, distinct users, and the mean, exact median and exact
    95th percentile of kill distance.
    """
    columns = ["weapon", "distance", "item_id"]
    return weapons.weapon_stats(
        *_read_kills_and_events(PICKUP, open_inputs(spark, data_dir), columns)
    )


def kill_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find kills whose distance is implausibly long for the weapon.

    These indicate cheating or bad data. Uses the median and median absolute deviation because the
    outliers themselves would distort a mean.
    """
    return weapons.distance_outliers(open_inputs(spark, data_dir).kills())


def weekly_weapon_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each weapon's kill share.

    `shift_z` is the change in standard errors, to distinguish the effect of a patch from noise.
    """
    return weapons.weekly_weapon_share_changes(open_inputs(spark, data_dir).kills())


def player_weapon_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each player's weapons by kills.

    Ties are broken by weapon name, with the unknown weapon last, so rank 1 matches the favourite weapon
    in `player_stats`.
    """
    return weapons.player_weapon_ranking(open_inputs(spark, data_dir).kills())


def loot_to_kill_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weapon's pickup-to-kill conversion rate and time to conversion.

    A "find" is a player's first pickup of a weapon in a match. Distinguishes strong weapons from those
    that are merely common.
    """
    columns = ["match_id", "event_time", "weapon", "account_id", "item_id", "category"]
    return weapons.loot_to_kill_funnel(
        *_read_kills_and_events(PICKUP, open_inputs(spark, data_dir), columns)
    )


def frequent_loadouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets among the items that players collect within a match.

    An itemset must occur in at least 0.5% of loadouts and at least five times. A lift above 1 means that
    its items co-occur more often than expected by chance.
    """
    return weapons.frequent_loadouts(open_inputs(spark, data_dir).events(PICKUP))


def kills_with_tier_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each kill with both players' tiers as of the event time.

    Current tiers would misrepresent past kills. `tier_gap` is positive when the attacker ranked higher.
    """
    inputs = open_inputs(spark, data_dir)
    return tiers.kills_with_tiers(inputs.kills(), inputs.profile_history())


def match_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spread of player tiers in each match to evaluate matchmaking.

    A player's tier is taken as of their first event in the match. Unranked players are counted but have
    no level.
    """
    inputs = open_inputs(spark, data_dir)
    return tiers.match_balance(inputs.gameplay(), inputs.profile_history())


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize players' tier transitions between consecutive snapshots.

    Staying in a tier counts as a transition, so the shares for each source tier and date sum to 1.
    """
    return tiers.tier_transitions(open_inputs(spark, data_dir).settled_snapshots())


def tier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players in each current tier by K/D ratio.

    Players need at least five kills to qualify, so that one lucky fight cannot top a leaderboard. Ties
    go to the player with more kills.
    """
    return tiers.tier_leaderboard(open_inputs(spark, data_dir).player_stats())


def map_mode_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate match volume, log loss, duration and kills by map and mode, with all subtotals.

    `grain` identifies each row's aggregation level, distinguishing a subtotal from a map or mode that
    is null in the data.
    """
    inputs = open_inputs(spark, data_dir)
    events_df = inputs.reusable(inputs.events(*LIFECYCLE_TYPES, KILL), MATCH_COLUMNS)
    return matches.map_mode_cube(events_df)


def player_match_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each match's scoreboard: kills, deaths, damage, pickups and placement.

    Players are ranked by the time of their first death, latest first. Players who never died tie for
    first place.
    """
    return matches.scoreboards(open_inputs(spark, data_dir).gameplay())


def concurrent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent matches per hour.

    Used for server capacity planning. Counts only matches with a valid start time and a later valid end time.
    """
    return matches.concurrent_matches(
        open_inputs(spark, data_dir).events(*LIFECYCLE_TYPES)
    )


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival probability after each minute of a match, by mode.

    Shows the pace of each mode. Survivors and players in matches with a missing end event are
    right-censored: they count for as long as they were observed.
    """
    inputs = open_inputs(spark, data_dir)
    columns = ["match_id", "event_time", "mode", *ACCOUNT_FIELDS]
    return survival.survival_curves(
        inputs.reusable(inputs.events(*KNOWN_TYPES), columns)
    )


def kill_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who damaged a victim shortly before another player made the kill.

    The assist window is 30 seconds. The killer and the victim are excluded, and one hit may count
    towards several kills.
    """
    columns = ["event_id", "match_id", "event_time", "victim_account_id", "damage"]
    return combat.kill_assists(
        *_read_kills_and_events(DAMAGE, open_inputs(spark, data_dir), columns)
    )


def kill_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest and current streak of kills without dying.

    Streaks continue across matches. A self-kill ends a streak and does not count towards it.
    """
    return combat.kill_streaks(open_inputs(spark, data_dir).kills())


def daily_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, new and trailing seven-day active players.

    Activity is based on the event date of a player's kills, hits and pickups, not the ingestion date.
    Stickiness is the ratio of daily to seven-day active players.
    """
    return activity.daily_active_players(open_inputs(spark, data_dir).gameplay())


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily player retention for cohorts defined by first-seen date.

    Players count as retained only on the days they are active. Days on which a cohort has no active
    players have no row.
    """
    return activity.retention_cohorts(open_inputs(spark, data_dir).gameplay())


def player_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's most frequent victim and most frequent killer.

    Only duels are counted, that is, kills between two different known accounts.
    """
    return network.player_rivals(open_inputs(spark, data_dir).kills())


def frequent_coplayers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player pairs who share at least three matches, with their kills of each other.

    Identifies teams, friends and players who target one another. `overlap` is the fraction of the two
    players' matches that they played together.
    """
    inputs = open_inputs(spark, data_dir)
    events_df = inputs.reusable(inputs.gameplay(), ["match_id", *ACCOUNT_FIELDS])
    return network.frequent_coplayers(events_df, events_df.filter(is_type(KILL)))


def kill_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank on the kill graph.

    Twenty iterations propagate each victim's score to their killers, so farming weak players earns
    little. The scores sum to 1.
    """
    return network.kill_graph_rank(open_inputs(spark, data_dir).kills())


def kill_trading_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-cores of the mutual-kill graph.

    Two players are partners if each has killed the other. A core number of k means that a player is in a
    subgraph where everyone has at least k partners, which can indicate kill trading.
    """
    return network.kill_trading_cores(open_inputs(spark, data_dir).kills())


def player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of players who mostly fight each other.

    Reveals matchmaking pools and closed groups. Each community is labelled with its minimum account id.
    """
    return network.player_communities(open_inputs(spark, data_dir).kills(), SEED)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared nicknames.

    Identifies likely alternate accounts. Links are transitive, and an account with no links forms its
    own group.
    """
    read_table = open_inputs(spark, data_dir).table
    return network.linked_accounts(
        read_table("profile_snapshots").unionByName(read_table("profile_updates"))
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players per day, per week and overall from stored daily sketches.

    Weekly and overall estimates merge the daily sketches without rescanning the events. The standard
    error is 0.8%.
    """
    daily_sketches_df = sketches.daily_player_sketches(
        open_inputs(spark, data_dir).gameplay()
    )
    return sketches.estimate_active_players(
        stored(daily_sketches_df, scratch_path(spark, "player_sketches"))
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery lag percentiles per day and event type.

    Shows how long a stream or daily report should wait for late data. Negative lag indicates a clock
    running ahead.
    """
    return sketches.delivery_lag_percentiles(open_inputs(spark, data_dir).bronze())


def approx_hot_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot match keys in each topic partition using bounded memory.

    Includes every match with at least 1% of a partition's rows, and none with less than 0.5%.
    """
    return sketches.find_hot_matches(open_inputs(spark, data_dir).bronze())


def approx_replay_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the topic's records against a stored Bloom filter of all event ids in Bronze.

    There are no false negatives and the false positive rate is about 1 in 250, so few records need a
    lookup in the full history.
    """
    inputs = open_inputs(spark, data_dir)
    bloom_filter_df = stored(
        sketches.build_event_id_bloom_filter(inputs.bronze()),
        scratch_path(spark, "seen_ids"),
    )
    return sketches.flag_possible_duplicates(inputs.topic().read(), bloom_filter_df)
