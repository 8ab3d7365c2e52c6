"""Silver and Gold tables derived from other stored tables.

Each supports a full rebuild or an incremental update. Every write records the source versions it
reflects, so a failure between two table writes causes no data loss or duplicates.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.layers import gold, profiles, silver
from arenalake.layers.tables import GoldTables, SilverTables
from arenalake.operators.history import INSERTED, UNCHANGED, UPDATED, diff_snapshots
from arenalake.operators.joins import semi_join, null_safe_join
from arenalake.operators.unions import union_all
from arenalake.schemas import LIFECYCLE_TYPES
from arenalake.scratch import materialize, short_lived_scratch
from arenalake.sources.table import MergedTable, TableState, Table

NamedDataFrames = Mapping[str, DataFrame]


class DerivedTable(ABC):
    """Base class for a stored table computed from named source tables."""

    def __init__(self, table: Table, **sources: Table) -> None:
        self.table = table
        self.sources = sources

    @abstractmethod
    def all_rows(self, sources: NamedDataFrames) -> DataFrame:
        """Compute the full table from its sources."""

    def changed_rows(
        self, sources: NamedDataFrames, increments: NamedDataFrames
    ) -> DataFrame:
        """Return the rows to append or merge, given the source rows written since the last update.

        The default suits tables where each source row contributes independently.
        """
        return self.all_rows(increments)

    def rebuild(self) -> int:
        """Overwrite the table and return its row count."""
        states = self._source_states()
        df = self.all_rows(
            {name: source.read() for name, source in self.sources.items()}
        )
        return self.table.replace(
            df, {name: state.version for name, state in states.items()}
        )

    def catch_up(self) -> None:
        """Update the table incrementally, or rebuild it if a source was overwritten since the last update."""
        states = self._source_states()
        source_versions = {name: state.version for name, state in states.items()}
        applied_versions = self.table.state().progress
        if any(
            applied_versions.get(name, -1) < state.replaced_at
            for name, state in states.items()
        ):
            self.rebuild()
        elif applied_versions != source_versions:
            source_dfs, increments = {}, {}
            for name, source in self.sources.items():
                source_dfs[name] = source.read()
                increments[name] = source.written_since(applied_versions[name])
            write = (
                self.table.merge
                if isinstance(self.table, MergedTable)
                else self.table.append
            )
            with short_lived_scratch(self.table.spark):
                write(self.changed_rows(source_dfs, increments), source_versions)

    def _source_states(self) -> dict[str, TableState]:
        return {
            name: source.required().state() for name, source in self.sources.items()
        }


def _filter_to_changed_keys(
    key: str, *changes: DataFrame, **tables: DataFrame
) -> NamedDataFrames:
    """Filter each table to the keys present in any of `changes`."""
    changed_keys_df = materialize(
        union_all(df.select(key) for df in changes).distinct()
    )
    return {
        name: null_safe_join(df, changed_keys_df, [key], "left_semi")
        for name, df in tables.items()
    }


class Matches(DerivedTable):
    """The match table. A match with a new start or end is recomputed from all its lifecycle events."""

    def __init__(self, tables: SilverTables) -> None:
        super().__init__(tables.matches, events=tables.other_events)

    def all_rows(self, sources: NamedDataFrames) -> DataFrame:
        return silver.matches(sources["events"])

    def changed_rows(
        self, sources: NamedDataFrames, increments: NamedDataFrames
    ) -> DataFrame:
        is_lifecycle = silver.is_type(*LIFECYCLE_TYPES)
        new_events_df = increments["events"].filter(is_lifecycle)
        affected_df = semi_join(
            sources["events"].filter(is_lifecycle), new_events_df, ["match_id"]
        )
        flags_df = new_events_df.select("event_id", F.lit(True).alias("is_new"))
        events_df = materialize(null_safe_join(affected_df, flags_df, ["event_id"]))
        starts_df = silver.match_starts(events_df, F.col("is_new").alias("new_start"))
        ends_df = silver.match_ends(events_df, F.col("is_new").alias("new_end"))
        change_type = (
            F.when(F.col("new_start"), INSERTED)
            .when(F.col("new_end"), UPDATED)
            .otherwise(UNCHANGED)
        )
        return silver.pair_matches(starts_df, ends_df).withColumn(
            "change_type", change_type
        )


class ProfileHistory(DerivedTable):
    """The SCD Type 2 profile history.

    A late-arriving snapshot can split a version and a correction can merge two, so all versions of an
    account with new snapshots are recomputed. Only changed versions are written.
    """

    def __init__(self, tables: SilverTables) -> None:
        super().__init__(tables.history, snapshots=tables.snapshots)

    def all_rows(self, sources: NamedDataFrames) -> DataFrame:
        return profiles.profile_history(sources["snapshots"])

    def changed_rows(
        self, sources: NamedDataFrames, increments: NamedDataFrames
    ) -> DataFrame:
        affected = _filter_to_changed_keys(
            "account_id", increments["snapshots"], stored=self.table.read(), **sources
        )
        return diff_snapshots(
            affected["stored"], self.all_rows(affected), profiles.VERSION_KEY
        )


class PlayerCounts(DerivedTable):
    """Kills and deaths per account and weapon. Partial counts for new kills are appended."""

    def __init__(self, source: SilverTables, tables: GoldTables) -> None:
        super().__init__(tables.tallies, kills=source.facts["kills"])

    def all_rows(self, sources: NamedDataFrames) -> DataFrame:
        return gold.player_weapon_counts(sources["kills"])


class PlayerStats(DerivedTable):
    """Player statistics. Accounts with new counts or profile versions are recomputed."""

    def __init__(self, source: SilverTables, tables: GoldTables) -> None:
        super().__init__(tables.players, tallies=tables.tallies, history=source.history)

    def all_rows(self, sources: NamedDataFrames) -> DataFrame:
        return gold.player_stats(
            gold.merge_player_counts(sources["tallies"]), sources["history"]
        )

    def changed_rows(
        self, sources: NamedDataFrames, increments: NamedDataFrames
    ) -> DataFrame:
        affected = _filter_to_changed_keys(
            "account_id", *increments.values(), stored=self.table.read(), **sources
        )
        return diff_snapshots(
            affected["stored"], self.all_rows(affected), ["account_id"]
        )


class MatchKillCounts(DerivedTable):
    """Kills per match, with or without a start event. Partial counts for new kills are appended."""

    def __init__(self, source: SilverTables, tables: GoldTables) -> None:
        super().__init__(tables.match_tallies, kills=source.facts["kills"])

    def all_rows(self, sources: NamedDataFrames) -> DataFrame:
        return gold.kills_per_match(sources["kills"])


class MatchSummary(DerivedTable):
    """The match summary. Matches with new rows or kill counts are recomputed."""

    def __init__(self, source: SilverTables, tables: GoldTables) -> None:
        super().__init__(
            tables.matches, matches=source.matches, tallies=tables.match_tallies
        )

    def all_rows(self, sources: NamedDataFrames) -> DataFrame:
        totals_df = (
            sources["tallies"]
            .groupBy("match_id")
            .agg(F.sum("total_kills").alias("total_kills"))
        )
        return gold.summarise_matches(sources["matches"], totals_df)

    def changed_rows(
        self, sources: NamedDataFrames, increments: NamedDataFrames
    ) -> DataFrame:
        return self.all_rows(
            _filter_to_changed_keys("match_id", *increments.values(), **sources)
        )


class ItemCategoryStats(DerivedTable):
    """Pickups per category. New pickups are added to the stored counts."""

    def __init__(self, source: SilverTables, tables: GoldTables) -> None:
        super().__init__(tables.items, pickups=source.facts["pickups"])

    def all_rows(self, sources: NamedDataFrames) -> DataFrame:
        return gold.item_category_stats(sources["pickups"])

    def changed_rows(
        self, sources: NamedDataFrames, increments: NamedDataFrames
    ) -> DataFrame:
        counts_df = self.table.read().unionByName(self.all_rows(increments))
        return counts_df.groupBy("category").agg(
            F.sum("pickup_count").alias("pickup_count")
        )
