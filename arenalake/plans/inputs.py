"""Query inputs, read from raw input tables or from a lake built by the jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arenalake.layers import gold, profiles, silver
from arenalake.layers.tables import LakeLayout, SilverTables
from arenalake.schemas import GAMEPLAY_TYPES, KILL, LIFECYCLE_TYPES, payload_fields
from arenalake.scratch import materialize, scratch_path
from arenalake.sources.bronze import read_bronze, store_bronze
from arenalake.sources.day_files import land_files
from arenalake.sources.inputs import input_path, read_input
from arenalake.sources.row_files import write_json_arrays
from arenalake.sources.table import is_table
from arenalake.sources.topic import FolderTopic

SEED = 7
MATCH_COLUMNS = ("match_id", "event_time", *payload_fields(*LIFECYCLE_TYPES))


class Inputs:
    """Inputs backed by a directory of raw tables. Silver rows are derived on the fly."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def bronze(self) -> DataFrame:
        return self.table("bronze_events")

    def topic(self) -> FolderTopic:
        return FolderTopic(self.spark, input_path(self.data_dir, "topic_records"))

    def all_events(self, *parsed_types: str) -> DataFrame:
        """Return events of all types, with at least the payload fields of `parsed_types`."""
        return silver.typed_events(self.bronze(), parsed_types)

    def events(self, *event_types: str) -> DataFrame:
        """Return deduplicated events of the given types, with their payload fields as columns."""
        return silver.events_of_types(self.bronze(), event_types)

    def reusable(self, events_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Materialize `event_type` and `columns` so that repeated reads do not rerun deduplication."""
        return materialize(events_df.select("event_type", *columns))

    def settled_snapshots(self) -> DataFrame:
        return profiles.deduplicate_snapshots(self.table("profile_snapshots"))

    def profile_history(self) -> DataFrame:
        return profiles.profile_history(self.settled_snapshots())

    def gameplay(self) -> DataFrame:
        """Return the kill, damage and pickup events."""
        return self.events(*GAMEPLAY_TYPES)

    def kills(self) -> DataFrame:
        return silver.kills(self.events(KILL))

    def current_profiles(self) -> DataFrame:
        return profiles.current_profiles(self.profile_history())

    def player_stats(self) -> DataFrame:
        return gold.player_stats(
            gold.player_weapon_counts(self.kills()), self.profile_history()
        )

    def landing_folder(self) -> str:
        """Write the day files to a scratch landing directory and return its path."""
        output_dir = scratch_path(self.spark, "landing")
        land_files(self.table("event_files"), output_dir)
        return output_dir

    def snapshot_folder(self) -> str:
        """Write the profile snapshots as JSON array files and return the directory path."""
        output_dir = scratch_path(self.spark, "snapshots")
        write_json_arrays(self.table("profile_snapshots"), output_dir)
        return output_dir

    def bronze_folder(self) -> str:
        """Write the Bronze log partitioned by ingestion date and return the directory path."""
        output_dir = scratch_path(self.spark, "bronze")
        store_bronze(self.bronze(), output_dir)
        return output_dir


class LakeInputs(Inputs):
    """Inputs backed by a lake. Reports read its stored Silver tables, which are already deduplicated."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(spark, data_dir)
        self.lake = LakeLayout(data_dir)
        self.silver = SilverTables(spark, self.lake.silver)

    def bronze(self) -> DataFrame:
        return read_bronze(self.spark, self.lake.bronze)

    def topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.lake.topic)

    def all_events(self, *parsed_types: str) -> DataFrame:
        return self.silver.events()

    def events(self, *event_types: str) -> DataFrame:
        return self.silver.events(*event_types)

    def reusable(self, events_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return events_df.select("event_type", *columns)

    def settled_snapshots(self) -> DataFrame:
        return self.silver.snapshots.read()

    def profile_history(self) -> DataFrame:
        return self.silver.history.read()


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Return `LakeInputs` if `data_dir` contains a lake, otherwise `Inputs`."""
    is_lake = is_table(spark, f"{LakeLayout(data_dir).silver}/other_events")
    return LakeInputs(spark, data_dir) if is_lake else Inputs(spark, data_dir)
