"""File-based tables with a commit protocol that makes interrupted jobs safe to rerun.

A table directory contains only current data files, so any Parquet reader can open it. Each write goes to
a staging directory first. A commit log entry then records input progress and the renames that publish the
new files; if the job is interrupted during the renames, the next run completes them. The commit log and
staging directories are stored alongside the table in `_tables/<name>`. Concurrent writers are not supported.

Replaced files are deleted if the current run wrote them. Files from earlier runs are moved to
`_tables/<name>/retired` instead, to be cleaned up by a retention policy.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arenalake.locations import NO_SUCCESS_MARKER, Location
from arenalake.operators.history import DELETED, UNCHANGED, UPDATED
from arenalake.operators.joins import semi_join, anti_join
from arenalake.scratch import materialize, short_lived_scratch

Progress = Mapping[str, int]
# Writes files to the given directory and returns the number of rows written.
Writer = Callable[[str], int]

_CHANGES_FOLDER = "_changes"
_files_of_this_run: set[str] = set()


@dataclass(frozen=True)
class TableState:
    """The commit log entry for a table's latest write. The version is 0 before the first commit."""

    version: int = 0
    replaced_at: int = 0
    progress: dict[str, int] = field(default_factory=dict)
    definition: dict[str, str] = field(default_factory=dict)
    renames: list[tuple[str, str]] = field(default_factory=list)

    def covers(self, progress: Progress | None) -> bool:
        """Return whether every input in `progress` has already been committed up to the given offset."""
        return bool(progress) and all(
            self.progress.get(k, -1) >= v for k, v in progress.items()
        )


class Table:
    """A persisted table that supports overwrites and appends.

    A write may include `progress`: the offset consumed from each input, such as a streaming batch ID or
    another table's version. An append is skipped if its progress is already committed, making it idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.partition_by = partition_by
        self.file_format = file_format
        self._parent, self._name = posixpath.split(self.path)
        self._side = f"_tables/{self._name}"

    def state(self) -> TableState:
        """Return the table state after completing any pending renames from an interrupted commit.

        If the table directory was deleted externally, its progress is reset as well.
        """
        state = _read_latest_state(self.spark, self.path)
        if state.renames and self._at(state.renames[-1][0]).exists():
            self._rename(state.renames)
        return (
            state
            if self._at(self._name).exists()
            else TableState(state.version, replaced_at=state.version)
        )

    def required(self) -> Self:
        """Return the table, or raise if it does not exist, so a mistyped path is not read as an empty source."""
        if not (self.state().version and self._at(self._name).exists()):
            raise FileNotFoundError(f"no table in {self.path}")
        return self

    def read(self) -> DataFrame:
        """Read the table's current data files."""
        self.state()
        return self.read_files([""] if self._at(self._name).exists() else [])

    def read_files(self, names: Iterable[str]) -> DataFrame:
        """Read the given files or directories, specified relative to the table root."""
        paths = [f"{self.path}/{name}" for name in names]
        options = {"basePath": self.path} if paths else {}
        return self.spark.read.load(paths, self.file_format, self.schema, **options)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions whose values appear in `df`, without listing any other partition."""
        if self.partition_by is None:
            return self.read()
        self.state()
        partition_values = (
            df.select(F.col(self.partition_by).cast("string")).distinct().collect()
        )
        partition_dirs = (
            f"{self.partition_by}={value}" for (value,) in partition_values
        )
        return self.read_files(
            name for name in partition_dirs if self._at(f"{self._name}/{name}").exists()
        )

    def written_since(self, version: int) -> DataFrame:
        """Read the rows appended after `version`. Files are pruned by name, so older ones are not opened."""
        self._check_not_replaced_since(version)
        return self.read().filter(
            F.col("_metadata.file_name") > _file_prefix(version + 1)
        )

    def replace(
        self, df: DataFrame, progress: Progress | None = None, **options: int | str
    ) -> int:
        """Overwrite the table with `df` and return the row count. `options` are passed to Spark's writer."""
        return self.replace_files(self._writer(df, **options), progress)

    def replace_files(self, write_fn: Writer, progress: Progress | None = None) -> int:
        """Overwrite the table with the output of `write_fn`. Reject a non-empty directory that is not a table."""
        if not self.state().version and self._at(self._name).names():
            raise FileExistsError(
                f"{self.path} holds files but no table; name a new or empty folder"
            )
        return self._commit(write_fn, progress, dropped=None)

    def append(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Append `df` and return the number of rows written."""
        return (
            0
            if self.state().covers(progress)
            else self._commit(self._writer(df), progress, dropped=[])
        )

    def rewrite(
        self, files: Sequence[str], df: DataFrame, verify: Callable[[DataFrame], None]
    ) -> None:
        """Replace `files` with `df`. `verify` runs on the staged data and may raise to abort the commit."""

        def write_and_verify(folder: str) -> int:
            row_count = self._writer(df)(folder)
            verify(self.spark.read.load(folder, self.file_format, self.schema))
            return row_count

        self._commit(write_and_verify, None, files)

    def _writer(self, df: DataFrame, **options: int | str) -> Writer:
        def write(folder: str) -> int:
            observation = Observation()
            observed_df = df.selectExpr(*self.columns).observe(
                observation, F.count("*").alias("rows")
            )
            writer = observed_df.write.options(
                ignoreNullFields=False, **NO_SUCCESS_MARKER, **options
            )
            writer.save(folder, self.file_format, partitionBy=self.partition_by)
            return observation.get["rows"]

        return write

    def _commit(
        self, write_fn: Writer, progress: Progress | None, dropped: Sequence[str] | None
    ) -> int:
        """Stage and commit new files, replacing the `dropped` files, or all files if `dropped` is None."""
        previous_state = self.state()
        version = previous_state.version + 1
        staging_dir = f"{self._side}/staged-{uuid.uuid4().hex}"
        retired_dir = f"{self._side}/retired/{version:010d}"
        try:
            row_count = write_fn(self._at(staging_dir).path)
        except BaseException:
            self._at(staging_dir).delete()
            raise

        staged_files = self._at(staging_dir).files()
        if dropped is None:
            target_paths = {name: f"{self._name}/{name}" for name in staged_files}
            old_paths = [
                name
                for name in (self._name, f"{self._side}/{_CHANGES_FOLDER}")
                if self._at(name).exists()
            ]
            renames = [
                *((name, f"{retired_dir}/{name}") for name in old_paths),
                (staging_dir, self._name),
            ]
        else:
            target_paths = {
                name: self._place_of(name, version)
                for name in staged_files
                if row_count or dropped
            }
            old_paths = [f"{self._name}/{name}" for name in dropped]
            renames = [
                *(
                    (f"{staging_dir}/{name}", target)
                    for name, target in target_paths.items()
                ),
                *((name, f"{retired_dir}/{name}") for name in old_paths),
                (staging_dir, f"{staging_dir}-emptied"),
            ]
            self._at(self._name).make_folder()
        new_state = TableState(
            version=version,
            replaced_at=version if dropped is None else previous_state.replaced_at,
            progress={**previous_state.progress, **(progress or {})},
            definition={"schema": self.schema, "file_format": self.file_format},
            renames=renames,
        )
        commit_file = f"{self._side}/notes/{version:010d}.json"
        self._at(commit_file).publish_text(json.dumps(asdict(new_state)))
        self._rename(renames)

        self._at(f"{staging_dir}-emptied").delete()
        self._delete_if_own(retired_dir, self._at(retired_dir).files())
        expired_commit_file = f"{self._side}/notes/{version - 2:010d}.json"
        self._delete_if_own(expired_commit_file, [expired_commit_file])
        _files_of_this_run.update(
            posixpath.join(self._parent, name)
            for name in (commit_file, *target_paths.values())
        )
        return row_count

    def _place_of(self, staged_file: str, version: int) -> str:
        folder, name = posixpath.split(staged_file)
        if folder == _CHANGES_FOLDER:
            return f"{self._side}/{_CHANGES_FOLDER}/{version:010d}/{name}"
        return posixpath.join(self._name, folder, _file_prefix(version) + name)

    def _rename(self, renames: Iterable[tuple[str, str]]) -> None:
        for source, target in renames:
            self._at(source).move_unless_moved(self._at(target))

    def _delete_if_own(self, name: str, original_paths: list[str]) -> None:
        files = {posixpath.join(self._parent, path) for path in original_paths}
        if files and files <= _files_of_this_run:
            self._at(name).delete()
        _files_of_this_run.difference_update(files)

    def _check_not_replaced_since(self, version: int) -> None:
        if version < self.state().replaced_at:
            raise LookupError(f"{self.path} was replaced after version {version}")

    def _at(self, name: str) -> Location:
        return Location(self.spark, posixpath.join(self._parent, name))


class _KeyRewritableTable(Table):
    """A copy-on-write table that replaces rows by key, rewriting only the affected files.

    Keys need not be unique, and key matching is null-safe. In a partitioned table, each key is matched
    only within the partition of its incoming row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)

    def _files_and_new_rows(
        self, inserts_df: DataFrame, deletes_df: DataFrame
    ) -> tuple[list[str], DataFrame]:
        """Return the files that contain a key from `deletes_df`, and the rows that replace those files."""
        file_col = F.substring_index(
            "_metadata.file_path", "/", -2 if self.partition_by else -1
        ).alias("file")
        matched_df = semi_join(
            self.read_partitions_of(deletes_df).select(*self.key, file_col),
            deletes_df,
            self.key,
        )
        files = [row.file for row in matched_df.select("file").distinct().collect()]
        output_df = inserts_df.select(self.columns)
        if files:
            output_df = output_df.unionByName(
                anti_join(self.read_files(files), deletes_df, self.key)
            )
        return files, output_df.hint("rebalance", *filter(None, [self.partition_by]))


class KeyedTable(_KeyRewritableTable):
    """A keyed table maintained by streaming upserts."""

    def upsert(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert `df` by key and delete the keys in `deleted`. If a key is in both, the upsert takes precedence."""
        if not self.state().covers(progress):
            with short_lived_scratch(self.spark):
                df = materialize(df)
                lookup_cols = [
                    name
                    for name in self.columns
                    if name in (*self.key, self.partition_by)
                ]
                deletes_df = (
                    df
                    if deleted is None
                    else df.select(lookup_cols).union(deleted.select(lookup_cols))
                )
                self.update(df, deletes_df, progress)

    def update(
        self,
        inserts_df: DataFrame,
        deletes_df: DataFrame,
        progress: Progress | None = None,
    ) -> None:
        """Delete the keys in `deletes_df`, then insert `inserts_df`. Insert-only updates read no existing data."""
        if not self.state().covers(progress):
            files, output_df = self._files_and_new_rows(inserts_df, deletes_df)
            self._commit(self._writer(output_df), progress, files)


class MergedTable(_KeyRewritableTable):
    """A table that records each merge in a change data feed for downstream consumers."""

    def merge(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Merge `df` by key. Rows marked as deleted in the optional `change_type` column only delete their key."""
        if self.state().covers(progress):
            return
        if "change_type" not in df.columns:
            df = df.withColumn("change_type", F.lit(UPDATED))
        with short_lived_scratch(self.spark):
            changes_df = materialize(df.select(*self.columns, "change_type"))
            files, output_df = self._files_and_new_rows(
                changes_df.filter(F.col("change_type") != DELETED), changes_df
            )

            def write_with_changes(folder: str) -> int:
                row_count = self._writer(output_df)(folder)
                changes_df.write.options(**NO_SUCCESS_MARKER).parquet(
                    f"{folder}/{_CHANGES_FOLDER}"
                )
                return row_count

            self._commit(write_with_changes, progress, files)

    def written_since(self, version: int) -> DataFrame:
        """Read the rows upserted or deleted after `version`, with their `change_type`."""
        self._check_not_replaced_since(version)
        changes_dir = self._at(f"{self._side}/{_CHANGES_FOLDER}")
        paths = [
            f"{changes_dir.path}/{name}"
            for name in changes_dir.names()
            if int(name) > version
        ]
        return self.spark.read.load(
            paths, "parquet", f"{self.schema}, change_type string"
        )

    def read_with_change_type(self) -> DataFrame:
        """Read the current rows with their `change_type` from the latest non-empty merge."""
        current_df = self.read()
        last_version = self._at(f"{self._side}/{_CHANGES_FOLDER}").greatest_number(
            default=self.state().version + 1
        )
        changes_df = self.written_since(last_version - 1)
        unchanged_df = anti_join(current_df, changes_df, self.key).withColumn(
            "change_type", F.lit(UNCHANGED)
        )
        return unchanged_df.unionByName(
            changes_df.filter(F.col("change_type") != DELETED)
        )


def write_table(df: DataFrame, path: str) -> int:
    """Overwrite the table at `path` with the data and schema of `df`, and return the row count."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
    return Table(df.sparkSession, path, schema).replace(df)


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether a table at `path` has at least one commit."""
    return _read_latest_state(spark, path).version > 0


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by this library using its committed schema, even if it has no data files."""
    state = _read_latest_state(spark, path)
    if not state.version:
        raise FileNotFoundError(f"no table in {path}")
    return Table(spark, path, **state.definition).read()


def stored(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _read_latest_state(spark: SparkSession, path: str) -> TableState:
    parent, name = posixpath.split(path.rstrip("/"))
    commit_log_dir = Location(spark, posixpath.join(parent, "_tables", name, "notes"))
    version = commit_log_dir.greatest_number(default=0)
    if not version:
        return TableState()
    return TableState(
        **json.loads(
            Location(spark, f"{commit_log_dir.path}/{version:010d}.json").read_text()
        )
    )


def _file_prefix(version: int) -> str:
    """Return the name prefix for files added in `version`. It sorts after the `part-` prefix used by overwrites."""
    return f"v{version:010d}-"
