"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from arenalake import scratch
from arenalake.locations import Location
from arenalake.sources import table as tables
from arenalake.sources.table import KeyedTable, MergedTable, Table, read_table
from tests.building import make_dataframe
from tests.comparing import assert_same_rows
from tests.stopping import unreadable

SCHEMA = "key string, value int"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(make_dataframe(spark, [("a", 1)], SCHEMA))
    failing_df = spark.range(8, numPartitions=4).select(
        F.lit("b").alias("key"),
        F.when(F.col("id") < 7, 2)
        .otherwise(F.raise_error(F.lit("lost executor")))
        .alias("value"),
    )
    with pytest.raises(Exception, match="lost executor"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [("a", 1)])
    assert table.replace(make_dataframe(spark, [("c", 3)], SCHEMA)) == 1
    assert_same_rows(read_table(spark, str(tmp_path)), [("c", 3)])


def test_replace_writes_plain_parquet_and_removes_stale_files(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", SCHEMA)
    table.replace(make_dataframe(spark, [("a", 1)], SCHEMA))
    for _ in range(3):
        table.append(make_dataframe(spark, [("b", 1)], SCHEMA))
        table.replace(
            table.read()
            .filter("key = 'a'")
            .withColumn("value", F.col("value") + 1)
            .coalesce(1)
        )
    assert_same_rows(spark.read.parquet(table.path), [("a", 4)])
    assert (
        len(list(tmp_path.rglob("*.parquet"))) == 1
        and len(list(tmp_path.rglob("*.json"))) == 2
    )


def test_replace_archives_files_from_previous_run(spark, tmp_path, monkeypatch):
    table = Table(spark, f"{tmp_path}/table", SCHEMA)
    table.replace(make_dataframe(spark, [("a", 1)], SCHEMA))
    monkeypatch.setattr(tables, "_files_of_this_run", set())
    table.replace(make_dataframe(spark, [("a", 2)], SCHEMA))
    assert_same_rows(spark.read.parquet(table.path), [("a", 2)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/_tables/table/retired/*/table"), [("a", 1)]
    )


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").touch()
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path), SCHEMA).replace(make_dataframe(spark, [], SCHEMA))
    assert (tmp_path / "thesis.txt").exists()


@pytest.mark.parametrize(
    "write, renames_done", [("replace", 1), ("upsert", 1), ("upsert", 2)]
)
def test_write_interrupted_between_renames_is_recovered(
    spark, tmp_path, write, renames_done
):
    table = KeyedTable(spark, f"{tmp_path}/table", SCHEMA, ["key"])
    original_move = Location.move_unless_moved
    completed_moves = []
    table.replace(make_dataframe(spark, [("a", 1)], SCHEMA))

    def move_or_fail(source, target):
        if len(completed_moves) == renames_done:
            raise RuntimeError("stopped on purpose")
        completed_moves.append(original_move(source, target))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(Location, "move_unless_moved", move_or_fail)
        getattr(table, write)(make_dataframe(spark, [("a", 2)], SCHEMA), {"batch": 0})
    assert table.state().progress == {"batch": 0}
    assert_same_rows(spark.read.parquet(table.path), [("a", 2)])


def test_append_skips_already_committed_batches(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    written_counts = [
        table.append(make_dataframe(spark, [("a", n)], SCHEMA), {"batch": n})
        for n in (0, 0, 1, 0, 2)
    ]
    assert written_counts == [1, 0, 1, 0, 1]
    assert_same_rows(table.written_since(1), [("a", 1), ("a", 2)])
    table.replace(table.read())
    with pytest.raises(LookupError):
        table.written_since(1)


def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(
        make_dataframe(
            spark, [("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)], SCHEMA
        )
    )
    deleted_keys_df = make_dataframe(spark, [("b",), ("a",)], "key string")
    table.upsert(
        make_dataframe(spark, [("a", 3), (None, 2), (None, 2)], SCHEMA),
        {"batch": 0},
        deleted_keys_df,
    )
    expected = [("a", 3), ("c", 1), (None, 2), (None, 2)]
    assert_same_rows(table.read(), expected)
    for batch_id in (1, 2, 1):
        table.upsert(
            make_dataframe(spark, [("d", batch_id)], SCHEMA), {"batch": batch_id}
        )
    assert table.state().progress == {"batch": 2}
    assert_same_rows(spark.read.parquet(str(tmp_path)), [*expected, ("d", 2)])


def test_upsert_reads_only_affected_partitions(spark, tmp_path):
    schema = f"{SCHEMA}, shelf int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], partition_by="shelf")
    table.upsert(make_dataframe(spark, [("a", 1, 1), ("b", 1, 2), ("c", 1, 2)], schema))
    with unreadable(tmp_path.glob("shelf=1/*.parquet")):
        table.upsert(make_dataframe(spark, [("b", 2, 2), ("d", 2, 3)], schema))
    assert_same_rows(table.read(), [("a", 1, 1), ("b", 2, 2), ("c", 1, 2), ("d", 2, 3)])


def test_change_types_reflect_only_latest_merge(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), SCHEMA, ["key"])
    changes_schema = f"{SCHEMA}, change_type string"
    table.replace(make_dataframe(spark, [("0", 0)], SCHEMA))
    for i in range(1, 21):
        table.merge(make_dataframe(spark, [(str(i), i, "inserted")], changes_schema))
        unchanged_rows = [(str(j), j, "unchanged") for j in range(i)]
        assert_same_rows(
            table.read_with_change_type(), [*unchanged_rows, (str(i), i, "inserted")]
        )
    assert table.state().replaced_at == 1 and table.written_since(1).count() == 20


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "of another job").touch()
    long_lived_df = scratch.materialize(session.range(3))
    with scratch.short_lived_scratch(session):
        [temp_file] = scratch.materialize(
            session.range(1, numPartitions=1)
        ).inputFiles()
    assert (
        str(tmp_path) in temp_file
        and not Path(temp_file.removeprefix("file:")).exists()
    )
    assert long_lived_df.count() == 3 and (tmp_path / "of another job").exists()
    scratch.release(long_lived_df, session.range(1))
    assert not list(tmp_path.rglob("*.parquet"))


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
