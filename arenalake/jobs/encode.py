"""Encode typed actions from game servers as daily files ready for publishing."""

import logging
from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake import schemas
from arenalake.faults import FAULTS, LogKeys, shuffle_sort_key, inject_faults
from arenalake.functions import json_text
from arenalake.functions.hashing import hash_bin
from arenalake.functions.numbers import floor_div
from arenalake.layers.envelopes import encode_actions
from arenalake.layers.silver import is_type
from arenalake.operators.joins import null_safe_join
from arenalake.operators.running import BlockedOrder, with_row_number
from arenalake.scratch import materialize, short_lived_scratch
from arenalake.sources.inputs import INPUT_SCHEMAS
from arenalake.sources.named_files import write_named_files
from arenalake.sources.row_files import read_rows
from arenalake.sources.table import Table

log = logging.getLogger(__name__)

ACTION_KEYS = LogKeys(("action_id",), "file_day")
# A JSON array is not splittable across tasks, so high-volume days are written as multiple files.
ENVELOPES_PER_FILE = 20_000


def land_actions(
    spark: SparkSession,
    actions_path: str,
    item_lists_path: str,
    landing_dir: str,
    faults: Sequence[Literal[*FAULTS]] = (),
    seed: int = 0,
) -> None:
    """Encode typed actions as envelopes and write them as daily files, optionally injecting faults.

    Overwrites the files from any previous run in the directory. Event ids are deterministic, so Silver
    deduplicates an action that is published twice.
    """
    actions_df = read_rows(spark, actions_path, INPUT_SCHEMAS["match_actions"])
    item_lists_df = read_rows(spark, item_lists_path, INPUT_SCHEMAS["item_lists"])
    with short_lived_scratch(spark):
        write_day_files(
            build_dated_envelopes(actions_df, item_lists_df), landing_dir, faults, seed
        )


def build_dated_envelopes(actions_df: DataFrame, item_lists_df: DataFrame) -> DataFrame:
    """Materialize one envelope per distinct action, with its match's earliest start date as `file_day`."""
    starts_df = actions_df.filter(
        is_type(schemas.MATCH_START) & F.col("match_id").isNotNull()
    )
    start_dates_df = starts_df.groupBy("match_id").agg(
        F.min("action_time").cast("date").alias("file_day")
    )
    return materialize(
        null_safe_join(
            encode_actions(actions_df, item_lists_df), start_dates_df, ["match_id"]
        )
    )


def write_day_files(
    envelopes_df: DataFrame,
    landing_dir: str,
    faults: Collection[str] = (),
    seed: int = 0,
    envelopes_per_file: int = ENVELOPES_PER_FILE,
) -> DataFrame:
    """Write `build_dated_envelopes` output as JSON arrays named `<day>-<number>.json`; return the rows written.

    Each day is ordered by action id unless shuffled. Matches without a start event go to `undated` files.
    """
    # Shuffling is left to the block-wise row numbering below, which avoids a global sort.
    output_df = materialize(
        inject_faults(envelopes_df, set(faults) - {"disorder"}, seed, ACTION_KEYS)
    )
    sort_key = shuffle_sort_key(output_df, seed, ACTION_KEYS)
    shuffled_order = BlockedOrder(
        ["file_day"], hash_bin(sort_key), [sort_key, "action_id"]
    )
    action_order = BlockedOrder(
        ["file_day"], F.shiftright("action_id", 18), ["action_id"]
    )
    numbered_df = with_row_number(
        output_df, "position", shuffled_order if "disorder" in faults else action_order
    )

    path = F.format_string(
        "%s-%08d.json",
        _day_name(),
        floor_div(F.col("position") - 1, envelopes_per_file),
    )
    element = json_text.serialize(F.struct(*schemas.ENVELOPE_FIELDS)).alias("element")
    elements = F.sort_array(F.collect_list(F.struct("position", element)))["element"]
    body = F.concat(F.lit("[\n"), F.array_join(elements, ",\n"), F.lit("\n]\n"))
    daily_counts = sorted(output_df.groupBy(_day_name()).count().collect())

    def write_files(output_dir: str) -> int:
        write_named_files(
            numbered_df.groupBy(path.alias("path")).agg(body.alias("body")), output_dir
        )
        return sum(count for _, count in daily_counts)

    Table(
        output_df.sparkSession, landing_dir, schemas.ENVELOPE_SCHEMA, file_format="json"
    ).replace_files(write_files)
    for day, count in daily_counts:
        log.info("wrote %d envelopes for %s", count, day)
    return output_df


def _day_name() -> Column:
    return F.coalesce(F.col("file_day").cast("string"), F.lit("undated"))
