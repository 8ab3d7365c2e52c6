"""Write a deterministic sample of whole matches, for inspection and development."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.functions.numbers import ceil_div
from arenalake.layers import silver
from arenalake.operators.joins import semi_join
from arenalake.operators.sampling import flag_stratified_sample
from arenalake.schemas import RECORD_ID, MATCH_START
from arenalake.scratch import materialize, short_lived_scratch
from arenalake.sources.table import stored, write_table


def write_match_sample(bronze: DataFrame, out_dir: str, seed: int) -> DataFrame:
    """Sample 10% of the matches per mode, write their events and return all matches with `is_sampled`.

    Sampling uses the record ids of the deduplicated events; full rows are fetched only at the end.
    """
    with short_lived_scratch(bronze.sparkSession):
        events = silver.typed_events(bronze, [MATCH_START]).select(
            "match_id", "mode", *RECORD_ID
        )
        events = materialize(events)
        matches = stored(sample_matches_by_mode(events, seed), f"{out_dir}/matches")
        sampled_events = semi_join(events, matches.filter("is_sampled"), ["match_id"])
        sampled_bronze = bronze.join(
            sampled_events, list(RECORD_ID), "left_semi"
        ).select(*bronze.columns)
        write_table(sampled_bronze, f"{out_dir}/events")
    return matches


def sample_matches_by_mode(events: DataFrame, seed: int, one_in: int = 10) -> DataFrame:
    """Return each match's mode and event count, flagging one in `one_in` per mode as `is_sampled`.

    At least one match is sampled per mode. The selection probability is independent of the event count.
    """
    matches = (
        events.filter(F.col("match_id").isNotNull())
        .groupBy("match_id", "mode")
        .count()
        .groupBy("match_id")
        .agg(F.min("mode").alias("mode"), F.sum("count").alias("event_count"))
    )
    return flag_stratified_sample(
        materialize(matches),
        "is_sampled",
        strata=["mode"],
        identity=["match_id"],
        quota=lambda stratum_size: ceil_div(stratum_size, one_in),
        seed=seed,
    )
