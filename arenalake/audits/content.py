"""Event content audits: event type frequency, payload schema drift and missing account ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.functions import json_text
from arenalake.functions.nulls import all_present
from arenalake.functions.numbers import zero_if_null
from arenalake.layers.silver import is_type
from arenalake.operators.joins import null_safe_join
from arenalake.operators.ranking import first_per_key
from arenalake.operators.running import (
    BlockedOrder,
    materialize_range_blocks,
    with_row_number,
)
from arenalake.schemas import DELIVERY_ORDER, KILL, PAYLOAD_FIELDS, PICKUP
from arenalake.scratch import materialize

SAMPLE_CHARACTERS = 2000


def event_type_frequency(bronze: DataFrame) -> DataFrame:
    """Rank Bronze event types by frequency, with the earliest delivered row of each as a sample.

    Counting does not read payloads. Only rows at a type's earliest Kafka timestamp are sample candidates.
    """
    type_counts = bronze.groupBy("event_type").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("match_id").alias("match_count"),
        F.min("kafka_timestamp").alias("kafka_timestamp"),
    )
    # A faulty producer can emit a distinct event type for every row, so rank the types in blocks.
    sort_key = F.struct(-F.col("row_count"), F.isnull("event_type"), "event_type")
    type_counts = materialize_range_blocks(
        type_counts.withColumn("precedence", sort_key), "precedence"
    )
    ranks = with_row_number(
        type_counts, "rank", BlockedOrder([], F.col("block"), ["precedence"])
    )

    truncated_events = bronze.withColumn(
        "payload", F.substring("payload", 1, SAMPLE_CHARACTERS)
    )
    earliest_events = null_safe_join(
        truncated_events, type_counts, ["event_type", "kafka_timestamp"], "inner"
    )
    samples = first_per_key(earliest_events, ["event_type"], DELIVERY_ORDER)
    return null_safe_join(
        samples, ranks.select("event_type", "rank"), ["event_type"]
    ).select(
        "event_type",
        "row_count",
        (F.col("row_count") / type_counts.agg(F.sum("row_count")).scalar()).alias(
            "row_share"
        ),
        "match_count",
        F.col("rank").cast("int").alias("frequency_rank"),
        F.col("event_id").alias("sample_event_id"),
        F.col("payload").alias("sample_payload"),
    )


def payload_schema_drift(envelopes: DataFrame) -> DataFrame:
    """Report observed payload fields and JSON types per event type, with first and last seen dates.

    `status` is undeclared, mistyped or ok, based on comparison with `schemas.PAYLOAD_FIELDS`.
    """
    fields = F.inline(json_text.field_kinds(F.col("payload")))
    actual_type = F.col("json_kind")
    expected_type = _expected_json_type()
    status = (
        F.when(expected_type.isNull(), "undeclared")
        .when((actual_type == "null") | (actual_type == expected_type), "ok")
        .otherwise("mistyped")
    )
    return (
        envelopes.select("event_type", "ingestion_date", fields)
        .groupBy("event_type", "field_name", "json_kind")
        .agg(
            F.count("*").alias("event_count"),
            F.min("ingestion_date").alias("first_seen"),
            F.max("ingestion_date").alias("last_seen"),
        )
        .withColumn("status", status)
    )


def _expected_json_type() -> Column:
    return F.coalesce(
        *[
            F.when(
                is_type(event_type) & (F.col("field_name") == name),
                "string" if data_type == "string" else "number",
            )
            for event_type, fields in PAYLOAD_FIELDS.items()
            for name, data_type in fields.items()
        ]
    )


def recover_account_ids(events: DataFrame) -> DataFrame:
    """Recover missing account ids by looking up the player's nickname within the same match.

    `events` holds typed kill and pickup events. An id is recovered only if there is exactly one candidate.
    """

    def build_player_ref(role: str, prefix: str) -> Column:
        player_columns = [
            F.col(prefix + name).alias(name) for name in ("account_id", "nickname")
        ]
        return F.struct(F.lit(role).alias("role_name"), *player_columns)

    roles = F.when(
        is_type(KILL),
        F.array(
            build_player_ref("attacker", "attacker_"),
            build_player_ref("victim", "victim_"),
        ),
    ).when(is_type(PICKUP), F.array(build_player_ref("picker", "")))
    player_refs = materialize(events.select("event_id", "match_id", F.inline(roles)))
    candidates = (
        player_refs.filter(all_present("match_id", "nickname", "account_id"))
        .select("match_id", "nickname", "account_id")
        .distinct()
        .groupBy("match_id", "nickname")
        .agg(F.count("*").alias("candidates"), F.min("account_id").alias("candidate"))
    )
    refs_without_id = player_refs.filter(F.col("account_id").isNull())
    return null_safe_join(refs_without_id, candidates, ["match_id", "nickname"]).select(
        "event_id",
        "role_name",
        "match_id",
        "nickname",
        zero_if_null("candidates").alias("candidate_count"),
        F.when(F.col("candidates") == 1, F.col("candidate")).alias(
            "recovered_account_id"
        ),
    )
