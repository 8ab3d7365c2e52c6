"""Envelope serialization: encode typed actions as topic records and decode records into Bronze rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake import schemas
from arenalake.functions import json_text
from arenalake.functions.hashing import stable_uuid
from arenalake.functions.nulls import all_present
from arenalake.functions.times import format_iso_timestamp, parse_micros
from arenalake.operators.joins import null_safe_join
from arenalake.schemas import (
    ENVELOPE_FIELDS,
    KNOWN_TYPES,
    LINEAGE_FIELDS,
    PICKUP,
    REQUIRED_FIELDS,
)

# Item lists whose name is used as the category; all other items default to ammunition.
LISTED_CATEGORIES = ("Weapon", "Healing", "Armor")
DEFAULT_CATEGORY = "Ammo"


def with_item_category(df: DataFrame, item_lists: DataFrame) -> DataFrame:
    """Add the `category` of each `item_id`, and an `is_listed` flag for items found in any list."""
    list_name = F.col("list_name")
    category = F.when(list_name.isin(*LISTED_CATEGORIES), list_name).otherwise(
        DEFAULT_CATEGORY
    )
    return null_safe_join(df, item_lists, ["item_id"]).select(
        *df.columns,
        category.alias("category"),
        list_name.isNotNull().alias("is_listed")
    )


def classify_pickups(actions: DataFrame, item_lists: DataFrame) -> DataFrame:
    """Return the item and category of each distinct pickup action."""
    pickups = actions.filter(F.col("event_type") == PICKUP).select(
        "action_id", "detail.item_id"
    )
    return with_item_category(pickups.distinct(), item_lists)


def encode_actions(actions: DataFrame, item_lists: DataFrame) -> DataFrame:
    """Wrap each distinct action in an envelope with a deterministic event id."""
    flat_actions = actions.select(
        "action_id", "event_type", "match_id", "action_time", "detail.*"
    )
    payloads = [
        F.when(
            F.col("event_type") == event_type,
            json_text.serialize(_build_payload(event_type)),
        )
        for event_type in KNOWN_TYPES
    ]
    return (
        with_item_category(flat_actions, item_lists)
        .select(
            "action_id",
            stable_uuid("action", F.col("action_id")).alias("event_id"),
            "event_type",
            "match_id",
            format_iso_timestamp("action_time").alias("event_time"),
            F.coalesce(*payloads, F.lit("{}")).alias("payload"),
        )
        .distinct()
    )


def _build_payload(event_type: str) -> Column:
    """Build an event type's payload struct. JSON has no infinity or NaN, so those become null."""
    fields = [
        (
            F.when(F.abs(name) < float("inf"), F.col(name)).alias(name)
            if data_type == "double"
            else name
        )
        for name, data_type in schemas.PAYLOAD_FIELDS[event_type].items()
    ]
    return F.struct(*fields)


def with_record_bytes(envelopes: DataFrame) -> DataFrame:
    """Replace the envelope columns with a binary `record_key` (match id) and `record_value` (JSON)."""
    return envelopes.withColumns(
        {
            "record_key": F.col("match_id").cast("binary"),
            "record_value": json_text.serialize(F.struct(*ENVELOPE_FIELDS)).cast(
                "binary"
            ),
        }
    ).drop(*ENVELOPE_FIELDS)


def _parse_envelope() -> Column:
    text = F.try_validate_utf8(F.col("record_value").cast("string"))
    return json_text.parse_object(text, schemas.ENVELOPE_SCHEMA)


def decode_records(records: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Decode records into envelope and lineage columns. Undecodable values yield null envelope fields."""
    return records.select(
        json_text.expand_struct(_parse_envelope()), *LINEAGE_FIELDS, *extra_cols
    )


def to_bronze_rows(records: DataFrame, processing_date: date) -> DataFrame:
    """Decode records and add the processing date, so late events do not modify old partitions."""
    return decode_records(records).withColumn("ingestion_date", F.lit(processing_date))


def delivery_lag() -> Column:
    """Return the microseconds from event time to Kafka timestamp, or null if the time is unparseable."""
    return F.unix_micros("kafka_timestamp") - parse_micros("event_time")


def envelope_validation_error() -> Column:
    """Return the first validation error of a decoded envelope, or null if it is valid."""
    return (
        F.when(~all_present(*REQUIRED_FIELDS), "missing_field")
        .when(~F.col("event_type").isin(*KNOWN_TYPES), "unknown_type")
        .when(parse_micros("event_time").isNull(), "bad_time")
        .when(~json_text.is_object(F.coalesce("payload", F.lit("{}"))), "bad_payload")
    )


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add the decoded envelope and a `reason` column with the first validation error, or null if valid."""
    reason = F.coalesce(
        F.when(F.col("value_bytes") == 0, "empty").when(
            F.col("envelope").isNull(), "malformed"
        ),
        envelope_validation_error(),
        F.when(
            ~F.col("record_key").eqNullSafe(F.col("match_id").cast("binary")),
            "key_mismatch",
        ),
    )
    size = F.coalesce(F.octet_length("record_value"), F.lit(0)).cast("bigint")
    return (
        records.select(
            "*",
            size.alias("value_bytes"),
            F.explode(F.array(_parse_envelope())).alias("envelope"),
        )
        .select("*", "envelope.*")
        .withColumn("reason", reason)
        .drop("envelope")
    )
