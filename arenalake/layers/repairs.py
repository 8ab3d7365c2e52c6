"""Repair quarantined records whose errors have an unambiguous fix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.functions.times import format_iso_timestamp, micros_to_timestamp_ntz
from arenalake.layers.envelopes import decode_records, envelope_validation_error
from arenalake.schemas import ENVELOPE_FIELDS, KNOWN_TYPES, LINEAGE_FIELDS, RECORD_ID

_EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"
_LENIENT_TIMESTAMP_PATTERN = r"\A\s*(\S{10})[ T](\S+?)Z?\s*\z"


def repair_records(records: DataFrame) -> DataFrame:
    """Repair records and return the envelopes that then pass validation, with their `repaired_fields`.

    Normalizes case and surrounding whitespace in event types, and timestamps that use epoch milliseconds,
    a space separator or a trailing Z. A missing match id is filled from the record key; if the two
    conflict, the match id takes precedence. Ids and payloads are never synthesized.
    """
    match_id = F.coalesce(
        "match_id", F.try_validate_utf8(F.col("record_key").cast("string"))
    )
    repair_exprs = {
        "event_type": _normalize_event_type(),
        "match_id": match_id,
        "event_time": _normalize_event_time(),
        "record_key": match_id.cast("binary"),
    }
    changed_fields = [
        F.when(~expr.eqNullSafe(F.col(name)), name)
        for name, expr in repair_exprs.items()
    ]
    return (
        decode_records(records, "record_key")
        .withColumn("repaired_fields", F.concat_ws(",", *changed_fields))
        .withColumns(repair_exprs)
        .filter(envelope_validation_error().isNull())
        .select(*ENVELOPE_FIELDS, *LINEAGE_FIELDS, "repaired_fields")
    )


def apply_repairs(deliveries: DataFrame, repaired_records: DataFrame) -> DataFrame:
    """Replace each delivery's envelope with its repaired version, if any, joining on partition and offset."""
    repairs = repaired_records.groupBy(*RECORD_ID).agg(
        F.min(F.struct(*ENVELOPE_FIELDS)).alias("cure")
    )
    envelope = F.coalesce("cure", F.struct(*ENVELOPE_FIELDS))
    joined = deliveries.join(repairs, list(RECORD_ID), "left")
    return joined.withColumns(
        {name: envelope[name] for name in ENVELOPE_FIELDS}
    ).select(deliveries.columns)


def _normalize_event_type() -> Column:
    raw_type = F.col("event_type")
    return F.coalesce(
        *[
            F.when(raw_type.rlike(rf"(?i)\A\s*{name}\s*\z"), name)
            for name in KNOWN_TYPES
        ]
    )


def _normalize_event_time() -> Column:
    millis = F.regexp_extract("event_time", _EPOCH_MILLIS_PATTERN, 0).try_cast("bigint")
    normalized_time = F.regexp_replace(
        "event_time", _LENIENT_TIMESTAMP_PATTERN, "$1T$2"
    )
    return F.coalesce(
        format_iso_timestamp(micros_to_timestamp_ntz(millis * 1000)), normalized_time
    )
