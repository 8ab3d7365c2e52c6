"""Audit Bronze deliveries for duplicates, late arrivals, offset gaps and out-of-order events."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.hashing import digest
from arenalake.functions.nulls import all_present
from arenalake.functions.numbers import zero_if_null, total
from arenalake.functions.times import SECOND, parse_micros, utc_date
from arenalake.layers.envelopes import delivery_lag
from arenalake.layers.silver import deduplicate
from arenalake.operators.joins import null_safe_join
from arenalake.operators.running import BlockedOrder, with_preceding_max
from arenalake.operators.unions import union_all
from arenalake.schemas import (
    CONTENT_FIELDS,
    DELIVERY_ORDER,
    ENVELOPE_FIELDS,
    LINEAGE_FIELDS,
    REQUIRED_FIELDS,
)
from arenalake.scratch import materialize


def _offset_order(*keys: str) -> BlockedOrder:
    """Return the offset ordering within a topic partition, in blocks of at most 262,144 records."""
    block = F.shiftright("kafka_offset", 18)
    return BlockedOrder([*keys, "kafka_partition"], block, ["kafka_offset"])


def duplicate_deliveries(bronze: DataFrame) -> DataFrame:
    """Return events delivered more than once, with their version, partition and day counts.

    Duplicates are detected from the id column alone, so the distinct counts only process their rows.
    """
    rows_with_id = bronze.filter(F.col("event_id").isNotNull())
    duplicate_ids = (
        rows_with_id.groupBy("event_id").count().filter("count > 1").drop("count")
    )
    deliveries = rows_with_id.withColumn("version", digest(*CONTENT_FIELDS))
    return (
        null_safe_join(deliveries, duplicate_ids, ["event_id"], "inner")
        .groupBy("event_id")
        .agg(
            F.count("*").alias("delivery_count"),
            F.count_distinct("version").alias("version_count"),
            F.count_distinct("kafka_partition").alias("partition_count"),
            F.count_distinct("ingestion_date").alias("day_count"),
            F.min("kafka_timestamp").alias("first_timestamp"),
            F.max("kafka_timestamp").alias("last_timestamp"),
        )
    )


def reissued_events(bronze: DataFrame) -> DataFrame:
    """Return events that duplicate an earlier event under a new id, with the `original_event_id`.

    Retries sent with new ids bypass deduplication, and a reissued start or end event doubles the
    rows of its match. Only events with all required fields are compared.
    """
    content_hash = digest(*CONTENT_FIELDS).alias("content")
    events = deduplicate(bronze.select(*REQUIRED_FIELDS, *DELIVERY_ORDER, content_hash))
    events = materialize(events.filter(all_present(*REQUIRED_FIELDS)))
    duplicate_hashes = (
        events.groupBy("content").count().filter("count > 1").drop("count")
    )
    duplicates = null_safe_join(events, duplicate_hashes, ["content"], "inner")
    originals = duplicates.groupBy("content").agg(
        F.min(F.struct(*DELIVERY_ORDER, "event_id")).alias("first")
    )
    delay = F.unix_micros("kafka_timestamp") - F.unix_micros("first.kafka_timestamp")
    is_reissued = F.col("event_id") != F.col("first.event_id")
    return null_safe_join(
        duplicates, originals, ["content"], "inner", is_reissued
    ).select(
        *REQUIRED_FIELDS,
        F.col("first.event_id").alias("original_event_id"),
        (delay / SECOND).alias("delay_seconds"),
    )


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Return the distribution of event dates within each ingestion date."""
    event_date = utc_date(parse_micros("event_time")).alias("event_date")
    daily_row_count = F.sum("row_count").over(Window.partitionBy("ingestion_date"))
    return (
        bronze.groupBy("ingestion_date", event_date)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("match_id").alias("match_count"),
            (F.max(delivery_lag()) / SECOND).alias("max_lag_seconds"),
        )
        .select(
            "ingestion_date",
            "event_date",
            F.datediff("ingestion_date", "event_date").alias("days_late"),
            "row_count",
            "match_count",
            (F.col("row_count") / daily_row_count).alias("day_share"),
            "max_lag_seconds",
        )
    )


def offset_gaps(bronze: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive records of each topic partition."""
    record = F.struct("kafka_offset", "kafka_timestamp")
    with_previous = with_preceding_max(
        bronze.select(*LINEAGE_FIELDS), "before", record, _offset_order()
    )
    offset = F.col("kafka_offset")
    previous_offset = F.col("before.kafka_offset")
    return with_previous.filter(offset > previous_offset + 1).select(
        "kafka_partition",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_count"),
        F.col("before.kafka_timestamp").alias("before_timestamp"),
        F.col("kafka_timestamp").alias("after_timestamp"),
    )


def topic_lag(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the size and oldest timestamp of each partition's backlog past Bronze's last offset.

    `skipped_offsets` counts the offsets between Bronze and the first pending record. A high count
    may mean that retention deleted records before they were ingested.
    """
    stored_offsets = bronze.groupBy("kafka_partition").agg(
        F.max("kafka_offset").alias("stored_offset")
    )
    offset = F.col("kafka_offset")
    stored_offset = F.col("stored_offset")

    def when_pending(value: Column) -> Column:
        return F.when(stored_offset.isNull() | (offset > stored_offset), value)

    return (
        null_safe_join(
            records.withColumn("size", F.octet_length("record_value")),
            stored_offsets,
            ["kafka_partition"],
        )
        .groupBy("kafka_partition", "stored_offset")
        .agg(
            F.max(offset).alias("latest_offset"),
            F.count(when_pending(offset)).alias("waiting_records"),
            total(when_pending(F.col("size"))).alias("waiting_bytes"),
            F.min(when_pending(F.col("kafka_timestamp"))).alias("waiting_since"),
            zero_if_null(F.min(when_pending(offset)) - stored_offset - 1).alias(
                "skipped_offsets"
            ),
        )
    )


def key_affinity(bronze: DataFrame) -> DataFrame:
    """Return each match's partition count and the count and maximum lag of its out-of-order events."""
    events = bronze.filter(F.col("match_id").isNotNull()).select(
        "match_id",
        "kafka_partition",
        "kafka_offset",
        parse_micros("event_time").alias("micros"),
    )
    events = with_preceding_max(
        events, "latest_before", F.col("micros"), _offset_order("match_id")
    )
    event_time_lag = F.col("latest_before") - F.col("micros")
    out_of_order_lag = F.when(event_time_lag > 0, event_time_lag)
    return events.groupBy("match_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("kafka_partition").alias("partition_count"),
        F.count(out_of_order_lag).alias("out_of_order_count"),
        (zero_if_null(F.max(out_of_order_lag)) / SECOND).alias("max_disorder_seconds"),
    )


def union_stage_envelopes(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Union the envelopes of several stages, keeping duplicates and labelling each with its `stage`."""
    return union_all(
        envelopes.select(F.lit(name).alias("stage"), *ENVELOPE_FIELDS)
        for name, envelopes in stages.items()
    )


def reconcile_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count events, copies and conflicts, grouped by the exact set of stages containing each event."""
    stage_flags = {f"in_{name}": F.bool_or(F.col("stage") == name) for name in stages}
    envelopes = union_stage_envelopes(stages).filter(F.col("event_id").isNotNull())
    return (
        envelopes.select("event_id", "stage", digest(*CONTENT_FIELDS).alias("version"))
        .groupBy("event_id")
        .agg(
            *[flag.alias(name) for name, flag in stage_flags.items()],
            F.count("*").alias("copies"),
            (F.min("version") != F.max("version")).alias("in_conflict"),
        )
        .groupBy(*stage_flags)
        .agg(
            F.count("*").alias("event_count"),
            F.sum("copies").alias("copy_count"),
            F.count_if("in_conflict").alias("conflict_count"),
        )
    )
