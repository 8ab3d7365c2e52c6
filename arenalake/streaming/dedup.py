"""Streaming deduplication with no limit on how late a duplicate can arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake import schemas
from arenalake.functions.hashing import digest
from arenalake.functions.times import utc_date
from arenalake.layers.envelopes import decode_records
from arenalake.layers.silver import is_type, with_payload_fields
from arenalake.operators.unions import union_all
from arenalake.schemas import DELIVERY_ORDER, RECORD_ID
from arenalake.sources.table import KeyedTable, Progress
from arenalake.streaming.runner import StreamJob


def deduplicate_deliveries(deliveries: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, emitting a row whenever the key's earliest delivery changes.

    Records can arrive out of order, so a later batch may contain an earlier delivery. That row has
    `displaces` set and supersedes the previously emitted one. Other duplicates are dropped.
    Unlike `dropDuplicates`, this uses partial aggregation to combine duplicates before the shuffle.

    `first_seen` is the broker date of the key's first arrival. It never changes, so a table partitioned
    by it can locate a superseded row without a full scan.
    """
    # In a streaming query this is the batch timestamp, which is stable across retries.
    batch_timestamp = F.current_timestamp()
    value_cols = [
        name for name in deliveries.columns if name not in (key, *DELIVERY_ORDER)
    ]
    first_arrival = F.min(F.struct("_batch", "kafka_timestamp"))
    return (
        deliveries.withColumn("_batch", batch_timestamp)
        .groupBy(key)
        .agg(
            F.min(F.struct(*DELIVERY_ORDER, "_batch", *value_cols)).alias("_first"),
            (first_arrival["_batch"] != F.max("_batch")).alias("displaces"),
            utc_date(F.unix_micros(first_arrival["kafka_timestamp"])).alias(
                "first_seen"
            ),
        )
        .select(key, "_first.*", "displaces", "first_seen")
        .filter(F.col("_batch") == batch_timestamp)
        .drop("_batch")
    )


def with_dedup_markers(deliveries: DataFrame) -> DataFrame:
    """Union the deliveries with a marker row for each new earliest delivery of an event ID.

    This keeps wide rows out of the state store, which holds only IDs and delivery positions. Use
    `select_marked_deliveries` to join the markers back to their deliveries within a batch.
    """
    markers = deduplicate_deliveries(
        deliveries.select("event_id", *DELIVERY_ORDER), "event_id"
    )
    return union_all([deliveries, markers])


def select_marked_deliveries(
    batch: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Return the marked deliveries that match `condition` in a `with_dedup_markers` batch.

    Each delivery takes its `first_seen` value from its marker.
    """
    is_marker = F.col("displaces").isNotNull()
    markers = batch.filter(is_marker).select(*RECORD_ID, "first_seen")
    deliveries = batch.filter(~is_marker & condition).drop("displaces", "first_seen")
    return deliveries.join(markers, list(RECORD_ID)).dropDuplicates(RECORD_ID)


def deduplicate_events(
    records: DataFrame, event_types: list[str], columns: list[str]
) -> DataFrame:
    """Return a stream of typed events, deduplicated by the `digest` of their envelope fields."""
    envelopes = decode_records(records).filter(is_type(*event_types))
    hashed = envelopes.withColumn("digest", digest(*schemas.ENVELOPE_FIELDS))
    events = with_payload_fields(hashed, event_types).select(
        "digest", *DELIVERY_ORDER, *columns
    )
    return (
        deduplicate_deliveries(events, "digest")
        .filter(~F.col("displaces"))
        .select("digest", *columns)
    )


class LiveEvents(StreamJob):
    """Maintains the earliest delivery of each event ID in the topic.

    New IDs are appended. Only files that contain a superseded delivery are rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{schemas.ENVELOPE_SCHEMA}, {schemas.LINEAGE_SCHEMA}, first_seen date"
        self.events = KeyedTable(
            spark, f"{folder}/events", schema, ["event_id"], "first_seen"
        )
        super().__init__(folder, self.events)

    def changes(self, records: DataFrame) -> DataFrame:
        return with_dedup_markers(decode_records(records))

    def apply(self, batch: DataFrame, progress: Progress) -> None:
        self.events.update(
            select_marked_deliveries(batch), batch.filter("displaces"), progress
        )

    def read(self) -> DataFrame:
        """Return the earliest delivery of each event as of the latest batch."""
        return self.events.read().drop("first_seen")
