"""Match logs downloaded from the game service, and the stored API responses that reference them."""

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.functions import json_text
from arenalake.functions.hashing import stable_uuid
from arenalake.operators.joins import null_safe_join
from arenalake.schemas import KNOWN_TYPES, PAYLOAD_FIELDS, payload_fields

LOG_EVENT_SCHEMA = (
    "_T string, at string, actor struct<id: string>, target struct<id: string>"
)
# Array elements are variants so that a schema mismatch in one element does not affect the others.
SAMPLE_RESPONSE_SCHEMA = (
    "data struct<relationships: struct<matches: struct<data: array<variant>>>>"
)
MATCH_RESPONSE_SCHEMA = "included array<variant>"
# Maps player payload fields to their nested paths in a log event. All other fields are top-level.
PLAYER_FIELDS = {
    "account_id": "actor.id",
    "nickname": "actor.name",
    "attacker_account_id": "actor.id",
    "attacker_nickname": "actor.name",
    "victim_account_id": "target.id",
    "victim_nickname": "target.name",
}

_GZIP_MAGIC = b"\x1f\x8b"
# Logs are much larger once decompressed, so keep batches small to limit memory usage.
_LOGS_PER_BATCH = 16


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files under `folder` as (`log_url`, `body`) rows, regardless of extension."""
    files_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    return files_df.select(
        F.col("path").alias("log_url"), F.col("content").alias("body")
    )


def _decompress_logs(logs_df: DataFrame) -> DataFrame:
    """Decompress each gzipped `body`. Other bodies pass through, and corrupt archives become null.

    This uses Python because Spark selects codecs only by file name and has no decompression function.
    The helpers are nested so that they are pickled by value and executors do not need this package.
    """

    def decompress(data: bytes | None) -> bytes | None:
        if data is None or not data.startswith(_GZIP_MAGIC):
            return data
        try:
            return gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return None

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _LOGS_PER_BATCH):
                urls, bodies = batch.slice(start, _LOGS_PER_BATCH).columns
                decompressed = pa.array(
                    map(decompress, bodies.to_pylist()), bodies.type
                )
                yield pa.record_batch([urls, decompressed], names=batch.schema.names)

    return logs_df.select("log_url", "body").mapInArrow(
        decompress_batches, "log_url string, body binary"
    )


def _decode_logs(logs_df: DataFrame) -> DataFrame:
    """Return each `log_url` with its decompressed `text`, which is null if it is not valid UTF-8."""
    return _decompress_logs(logs_df).select(
        "log_url", F.try_validate_utf8(F.col("body").cast("string")).alias("text")
    )


def parse_log_events(logs_df: DataFrame) -> DataFrame:
    """Parse logs into one row per event, with the log's `is_readable` flag.

    A log is readable if it is one complete JSON array of objects. Unreadable and empty logs produce a
    single row with a null `event_index` so that they can be reported.
    """
    return _explode_events(
        logs_df, json_text.parse_object_array(F.col("text"), LOG_EVENT_SCHEMA)
    ).select(
        "log_url",
        "is_readable",
        (F.col("index") + 1).alias("event_index"),
        F.col("event._T").alias("event_type"),
        F.col("event.at").alias("event_time"),
        F.col("event.actor.id").alias("actor_id"),
        F.col("event.target.id").alias("target_id"),
    )


def extract_event_json(logs_df: DataFrame) -> DataFrame:
    """Return the `log_url`, `event_index` and JSON `event_text` of each event. Expects readable logs."""
    events_df = _explode_events(logs_df, json_text.element_texts(F.col("text")))
    return events_df.selectExpr(
        "log_url", "index + 1 AS event_index", "event AS event_text"
    )


def _explode_events(logs_df: DataFrame, events_expr: Column) -> DataFrame:
    """Evaluate `events_expr` once on each log's `text` and explode the array into `index` and `event`."""
    parsed_df = _decode_logs(logs_df).select(
        "log_url", F.explode(F.array(events_expr)).alias("events")
    )
    is_readable = F.isnotnull("events").alias("is_readable")
    return parsed_df.select(
        "log_url", is_readable, F.posexplode_outer("events").alias("index", "event")
    )


def extract_log_envelopes(logs_df: DataFrame) -> DataFrame:
    """Build an envelope (without a match ID) for each event of a known type, with the log's `is_readable` flag.

    `event_index` numbers all events in a log, while `position` numbers only those of known types. The event
    ID is derived from `log_url` and `event_index`. Payload values are preserved even if they have the wrong
    type. A log with no events of a known type produces a single row with a null `position`.
    """
    top_level_fields = [
        name for name in payload_fields(*KNOWN_TYPES) if name not in PLAYER_FIELDS
    ]
    player_type = "struct<sid: string, sname: string>"
    schema = ", ".join(
        [
            *(f"s{name} string" for name in ("_T", "at", *top_level_fields)),
            f"sactor {player_type}, starget {player_type}",
        ]
    )
    events = json_text.parse_object_array(
        json_text.add_type_tags(F.col("text")), schema
    )
    indexed_events = F.transform(
        events, lambda event, index: event.withField("event_index", index + 1)
    )
    known_events = F.filter(
        indexed_events,
        lambda event: event["s_T"].isin(*(f"s{name}" for name in KNOWN_TYPES)),
    )

    def serialize_field(name: str) -> Column:
        path = ".".join(
            f"s{segment}" for segment in PLAYER_FIELDS.get(name, name).split(".")
        )
        return F.concat(
            F.lit(f'"{name}":'), json_text.tagged_to_json(F.col(f"event.{path}"))
        )

    event_type = F.substr("event.s_T", F.lit(2))
    payload_exprs = [
        F.when(event_type == name, F.concat_ws(",", *map(serialize_field, fields)))
        for name, fields in PAYLOAD_FIELDS.items()
    ]
    return _explode_events(logs_df, known_events).select(
        "log_url",
        "is_readable",
        "event.event_index",
        (F.col("index") + 1).alias("position"),
        stable_uuid("log", F.concat_ws("#", "log_url", "event.event_index")).alias(
            "event_id"
        ),
        event_type.alias("event_type"),
        json_text.tagged_to_text(F.col("event.sat")).alias("event_time"),
        F.concat(F.lit("{"), F.coalesce(*payload_exprs), F.lit("}")).alias("payload"),
    )


def _get_variant_string(variant: Column, path: str) -> Column:
    return F.try_variant_get(variant, path, "string")


def parse_sample_entries(sample_responses_df: DataFrame) -> DataFrame:
    """Return `sample_id`, a 1-based `entry_index` and `match_id` for each match listed in a sample."""
    response = json_text.parse_object(F.col("body"), SAMPLE_RESPONSE_SCHEMA)
    entries = F.posexplode(response["data"]["relationships"]["matches"]["data"])
    return sample_responses_df.select(
        "sample_id", entries.alias("index", "entry")
    ).select(
        "sample_id",
        (F.col("index") + 1).alias("entry_index"),
        _get_variant_string(F.col("entry"), "$.id").alias("match_id"),
    )


def extract_log_urls(match_responses_df: DataFrame) -> DataFrame:
    """Extract the URL of each match's first asset as `log_url`, or null if there is none."""
    included = json_text.parse_object(F.col("body"), MATCH_RESPONSE_SCHEMA)["included"]
    assets = F.filter(
        included, lambda element: _get_variant_string(element, "$.type") == "asset"
    )
    log_url = _get_variant_string(F.get(assets, 0), "$.attributes.URL")
    return match_responses_df.select("match_id", log_url.alias("log_url"))


def resolve_sampled_assets(
    sample_responses_df: DataFrame, match_responses_df: DataFrame, logs_df: DataFrame
) -> DataFrame:
    """Return each sample entry with its `log_url` and an `is_downloaded` flag."""
    entries_df = null_safe_join(
        parse_sample_entries(sample_responses_df),
        extract_log_urls(match_responses_df),
        ["match_id"],
    )
    downloaded_df = logs_df.select("log_url", F.lit(True).alias("is_downloaded"))
    return null_safe_join(entries_df, downloaded_df, ["log_url"]).fillna(
        {"is_downloaded": False}
    )
