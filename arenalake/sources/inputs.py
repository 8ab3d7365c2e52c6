"""Raw input tables, stored as `<name>.parquet` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from arenalake import schemas

_ACTION_DETAIL = {
    name: data_type
    for name, data_type in schemas.payload_fields(*schemas.KNOWN_TYPES).items()
    if name != "category"
}

INPUT_SCHEMAS = {
    "bronze_events": schemas.BRONZE_SCHEMA,
    "topic_records": schemas.RECORD_SCHEMA,
    "event_files": "file_name string, body string",
    "match_actions": (
        "action_id bigint, event_type string, match_id string, action_time timestamp_ntz, "
        f"detail struct<{schemas.to_ddl(_ACTION_DETAIL)}>"
    ),
    "profile_snapshots": schemas.SNAPSHOT_SCHEMA,
    "profile_updates": schemas.SNAPSHOT_SCHEMA,
    "sample_responses": "sample_id bigint, body string",
    "match_responses": "match_id string, body string",
    "match_logs": "log_url string, body binary",
    "item_lists": "item_id string, list_name string",
    "quality_history": schemas.RUN_METRICS_SCHEMA,
    "quality_limits": schemas.QUALITY_LIMIT_SCHEMA,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )
