"""Builders for small input rows and tables."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arenalake import schemas
from arenalake.sources.inputs import INPUT_SCHEMAS, input_path

NOON = datetime(2026, 8, 1, 12, tzinfo=UTC)


def make_arrow_table(rows: Iterable, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_dataframe(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_inputs(data_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write all input tables; any not in `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            input_path(str(data_dir), name),
        )
    return str(data_dir)


def append_stream_file(
    source_dir: Path, rows: Iterable, schema: str = schemas.RECORD_SCHEMA
) -> None:
    """Add a Parquet file to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )


def format_event_time(seconds: float) -> str:
    """Return the event time `seconds` after `NOON` as an ISO 8601 string without a time zone."""
    return (NOON + timedelta(seconds=seconds)).replace(tzinfo=None).isoformat()


def envelope(event_id, event_type, match_id="m1", at=0, **fields) -> dict:
    return {
        "event_id": event_id,
        "event_type": event_type,
        "match_id": match_id,
        "event_time": format_event_time(at),
        "payload": json.dumps(fields, ensure_ascii=False),
    }


def kill(event_id, attacker, victim, **rest) -> dict:
    return envelope(
        event_id,
        schemas.KILL,
        attacker_account_id=attacker,
        victim_account_id=victim,
        **rest,
    )


def hit(event_id, attacker, victim, **rest) -> dict:
    return {**kill(event_id, attacker, victim, **rest), "event_type": schemas.DAMAGE}


def lineage(offset: int, seconds: float | None = None) -> dict:
    """Build Kafka record metadata. The broker timestamp defaults to `offset` seconds after `NOON`."""
    broker_time = NOON + timedelta(seconds=offset if seconds is None else seconds)
    return {
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_timestamp": broker_time,
    }


def record(event: dict, offset: int, seconds: float | None = None) -> dict:
    key = event.get("match_id")
    return {
        "record_key": key.encode() if isinstance(key, str) else None,
        "record_value": json.dumps(event, ensure_ascii=False).encode(),
        **lineage(offset, seconds),
    }


def make_bronze_rows(
    envelopes: Iterable[dict], ingestion_date: date = NOON.date()
) -> list[dict]:
    """Build Bronze rows from envelopes, assigning Kafka offsets in input order."""
    return [
        {**event, **lineage(offset), "ingestion_date": ingestion_date}
        for offset, event in enumerate(envelopes)
    ]


def bronze(spark: SparkSession, envelopes: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, make_bronze_rows(envelopes), schemas.BRONZE_SCHEMA)


def snapshot(account_id, nickname, tier, snapshot_date: str) -> dict:
    return {
        "account_id": account_id,
        "nickname": nickname,
        "tier": tier,
        "snapshot_date": snapshot_date,
    }
