"""Silver fact tables, updated incrementally from the Bronze stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arenalake import schemas
from arenalake.layers import silver
from arenalake.schemas import FACT_TABLES
from arenalake.session import run_concurrently
from arenalake.sources.table import KeyedTable, Progress
from arenalake.streaming.dedup import select_marked_deliveries, with_dedup_markers
from arenalake.streaming.runner import StreamJob


class LiveFacts(StreamJob):
    """Maintains the kill, damage and pickup fact tables with the same rows as a full rebuild."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.tables = {}
        for name, event_type in FACT_TABLES.items():
            schema = (
                f"{schemas.to_ddl(silver.fact_columns(event_type))}, first_seen date"
            )
            self.tables[name] = KeyedTable(
                spark, f"{folder}/{name}", schema, ["event_id"], "first_seen"
            )
        super().__init__(folder, *self.tables.values())

    def changes(self, bronze: DataFrame) -> DataFrame:
        deliveries = silver.nullify_other_types(
            bronze.drop("ingestion_date"), list(FACT_TABLES.values())
        )
        return with_dedup_markers(deliveries)

    def apply(self, batch: DataFrame, progress: Progress) -> None:
        """Route deduplicated events to their fact tables.

        A superseded delivery may have had any event type, so it is deleted from all tables.
        """
        superseded = batch.filter("displaces")

        def write(name: str, event_type: str) -> None:
            events = select_marked_deliveries(batch, silver.is_type(event_type))
            self.tables[name].update(
                silver.with_payload_fields(events, [event_type]), superseded, progress
            )

        run_concurrently(
            batch.sparkSession,
            *[partial(write, *table) for table in FACT_TABLES.items()],
        )

    def read(self, name: str) -> DataFrame:
        """Read the named fact table as of the latest batch, using a plain table scan."""
        return self.tables[name].read().drop("first_seen")
