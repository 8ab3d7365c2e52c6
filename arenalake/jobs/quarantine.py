"""Validate topic records, quarantine invalid ones with their raw bytes, and repair them where possible."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake import schemas
from arenalake.jobs.derived import DerivedTable, NamedDataFrames
from arenalake.layers.envelopes import with_rejection_reason
from arenalake.layers.repairs import repair_records
from arenalake.session import run_concurrently
from arenalake.sources.table import Progress, Table
from arenalake.streaming.runner import StreamJob

QUARANTINED_SCHEMA = (
    f"{schemas.RECORD_SCHEMA}, reason string, event_id string, value_bytes bigint"
)
PASSED_SCHEMA = f"{schemas.ENVELOPE_SCHEMA}, {schemas.LINEAGE_SCHEMA}"
REPAIRED_SCHEMA = f"{PASSED_SCHEMA}, repaired_fields string"


class RecordValidator(StreamJob):
    """Routes each new topic record to exactly one of `passed` and `quarantined`."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.passed = Table(spark, f"{base_dir}/passed", PASSED_SCHEMA)
        self.quarantined = Table(spark, f"{base_dir}/quarantined", QUARANTINED_SCHEMA)
        super().__init__(base_dir, self.passed, self.quarantined)

    def changes(self, records_df: DataFrame) -> DataFrame:
        validated_df = with_rejection_reason(records_df)
        is_invalid = F.col("reason").isNotNull()
        return validated_df.withColumn(
            "record_value", F.when(is_invalid, F.col("record_value"))
        )

    def apply(self, validated_df: DataFrame, progress: Progress) -> None:
        is_invalid = F.col("reason").isNotNull()
        run_concurrently(
            validated_df.sparkSession,
            partial(self.quarantined.append, validated_df.filter(is_invalid), progress),
            partial(self.passed.append, validated_df.filter(~is_invalid), progress),
        )


class RepairedRecords(DerivedTable):
    """Repaired copies of quarantined records, which a Silver refresh can use instead of the originals.

    The originals remain unchanged in the quarantine table and Bronze.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        repaired_table = Table(spark, f"{base_dir}/repaired", REPAIRED_SCHEMA)
        super().__init__(
            repaired_table, quarantined=RecordValidator(spark, base_dir).quarantined
        )

    def all_rows(self, sources: NamedDataFrames) -> DataFrame:
        return repair_records(sources["quarantined"])
