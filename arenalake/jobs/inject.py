"""Write a copy of the Bronze log with injected faults."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from arenalake.faults import inject_faults
from arenalake.sources.bronze import store_bronze


def write_faulty_log(
    bronze_df: DataFrame, faults: Collection[str], out_dir: str, seed: int
) -> DataFrame:
    """Write the faulty log to a new directory that any job can use as Bronze, and read it back."""
    faulty_df = inject_faults(bronze_df, faults, seed).drop("is_retry")
    store_bronze(faulty_df, out_dir)
    return bronze_df.sparkSession.read.schema(faulty_df.schema).parquet(out_dir)
