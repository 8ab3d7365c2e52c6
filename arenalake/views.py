"""Expose lake tables as Spark SQL views."""

from pyspark.sql import SparkSession

from arenalake.layers.tables import LakeLayout
from arenalake.locations import Location
from arenalake.sources.bronze import read_bronze
from arenalake.sources.table import is_table, read_table


def create_views(spark: SparkSession, lake_dir: str) -> list[str]:
    """Register `bronze` and every stored Silver and Gold table as temp views, and return their names.

    Each view is a snapshot of its table's current files, so register the views again after a job has run.
    """
    lake = LakeLayout(lake_dir)
    views = {
        name: read_table(spark, f"{layer}/{name}")
        for layer in (lake.silver, lake.gold)
        for name in Location(spark, layer).names()
        if is_table(spark, f"{layer}/{name}")
    }
    if Location(spark, lake.bronze).exists():
        views["bronze"] = read_bronze(spark, lake.bronze)
    if not views:
        raise FileNotFoundError(f"no lake in {lake_dir}")
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
