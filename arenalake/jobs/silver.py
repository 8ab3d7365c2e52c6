"""Rebuild Silver from all of Bronze and the profile snapshots."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from arenalake.jobs.derived import Matches, ProfileHistory
from arenalake.jobs.quarantine import RepairedRecords
from arenalake.layers import profiles, quality, silver
from arenalake.layers.repairs import apply_repairs
from arenalake.layers.tables import SilverTables
from arenalake.schemas import FACT_TABLES, LINEAGE_FIELDS
from arenalake.scratch import materialize, release
from arenalake.session import run_concurrently
from arenalake.sources.bronze import read_bronze
from arenalake.sources.row_files import read_snapshots
from arenalake.sources.table import Table

log = logging.getLogger(__name__)


def refresh_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    snapshots_path: str | None = None,
    quarantine_dir: str | None = None,
) -> Row:
    """Overwrite the Silver tables, then append and return the run's quality metrics.

    Without `snapshots_path`, the profile history is left unchanged. With `quarantine_dir`, the repaired
    records stored there replace their originals. The metrics are written last, so a metrics row marks
    a completed run.
    """
    tables = SilverTables(spark, silver_dir)
    bronze = read_bronze(spark, bronze_dir)
    if quarantine_dir is not None:
        bronze = apply_repairs(
            bronze, RepairedRecords(spark, quarantine_dir).table.required().read()
        )

    def rebuild_from_bronze() -> DataFrame:
        with _cache_events(silver.typed_events(bronze)) as events:
            # Computing the metrics populates the cache before the concurrent writes.
            metrics_df = materialize(quality.run_metrics(bronze, events))
            _write_event_tables(
                tables, events, replacing=True, after_lifecycle=Matches(tables).rebuild
            )
        return metrics_df

    steps = [rebuild_from_bronze]
    if snapshots_path is not None:
        steps.append(
            partial(rebuild_profiles, tables, read_snapshots(spark, snapshots_path))
        )
    metrics_df = run_concurrently(spark, *steps)[0]
    tables.metrics.append(metrics_df)
    metrics = metrics_df.first()
    release(metrics_df)
    log.info(
        "Silver holds %d events (%d duplicates dropped) and %d matches (loss ratio %.4f)",
        metrics.total_events,
        metrics.duplicate_count,
        metrics.total_matches,
        metrics.loss_ratio,
    )
    return metrics


def rebuild_events(tables: SilverTables, bronze: DataFrame) -> None:
    """Overwrite the fact tables and `other_events` with the events from Bronze."""
    store_events(tables, silver.typed_events(bronze), replacing=True)


def store_events(tables: SilverTables, typed_events: DataFrame, replacing: bool) -> int:
    """Write each typed event once, to the table for its type, and return the event count."""
    with _cache_events(typed_events) as events:
        count = events.count()
        _write_event_tables(tables, events, replacing)
    return count


@contextmanager
def _cache_events(typed_events: DataFrame) -> Iterator[DataFrame]:
    """Cache the events within the context, so deduplication and parsing run only once."""
    events = typed_events.drop(*LINEAGE_FIELDS, "ingestion_date").persist()
    try:
        yield events
    finally:
        events.unpersist()


def _write_event_tables(
    tables: SilverTables,
    events: DataFrame,
    replacing: bool,
    after_lifecycle: Callable | None = None,
) -> None:
    """Write the four event tables with the same progress marker, so partial loads can be detected."""
    load_id = 1 + max(
        table.state().progress.get("load", 0) for table in tables.event_tables()
    )
    progress = {"load": load_id, "refresh": load_id} if replacing else {"load": load_id}
    write = partial(Table.replace if replacing else Table.append, progress=progress)

    def write_other_events() -> None:
        is_fact = F.coalesce(silver.is_type(*FACT_TABLES.values()), F.lit(False))
        write(tables.other_events, events.filter(~is_fact))
        if after_lifecycle:
            after_lifecycle()

    fact_writers = [
        partial(write, tables.facts[name], silver.facts(events, kind))
        for name, kind in FACT_TABLES.items()
    ]
    run_concurrently(tables.spark, write_other_events, *fact_writers)


def rebuild_profiles(tables: SilverTables, snapshots: DataFrame) -> None:
    """Overwrite the deduplicated snapshots and rebuild the profile history from them."""
    tables.snapshots.replace(profiles.deduplicate_snapshots(snapshots))
    ProfileHistory(tables).rebuild()


def record_run(metrics_table: Table, bronze: DataFrame, events: DataFrame) -> DataFrame:
    """Append Bronze's quality metrics to the run history and return the written row."""
    previous_state = metrics_table.state()
    metrics_table.append(quality.run_metrics(bronze, events))
    return metrics_table.written_since(previous_state.version)
