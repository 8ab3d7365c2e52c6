"""Run the pipeline end to end: daily files, topic, Bronze, Silver, Gold."""

import logging
from functools import partial

from pyspark.sql import SparkSession

from arenalake.jobs.alerts import check_quality
from arenalake.jobs.gold import refresh_gold
from arenalake.jobs.ingest import ingest_topic
from arenalake.jobs.publish import publish_files
from arenalake.jobs.silver import refresh_silver
from arenalake.layers.tables import LakeLayout
from arenalake.locations import Location
from arenalake.sources.topic import FolderTopic, Topic

log = logging.getLogger(__name__)


def run_all_stages(
    spark: SparkSession,
    landing_dir: str,
    snapshots_path: str,
    lake_dir: str,
    topic: Topic | None = None,
    limits_path: str | None = None,
) -> list[str]:
    """Publish, ingest, and refresh Silver and Gold; return the names of the stages that ran.

    Each stage reads the previous stage's output and writes a numbered success marker. After a failure
    the next call resumes at the failed stage; after a complete run it starts over. If `limits_path` is
    set, the completed run is checked against those quality thresholds and violations are recorded as alerts.
    """
    lake = LakeLayout(lake_dir)
    topic = topic or FolderTopic(spark, lake.topic)
    stages = {
        "publish": partial(
            publish_files, spark, landing_dir, topic, lake.publish_report
        ),
        "ingest": partial(
            ingest_topic, spark, topic, lake.bronze, lake.bronze_progress
        ),
        "silver": partial(
            refresh_silver, spark, lake.bronze, lake.silver, snapshots_path
        ),
        "gold": partial(refresh_gold, spark, lake.silver, lake.gold),
    }
    completed_count = Location(spark, lake.finished_stages).greatest_number(default=0)
    pending_stages = list(stages)[completed_count % len(stages) :]
    for number, name in enumerate(pending_stages, start=completed_count + 1):
        log.info("starting stage %s", name)
        stages[name]()
        Location(spark, f"{lake.finished_stages}/{number:08d}.{name}").publish_text("")
    if limits_path is not None:
        check_quality(spark, lake.silver, limits_path, lake.quality)
    return pending_stages


def refresh_lake(
    spark: SparkSession,
    topic: Topic,
    lake_dir: str,
    snapshots_path: str,
    limits_path: str,
) -> None:
    """Run one scheduled cycle: ingest new topic records, refresh Silver, check quality and refresh Gold.

    Each stage is idempotent and runs only if the previous one succeeded. Quality threshold violations
    are recorded as alerts and do not block the Gold refresh.
    """
    topic.check_usable()
    lake = LakeLayout(lake_dir)
    ingest_topic(spark, topic, lake.bronze, lake.bronze_progress)
    refresh_silver(spark, lake.bronze, lake.silver, snapshots_path)
    check_quality(spark, lake.silver, limits_path, lake.quality)
    refresh_gold(spark, lake.silver, lake.gold)
