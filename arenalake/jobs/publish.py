"""Publish daily files from the landing directory to the event topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from arenalake.functions.numbers import total
from arenalake.layers.envelopes import with_record_bytes
from arenalake.scratch import short_lived_scratch
from arenalake.sources.day_files import LandingFolder, file_counts, file_envelopes
from arenalake.sources.table import stored
from arenalake.sources.topic import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """File and record counts for one publisher run."""

    accepted_files: int
    rejected_files: int
    sent_records: int


def publish_files(
    spark: SparkSession, landing_dir: str, topic: Topic, report_dir: str
) -> PublishReport:
    """Publish all envelopes from valid daily files, keyed by match id and ordered by file and position.

    A file that is not a complete JSON array of objects is rejected entirely. Every run resends all
    files; Silver removes the duplicates. The table in `report_dir` records whether each file was
    accepted and its record count.
    """
    landing = LandingFolder(spark, landing_dir)
    with short_lived_scratch(spark):
        parsed_df = landing.parsed_once()
        topic.send(with_record_bytes(file_envelopes(parsed_df)))
        file_counts_df = stored(file_counts(parsed_df), report_dir)
    is_valid = F.col("is_valid")
    totals = file_counts_df.agg(
        F.count_if(is_valid), F.count_if(~is_valid), total("envelope_count")
    ).first()
    report = PublishReport(*totals)
    if report.rejected_files:
        log.warning(
            "%d day files rejected, listed in %s", report.rejected_files, report_dir
        )
    log.info(
        "sent %d records from %d files", report.sent_records, report.accepted_files
    )
    return report
