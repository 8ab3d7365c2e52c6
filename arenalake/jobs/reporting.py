"""Report input that a job had to skip."""

import logging

from pyspark.sql import DataFrame

from arenalake.sources.table import write_table

log = logging.getLogger(__name__)


def report(findings_df: DataFrame, description: str, path: str) -> None:
    """Write all findings to a table, since there may be many, and log a warning if there are any."""
    count = write_table(findings_df, path)
    if count:
        log.warning("%d %s, listed in %s", count, description, path)
