"""Check Silver run metrics against data quality thresholds and maintain an alerts table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from arenalake import schemas
from arenalake.jobs.reporting import report
from arenalake.layers import quality
from arenalake.layers.tables import SilverTables
from arenalake.operators.joins import anti_join
from arenalake.sources.row_files import read_rows
from arenalake.sources.table import Table

log = logging.getLogger(__name__)

ALERT_SCHEMA = (
    "run_timestamp timestamp, rule_name string, metric string, "
    "observed_value double, max_value double, is_new boolean"
)


def alert_table(spark: SparkSession, alerts_dir: str) -> Table:
    """Return the alerts table, which has one row per Silver run and breached rule."""
    return Table(spark, f"{alerts_dir}/alerts", ALERT_SCHEMA)


def check_quality(
    spark: SparkSession, silver_dir: str, limits_path: str, alerts_dir: str
) -> int:
    """Check Silver's run history against a rules file and return the number of new alerts."""
    limits = read_rows(spark, limits_path, schemas.QUALITY_LIMIT_SCHEMA)
    return record_alerts(
        SilverTables(spark, silver_dir).metrics.required().read(), limits, alerts_dir
    )


def record_alerts(history: DataFrame, limits: DataFrame, alerts_dir: str) -> int:
    """Append rule breaches not already in the alerts table and return the number added.

    No notifications are sent; that is left to downstream consumers of the alerts table.
    """
    invalid_rules = quality.find_invalid_rules(limits)
    report(
        invalid_rules,
        "quality rules cannot be checked",
        f"{alerts_dir}/uncheckable_rules",
    )
    alerts = alert_table(history.sparkSession, alerts_dir)
    breaches = quality.find_rule_breaches(history, limits)
    new_alert_count = alerts.append(
        anti_join(breaches, alerts.read(), ["run_timestamp", "rule_name"])
    )
    log.info("%d new alerts in %s", new_alert_count, alerts.path)
    return new_alert_count
