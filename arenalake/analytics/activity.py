"""Player activity metrics: daily and weekly active players, and cohort retention.

Windows run over one row per account and date, or one row per date, so each window partition is
bounded by the number of dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.times import parse_micros, utc_date
from arenalake.layers.silver import participants

WEEK_DAYS = 7


def player_activity_dates(events: DataFrame) -> DataFrame:
    """Return (`account_id`, `activity_date`) for each player in a gameplay event with a valid time."""
    dated_events = events.withColumn(
        "activity_date", utc_date(parse_micros("event_time"))
    )
    return participants(dated_events, "activity_date").filter(
        F.col("activity_date").isNotNull()
    )


def daily_active_players(events: DataFrame) -> DataFrame:
    """Count active, new and trailing seven-day active players for each date with activity.

    Each active date is expanded to at most seven days, stopping before the account's next active
    date. An account then appears once per date, so the weekly metric needs no second distinct count.
    """
    day = F.col("activity_date")
    account_window = Window.partitionBy("account_id").orderBy(day)
    span_days = F.least(
        F.datediff(F.lead(day).over(account_window), day), F.lit(WEEK_DAYS)
    )
    is_same_day = F.col("days_after") == 0
    return (
        player_activity_dates(events)
        .distinct()
        .select(
            day,
            F.lag(day).over(account_window).isNull().alias("is_first"),
            span_days.alias("span"),
        )
        .withColumn("days_after", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .groupBy(F.date_add(day, "days_after").alias("activity_date"))
        .agg(
            F.count_if(is_same_day).alias("active_players"),
            F.count_if(is_same_day & F.col("is_first")).alias("new_players"),
            F.count("*").alias("weekly_players"),
        )
        .filter(F.col("active_players") > 0)
        .withColumn("stickiness", F.col("active_players") / F.col("weekly_players"))
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute daily retention for player cohorts defined by first active date."""
    cohort_date = F.min("activity_date").over(Window.partitionBy("account_id"))
    # Every player is active on day 0, so the maximum daily count equals the cohort size.
    cohort_size = F.max("retained_players").over(Window.partitionBy("cohort_date"))
    return (
        player_activity_dates(events)
        .distinct()
        .withColumn("cohort_date", cohort_date)
        .groupBy(
            "cohort_date",
            F.datediff("activity_date", "cohort_date").alias("day_offset"),
        )
        .agg(F.count("*").alias("retained_players"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention_rate", F.col("retained_players") / F.col("cohort_size"))
    )
