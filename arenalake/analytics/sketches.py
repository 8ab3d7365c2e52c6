"""Approximate metrics computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.analytics.activity import player_activity_dates
from arenalake.functions.times import SECOND, week_start
from arenalake.layers.envelopes import decode_records, delivery_lag
from arenalake.operators import bloom
from arenalake.schemas import RECORD_ID

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14
# Approximate percentiles have a relative rank error of at most 1/5,000.
PERCENTILE_ACCURACY = 5000
LAG_PERCENTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# With this many counters, a key's count error is under 0.2% of its partition's rows, so a 0.75%
# threshold includes every key with at least 1% of the rows and excludes every key below 0.5%.
MAX_TRACKED_KEYS = 2000
HOT_KEY_MIN_SHARE = 0.0075
MAX_HOT_KEYS = 200


def daily_player_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the active accounts for each `activity_date`."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("account_id"), HLL_PRECISION).alias("sketch")
    return player_activity_dates(events).groupBy("activity_date").agg(sketch)


def estimate_active_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active players per day, per week and overall by merging daily sketches.

    Weeks start on Monday. A day may have several sketches; an account in more than one counts once.
    """
    day = F.col("activity_date")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), day, "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.count_distinct(day).alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("player_estimate"),
        )
    )


def delivery_lag_percentiles(bronze: DataFrame) -> DataFrame:
    """Compute approximate percentiles of event-to-delivery lag per ingestion date and event type."""
    lags = bronze.withColumn("lag", delivery_lag()).filter(F.col("lag").isNotNull())
    percentiles = F.percentile_approx(
        "lag", list(LAG_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return lags.groupBy("ingestion_date", "event_type").agg(
        F.count("*").alias("row_count"),
        *[
            (percentiles[index] / SECOND).alias(name)
            for index, name in enumerate(LAG_PERCENTILES)
        ],
    )


def find_hot_matches(bronze: DataFrame) -> DataFrame:
    """Find matches with about 1% or more of a Kafka partition's rows, using a frequent-items sketch."""
    top_matches = F.expr(f"approx_top_k(match_id, {MAX_HOT_KEYS}, {MAX_TRACKED_KEYS})")
    return (
        bronze.filter(F.col("match_id").isNotNull())
        .groupBy("kafka_partition")
        .agg(F.count("*").alias("partition_rows"), top_matches.alias("top"))
        .select(
            "kafka_partition",
            "partition_rows",
            F.inline("top").alias("match_id", "row_estimate"),
        )
        .filter(F.col("row_estimate") >= HOT_KEY_MIN_SHARE * F.col("partition_rows"))
        .select("kafka_partition", "match_id", "partition_rows", "row_estimate")
    )


def build_event_id_bloom_filter(bronze: DataFrame) -> DataFrame:
    """Build a Bloom filter of all event ids in Bronze, using two bytes per row."""
    return bloom.build_bloom_filter(bronze, "event_id", capacity=bronze.count())


def flag_possible_duplicates(records: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag records whose event id may already be in Bronze. Only these need a full-history check."""
    records_with_id = decode_records(records).filter(F.col("event_id").isNotNull())
    return bloom.with_membership(
        records_with_id.select(*RECORD_ID, "event_id"),
        "event_id",
        bloom_filter,
        "maybe_seen",
    )
