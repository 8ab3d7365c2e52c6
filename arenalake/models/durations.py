"""Duration estimation for matches with a missing end event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.functions.numbers import zero_if_null
from arenalake.functions.times import SECOND, parse_micros
from arenalake.layers.silver import is_type
from arenalake.models import training
from arenalake.operators.joins import null_safe_join
from arenalake.schemas import MATCH_END, LIFECYCLE_TYPES, MATCH_START
from arenalake.scratch import materialize

# An event is a clock-skew outlier if it is more than this many times as far from the match's median time as
# the nearer quartile. Uniformly spaced events are at most twice as far, so long matches lose no events.
IQR_MULTIPLIER = 6
# Quartiles are unreliable for matches with few events, so events this close to the median are always kept.
MIN_OUTLIER_THRESHOLD_SECONDS = 30 * 60


def estimate_durations(events: DataFrame) -> DataFrame:
    """Estimate the duration of every started match, without using end events as features.

    The time span of the remaining events underestimates the duration by about one inter-event gap.
    A regression trained on matches with known durations predicts the difference. It uses a robust loss
    so that outlier durations do not skew the fit.
    """
    seconds = F.when(
        ~F.col("event_type").eqNullSafe(MATCH_END), parse_micros("event_time") / SECOND
    )
    match_events = events.filter(F.col("match_id").isNotNull())
    match_events = materialize(
        match_events.select(
            "match_id", "event_type", "duration_seconds", seconds.alias("at")
        )
    )
    duration = F.col("duration_seconds")
    matches = materialize(
        match_events.groupBy("match_id")
        .agg(
            F.bool_or(is_type(MATCH_START)).alias("is_started"),
            F.min(F.when(duration > 0, duration)).alias("duration_seconds"),
            F.percentile_approx("at", [0.25, 0.5, 0.75], 1000).alias("quartiles"),
        )
        .filter("is_started")
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    tolerance = IQR_MULTIPLIER * F.least(median - q1, q3 - median)
    is_inlier = F.abs(F.col("at") - median) <= F.greatest(
        tolerance, F.lit(MIN_OUTLIER_THRESHOLD_SECONDS)
    )
    spans = (
        null_safe_join(
            match_events,
            matches.select("match_id", "quartiles"),
            ["match_id"],
            "inner",
            is_inlier,
        )
        .groupBy("match_id")
        .agg(
            (F.max("at") - F.min("at")).alias("span"),
            F.count_if(~is_type(*LIFECYCLE_TYPES)).alias("seen"),
        )
    )
    dataset = matches.join(spans, "match_id", "left").select(
        "*", training.is_held_out("match_id")
    )
    span = zero_if_null("span")
    sparsity = 1 / (zero_if_null("seen") + 1)
    scored = training.with_robust_regression(
        dataset, [span, span * sparsity, sparsity], duration - span
    )
    estimate = F.greatest(span + F.col("prediction"), F.lit(1.0)).alias(
        "estimated_seconds"
    )
    return scored.select("match_id", "duration_seconds", "is_test", estimate)
