"""Tests for reports on small event logs with hand-computed expected results."""

from datetime import date

from arenalake import schemas
from arenalake.analytics.survival import survival_curves
from arenalake.analytics.weapons import weekly_weapon_share_changes
from arenalake.audits import traffic
from arenalake.audits.deliveries import reissued_events
from arenalake.layers import silver
from arenalake.schemas import MATCH_END, PICKUP, MATCH_START
from tests.building import (
    bronze,
    envelope,
    make_dataframe,
    kill,
    lineage,
    format_event_time,
)
from tests.comparing import assert_same_rows, collect_dicts

SECONDS_PER_DAY = 86_400


def test_survival_curve_censors_survivors_and_incomplete_matches(spark):
    events = [
        envelope("e1", MATCH_START, "whole", mode="solo"),
        kill("e2", "A", "B", match_id="whole", at=70),
        kill("e3", "A", "C", match_id="whole", at=250),
        envelope("e4", MATCH_END, "whole", at=300),
        envelope("e5", MATCH_START, "lost", mode="solo"),
        envelope("e6", PICKUP, "lost", at=130, account_id="D"),
    ]
    assert_same_rows(
        survival_curves(silver.typed_events(bronze(spark, events))).drop("mode"),
        [(1, 4, 1, 0.75), (2, 3, 0, 0.75), (4, 2, 1, 0.375), (5, 1, 0, 0.375)],
    )


def compute_noon_volumes(spark, records_per_day):
    """Run the hourly volume report on noon-only records and return its row count and noon metrics."""
    days = [day for day, count in enumerate(records_per_day) for _ in range(count)]
    bronze_df = make_dataframe(
        spark,
        [lineage(offset, day * SECONDS_PER_DAY) for offset, day in enumerate(days)],
        schemas.BRONZE_SCHEMA,
    )
    hourly_rows = collect_dicts(
        traffic.hourly_volume(bronze_df).orderBy("hour_start").drop("hour_start")
    )
    return len(hourly_rows), [tuple(row.values()) for row in hourly_rows[::24]]


def test_hourly_volume_flags_outage_and_spike_against_prior_week(spark):
    hour_count, noon_volumes = compute_noon_volumes(
        spark, [3, 3, 4, 4, 4, 5, 90, 0, 9, 1, 2]
    )
    assert hour_count == 10 * 24 + 1 and noon_volumes[:2] == [
        (3, None, "unknown"),
        (3, 3, "normal"),
    ]
    assert noon_volumes[6:] == [
        (90, 4, "high"),
        (0, 4, "silent"),
        (9, 4, "high"),
        (1, 4, "low"),
        (2, 4, "normal"),
    ]


def test_week_long_outage_is_fully_reported_without_shifting_baseline(spark):
    _, noon_volumes = compute_noon_volumes(spark, [4] * 7 + [0] * 7 + [4])
    assert noon_volumes[7:] == [(0, 4, "silent")] * 7 + [(4, 4, "normal")]


def test_clock_skew_causes_watermark_to_drop_on_time_events(spark):
    event_and_send_times = [(7200, 0), (30, 30), (60, 60), (120, 120), (0, 1800)]
    rows = [
        {**envelope(f"e{offset}", PICKUP, at=event_time), **lineage(offset, send_time)}
        for offset, (event_time, send_time) in enumerate(event_and_send_times)
    ]
    drops_df = traffic.estimate_watermark_drops(
        make_dataframe(spark, rows, schemas.BRONZE_SCHEMA), delays=[10, 120]
    )
    assert_same_rows(drops_df, [(10, 5, 1, 3, 0.6), (120, 5, 0, 0, 0.0)])


def test_only_retries_with_new_event_id_count_as_reissued(spark):
    events = [envelope(event_id, MATCH_END) for event_id in ("z", "z", "a")] + [
        envelope("b", MATCH_END, at=1)
    ]
    assert_same_rows(
        reissued_events(bronze(spark, events)),
        [("a", MATCH_END, "m1", format_event_time(0), "z", 2.0)],
    )


def test_weapon_replacement_changes_weekly_share_of_both_weapons(spark):
    indexed_weapons = enumerate(["bow", "bow", "axe", "axe"])
    events = [
        kill(f"e{n}", "A", "B", weapon=weapon, at=n // 2 * 7 * SECONDS_PER_DAY)
        for n, weapon in indexed_weapons
    ]
    week_start = date(2026, 8, 3)
    assert_same_rows(
        weekly_weapon_share_changes(silver.typed_events(bronze(spark, events))),
        [(week_start, "axe", 2, 1.0, 0.0, 2.0), (week_start, "bow", 0, 0.0, 1.0, -2.0)],
    )
