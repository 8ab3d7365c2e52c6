"""Tests comparing the generic operators with brute-force results on data with skewed keys, nulls and ties."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from arenalake.functions.numbers import ceil_div
from arenalake.operators import bloom, running
from arenalake.operators.joins import (
    semi_join,
    join_preceding,
    anti_join,
    null_safe_join,
)
from arenalake.operators.overlap import overlapping_pairs
from arenalake.operators.quantiles import exact_quantiles
from arenalake.operators.sampling import flag_stratified_sample
from arenalake.operators.trailing import trailing_sums
from tests.building import make_dataframe
from tests.comparing import assert_same_rows, collect_dicts

KEYS = ["hot", "hot", "hot", "cold", "", None]


def test_lookup_joins_are_null_safe(spark):
    df = make_dataframe(spark, [("a",), ("a",), ("",), (None,)], "key string")
    lookup = make_dataframe(spark, [("a", 1), (None, 2)], "key string, value int")
    assert_same_rows(
        null_safe_join(df, lookup, ["key"]), [("a", 1), ("a", 1), ("", None), (None, 2)]
    )
    assert_same_rows(semi_join(df, lookup, ["key"]), [("a",), ("a",), (None,)])
    assert_same_rows(anti_join(df, lookup, ["key"]), [("",)])


def test_join_preceding_returns_each_pair_in_window_once(spark):
    rng = random.Random(1)
    anchors, events = (
        [(rng.choice(KEYS), rng.randint(-30, 30)) for _ in range(80)] for _ in "ab"
    )
    joined = join_preceding(
        make_dataframe(spark, anchors, "key string, at long"),
        make_dataframe(spark, events, "key string, before long"),
        ["key"],
        "at",
        "before",
        width=7,
    )
    expected = [
        (key, anchor_ts, event_ts)
        for key, anchor_ts in anchors
        for event_key, event_ts in events
        if key is not None and key == event_key and 0 <= anchor_ts - event_ts <= 7
    ]
    assert_same_rows(joined, expected)


def test_trailing_sums_equal_brute_force(spark):
    rng = random.Random(5)
    timestamps = [None, *range(-30, 30)]
    anchors = [
        (anchor_id, rng.choice(KEYS), rng.choice(timestamps)) for anchor_id in range(80)
    ]
    events = [
        (
            rng.choice(KEYS),
            rng.choice(["x", "y", None]),
            rng.choice(timestamps),
            rng.choice([0.5, 3.0, 1e30]),
        )
        for _ in range(200)
    ]
    expected = defaultdict(float)
    for (anchor_id, key, anchor_ts), (event_key, source, event_ts, amount) in product(
        anchors, events
    ):
        if (
            None not in (key, anchor_ts, event_ts)
            and key == event_key
            and 0 <= anchor_ts - event_ts <= 7
        ):
            expected[anchor_id, key, anchor_ts, source] += amount
    sums = trailing_sums(
        make_dataframe(spark, anchors, "number int, key string, at long"),
        make_dataframe(
            spark, events, "key string, source string, at long, amount double"
        ),
        ["key"],
        "source",
        "at",
        width=7,
    )
    assert_same_rows(sums, [(*row, amount) for row, amount in expected.items()])


def test_trailing_sums_avoid_join_explosion_on_hot_key(spark):
    """A naive range join on this input would produce about 20 billion rows."""
    anchors = spark.range(200_000).selectExpr("'hot' as key", "id as at")
    events = anchors.selectExpr("*", "'x' as source", "1 as rows")
    sums = trailing_sums(anchors, events, ["key"], "source", "at", width=150_000)
    assert sums.filter("rows = least(at, 150000) + 1").count() == 200_000


def test_running_aggregates_carry_across_block_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(KEYS), ts, rng.choice([None, *range(-5, 6)]))
        for ts in range(-150, 150)
    ]
    order = running.BlockedOrder(["key"], F.shiftright("at", 4), ["at"])
    result = make_dataframe(
        spark, rng.sample(rows, len(rows)), "key string, at long, value long"
    )
    result = running.with_preceding_sum(result, "sum", F.col("value"), order)
    result = running.with_preceding_max(result, "max", F.col("value"), order)
    result = running.with_row_number(result, "number", order)
    seen, expected = defaultdict(list), []
    for key, ts, value in rows:
        preceding = [v for v in seen[key] if v is not None]
        seen[key].append(value)
        expected.append(
            (
                key,
                ts,
                value,
                sum(preceding),
                max(preceding, default=None),
                len(seen[key]),
            )
        )
    assert_same_rows(result, expected)


def test_row_numbers_follow_sort_order_across_range_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [f"{server}/{i}" for server in ("eu", "eu-2", "서울") for i in range(100)]
    blocked = running.materialize_range_blocks(
        make_dataframe(session, [(name,) for name in names], "name string"), "name"
    )
    numbered = running.with_row_number(
        blocked, "number", running.BlockedOrder([], F.col("block"), ["name"])
    )
    assert_same_rows(
        numbered.select("number", "name"), enumerate(sorted(names), start=1)
    )
    assert blocked.select("block").distinct().count() > 1


def test_quantiles_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 20) for _ in range(400)],
        "one bin": [100 + rng.random() * 1e-6 for _ in range(301)],
        "ties": [rng.choice([-0.0, 0.0, 1.0]) for _ in range(100)],
        "single": [7.0],
        None: [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"least": 0.0, "median": 0.5, "p95": 0.95, "greatest": 1.0}
    values = make_dataframe(
        spark, [*rows, ("only nulls", None)], "key string, x double"
    )
    assert_same_rows(
        exact_quantiles(values, ["key"], "x", probabilities),
        [
            (key, *np.quantile(xs, list(probabilities.values())).tolist())
            for key, xs in groups.items()
        ],
    )


def test_stratified_sample_has_exact_size_and_depends_only_on_seed(spark):
    rows = [(KEYS[i % 6], i) for i in range(603)] + [("lone", 1000)]

    def draw_sample(seed, partitions):
        df = make_dataframe(spark, rows, "key string, id long").repartition(partitions)
        flagged = flag_stratified_sample(
            df, "won", ["key"], ["id"], lambda size: ceil_div(size, 10), seed
        )
        return {(row["key"], row["id"]) for row in collect_dicts(flagged) if row["won"]}

    sample = draw_sample(seed=1, partitions=1)
    assert Counter(key for key, _ in sample) == {
        "hot": 31,
        "cold": 10,
        "": 10,
        None: 10,
        "lone": 1,
    }
    assert (
        draw_sample(seed=1, partitions=5) == sample != draw_sample(seed=2, partitions=1)
    )


@pytest.mark.parametrize(
    "min_shared, crowd_size", [(3, 0), (3, 9), (3, 1000), (2, 9), (1, 9)]
)
def test_overlapping_pairs_equal_brute_force(spark, min_shared, crowd_size):
    rng = random.Random(4)
    sizes = [40, 30, 30, 25, 12, *[rng.randint(1, 9) for _ in range(25)]]
    groups = [sorted(rng.sample(range(45), size)) for size in sizes]
    rows = [
        (f"{member:02d}", f"g{n}")
        for n, members in enumerate(groups)
        for member in members
    ]
    pair_counts = Counter(
        pair for members in groups for pair in combinations(members, 2)
    )
    assert_same_rows(
        overlapping_pairs(
            make_dataframe(spark, rows, "member string, group string"),
            min_shared,
            crowd_size,
            7,
        ),
        [
            (f"{a:02d}", f"{b:02d}", count)
            for (a, b), count in pair_counts.items()
            if count >= min_shared
        ],
    )


def test_overlapping_pairs_avoid_join_explosion_on_two_large_groups(spark):
    """Enumerating all member pairs in both large groups would produce about 40 billion rows."""
    large_groups = spark.range(400_000).selectExpr(
        "id div 2 as member", "id % 2 as group"
    )
    memberships = large_groups.union(
        make_dataframe(spark, [(5, 2), (9, 2)], "member long, group long")
    )
    assert_same_rows(overlapping_pairs(memberships, 3), [(5, 9, 3)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids = spark.range(40_000).select("id", F.col("id").cast("string").alias("text"))
    bloom_filter = bloom.build_bloom_filter(
        ids.filter("id < 20000"), "text", capacity=20_000
    )
    positives = bloom.with_membership(ids, "text", bloom_filter, "maybe").filter(
        "maybe"
    )
    assert positives.filter("id < 20000").count() == 20_000
    assert positives.filter("id >= 20000").count() < 200
    assert bloom_filter.count() <= 5001
