"""Test skew-handling operators against brute-force reference implementations."""

import random
import statistics
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array_repeat, col, lit, spark_partition_id, when

from castgauge.operators import budget, ordered
from castgauge.operators.joins import is_broadcastable, lookup_join
from castgauge.operators.matching import match_titles
from castgauge.plans import readings
from castgauge.session import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS, MIN_SEGMENT_ROWS
from tests.builders import INF, START, assign_ids, write_tables
from tests.support import (
    LARGE_DATA_CONF,
    create_df,
    get_query_plan,
    session_settings,
    collect_sorted_tuples,
)


def test_skewed_group_is_split_into_balanced_segments(spark):
    df = spark.range(30_000).select(
        when(col("id") < 10_000, 0).otherwise(col("id") % 500).alias("key"), "id"
    )
    with session_settings(spark, {MIN_SEGMENT_ROWS: "1000"}):
        unsplit_df, segmented_df = ordered.split_skewed_groups(df, ["key"], "id")
    sizes = [
        size
        for (size,) in collect_sorted_tuples(
            segmented_df.groupBy("key", "_segment").count(), "count"
        )
    ]
    assert collect_sorted_tuples(segmented_df.select("key").distinct()) == [(0,)]
    assert unsplit_df.count() + sum(sizes) == 30_000
    assert max(sizes) < 2500


def test_positions_and_medians_are_exact_across_segments(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), f"id{i}", rng.randrange(200) / 4) for i in range(601)
    ]
    rows += [
        ("even", "x", 1.0),
        ("even", "y", 2.0),
        ("huge", "x", INF),
        ("none", "x", None),
    ]
    df = create_df(spark, "key string, id string, value double", rows)
    with session_settings(spark, LARGE_DATA_CONF):
        positions = collect_sorted_tuples(
            ordered.with_position(df, ["key", "id"]), "position", "key", "id"
        )
        medians = dict(
            collect_sorted_tuples(
                ordered.exact_median(df, ["key"], col("value"), "median")
            )
        )
    assert sorted(positions) == [
        (position, *row[:2]) for position, row in enumerate(sorted(rows))
    ]
    keys = ["a", "b", "c", "even", "huge"]
    assert medians == {
        key: statistics.median(row[2] for row in rows if row[0] == key) for key in keys
    }


def test_few_rows_with_large_arrays_are_not_broadcastable(spark):
    arrays_df = spark.range(10).select(
        "id", array_repeat(lit("text"), col("id").cast("int") * 100).alias("a.b")
    )
    with session_settings(spark, {MAX_BROADCAST_BYTES: "10000"}):
        assert is_broadcastable(arrays_df.limit(3)) and is_broadcastable(
            spark.range(1000)
        )
        assert not is_broadcastable(arrays_df) and not is_broadcastable(
            spark.range(2000)
        )


def test_large_lookup_uses_salted_join_instead_of_broadcast(spark):
    df = spark.range(4000).select(
        "id", when(col("id") % 2 == 0, 0).otherwise(col("id") % 20).alias("key")
    )
    lookup_df = spark.range(10).selectExpr("id AS key", "id * 10 AS value")
    expected = collect_sorted_tuples(df.join(lookup_df, "key", "left"), "id", "value")
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = lookup_join(df, lookup_df, ["key"], ["id"], "left")
        assert "Broadcast" not in get_query_plan(joined_df)
        assert collect_sorted_tuples(joined_df, "id", "value") == expected
        assert (
            joined_df.where("key = 0").select(spark_partition_id()).distinct().count()
            > 4
        )


def test_smoothing_features_for_long_series_match_reference(spark, tmp_path):
    values = np.random.default_rng(0).normal(size=3000)
    values[:3] = values[700:1600] = np.nan
    values[100] = 1e200
    values[2900] = np.inf
    rows = [
        {
            "dataset_id": 1,
            "item_id": "long",
            "ts": START + timedelta(minutes=i),
            "demand": value,
        }
        for i, value in enumerate(values)
    ]
    with session_settings(spark, {MIN_SEGMENT_ROWS: "200"}):
        actual = readings.smoothing_features(
            spark, write_tables(tmp_path, observations=assign_ids("obs_id", rows))
        )
        actual = actual.toPandas().sort_values("ts")

    filled = pd.Series(values).ffill().fillna(0).to_numpy()
    expected = [np.nan, filled[0]]
    for value in filled[1:-1]:
        expected.append(0.9 * value + 0.1 * expected[-1])
    np.testing.assert_array_equal(actual["y"], filled)
    np.testing.assert_allclose(actual["weighted_mean"], expected, rtol=1e-10)


@pytest.mark.parametrize(
    ("sizes", "limit", "used"),
    [
        ([size for step in range(20) for size in (1, 100 - step)], 100, 0),
        (
            [random.Random(seed).choice([0, 1, 3, 20, 90, 400]) for seed in range(80)],
            700,
            200,
        ),
        ([5, 0, 5, 0, 1], 10, 0),
        ([0, 1], 10, 12),
    ],
)
def test_budget_admission_matches_reference(spark, sizes, limit, used):
    queue_df = create_df(spark, "place int, size_bytes bigint", list(enumerate(sizes)))
    with session_settings(spark, {MAX_BROADCAST_ROWS: "2"}):
        actual = sorted(
            collect_sorted_tuples(
                budget.admit_within_budget(queue_df, ["place"], limit, used),
                "place",
                "decision",
                "used_bytes",
            )
        )
    for (position, decision, total), size in zip(actual, sizes, strict=True):
        expected = (
            "budget_exhausted"
            if used >= limit
            else "too_large" if used + size > limit else "admitted"
        )
        used += size * (expected == "admitted")
        assert (decision, total) == (expected, used), position


def test_title_matching_agrees_with_brute_force(spark):
    rng = random.Random(2)

    def make_random_string(max_length):
        return "".join(rng.choices("ab%_ é", k=rng.randint(0, max_length)))

    titles = [make_random_string(40) for _ in range(150)] + ["a", None]
    names = (
        {make_random_string(7) for _ in range(150)}
        | {title[3:] for title in titles[:30]}
        | {titles[0] + "x"}
    )
    expected = {}
    for name in names:
        candidates = [
            (title != name, i)
            for i, title in enumerate(titles)
            if title is not None and name in title
        ]
        if candidates:
            expected[name] = min(candidates)[1]
    rows = [(i, title and title.upper()) for i, title in enumerate(titles)]
    datasets_df = create_df(spark, "dataset_id bigint, title string", rows)
    matches_df = match_titles(
        create_df(spark, "name string", [(name,) for name in names]), datasets_df
    )
    assert dict(collect_sorted_tuples(matches_df, "name", "dataset_id")) == expected
