"""Skew-aware operators return the same rows as their native Spark equivalents."""

import math
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emberwatch.operators import joins, timelines
from emberwatch.operators.frames import create_small_dataframe
from emberwatch.operators.ordering import latest_per_key, with_row_number
from emberwatch.operators.slices import (
    MAX_SLICES,
    SLICE_COLUMN,
    Slices,
    next_non_null,
    previous_non_null,
    running_sum,
    group_aggregate,
)
from tests.support import tuples

ROWS = 6_000


@pytest.fixture
def events(spark, large_scale_paths):
    """Skewed events: a third have the key ``hot``, half of those share a timestamp, and many keys are null."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 5 != 0, (row_id % 400).cast("string")
    )
    hour = F.when(row_id % 6 == 0, 500).otherwise(F.pmod(F.hash(row_id), F.lit(1000)))
    return spark.range(ROWS, numPartitions=4).select(
        "id",
        key.alias("key"),
        F.timestamp_seconds(3600 * hour).alias("at"),
        (row_id % 7).alias("amount"),
        F.when(row_id % 499 == 0, row_id).alias("rare"),
    )


def max_partition_rows(df) -> int:
    return max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())


def test_slice_sizes_are_balanced(events):
    sliced_df = Slices.plan(events, ["key"], ["at", "id"]).label(events)
    assert (
        sliced_df.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < ROWS / 12
    )


def test_slice_assignment_at_max_slices(spark):
    boundaries = [(0, -math.inf), *((0, step / 8) for step in range(MAX_SLICES - 1))]
    df = spark.range(-1, 2 * MAX_SLICES - 2).select("id", (F.col("id") / 16).alias("x"))
    slices = Slices([], ["x"], boundaries)
    assert (
        slices.label(df)
        .filter(F.col(SLICE_COLUMN) != F.floor(F.col("id") / 2) + 2)
        .count()
        == 0
    )
    assert (
        slices.scan(df, place=running_sum(F.lit(1))).filter("place <> id + 2").count()
        == 0
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_sliced_scans_match_native_windows(events, group):
    ascending_window = Window.partitionBy(*group).orderBy("at", "id")
    preceding_window = ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    descending_window = Window.partitionBy(*group).orderBy(F.desc("at"), F.desc("id"))
    expected_df = events.select(
        "*",
        F.sum("amount").over(ascending_window),
        F.max("rare").over(Window.partitionBy(*group)),
        F.last("rare", ignorenulls=True).over(preceding_window),
        F.last("rare", ignorenulls=True).over(
            descending_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    actual_df = Slices.plan(events, group, ["at", "id"]).scan(
        events,
        total=running_sum("amount"),
        highest=group_aggregate(F.max, "rare"),
        before=previous_non_null("rare"),
        after=next_non_null("rare"),
    )
    assert Counter(tuples(actual_df)) == Counter(tuples(expected_df))


def test_trailing_sums_match_sliding_window(events):
    trailing_window = (
        Window.partitionBy("key")
        .orderBy(F.unix_seconds("at"))
        .rangeBetween(1 - 86_400, 0)
    )
    expected_df = events.withColumn("total", F.sum("amount").over(trailing_window))
    slices = Slices.plan(events, ["key"], ["at", "id"])
    actual_df = timelines.trailing_sums(
        events, slices, timedelta(days=1), total=F.col("amount")
    )
    assert Counter(tuples(actual_df)) == Counter(tuples(expected_df))


def test_as_of_join_selects_latest_state_at_or_before_event(events):
    states_df = events.filter("id % 20 = 3").selectExpr(
        "key", "at AS since", "id AS state"
    )
    left_df = events.select("key", "at", "id")
    actual_df = timelines.as_of_join(
        left_df, states_df, "key", ("at", "id"), ("since", "state")
    )
    candidates_df = left_df.join(states_df, "key").filter("since <= at")
    expected_df = latest_per_key(candidates_df, ["id"], ["since", "state"])
    assert Counter(tuples(actual_df)) == Counter(tuples(expected_df))


def test_row_numbers_match_native_window(events):
    order_by = [F.desc("at"), "id"]
    window = Window.partitionBy("key")
    expected_df = events.select(
        "*", F.row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    assert Counter(tuples(with_row_number(events, order_by, ["key"]))) == Counter(
        tuples(expected_df)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, events, how):
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("hot", 2), ("7", 3), (None, 4)], "key string, n int"
    )
    salted_df = joins.salted_join(events, lookup_df, ["key"], how)
    assert Counter(tuples(salted_df)) == Counter(
        tuples(events.join(lookup_df, "key", how))
    )


def test_salted_join_spreads_hot_key_across_partitions(events):
    lookup_df = events.groupBy("key").agg(F.max("id").alias("last"))
    unsalted_df = events.join(lookup_df, "key", "left").filter(
        F.col("id") <= F.coalesce("last", "id")
    )
    salted_df = joins.salted_join(events, lookup_df, ["key"], "left")
    assert (
        max_partition_rows(unsalted_df)
        > ROWS / 3
        > ROWS / 4
        > max_partition_rows(salted_df)
    )


def test_lookup_join_broadcasts_only_within_size_limit(spark, events, monkeypatch):
    lookup_df = create_small_dataframe(
        spark, [("hot", "x" * 1000)], "key string, note string"
    )

    def is_broadcast(max_bytes: int) -> bool:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
        plan = (
            joins.lookup_join(events, lookup_df, ["key"])
            ._jdf.queryExecution()
            .executedPlan()
        )
        return "BroadcastHashJoin" in plan.toString()

    assert is_broadcast(2000) and not is_broadcast(1000)
