"""Tests for summary statistics, distributions and regression on small tables of any numeric type."""

import random
from decimal import Decimal

import numpy as np
import pytest

from emberwatch.functions.numbers import exact_mean
from emberwatch.operators import distributions, summaries
from emberwatch.operators.frames import create_small_dataframe
from emberwatch.operators.ordering import top_k
from emberwatch.operators.regression import least_squares
from tests.support import tuples

NAN = float("nan")


def make_single_column_df(spark, values, data_type: str = "double"):
    if data_type.startswith("decimal"):
        values = [None if value is None else Decimal(str(value)) for value in values]
    return create_small_dataframe(
        spark, [(value,) for value in values], f"x {data_type}"
    )


@pytest.fixture
def doubles():
    rng = random.Random(5)
    return [rng.lognormvariate(0, 1) for _ in range(501)]


def test_means_are_rounded_once_half_away_from_zero(spark):
    def compute_rounded_mean(values):
        return (
            summaries.summary_stats(
                make_single_column_df(spark, values, "decimal(3,2)"), ["x"]
            )
            .first()
            .avg_val
        )

    assert compute_rounded_mean([0.01] + [0] * 200) == 0.0
    assert compute_rounded_mean([0.01] + [0] * 199) == 0.0001
    assert compute_rounded_mean([-0.01] + [0] * 199) == -0.0001


@pytest.mark.parametrize("data_type", ["int", "float", "decimal(3,1)", "decimal(20,4)"])
def test_means_accept_any_numeric_type(spark, data_type):
    df = make_single_column_df(spark, [1, 2, None, 4], data_type)
    assert df.agg(exact_mean(df, "x")).first()[0] == 7 / 3
    assert tuples(summaries.summary_stats(df, ["x"])) == [("x", 1.0, 2.3333, 4.0, 3)]


def test_nan_counts_as_missing(spark):
    df = make_single_column_df(spark, [1.0, NAN, 3.0])
    assert tuples(summaries.summary_stats(df, ["x"])) == [("x", 1.0, 2.0, 3.0, 2)]
    assert tuples(top_k(df, "x", [], 1)) == [(1, 3.0)]


def test_group_means_sort_by_mean_or_by_key_with_null_last(spark):
    df = create_small_dataframe(
        spark, [(2, 1.0), (None, 2.0), (1, 2.0), (3, 5.0)], "level int, y double"
    )
    assert [r.level for r in summaries.group_mean(df, "level", "y").collect()] == [
        3,
        1,
        None,
        2,
    ]
    sorted_by_key_df = summaries.group_mean(df, "level", "y", order="key")
    assert [r.level for r in sorted_by_key_df.collect()] == [1, 2, 3, None]


def test_class_share_counts_null_and_class_balance_does_not(spark):
    df = make_single_column_df(spark, [0, 0, 0, 1, None, None], "int")
    shares_df = summaries.class_share(df, "x").select("x", "row_count", "pct")
    assert tuples(shares_df) == [(0, 3, 50.0), (None, 2, 33.33), (1, 1, 16.67)]
    assert tuples(summaries.class_balance(df, "x")) == [(0, 0.75), (1, 0.25)]


def test_quantiles_of_doubles_match_numpy(spark, doubles, large_scale_paths):
    probabilities = {"lowest": 0, "p10": 0.1, "third": 0.333, "highest": 1}
    actual = distributions.quantiles(
        make_single_column_df(spark, [*doubles, None, NAN]), ["x"], probabilities
    ).first()
    assert actual.n == len(doubles)
    np.testing.assert_allclose(
        [actual[name] for name in probabilities],
        np.quantile(doubles, [*probabilities.values()]),
    )


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    df = make_single_column_df(spark, [0.1, 0.4, 0.5, 0.6, 0.91], "decimal(3,2)")
    stats = distributions.compute_box_plot_stats(df, ["x"]).first()
    assert (stats.lower_bound, stats.upper_bound) == (0.1, 0.9)
    assert (stats.low_outliers, stats.high_outliers) == (0, 1)
    assert (stats.whisker_low, stats.whisker_high) == (0.1, 0.6)
    assert tuples(distributions.find_outliers(df, [], ["x"])) == [
        ("x", Decimal("0.91"), "high")
    ]


def test_whisker_never_ends_inside_iqr(spark):
    stats = distributions.compute_box_plot_stats(
        make_single_column_df(spark, [0, 10, 10, 10], "int"), ["x"]
    ).first()
    assert (stats.q1, stats.whisker_low, stats.low_outliers) == (7.5, 7.5, 1)


def test_histogram_of_doubles_matches_numpy(spark, doubles, large_scale_paths):
    counts, edges = np.histogram(doubles, 12)
    bins = (
        distributions.histogram(make_single_column_df(spark, doubles), "x", 12)
        .orderBy("bin_no")
        .collect()
    )
    assert [b.rows for b in bins] == counts.tolist()
    np.testing.assert_allclose([b.bin_low for b in bins], edges[:-1])


def test_value_on_bin_edge_is_assigned_to_upper_bin(spark):
    df = make_single_column_df(spark, [0, 0.1, 0.7, 1], "decimal(3,2)")
    bins = distributions.histogram(df, "x", 30, marker=0.7).collect()
    assert [b.bin_no for b in bins if b.rows] == [1, 4, 22, 30]
    assert [b.bin_no for b in bins if b.holds_marker] == [22]


def test_histogram_widens_range_for_constant_column(spark):
    bins_df = distributions.histogram(
        make_single_column_df(spark, [9.99] * 3, "decimal(3,2)"), "x", 2, marker=0.7
    )
    assert tuples(bins_df) == [(1, 9.49, 9.99, 0, False), (2, 9.99, 10.49, 3, False)]


def test_perfect_fit_has_zero_standard_error(spark):
    df = spark.range(20).selectExpr(
        "id AS a", "id * id % 7 AS b", "3 + 2 * id - id * id % 7 AS y"
    )
    assert tuples(least_squares(df, ["a", "b"], "y")) == [
        ("intercept", 3.0, 0.0, 20, 1.0),
        ("a", 2.0, 0.0, 20, 1.0),
        ("b", -1.0, 0.0, 20, 1.0),
    ]


@pytest.mark.parametrize(
    "rows, b, y",
    [
        (20, "2 * id + 1", "id % 3"),
        (20, "id / 10D", "id % 3"),
        (20, "id % 2", "5"),
        (3, "id % 2", "id"),
    ],
    ids=["collinear", "collinear doubles", "constant target", "too few rows"],
)
def test_degenerate_fit_returns_null_statistics(spark, rows, b, y):
    df = spark.range(rows).selectExpr("id AS a", f"{b} AS b", f"{y} AS y")
    stats_df = least_squares(df, ["a", "b"], "y").drop("term")
    assert tuples(stats_df) == [(None, None, rows, None)] * 3
