"""Test that estimates stay within their stated error bounds of the exact brute-force results."""

import math
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from emberwatch.operators.evaluation import bootstrap_intervals
from emberwatch.operators.frames import create_small_dataframe
from emberwatch.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    heavy_hitters,
)
from emberwatch.plans import estimates, logged_scores
from emberwatch.schema import MEASURES
from tests.support import auc, cases, group_by, rows, table_rows


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate: float, values: list[float], p: float) -> None:
    assert estimate in values
    assert sum(value < estimate for value in values) <= (p + 0.001) * len(values)
    assert sum(value <= estimate for value in values) >= (p - 0.001) * len(values)


def test_approx_monthly_iqr_fences_are_within_tolerance(spark, data):
    measurements = [
        (r["received_at"].date().replace(day=1), name, float(r[name]))
        for r in table_rows(data, "checkins")
        for name in MEASURES
        if r[name] is not None
    ]
    expected = group_by(measurements, lambda measurement: measurement[:2])
    actual = rows(estimates.approx_fences(spark, data))
    assert len(actual) == len(expected)
    for r in actual:
        values = [
            measurement[2] for measurement in expected[r["month_start"], r["metric"]]
        ]
        assert r["n"] == len(values)
        assert_is_quantile(r["q1"], values, 0.25)
        assert_is_quantile(r["q3"], values, 0.75)
        assert r["lower_bound"] == pytest.approx(2.5 * r["q1"] - 1.5 * r["q3"])
        assert r["upper_bound"] == pytest.approx(2.5 * r["q3"] - 1.5 * r["q1"])


def test_approx_score_percentiles_are_within_tolerance(spark, data):
    scored_rows = [
        r for r in table_rows(data, "score_log") if r["probability"] is not None
    ]
    valid_rows = [r for r in scored_rows if 0 <= r["probability"] <= 1]
    expected = group_by(valid_rows, lambda r: (r["model_name"], r["scored_at"].date()))
    actual = rows(estimates.approx_score_percentiles(spark, data))
    assert len(actual) == len(expected)
    for r in actual:
        scores = [
            score["probability"] for score in expected[r["model_name"], r["scored_on"]]
        ]
        assert (r["n"], r["flagged"]) == (
            len(scores),
            sum(score > 0.5 for score in scores),
        )
        for percentile in (50, 90, 99):
            assert_is_quantile(r[f"p{percentile}"], scores, percentile / 100)


def test_approx_distinct_respondent_counts_are_within_tolerance(spark, data):
    expected: dict = {}
    for r in table_rows(data, "checkins"):
        if r["employee_id"] is None or r["taken_at"] is None:
            continue
        day = r["taken_at"].date()
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in period_starts.items():
            respondent_ids, at_risk_ids = expected.setdefault(period, (set(), set()))
            respondent_ids.add(r["employee_id"])
            if (r["burn_rate"] or 0) >= Decimal("0.7"):
                at_risk_ids.add(r["employee_id"])
    actual = estimates.approx_respondents(spark, data).collect()
    assert len(actual) == len(expected)
    for grain, start, *counts in actual:
        for count, ids in zip(counts, expected[grain, start]):
            assert count == pytest.approx(len(ids), rel=0.03)


def test_approx_heavy_hitter_counts_are_within_tolerance(spark, data):
    counts = Counter(r["employee_id"] for r in table_rows(data, "checkins"))
    del counts[None]
    total = counts.total()
    actual = estimates.approx_heavy_ids(spark, data).collect()
    assert {key for key, n in counts.items() if 1000 * n >= total} <= {
        r[0] for r in actual
    }
    for key, estimate, total_rows in actual:
        assert total_rows == total
        assert 2000 * counts[key] >= total >= 2000 * abs(estimate - counts[key])


def test_finds_heavy_hitters_in_high_cardinality_input(spark):
    n, row_id = 2_000_000, F.col("id")
    item = (
        F.when(row_id % 1000 == 1, -2)
        .when(row_id % 2500 == 2, -3)
        .when(row_id % 4 == 0, -1)
        .otherwise(row_id)
    )
    actual = heavy_hitters(spark.range(n, numPartitions=300), item, 0.001).collect()
    estimated_counts = {r.item: r.estimated_rows for r in actual}
    assert set(estimated_counts) == {-1, -2}
    assert 0 <= estimated_counts[-1] - n // 4 <= n / 2000
    assert 0 <= estimated_counts[-2] - n // 1000 <= n / 2000


def test_distinct_sketches_merge_without_double_counting(spark):
    ids_df = spark.range(600_000).selectExpr("id % 7 AS day", "id % 200000 AS key")
    daily_df = ids_df.groupBy("day").agg(distinct_sketch("key").alias("sketch"))
    assert daily_df.agg(distinct_estimate("sketch")).first()[0] == pytest.approx(
        200_000, rel=0.03
    )


def test_approx_monthly_auc_is_within_tolerance(spark, data):
    expected = group_by(
        cases(data), lambda c: (c["model_name"], c["scored_at"].date().replace(day=1))
    )
    actual = rows(estimates.approx_auc(spark, data))
    assert len(actual) == len(expected)
    for r in actual:
        labelled_scores = expected[r["model_name"], r["month_start"]]
        pairs = [(c["target"], c["probability"]) for c in labelled_scores]
        assert (r["cases"], r["positives"]) == (
            len(pairs),
            sum(target for target, _ in pairs),
        )
        assert r["roc_auc"] == pytest.approx(auc(pairs), abs=0.002)


def test_metric_confidence_intervals_match_normal_approximation(spark, data):
    expected = {}
    for model, labelled_scores in group_by(
        cases(data), lambda c: c["model_name"]
    ).items():
        outcomes = [(c["target"], c["probability"] > 0.5) for c in labelled_scores]
        expected[model, "accuracy"] = [
            label == prediction for label, prediction in outcomes
        ]
        expected[model, "precision"] = [
            label for label, prediction in outcomes if prediction
        ]
        expected[model, "recall"] = [
            prediction for label, prediction in outcomes if label
        ]
    actual = rows(logged_scores.metric_intervals(spark, data))
    assert len(actual) == sum(map(bool, expected.values()))
    for r in actual:
        is_correct = expected[r["model_name"], r["metric"]]
        n = len(is_correct)
        p = sum(is_correct) / len(is_correct)
        assert (r["n"], r["estimate"]) == (n, p)
        assert 0 <= r["ci_low"] <= p <= r["ci_high"] <= 1
        if n * p * (1 - p) >= 25:
            std_error = math.sqrt(p * (1 - p) / n)
            assert r["ci_low"] == pytest.approx(p - 1.96 * std_error, abs=std_error / 4)
            assert r["ci_high"] == pytest.approx(
                p + 1.96 * std_error, abs=std_error / 4
            )


@pytest.mark.parametrize("tp, fn", [(505, 13), (3, 40), (19, 1), (7, 0)])
def test_bootstrap_intervals_match_explicit_resampling(spark, tp, fn):
    counts_df = create_small_dataframe(
        spark, [(tp, 0, fn, 0)], "tp long, fp long, fn long, tn long"
    )
    interval = bootstrap_intervals(counts_df, ["recall"]).first()
    n = tp + fn
    resampled = (
        np.random.default_rng(0).choice([1] * tp + [0] * fn, (20_000, n)).mean(1)
    )
    expected = np.quantile(resampled, [0.025, 0.975])
    np.testing.assert_allclose(
        [interval.ci_low, interval.ci_high], expected, atol=1.01 / n
    )
