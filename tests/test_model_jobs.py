"""Test the modelling jobs against brute-force references and check their holdout performance."""

import math
import operator
from collections import Counter

import numpy as np
import pytest

from emberwatch.operators.classifiers import TrainingError
from emberwatch.plans import cohort, factors, followup, training
from emberwatch.schema import CATEGORIES, FATIGUE, FEATURES, NUMERIC_FEATURES
from tests.datasets import make_employee, write_tables
from tests.support import auc, read_eligible_employees, group_by, rows


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request):
    if request.param == "awkward_data":
        request.getfixturevalue("large_scale_paths")
    return request.getfixturevalue(request.param)


def feature_array(employees: list[dict]) -> np.ndarray:
    levels = {name: sorted({e[name] for e in employees}) for name in CATEGORIES}
    return np.array(
        [
            [
                levels[name].index(e[name]) if name in levels else float(e[name])
                for name in FEATURES
            ]
            for e in employees
        ]
    )


def held_out_sizes(employees) -> tuple[int, int]:
    n = len(employees)
    positives = sum(e["target"] for e in employees)
    test_size = math.ceil(n / 4)
    return test_size, (2 * test_size * positives + n) // (2 * n)


def fatigue_auc(employees) -> float:
    return auc((e["target"], e[FATIGUE]) for e in employees)


def test_split_has_exact_sizes_per_class(spark, data):
    employees = read_eligible_employees(data)
    split_rows = rows(cohort.stratified_split(spark, data))
    assert {r["employee_id"]: r["target"] for r in split_rows} == {
        key: e["target"] for key, e in employees.items()
    }
    test_rows = [r for r in split_rows if r["is_test"]]
    assert (len(test_rows), sum(r["target"] for r in test_rows)) == held_out_sizes(
        employees.values()
    )


def test_scaling_uses_training_rows_only(spark, data):
    employees = read_eligible_employees(data)
    scaled_rows = rows(cohort.scaled_features(spark, data))
    x = feature_array([employees[r["employee_id"]] for r in scaled_rows])
    x_train = x[[not r["is_test"] for r in scaled_rows]]
    z = np.array([list(r.values())[3:] for r in scaled_rows])
    assert len(scaled_rows) == len(employees)
    np.testing.assert_allclose(z, (x - x_train.mean(0)) / x_train.std(0), atol=1e-10)


def test_logistic_coefficients_minimize_penalized_loss(spark, data):
    employees = list(read_eligible_employees(data).values())
    x = feature_array(employees)
    y = np.array([e["target"] for e in employees])
    x = np.column_stack([np.ones(len(y)), (x - x.mean(0)) / x.std(0)])
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([0.0] + [1.0] * 6)
    beta = np.zeros(7)
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * weights * p * (1 - p)) @ x + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ beta)

    results = rows(training.logistic_coefficients(spark, data))
    assert [r["term"] for r in results] == ["Intercept", *cohort.FEATURE_LABELS]
    np.testing.assert_allclose(
        [r["coefficient"] for r in results], beta, atol=1e-8, rtol=0
    )
    np.testing.assert_allclose(
        [r["odds_ratio"] for r in results], np.exp(beta), rtol=1e-8
    )


def test_regression_matches_numpy_least_squares(spark, data):
    employees = list(read_eligible_employees(data).values())
    x = np.array(
        [
            [1, *(e[name] for name in NUMERIC_FEATURES)]
            + [e[name] == value for name, value in factors.INDICATORS.values()]
            for e in employees
        ],
        dtype=float,
    )
    y = np.array([e["burn_rate"] for e in employees], dtype=float)
    beta, (rss,), *_ = np.linalg.lstsq(x, y)
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(y) - 7))

    results = rows(factors.burn_rate_regression(spark, data))
    np.testing.assert_allclose([r["coefficient"] for r in results], beta, rtol=1e-8)
    np.testing.assert_allclose([r["std_error"] for r in results], std_errors, rtol=1e-8)
    assert {r["n"] for r in results} == {len(y)}
    assert results[0]["r_squared"] == pytest.approx(1 - rss / (y.var() * len(y)))


def test_models_are_compared_on_same_test_set(spark, sample_data):
    employees = read_eligible_employees(sample_data).values()
    results = rows(training.train_and_compare_models(spark, sample_data))
    assert [r["model"] for r in results] == list(cohort.MODELS)
    for r in results:
        assert (r["test_rows"], r["test_positives"]) == held_out_sizes(employees)
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["test_rows"]
        assert r["recall"] == round(r["tp"] / r["test_positives"], 4) > 0.85
        assert r["precision"] == round(r["tp"] / (r["tp"] + r["fp"]), 4)
        assert r["roc_auc"] > fatigue_auc(employees) - 0.03


def test_training_raises_when_class_is_missing(spark, tmp_path):
    data = write_tables(
        tmp_path, workforce_raw=[make_employee(f"EMP{i}") for i in range(12)]
    )
    with pytest.raises(TrainingError, match="class 1 has no training rows"):
        training.train_and_compare_models(spark, data)
    assert training.logistic_coefficients(spark, data).count() == 0
    assert rows(training.tree_rules(spark, data)) == [
        {"conditions": "", "probability": 0.0, "employees": 12, "high_risk_count": 0}
    ]


def test_each_employee_matches_exactly_one_tree_rule(spark, data):
    employees = list(read_eligible_employees(data).values())
    x = feature_array(employees)
    y = np.array([e["target"] for e in employees])
    comparisons = {"<=": operator.le, ">": operator.gt}
    match_counts = np.zeros(len(y), int)
    probability = np.zeros(len(y))
    for leaf in rows(training.tree_rules(spark, data)):
        conditions = [
            condition.split() for condition in leaf["conditions"].split(" AND ")
        ]
        mask = np.all(
            [
                comparisons[op](x[:, FEATURES.index(f)], float(v))
                for f, op, v in conditions
            ],
            0,
        )
        assert len(conditions) <= 6
        assert (leaf["employees"], leaf["high_risk_count"]) == (
            mask.sum(),
            y[mask].sum(),
        )
        match_counts += mask
        probability[mask] = leaf["probability"]
    assert (match_counts == 1).all()
    assert auc(zip(y, probability)) > fatigue_auc(employees) - 0.05


def test_numeric_features_have_highest_forest_importance(spark, sample_data):
    importances = rows(training.forest_importances(spark, sample_data))
    assert [r["importance_rank"] for r in importances] == [1, 2, 3, 4, 5, 6]
    assert [r["feature"] for r in importances[:3]] == list(
        reversed(cohort.FEATURE_LABELS[3:])
    )
    assert sum(r["importance"] for r in importances) == pytest.approx(1)


def test_cross_validation_folds_are_stratified(spark, small_data):
    employees = read_eligible_employees(small_data).values()
    class_counts = Counter(e["target"] for e in employees)
    results = rows(training.cross_validate_models(spark, small_data))
    assert len({(r["model"], r["fold"]) for r in results}) == len(results) == 15
    for r in results:
        fold_counts = {
            c: len(range(r["fold"] - 1, size, 5)) for c, size in class_counts.items()
        }
        assert (r["test_rows"], r["test_positives"]) == (
            fold_counts[0] + fold_counts[1],
            fold_counts[1],
        )
    for folds in group_by(results, lambda r: r["model"]).values():
        assert np.mean([r["roc_auc"] for r in folds]) > 0.85


def test_tuning_marks_best_forest(spark, small_data):
    n = len(read_eligible_employees(small_data))
    train_val_size = n - math.ceil(n / 4)
    trials = rows(training.tune_forest(spark, small_data))
    assert len(trials) == 6
    assert {(r["train_rows"], r["validation_rows"]) for r in trials} == {
        (train_val_size - math.ceil(train_val_size / 4), math.ceil(train_val_size / 4))
    }
    best = min(trials, key=lambda r: (-r["roc_auc"], r["trees"], r["max_depth"]))
    assert [r for r in trials if r["is_best"]] == [best]
    assert best["roc_auc"] > 0.9


def test_segmentation_converges_and_is_deterministic(spark, data):
    high_risk_ids = {
        key for key, e in read_eligible_employees(data).items() if e["target"]
    }
    assignments = rows(followup.wellness_segments(spark, data).sort("employee_id"))
    assert [r["employee_id"] for r in assignments] == sorted(high_risk_ids)

    points = np.array(
        [[r[name] for name in NUMERIC_FEATURES] for r in assignments], dtype=float
    )
    points = (points - points.mean(0)) / points.std(0)
    segments = np.array([r["segment"] for r in assignments])
    assert set(segments) == {1, 2, 3, 4}
    centroids = np.array(
        [points[segments == segment].mean(0) for segment in (1, 2, 3, 4)]
    )
    min_distances = np.linalg.norm(points[:, None] - centroids, axis=2).min(1)
    np.testing.assert_allclose(
        [r["distance"] for r in assignments], min_distances, atol=1e-9
    )
    assert (
        rows(followup.wellness_segments(spark, data).sort("employee_id")) == assignments
    )


def test_fewer_distinct_points_than_clusters_yields_one_segment_per_point(
    spark, tmp_path, empty_data
):
    raw_rows = [
        make_employee(f"EMP{i}", burn_rate=0.9, designation=i % 2) for i in range(6)
    ]
    assignments = rows(
        followup.wellness_segments(
            spark, write_tables(tmp_path, workforce_raw=raw_rows)
        )
    )
    assert {(r["designation"], r["segment"], r["distance"]) for r in assignments} == {
        (0, 1, 0.0),
        (1, 2, 0.0),
    }
    assert followup.wellness_segments(spark, empty_data).count() == 0
