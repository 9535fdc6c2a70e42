"""Test feature encoding, training on aggregated rows and model inspection with synthetic data."""

from statistics import mean

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from emberwatch.operators import clustering, features
from emberwatch.operators.classifiers import (
    TrainingError,
    TrainingSet,
    fit_forest,
    fit_tree,
    solve_logistic,
    with_probability,
)
from emberwatch.operators.features import (
    CategoryCodes,
    Scaler,
    balanced_weights,
    count_combinations,
)
from emberwatch.operators.frames import create_small_dataframe
from tests.support import tuples

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 8, (4000, 3))
    label = x[:, 0] * x[:, 1] / 7 + x[:, 2] / 3 + rng.normal(0, 1.5, len(x)) > 6
    rows = np.column_stack([x, label]).tolist()
    return create_small_dataframe(spark, rows, "a int, b int, c int, label int")


@pytest.mark.parametrize("inline_levels", [256, 0])
def test_category_codes_are_ordered_by_code_point_not_frequency(
    spark, monkeypatch, inline_levels
):
    monkeypatch.setattr(features, "MAX_INLINE_LEVELS", inline_levels)
    levels = ["", "Z", "a", "\N{FULLWIDTH LATIN CAPITAL LETTER M}", "\N{GRINNING FACE}"]
    train_df = create_small_dataframe(
        spark, zip([*reversed(levels), "a", "a", None]), "text string"
    )
    test_df = create_small_dataframe(
        spark, zip([*levels, "unseen", None]), "text string"
    )
    codes = dict(tuples(CategoryCodes.fit(train_df, ["text"]).encode(test_df)))
    assert codes == {
        **{level: i for i, level in enumerate(levels)},
        "unseen": None,
        None: None,
    }


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_small_dataframe(
        spark, [(1, 0.1), (1, 0.1), (4, 0.1)], "x int, constant double"
    )
    scaler = Scaler.fit(count_combinations(df, df.columns), df.columns)
    scaled = tuples(df.select(*map(scaler.z_score, df.columns)))
    np.testing.assert_allclose(
        scaled, [(-(0.5**0.5), 0), (-(0.5**0.5), 0), (2**0.5, 0)]
    )


def test_scaler_is_independent_of_row_order_and_partitioning(spark):
    counts_df = spark.range(5000).selectExpr(
        "sqrt(id) * 1e12 AS x", "id % 7 + 1 AS rows"
    )
    repartitioned_dfs = [
        counts_df.coalesce(1),
        counts_df.repartition(5),
        counts_df.sort(counts_df.x.desc()).repartition(3),
    ]
    assert len({Scaler.fit(df, ["x"]).moments["x"] for df in repartitioned_dfs}) == 1


def test_balanced_weights_equalize_class_totals():
    assert balanced_weights({0: 90, 1: 10}) == {0: 100 / 180, 1: 5}
    assert balanced_weights({0: 7, 1: 0}) == {0: 1}


def test_tree_on_aggregated_rows_matches_gini_tree_on_raw_rows(table):
    training_set = TrainingSet.of(table, FEATURES, "label")
    weight = features.class_weight_column(
        "label", balanced_weights(training_set.class_rows)
    )
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        table.withColumn("weight", weight)
    )
    gini_tree = DecisionTreeClassifier(maxDepth=4, weightCol="weight").fit(assembled_df)
    predictions_df = with_probability(
        fit_tree(training_set, seed=1, max_depth=4),
        gini_tree.transform(assembled_df),
        "p",
    )
    assert predictions_df.filter("(p > 0.5) <> (prediction = 1)").count() == 0

    positive_rates = (
        predictions_df.groupBy("p")
        .agg(F.expr("sum(weight * label) / sum(weight)"))
        .collect()
    )
    assert all(p == pytest.approx(rate, abs=1e-9) for p, rate in positive_rates)


@pytest.mark.parametrize(
    "scale, bound", [(1, None), (10**8, 10_000)], ids=["whole", "bounded"]
)
def test_bootstrap_samples_individual_rows(spark, scale, bound):
    counts_df = create_small_dataframe(
        spark, [(1, 0, 8000 * scale), (1, 1, 2000 * scale)], "x int, y int, n long"
    )
    training_set = TrainingSet.of(counts_df, ["x"], "y", weight="n")
    forest = fit_forest(
        training_set, seed=1, trees=100, max_training_rows=bound
    ).stages[-1]
    positive_rates = [tree.predict(Vectors.dense(1.0)) for tree in forest.trees]
    # Class counts are Poisson, which gives the weighted positive rate this standard deviation.
    assert np.std(positive_rates) == pytest.approx(
        (1 / 8000 + 1 / 2000) ** 0.5 / 4, rel=0.25
    )
    assert np.mean(positive_rates) == pytest.approx(0.5, abs=0.003)


def test_class_weights_stay_exact_for_a_trillion_rows(spark):
    x = np.repeat(np.arange(4), 2)
    y = np.tile([0, 1], 4)
    n = np.array([401, 3, 290, 11, 170, 37, 31, 53]) * 10**9 + 7
    counts_df = create_small_dataframe(
        spark, np.column_stack([x, y, n]).tolist(), "x int, y int, n long"
    )
    centred = x - np.average(x, weights=n)
    design = np.column_stack(
        [np.ones(8), centred / np.average(centred**2, weights=n) ** 0.5]
    )
    weights = n * (n.sum() / (2 * np.bincount(y, n)[y]))
    penalty, beta = np.diag([0, 1]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = (design.T * weights * p * (1 - p)) @ design + penalty
        beta -= np.linalg.solve(
            hessian, design.T @ (weights * (p - y)) + penalty @ beta
        )
    solution = solve_logistic(TrainingSet.of(counts_df, ["x"], "y", weight="n"))
    np.testing.assert_allclose(solution.terms, beta, atol=1e-8, rtol=0)


def test_clustering_raises_when_not_converged(table, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(clustering, "MAX_ATTEMPTS", 1)
    with pytest.raises(TrainingError, match="no start converged"):
        clustering.with_segments(table, FEATURES, k=4, seed=1)


def test_constant_feature_has_zero_coefficient(table):
    solution = solve_logistic(
        TrainingSet.of(table.withColumn("c", F.lit(3)), FEATURES, "label")
    )
    assert solution.converged and solution.terms[-1] == 0


def test_rejects_empty_training_set(table):
    with pytest.raises(TrainingError, match="no training rows"):
        fit_forest(TrainingSet.of(table.filter("a < 0"), FEATURES, "label"), seed=1)
