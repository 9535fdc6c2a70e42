"""Test forests trained on cells (distinct rows with counts) against MLlib and row-level bootstrapping."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from emberwatch.operators import classifiers, forests
from emberwatch.operators.classifiers import TrainingSet, fit_forest, with_probability
from emberwatch.operators.features import (
    ROW_COUNT_COLUMN,
    balanced_weights,
    class_weight_column,
)
from emberwatch.operators.frames import create_small_dataframe
from emberwatch.plans import training
from emberwatch.plans.rules import FOREST, ModelSettings
from tests.support import read_eligible_employees, rows, tuples

FEATURES = ["a", "b", "c"]


@pytest.fixture
def on_cells(monkeypatch):
    """Force training on aggregated cells by treating every table as too large to expand into rows."""
    monkeypatch.setattr(classifiers, "MAX_SINGLE_ROWS", 0)
    monkeypatch.delattr(classifiers, "_single_rows")


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 8, (6000, 3))
    label = x[:, 0] * x[:, 1] / 7 + x[:, 2] / 3 + rng.normal(0, 2, len(x)) > 5
    return create_small_dataframe(
        spark, np.column_stack([x, label]).tolist(), "a int, b int, c int, y int"
    )


def predict_probabilities(model: PipelineModel, df) -> np.ndarray:
    return np.array(sorted(tuples(with_probability(model, df, "p"))))[:, -1]


def test_each_tree_bootstraps_from_full_billion_row_dataset(spark, tmp_path):
    counts = [(0, 0, 9 * 10**8), (1, 1, 10**8), (2, 0, 40)]
    cells_df = create_small_dataframe(spark, counts, "x int, y int, n long")
    model = fit_forest(
        TrainingSet.of(cells_df, ["x"], "y", weight="n"), seed=1, trees=5
    )
    assert predict_probabilities(model, cells_df).tolist() == [0, 1, 0]

    model.stages[-1].save(f"{tmp_path}/forest")
    roots_df = spark.read.parquet(f"{tmp_path}/forest/data").filter("nodeData.id = 0")
    sample_sizes = [
        count for (count,) in roots_df.select("nodeData.rawCount").collect()
    ]
    assert sample_sizes == pytest.approx([10**9] * 5, rel=2e-4)
    assert ModelSettings().max_training_rows is None


def test_cell_bootstrap_variance_matches_row_bootstrap(spark):
    cells_df = create_small_dataframe(
        spark, [(1, 0, 8 * 10**9), (1, 1, 2 * 10**9)], "x int, y int, n long"
    )
    forest = fit_forest(
        TrainingSet.of(cells_df, ["x"], "y", weight="n"), seed=1
    ).stages[-1]
    predictions = [tree.predict(Vectors.dense(1.0)) for tree in forest.trees]
    assert np.std(predictions) == pytest.approx((1 / 8e9 + 1 / 2e9) ** 0.5 / 4, rel=0.2)
    assert np.mean(predictions) == pytest.approx(0.5, abs=2e-6)


@pytest.mark.parametrize("depth, block", [(0, 50_000), (4, 50_000), (4, 100)])
def test_tree_matches_mllib_when_sampling_noise_is_negligible(
    table, monkeypatch, depth, block
):
    monkeypatch.setattr(forests, "CELLS_PER_BLOCK", block)
    # With counts this large, bootstrapping changes each by at most a few parts per million.
    training_set = TrainingSet.of(
        table.withColumn("n", F.lit(10**12)), FEATURES, "y", weight="n"
    )
    weights = balanced_weights(training_set.class_rows)
    estimator = RandomForestRegressor(
        numTrees=1, maxDepth=depth, featureSubsetStrategy="3", seed=1
    )
    forest = forests.grow_forest(estimator, training_set.cells, FEATURES, "y", weights)

    cells_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        training_set.cells
    )
    cells_df = cells_df.withColumn(
        "weight", class_weight_column("y", weights) * F.col(ROW_COUNT_COLUMN)
    )
    column_params = {
        "labelCol": "y",
        "weightCol": "weight",
        "predictionCol": "expected",
    }
    tree = DecisionTreeRegressor(maxDepth=depth, **column_params).fit(cells_df)
    prediction_pairs = tuples(
        tree.transform(forest.transform(cells_df)).select("prediction", "expected")
    )
    np.testing.assert_allclose(*zip(*prediction_pairs), atol=1e-5)
    np.testing.assert_allclose(
        *(m.featureImportances.toArray() for m in (forest, tree)), atol=1e-5
    )
    assert forest.totalNumNodes == tree.numNodes


def test_each_level_shuffles_one_row_per_tree_and_block(table, on_cells, monkeypatch):
    original_best_splits = forests._best_splits
    shuffle_row_counts = []

    def spy_best_splits(stats_df, *args):
        shuffle_row_counts.append(stats_df.count())
        return original_best_splits(stats_df, *args)

    training_set = TrainingSet.of(table, FEATURES, "y")
    monkeypatch.setattr(forests, "_best_splits", spy_best_splits)
    monkeypatch.setattr(forests, "CELLS_PER_BLOCK", training_set.cell_count // 3 + 1)
    fit_forest(training_set, seed=1, trees=5, max_depth=4)
    assert shuffle_row_counts == [5 * 3] * 4


def test_trees_with_empty_or_unsplittable_samples_remain_leaves(spark, on_cells):
    df = create_small_dataframe(spark, [(0, 0), (1, 1)], "x int, y int")
    forest = fit_forest(TrainingSet.of(df, ["x"], "y"), seed=1, trees=40).stages[-1]
    assert {tree.numNodes for tree in forest.trees} == {1, 3}


def test_cell_based_forest_matches_row_based_forest(table, request):
    training_set = TrainingSet.of(table, FEATURES, "y")
    row_model = fit_forest(training_set, seed=1, trees=400, max_depth=4)
    request.getfixturevalue("on_cells")
    cell_model = fit_forest(training_set, seed=1, trees=400, max_depth=4)
    assert (
        np.abs(
            predict_probabilities(cell_model, table)
            - predict_probabilities(row_model, table)
        ).mean()
        < 0.015
    )
    importances = (
        model.stages[-1].featureImportances.toArray()
        for model in (cell_model, row_model)
    )
    np.testing.assert_allclose(*importances, atol=0.04)


def test_forest_depends_on_seed_but_not_partitioning_or_row_order(
    table, on_cells, monkeypatch, request
):
    def fit_and_describe_trees(df, seed: int) -> list[str]:
        model = fit_forest(
            TrainingSet.of(df, FEATURES, "y"), seed, trees=5, max_depth=3
        )
        return [tree.toDebugString for tree in model.stages[-1].trees]

    monkeypatch.setattr(forests, "CELLS_PER_BLOCK", 300)
    baseline = fit_and_describe_trees(table, 1)
    assert fit_and_describe_trees(table, -1) != baseline
    request.getfixturevalue("large_scale_paths")
    assert fit_and_describe_trees(table.sort(F.desc("c")).repartition(5), 1) == baseline


def test_high_cardinality_feature_is_split_at_quantiles(
    spark, on_cells, large_scale_paths
):
    df = spark.range(12_800).selectExpr("pow(id, 3) AS x", "int(id >= 1000) AS y")
    model = fit_forest(TrainingSet.of(df, ["x"], "y"), seed=1, trees=3)
    assert with_probability(model, df, "p").filter("p <> y").count() == 0
    assert model.stages[-1].totalNumNodes == 9


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_forest_always_predicts_that_class(table, on_cells, label):
    model = fit_forest(
        TrainingSet.of(table.filter(f"y = {label}"), FEATURES, "y"), seed=1, trees=3
    )
    assert set(predict_probabilities(model, table)) == {label}


def test_cross_validation_does_not_expand_cells_into_rows(spark, small_data, on_cells):
    settings = ModelSettings(trees=20, max_depth=4)
    results = rows(training.cross_validate_models(spark, small_data, settings=settings))
    folds = [r for r in results if r["model"] == FOREST]
    assert sorted(r["fold"] for r in folds) == [1, 2, 3, 4, 5]
    assert sum(r["test_rows"] for r in folds) == len(
        read_eligible_employees(small_data)
    )
    assert np.mean([r["roc_auc"] for r in folds]) > 0.9


def test_tuning_does_not_expand_cells_into_rows(spark, small_data, on_cells):
    trials = rows(training.tune_forest(spark, small_data))
    param_grid = sorted((r["max_depth"], r["trees"]) for r in trials)
    assert param_grid == [(4, 50), (4, 200), (8, 50), (8, 200), (12, 50), (12, 200)]
    best = min(trials, key=lambda r: (-r["roc_auc"], r["trees"], r["max_depth"]))
    assert [r for r in trials if r["is_best"]] == [best]
    assert best["roc_auc"] > 0.9


def test_tuning_shuffle_row_count_is_constant_across_levels(
    spark, small_data, on_cells, monkeypatch
):
    original_best_splits = forests._best_splits
    shuffle_row_counts = []

    def spy_best_splits(stats_df, *args):
        shuffle_row_counts.append(stats_df.count())
        return original_best_splits(stats_df, *args)

    monkeypatch.setattr(forests, "_best_splits", spy_best_splits)
    monkeypatch.setattr(training, "TUNED_DEPTHS", (12,))
    monkeypatch.setattr(training, "TUNED_SIZES", (50,))
    (trial,) = rows(training.tune_forest(spark, small_data))
    assert shuffle_row_counts == [50] * 12
    assert trial["roc_auc"] > 0.9


def test_tuning_computes_each_level_once_per_forest_size(
    spark, small_data, on_cells, monkeypatch
):
    original_best_splits = forests._best_splits
    calls = []

    def spy_best_splits(stats_df, *args):
        calls.append(stats_df)
        return original_best_splits(stats_df, *args)

    monkeypatch.setattr(forests, "_best_splits", spy_best_splits)
    monkeypatch.setattr(training, "TUNED_DEPTHS", (3, 2, 1))
    monkeypatch.setattr(training, "TUNED_SIZES", (6, 3))
    assert len(rows(training.tune_forest(spark, small_data))) == 6
    assert len(calls) == 2 * 3


@pytest.mark.parametrize("features, depths", [(FEATURES, (3, 0, 2)), (["d"], (1, 4))])
def test_batch_fitted_forests_match_individually_fitted_forests(
    table, on_cells, features, depths
):
    def describe_forest(model: PipelineModel) -> tuple:
        forest = model.stages[-1]
        trees = [(tree.getMaxDepth(), tree.toDebugString) for tree in forest.trees]
        return forest.getMaxDepth(), forest.featureImportances, trees

    training_set = TrainingSet.of(table.withColumn("d", F.col("a") % 2), features, "y")
    batch_models = classifiers.fit_forests(training_set, seed=1, trees=4, depths=depths)
    individual_models = [
        fit_forest(training_set, seed=1, trees=4, max_depth=depth) for depth in depths
    ]
    assert list(map(describe_forest, batch_models)) == list(
        map(describe_forest, individual_models)
    )
    assert tuple(model.stages[-1].getMaxDepth() for model in batch_models) == depths
