"""Train, compare and interpret the three classifiers."""

import math
from collections.abc import Mapping
from decimal import Decimal
from functools import partial
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwatch.functions.numbers import sum_counts, ratio
from emberwatch.operators.classifiers import (
    fit_forests,
    solve_logistic,
    with_probability,
)
from emberwatch.operators.curves import scorecard
from emberwatch.operators.evaluation import CONFUSION_CELLS, METRICS
from emberwatch.operators.features import (
    ROW_COUNT_COLUMN,
    balanced_weights,
    class_weight_column,
)
from emberwatch.operators.frames import create_small_dataframe, stack_results, union_all
from emberwatch.operators.interpretation import (
    feature_importances,
    leaf_conditions,
    leaf_number,
)
from emberwatch.operators.sampling import stratified_folds, successive_holdouts
from emberwatch.operators.summaries import class_balance
from emberwatch.plans.cohort import (
    FEATURE_LABELS,
    MODEL_INPUTS,
    MODELS,
    TARGET,
    Cohort,
    stored_employees,
    with_target,
)
from emberwatch.plans.preparation import SCREENED, accepted, write_screened
from emberwatch.plans.rules import (
    FOREST,
    RISK_THRESHOLD,
    SEED,
    TREE,
    ModelSettings,
    clean_rows,
    read_raw,
)
from emberwatch.plans.run import Run, log
from emberwatch.schema import EMPLOYEE_ID, FEATURES, PROBABILITY
from emberwatch.session import run_concurrently
from emberwatch.sources.inputs import Data
from emberwatch.sources.scratch import materialize

CLASS_BALANCE = "class_balance"
MODEL_COMPARISON = "model_comparison"

FOLDS = 5
VALIDATION_FRACTION = 0.25
TUNED_DEPTHS = (12, 8, 4)
TUNED_SIZES = (200, 50)


def _score_cells(model: PipelineModel, cells: DataFrame) -> DataFrame:
    """Score ``cells`` and materialize the result to avoid shipping the model with later tasks."""
    scored_df = with_probability(model, cells, PROBABILITY)
    return materialize(scored_df.select(TARGET, ROW_COUNT_COLUMN, PROBABILITY))


def fit_all(
    cohort: Cohort, seed: int, settings: ModelSettings
) -> dict[str, PipelineModel]:
    """Fit the three classifiers on the training split."""
    training_set = cohort.training_set().require_both_classes()
    fit_tasks = (partial(fit, training_set, seed, settings) for fit in MODELS.values())
    return dict(zip(MODELS, run_concurrently(cohort.cells.sparkSession, fit_tasks)))


def compare_models(cohort: Cohort, models: Mapping[str, PipelineModel]) -> DataFrame:
    """Return one row of metrics per model, all evaluated on the same test set."""
    test_df = cohort.cells.filter("is_test")
    scoring_tasks = (partial(_score_cells, model, test_df) for model in models.values())
    scores_by_model = dict(
        zip(models, run_concurrently(test_df.sparkSession, scoring_tasks))
    )
    scored_df = stack_results(scores_by_model, "model")
    metrics_df = scorecard(
        scored_df, TARGET, PROBABILITY, ["model"], places=4, weight=ROW_COUNT_COLUMN
    )
    return metrics_df.orderBy(
        F.array_position(F.lit(list(models)), F.col("model"))
    ).select(
        "model",
        F.col("cases").alias("test_rows"),
        F.col("positives").alias("test_positives"),
        *CONFUSION_CELLS,
        *METRICS,
        "roc_auc",
    )


def write_comparison(
    run: Run, cohort: Cohort, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Write the model comparison and the class balance needed to interpret accuracy."""
    _, comparison_df = run_concurrently(
        run.spark,
        [
            lambda: run.report(
                CLASS_BALANCE,
                class_balance(cohort.cells, TARGET, weight=ROW_COUNT_COLUMN),
            ),
            lambda: run.report(MODEL_COMPARISON, compare_models(cohort, models)),
        ],
    )
    return comparison_df


def train_and_compare_models(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    threshold: Decimal = RISK_THRESHOLD,
    seed: int = SEED,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train and compare logistic regression, a decision tree and a forest on one train/test split.

    High risk is rare, so class weights are balanced and recall is more informative than accuracy.
    """
    run = Run.start(spark, data_dir, output_dir, threshold, seed, settings=settings)
    screened_df = write_screened(run.out, SCREENED, clean_rows(run.raw, run.threshold))
    employees = with_target(accepted(screened_df), run.threshold)
    cohort = Cohort.held_out(employees, seed, settings.test_share)
    return write_comparison(run, cohort, fit_all(cohort, seed, settings))


def logistic_coefficients(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Fit a balanced logistic regression on all eligible employees and return its coefficients.

    Features are standardized, so ``odds_ratio`` is per standard deviation. Returns an empty
    DataFrame if either class is absent, since no model can be fitted.
    """
    training_set = Cohort.of(stored_employees(read_raw(spark, data_dir))).training_set()
    coefficients = {}
    if training_set.has_both_classes:
        solution = solve_logistic(training_set)
        if solution.converged:
            log.info(
                "logistic regression converged after %d iterations", solution.iterations
            )
        else:
            log.warning(
                "logistic regression unconverged after %d iterations",
                solution.iterations,
            )
        coefficients = dict(zip(("Intercept", *FEATURE_LABELS), solution.terms))
    return create_small_dataframe(
        spark,
        [
            (term, coefficient, math.exp(coefficient))
            for term, coefficient in coefficients.items()
        ],
        "term string, coefficient double, odds_ratio double",
    )


def tree_rules(
    spark: SparkSession,
    data_dir: Data,
    seed: int = SEED,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return each decision tree leaf as a readable rule, with its employee count.

    ``probability`` is the class-weighted fraction of high-risk training rows in the leaf.
    Conditions on categorical columns use their encoded values.
    """
    cohort = Cohort.held_out(
        stored_employees(read_raw(spark, data_dir)), seed, settings.test_share
    )
    training_set = cohort.training_set()
    leaves = leaf_conditions(MODELS[TREE](training_set, seed, settings))
    scales = [
        getattr(cohort.cells.schema[name].dataType, "scale", 0) for name in MODEL_INPUTS
    ]
    rules = [
        " AND ".join(
            split.text(FEATURES[split.feature], scales[split.feature])
            for split in splits
        )
        for splits in leaves
    ]
    row_count = F.col(ROW_COUNT_COLUMN)
    target = F.col(TARGET)
    class_weight = class_weight_column(
        TARGET, balanced_weights(training_set.class_rows)
    )
    weight = F.when(~F.col("is_test"), row_count * class_weight)
    conditions = F.get(F.lit(rules), leaf_number(leaves, MODEL_INPUTS))
    return cohort.cells.groupBy(conditions.alias("conditions")).agg(
        ratio(F.sum(weight * target), F.sum(weight)).alias("probability"),
        sum_counts(row_count).alias("employees"),
        sum_counts(row_count * target).alias("high_risk_count"),
    )


def forest_importances(
    spark: SparkSession,
    data_dir: Data,
    seed: int = SEED,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Rank the six features by their importance in the production random forest."""
    cohort = Cohort.held_out(
        stored_employees(read_raw(spark, data_dir)), seed, settings.test_share
    )
    forest = MODELS[FOREST](cohort.training_set(), seed, settings)
    return feature_importances(spark, forest, FEATURE_LABELS)


def cross_validate_models(
    spark: SparkSession,
    data_dir: Data,
    seed: int = SEED,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Cross-validate the classifiers on five stratified folds to check sensitivity to the split.

    Scaling and class weights are computed from each fold's own training set.
    """
    employees = stored_employees(read_raw(spark, data_dir))
    cohort = Cohort.of(
        stratified_folds(employees, TARGET, EMPLOYEE_ID, FOLDS, seed), "fold"
    )
    folds = range(1, FOLDS + 1)
    split_tasks = (
        partial(cohort.training_set, F.col("fold") != fold) for fold in folds
    )
    training_sets = dict(zip(folds, run_concurrently(spark, split_tasks)))

    def fit_and_score_fold(name: str, fold: int) -> DataFrame:
        model = MODELS[name](training_sets[fold], seed, settings)
        scored_df = _score_cells(model, cohort.cells.filter(F.col("fold") == fold))
        return scored_df.withColumns({"model": F.lit(name), "fold": F.lit(fold)})

    # Start the forests first because they take the longest to train.
    fold_tasks = (
        partial(fit_and_score_fold, name, fold)
        for name, fold in product(reversed(MODELS), folds)
    )
    scored_df = union_all(run_concurrently(spark, fold_tasks))
    return scorecard(
        scored_df, TARGET, PROBABILITY, ["model", "fold"], weight=ROW_COUNT_COLUMN
    ).select(
        "model",
        "fold",
        F.col("cases").alias("test_rows"),
        F.col("positives").alias("test_positives"),
        "precision",
        "recall",
        "roc_auc",
    )


def tune_forest(
    spark: SparkSession,
    data_dir: Data,
    seed: int = SEED,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Tune the forest's depth and tree count on a validation set, without using the test set.

    ``is_best`` marks the highest ROC AUC, with ties going to the smallest forest.
    """
    return run_tuning_trials(
        stored_employees(read_raw(spark, data_dir)), seed, settings
    )


def run_tuning_trials(
    employees: DataFrame, seed: int, settings: ModelSettings
) -> DataFrame:
    """Return validation metrics per depth and tree count, excluding this seed's test set."""
    spark = employees.sparkSession
    holdout_fractions = [settings.test_share, VALIDATION_FRACTION]
    split_index = successive_holdouts(
        employees, TARGET, EMPLOYEE_ID, holdout_fractions, seed
    )
    split_name = F.get(F.lit(["test", "validation", "training"]), split_index)
    train_validation_df = employees.withColumn("role", split_name).filter(
        F.col("role") != "test"
    )
    cohort = Cohort.of(train_validation_df, "role")
    training_set = cohort.training_set(F.col("role") == "training")
    validation_df = cohort.cells.filter(F.col("role") == "validation")

    def fit_and_score(num_trees: int) -> DataFrame:
        forests = fit_forests(
            training_set, seed, num_trees, TUNED_DEPTHS, settings.max_training_rows
        )
        scoring_tasks = (
            partial(_score_cells, forest, validation_df) for forest in forests
        )
        scores_by_depth = dict(
            zip(TUNED_DEPTHS, run_concurrently(spark, scoring_tasks))
        )
        return stack_results(scores_by_depth, "max_depth").withColumn(
            "trees", F.lit(num_trees)
        )

    scored_df = union_all(
        run_concurrently(
            spark, (partial(fit_and_score, num_trees) for num_trees in TUNED_SIZES)
        )
    )
    rank_window = Window.orderBy(F.desc_nulls_last("roc_auc"), "trees", "max_depth")
    return scorecard(
        scored_df, TARGET, PROBABILITY, ["max_depth", "trees"], weight=ROW_COUNT_COLUMN
    ).select(
        "max_depth",
        "trees",
        F.lit(training_set.rows).cast("long").alias("train_rows"),
        F.col("cases").alias("validation_rows"),
        "roc_auc",
        "recall",
        (F.row_number().over(rank_window) == 1).alias("is_best"),
    )
