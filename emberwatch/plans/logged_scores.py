"""Evaluate the external screening models whose scores are recorded in the score log.

A *case* is a valid score for an eligible employee, and is *positive* if the employee is high risk.
An employee scored multiple times contributes multiple cases, unless only *latest* scores are used.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwatch.operators import calibration, curves, evaluation
from emberwatch.operators.frames import inline_rows
from emberwatch.operators.joins import salted_join
from emberwatch.operators.ordering import latest_per_key, with_row_number
from emberwatch.operators.scoring import is_flagged
from emberwatch.plans.rules import is_high_risk, read_eligible, filter_valid_scores
from emberwatch.schema import (
    ACTUAL,
    BURN_RATE,
    DESIGNATION,
    EMPLOYEE_ID,
    FEATURES,
    MEASURES,
    PREDICTED,
    PROBABILITY,
)
from emberwatch.sources.inputs import Data, read_table

MODEL = "model_name"
SCORE = "probability"

RECALL_TARGETS = (90, 95, 99)
REVIEW_CAPACITIES = (1, 5, 10, 20, 50)

MAX_MODELS_SIDE_BY_SIDE = 8


def _read_scores_with_employee_id(spark: SparkSession, data_dir: Data) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "score_log")).filter(
        F.isnotnull(EMPLOYEE_ID)
    )


def read_cases(
    spark: SparkSession,
    data_dir: Data,
    logged: Sequence[str] = (),
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Read the cases with their actual and predicted labels.

    ``logged`` and ``attributes`` name extra score log and employee columns to include.
    """
    scores = _read_scores_with_employee_id(spark, data_dir).select(
        EMPLOYEE_ID, MODEL, SCORE, *logged
    )
    labels = read_eligible(spark, data_dir).select(
        EMPLOYEE_ID, *attributes, is_high_risk().cast("int").alias(ACTUAL)
    )
    cases = salted_join(scores, labels, [EMPLOYEE_ID])
    return cases.withColumn(PREDICTED, is_flagged(SCORE).cast("int"))


def _get_latest_scores(
    scores: DataFrame, pivot: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the latest score per employee and model, so shared accounts are no longer hot keys.

    If ``pivot`` maps column names to models, return one row per employee instead.
    """
    latest_df = latest_per_key(
        scores, [EMPLOYEE_ID, MODEL], ["scored_at", "score_id"], pivot
    )
    return latest_df if pivot else latest_df.select(EMPLOYEE_ID, MODEL, SCORE)


def _build_score_pairs(scores: DataFrame) -> DataFrame:
    """Return the latest scores for each employee and model pair, with ``model_a`` < ``model_b``.

    Model names are collected first. With only a few models, scores are pivoted to one column per
    model, which takes a single shuffle. Otherwise, fall back to a self-join of the latest scores.
    """
    # A name with invalid UTF-8 would not match after being collected, so collect it as null.
    model_names = scores.select(F.try_validate_utf8(MODEL)).distinct()
    models = [
        name for (name,) in model_names.limit(MAX_MODELS_SIDE_BY_SIDE + 1).collect()
    ]
    if None in models or not 2 <= len(models) <= MAX_MODELS_SIDE_BY_SIDE:
        latest_df = _get_latest_scores(scores)
        a, b = (
            latest_df.toDF(EMPLOYEE_ID, f"model_{side}", f"score_{side}")
            for side in "ab"
        )
        return (
            a.join(b, EMPLOYEE_ID)
            .filter(F.col("model_a") < F.col("model_b"))
            .drop(EMPLOYEE_ID)
        )

    model_by_column = {f"latest_{i}": model for i, model in enumerate(sorted(models))}
    pairs = inline_rows(
        {
            "model_a": model_by_column[a],
            "score_a": F.col(a)[SCORE],
            "model_b": model_by_column[b],
            "score_b": F.col(b)[SCORE],
        }
        for a, b in combinations(model_by_column, 2)
    )
    return _get_latest_scores(scores, model_by_column).select(pairs).dropna()


def model_scorecard(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compare the logged models by flag rate, accuracy, precision, recall, F1 and ROC AUC."""
    return curves.scorecard(
        read_cases(spark, data_dir), ACTUAL, SCORE, [MODEL], places=4
    ).select(
        MODEL,
        "cases",
        "positives",
        "flagged",
        "flagged_pct",
        *evaluation.METRICS,
        "roc_auc",
    )


def confusion_cells(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count each logged model's cases by actual and predicted class."""
    return evaluation.confusion_matrix(
        read_cases(spark, data_dir), ACTUAL, PREDICTED, [MODEL]
    )


def metric_intervals(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Bootstrap 95% confidence intervals for logged model metrics, to tell differences from noise."""
    counts = evaluation.confusion_counts(
        read_cases(spark, data_dir), ACTUAL, PREDICTED, [MODEL]
    )
    return evaluation.bootstrap_intervals(
        counts, ["accuracy", "precision", "recall"], [MODEL]
    )


def roc_points(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute each logged model's full ROC and precision-recall curves, one point per score."""
    curve = curves.roc_curve(read_cases(spark, data_dir), ACTUAL, SCORE, [MODEL])
    return curve.drop("all_positives")


def threshold_for_recall(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Find the highest alert thresholds that achieve 90%, 95% and 99% recall."""
    curve = curves.roc_curve(read_cases(spark, data_dir), ACTUAL, SCORE, [MODEL])
    return curves.thresholds_for_recall(curve, RECALL_TARGETS, [MODEL])


def capacity_gains(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute cumulative gains: the high-risk cases captured by reviewing only the top scores."""
    cases = read_cases(spark, data_dir, logged=["score_id"])
    gains = curves.gains(cases, ACTUAL, SCORE, "score_id", REVIEW_CAPACITIES, [MODEL])
    return gains.withColumnRenamed("lowest_score", "lowest_probability")


def calibration_bins(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compare logged probabilities with observed high-risk rates across ten calibration bins."""
    return calibration.calibration_bins(
        read_cases(spark, data_dir), ACTUAL, SCORE, [MODEL]
    )


def recalibrate_scores(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Fit an isotonic calibration from each logged model's scores to observed high-risk rates."""
    fit_df = calibration.isotonic_calibration(
        read_cases(spark, data_dir), ACTUAL, SCORE, [MODEL]
    )
    return fit_df.withColumnRenamed("score", SCORE)


def logged_watchlist(spark: SparkSession, data_dir: Data) -> DataFrame:
    """For each logged model, rank the eligible employees flagged by their latest score."""
    alerts = _get_latest_scores(_read_scores_with_employee_id(spark, data_dir)).filter(
        is_flagged(SCORE)
    )
    watchlist = alerts.join(read_eligible(spark, data_dir), EMPLOYEE_ID).select(
        MODEL,
        EMPLOYEE_ID,
        *FEATURES,
        BURN_RATE,
        is_high_risk().cast("int").alias(ACTUAL),
        F.col(SCORE).alias(PROBABILITY),
    )
    ranked_df = with_row_number(
        watchlist, [F.desc(PROBABILITY), EMPLOYEE_ID], by=[MODEL]
    )
    return ranked_df.select(MODEL, "row_no", *watchlist.columns[1:])


def missed_high_risk(spark: SparkSession, data_dir: Data) -> DataFrame:
    """List each model's false negatives by latest score, and how many other models flag them."""
    high_risk_df = read_eligible(spark, data_dir).filter(is_high_risk())
    flag_count = (
        F.count_if(is_flagged(SCORE)).over(Window.partitionBy(EMPLOYEE_ID)).cast("int")
    )
    return (
        _get_latest_scores(_read_scores_with_employee_id(spark, data_dir))
        .join(high_risk_df, EMPLOYEE_ID)
        .select(
            MODEL,
            EMPLOYEE_ID,
            DESIGNATION,
            *MEASURES,
            SCORE,
            flag_count.alias("caught_by"),
        )
        .filter(~is_flagged(SCORE))
    )


def model_agreement(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Measure pairwise agreement to show how switching logged models would change the watchlist.

    Only the latest score per employee and model is used.
    """
    flagged_by_a = is_flagged("score_a")
    flagged_by_b = is_flagged("score_b")
    return (
        _build_score_pairs(_read_scores_with_employee_id(spark, data_dir))
        .groupBy("model_a", "model_b")
        .agg(
            F.count("*").alias("employees"),
            F.count_if(flagged_by_a & flagged_by_b).alias("both_flag"),
            F.count_if(flagged_by_a & ~flagged_by_b).alias("only_a"),
            F.count_if(~flagged_by_a & flagged_by_b).alias("only_b"),
            F.count_if(~flagged_by_a & ~flagged_by_b).alias("neither"),
            F.avg(F.abs(F.col("score_a") - F.col("score_b"))).alias(
                "mean_abs_difference"
            ),
        )
    )
