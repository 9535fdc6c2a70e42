"""Low-cost monitoring metrics that use sketches with known error bounds to avoid sorting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.dates import utc_day, utc_month
from emberwatch.functions.numbers import decimal_literal
from emberwatch.operators.curves import approximate_auc
from emberwatch.operators.distributions import FENCE_FACTOR
from emberwatch.operators.frames import inline_rows
from emberwatch.operators.scoring import is_flagged
from emberwatch.operators.sketches import (
    approximate_quantiles,
    distinct_estimate,
    distinct_sketch,
    heavy_hitters,
)
from emberwatch.plans.logged_scores import MODEL, SCORE, read_cases
from emberwatch.plans.rules import (
    filter_complete_checkins,
    is_high_risk,
    filter_valid_scores,
)
from emberwatch.schema import ACTUAL, EMPLOYEE_ID, MEASURES
from emberwatch.sources.inputs import Data, read_table
from emberwatch.sources.store import Workspace

HOT_KEY_FRACTION = 0.001
SCORE_PERCENTILES = (50, 90, 99)


def approx_fences(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate the quartiles and IQR outlier bounds of each check-in measure by month received."""
    measure_stats = inline_rows(
        {
            "metric": name,
            "n": F.count(name),
            "quartiles": approximate_quantiles(name, [0.25, 0.75]),
        }
        for name in MEASURES
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    margin = decimal_literal(FENCE_FACTOR) * (q3 - q1)
    stat_columns = {
        "q1": q1,
        "q3": q3,
        "lower_bound": q1 - margin,
        "upper_bound": q3 + margin,
    }
    return (
        read_table(spark, data_dir, "checkins")
        .groupBy(utc_month("received_at").alias("month_start"))
        .agg(measure_stats)
        .filter(F.col("n") > 0)
        .withColumns(
            {name: column.cast("double") for name, column in stat_columns.items()}
        )
        .drop("quartiles")
    )


def approx_respondents(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of respondents and high-risk respondents per day, week and month.

    One pair of sketches is stored per day; weekly and monthly estimates merge the daily sketches.
    """
    daily_df = (
        filter_complete_checkins(read_table(spark, data_dir, "checkins"))
        .groupBy(utc_day("taken_at").alias("day"))
        .agg(
            distinct_sketch(EMPLOYEE_ID).alias("respondents"),
            distinct_sketch(EMPLOYEE_ID, where=is_high_risk()).alias(
                "high_risk_respondents"
            ),
        )
    )
    sketches_df = Workspace(spark, output_dir).replace(
        "daily_respondent_sketches", daily_df
    )
    starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = inline_rows(
        {"grain": grain, "period_start": start} for grain, start in starts.items()
    )
    return (
        sketches_df.select("*", periods)
        .groupBy("grain", "period_start")
        .agg(*(distinct_estimate(name).alias(name) for name in daily_df.columns[1:]))
    )


def approx_heavy_ids(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Find heavy-hitter ids, such as shared accounts, that submit at least 0.1% of all check-ins."""
    checkins = read_table(spark, data_dir, "checkins")
    hot_keys = heavy_hitters(checkins, F.col(EMPLOYEE_ID), HOT_KEY_FRACTION)
    return hot_keys.withColumnRenamed("item", EMPLOYEE_ID)


def approx_score_percentiles(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate daily score percentiles per logged model to monitor drift before labels arrive."""
    estimates = approximate_quantiles(
        SCORE, [percent / 100 for percent in SCORE_PERCENTILES]
    )
    return (
        filter_valid_scores(read_table(spark, data_dir, "score_log"))
        .groupBy(MODEL, utc_day("scored_at").alias("scored_on"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_flagged(SCORE)).alias("flagged"),
            *(
                estimates[i].alias(f"p{percent}")
                for i, percent in enumerate(SCORE_PERCENTILES)
            ),
        )
    )


def approx_auc(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate each logged model's monthly ROC AUC without ranking every score."""
    cases = read_cases(spark, data_dir, logged=["scored_at"])
    cases_with_month = cases.withColumn("month_start", utc_month("scored_at"))
    return approximate_auc(cases_with_month, ACTUAL, SCORE, [MODEL, "month_start"])
