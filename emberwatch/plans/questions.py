"""Recurring business reports on the clean table: burnout risk and burn rate by employee group."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwatch.functions.numbers import exact_sum, rounded_ratio
from emberwatch.operators import summaries
from emberwatch.operators.ordering import ascending, top_k
from emberwatch.plans.preparation import stored_clean_table
from emberwatch.plans.rules import RISK_THRESHOLD, read_clean
from emberwatch.plans.run import Run
from emberwatch.schema import (
    ATTRIBUTES,
    BURN_RATE,
    DESIGNATION,
    EMPLOYEE_ID,
    FATIGUE,
    MEASURES,
    WORKLOAD,
)
from emberwatch.sources.inputs import Data

BUSINESS_ANSWERS = "business_answers"
MOST_FATIGUED = 5


def business_answers(clean_df: DataFrame) -> DataFrame:
    """Return headcount, percentage, mean burn rate and its rank per ``dimension`` and ``level``."""
    levels_df = summaries.aggregate_by_dimension(
        clean_df,
        ["risk", *ATTRIBUTES, WORKLOAD],
        employee_count=F.count("*"),
        total=exact_sum(clean_df, BURN_RATE),
    ).withColumn("avg_burn_rate", rounded_ratio("total", "employee_count", 4))

    # Free-text dimensions can have high cardinality, so rank the few distinct rounded means.
    dimension_window = Window.partitionBy("dimension")
    ranks_df = levels_df.groupBy("dimension", "avg_burn_rate").agg(
        F.sum(F.sum("employee_count")).over(dimension_window).alias("all_employees"),
        (
            F.sum(F.count("*")).over(dimension_window.orderBy(F.desc("avg_burn_rate")))
            - F.count("*")
            + 1
        )
        .cast("int")
        .alias("burn_rank"),
    )
    return levels_df.join(ranks_df, ["dimension", "avg_burn_rate"]).select(
        "dimension",
        "level",
        "employee_count",
        rounded_ratio(100 * F.col("employee_count"), "all_employees", 2).alias("pct"),
        "avg_burn_rate",
        "burn_rank",
    )


def write_business_answers(run: Run) -> DataFrame:
    """Write the report, sorting workload numerically and other dimensions by descending mean."""
    workload_sort_key = F.when(
        F.col("dimension") == WORKLOAD, F.col("level").try_cast("double")
    )
    answers_df = business_answers(stored_clean_table(run))
    return run.out.replace(
        BUSINESS_ANSWERS,
        answers_df.orderBy(
            "dimension", workload_sort_key, "burn_rank", *ascending("level")
        ),
    )


def answer_business_questions(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    threshold: Decimal = RISK_THRESHOLD,
) -> DataFrame:
    """Write the risk distribution and the mean burn rate by each attribute and by workload."""
    return write_business_answers(Run.start(spark, data_dir, output_dir, threshold))


def risk_split(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count high-risk and low-risk employees, with their share of the workforce."""
    distribution_df = summaries.class_share(read_clean(spark, data_dir), "risk")
    return distribution_df.withColumnRenamed("row_count", "employee_count")


def burn_rate_by_designation(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Rank the seniority levels by their mean burn rate, highest first."""
    return summaries.group_mean(read_clean(spark, data_dir), DESIGNATION, BURN_RATE)


def burn_rate_by_workload(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the mean burn rate for each workload level, ordered by workload."""
    return summaries.group_mean(
        read_clean(spark, data_dir), WORKLOAD, BURN_RATE, order="key"
    )


def summary_stats(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the minimum, mean, maximum and count of the three measures in the clean table."""
    return summaries.summary_stats(read_clean(spark, data_dir), MEASURES)


def top_fatigue(spark: SparkSession, data_dir: Data) -> DataFrame:
    """List the five clean records with the highest mental fatigue."""
    clean_df = read_clean(spark, data_dir).select(
        EMPLOYEE_ID, FATIGUE, BURN_RATE, DESIGNATION
    )
    return top_k(
        clean_df, FATIGUE, ties=[EMPLOYEE_ID, BURN_RATE, DESIGNATION], k=MOST_FATIGUED
    )
