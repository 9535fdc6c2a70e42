"""Follow-up reports for managers and wellness teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.dates import utc_day
from emberwatch.functions.numbers import ratio
from emberwatch.operators.cleaning import complete_cases
from emberwatch.operators.clustering import with_segments
from emberwatch.operators.distributions import quantiles, with_peer_rank
from emberwatch.operators.joins import lookup_join
from emberwatch.operators.scoring import is_flagged
from emberwatch.plans.rules import (
    SEED,
    is_high_risk,
    read_eligible,
    filter_valid_scores,
)
from emberwatch.schema import (
    DESIGNATION,
    EMPLOYEE_ID,
    FATIGUE,
    MEASURES,
    NUMERIC_FEATURES,
    WORKLOAD,
)
from emberwatch.sources.inputs import Data, read_table
from emberwatch.sources.scratch import materialize

WELLNESS_SEGMENTS = 4


def workload_review_list(spark: SparkSession, data_dir: Data) -> DataFrame:
    """List the high-risk employees whose workload is above the median for their seniority."""
    employees = materialize(
        read_eligible(spark, data_dir).select(EMPLOYEE_ID, DESIGNATION, *MEASURES)
    )
    medians = quantiles(employees, [WORKLOAD], {"peer_median": 0.5}, by=[DESIGNATION])
    excess_workload = F.col(WORKLOAD) - F.col("peer_median")
    return (
        lookup_join(
            employees.filter(is_high_risk()), materialize(medians), [DESIGNATION]
        )
        .filter(excess_workload > 0)
        .select(
            *employees.columns,
            F.col("peer_median").cast("double"),
            excess_workload.cast("double").alias("excess"),
        )
    )


def peer_fatigue_ranks(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Rank every employee's fatigue among peers of the same seniority and company type.

    Rank 1 is the most fatigued, and ties share a rank.
    """
    group_keys = [DESIGNATION, "company_type"]
    employees = materialize(
        read_eligible(spark, data_dir).select(EMPLOYEE_ID, *group_keys, FATIGUE)
    )
    return with_peer_rank(employees, group_keys, FATIGUE).select(
        *employees.columns,
        "peers",
        (F.col("peers_above") + 1).alias("fatigue_rank"),
        ratio("peers_below", "peers").alias("share_below"),
    )


def wellness_segments(
    spark: SparkSession, data_dir: Data, seed: int = SEED
) -> DataFrame:
    """Cluster the high-risk employees into four segments by seniority, workload and fatigue."""
    high_risk_df = read_eligible(spark, data_dir).filter(is_high_risk())
    employees = materialize(high_risk_df.select(EMPLOYEE_ID, *NUMERIC_FEATURES))
    return with_segments(employees, NUMERIC_FEATURES, WELLNESS_SEGMENTS, seed)


def alert_follow_up(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Report whether and when each employee flagged by a logged model started a wellness program.

    The follow-up is the first enrolment on or after the first alert date. Without one, ``status``
    is ``enrolled_before`` if there is an earlier enrolment and ``not_reached`` otherwise.
    """
    scores = filter_valid_scores(read_table(spark, data_dir, "score_log"))
    alerts = (
        scores.filter(F.isnotnull(EMPLOYEE_ID) & is_flagged("probability"))
        .groupBy(EMPLOYEE_ID)
        .agg(
            utc_day(F.min("scored_at")).alias("first_alert_on"),
            utc_day(F.max("scored_at")).alias("last_alert_on"),
        )
    )
    enrolments = read_table(spark, data_dir, "enrolments")
    # Deduplicate to one enrolment per employee and day to bound join fan-out, even for shared ids.
    daily_enrolments = (
        complete_cases(enrolments, enrolments.columns)
        .groupBy(EMPLOYEE_ID, "started_on")
        .agg(F.min_by("program_name", "enrolment_id").alias("program_name"))
    )
    days_since_alert = F.datediff("started_on", "first_alert_on")
    wait_days = F.when(days_since_alert >= 0, days_since_alert)
    status = (
        F.when(F.count(wait_days) > 0, "followed_up")
        .when(F.count("started_on") > 0, "enrolled_before")
        .otherwise("not_reached")
    )
    return (
        alerts.join(daily_enrolments, EMPLOYEE_ID, "left")
        .groupBy(*alerts.columns)
        .agg(
            status.alias("status"),
            F.min_by("program_name", wait_days).alias("program_name"),
            F.min(wait_days).alias("days_waited"),
        )
    )
