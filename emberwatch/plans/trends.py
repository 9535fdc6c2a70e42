"""Burnout trends over time, computed from recurring check-ins.

Check-ins are delivered at least once and out of order, and are heavily skewed toward a shared kiosk
account. Every job deduplicates check-ins and uses ``taken_at`` as the event time, in UTC.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.dates import utc_month, whole_periods
from emberwatch.functions.numbers import exact_mean, to_unscaled_value, ratio
from emberwatch.operators.classifiers import TrainingSet, fit_logistic, with_probability
from emberwatch.operators.cleaning import complete_cases, with_risk_label
from emberwatch.operators.distributions import compute_drift
from emberwatch.operators.evaluation import confusion_counts, with_metrics
from emberwatch.operators.ordering import latest_per_key
from emberwatch.operators.scoring import is_flagged
from emberwatch.operators.slices import Slices, next_non_null, running_max, running_sum
from emberwatch.operators.timelines import (
    as_of_join,
    find_episodes,
    lag_months,
    trailing_sums,
)
from emberwatch.plans.logged_scores import MODEL, SCORE
from emberwatch.plans.rules import (
    RISK_THRESHOLD,
    filter_complete_checkins,
    is_high_risk,
    read_clean,
    filter_valid_scores,
)
from emberwatch.schema import (
    ACTUAL,
    BURN_RATE,
    EMPLOYEE_ID,
    FATIGUE,
    MEASURES,
    PREDICTED,
)
from emberwatch.sources.inputs import Data, read_table
from emberwatch.sources.scratch import materialize

MONTH = "month_start"
CHECKIN_ORDER = ("taken_at", "checkin_id")

FATIGUE_PERIOD = timedelta(days=28)
FORECAST_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)
FORECAST_FEATURES = (BURN_RATE, "mean_so_far", "peak_so_far", "burn_rate_by_peak")


def _read_checkins(spark: SparkSession, data_dir: Data, *measures: str) -> DataFrame:
    checkins_df = filter_complete_checkins(
        read_table(spark, data_dir, "checkins"), *measures
    )
    return checkins_df.select("checkin_id", EMPLOYEE_ID, "taken_at", *measures)


def _read_checkin_histories(
    spark: SparkSession, data_dir: Data, *measures: str
) -> tuple[DataFrame, Slices]:
    """Return deduplicated check-ins and a plan for splitting histories too large for one task."""
    checkins_df = _read_checkins(spark, data_dir, *measures)
    return checkins_df.distinct(), Slices.plan(
        checkins_df, [EMPLOYEE_ID], CHECKIN_ORDER
    )


def _read_month_end_checkins(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the latest check-in per employee and month, which also removes duplicates."""
    checkins_df = _read_checkins(spark, data_dir, BURN_RATE).withColumn(
        MONTH, utc_month("taken_at")
    )
    return latest_per_key(checkins_df, [EMPLOYEE_ID, MONTH], CHECKIN_ORDER)


def monthly_kpi_trend(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute mean burn rate and high-risk share from each employee's latest check-in per month."""
    month_end_df = _read_month_end_checkins(spark, data_dir)
    share = F.col("high_risk_share")
    return (
        month_end_df.groupBy(MONTH)
        .agg(
            F.count("*").alias("employees"),
            exact_mean(month_end_df, BURN_RATE).alias("avg_burn_rate"),
            F.count_if(is_high_risk()).alias("high_risk_count"),
        )
        .withColumn("high_risk_share", ratio("high_risk_count", "employees"))
        .withColumn("share_change", share - lag_months(share, MONTH, keys=[]))
    )


def risk_transitions(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count the employees who enter, leave or stay in high risk from one month to the next."""
    labelled_df = with_risk_label(
        _read_month_end_checkins(spark, data_dir), BURN_RATE, RISK_THRESHOLD
    )
    previous_risk = F.coalesce(
        lag_months("risk", MONTH, [EMPLOYEE_ID]), F.lit("Unknown")
    )
    return (
        labelled_df.select(
            MONTH, previous_risk.alias("risk_before"), F.col("risk").alias("risk_now")
        )
        .groupBy(MONTH, "risk_before", "risk_now")
        .agg(F.count("*").alias("employees"))
    )


def high_risk_episodes(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Find runs of consecutive high-risk check-ins per employee, with length, peak and recovery."""
    checkins_df, slices = _read_checkin_histories(spark, data_dir, BURN_RATE)
    return find_episodes(
        checkins_df, slices, is_high_risk(), peak_burn_rate=F.max(BURN_RATE)
    ).select(
        EMPLOYEE_ID,
        "episode_no",
        "started_at",
        F.col("last_at").alias("last_high_at"),
        F.col("events").alias("checkin_count"),
        "peak_burn_rate",
        F.col("ended_at").alias("recovered_at"),
    )


def rolling_fatigue(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute the employee's trailing four-week mean mental fatigue at each check-in."""
    checkins_df, slices = _read_checkin_histories(spark, data_dir, FATIGUE)
    sums_df = trailing_sums(
        checkins_df,
        slices,
        FATIGUE_PERIOD,
        period_checkins=F.lit(1),
        tenths=to_unscaled_value(FATIGUE, 1),
    )
    rolling_mean = ratio("tenths", 10 * F.col("period_checkins"))
    return sums_df.withColumn("period_avg_fatigue", rolling_mean).drop("tenths")


def _compute_monthly_pre_post_changes(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return next month's mean burn rate minus the previous month's, per employee and month."""
    checkins_df = _read_checkins(spark, data_dir, BURN_RATE).distinct()
    monthly_means_df = checkins_df.groupBy(
        EMPLOYEE_ID, utc_month("taken_at").alias("month_after")
    ).agg(exact_mean(checkins_df, BURN_RATE).alias("mean"))
    change = F.col("mean") - lag_months("mean", "month_after", [EMPLOYEE_ID], months=2)
    return monthly_means_df.select(
        EMPLOYEE_ID,
        F.add_months("month_after", -1).alias(MONTH),
        change.alias("change"),
    ).filter(F.isnotnull("change"))


def intervention_effect(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate wellness programs' effect on burn rate, with never-enrolled employees as controls.

    The ``effect`` is a difference in differences: the enrolled employees' change from the month
    before their start to the month after, minus the controls' change over the same months.
    """
    raw_enrolments_df = read_table(spark, data_dir, "enrolments")
    enrolments_df = complete_cases(raw_enrolments_df, raw_enrolments_df.columns).select(
        EMPLOYEE_ID, "program_name", F.trunc("started_on", "month").alias(MONTH)
    )
    changes_df = materialize(_compute_monthly_pre_post_changes(spark, data_dir))
    treatment_df = (
        changes_df.join(enrolments_df.distinct(), [EMPLOYEE_ID, MONTH])
        .groupBy("program_name", MONTH)
        .agg(F.count("*").alias("enrolled"), F.avg("change").alias("enrolled_change"))
    )
    control_df = (
        changes_df.join(
            enrolments_df.select(EMPLOYEE_ID).distinct(), EMPLOYEE_ID, "left_anti"
        )
        .groupBy(MONTH)
        .agg(F.count("*").alias("controls"), F.avg("change").alias("control_change"))
    )

    def round_change(change: Column) -> Column:
        # The first rounding removes floating-point noise so that halfway values round correctly.
        return F.round(F.round(change, 14), 9)

    enrolled_change = F.col("enrolled_change")
    control_change = F.col("control_change")
    return treatment_df.join(control_df, MONTH, "left").select(
        "program_name",
        MONTH,
        "enrolled",
        round_change(enrolled_change).alias("enrolled_change"),
        F.coalesce("controls", F.lit(0)).alias("controls"),
        round_change(control_change).alias("control_change"),
        round_change(enrolled_change - control_change).alias("effect"),
    )


def early_warning_backtest(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Backtest logged scores against later check-ins, grouped by score age in weeks.

    Each check-in is joined to each model's latest score for the employee as of the check-in time.
    """
    scores_df = filter_valid_scores(read_table(spark, data_dir, "score_log")).select(
        EMPLOYEE_ID,
        MODEL,
        "scored_at",
        "score_id",
        is_flagged(SCORE).cast("int").alias(PREDICTED),
    )
    outcomes_df = _read_checkins(spark, data_dir, BURN_RATE).select(
        EMPLOYEE_ID, *CHECKIN_ORDER, is_high_risk().cast("int").alias(ACTUAL)
    )
    score_order = ("scored_at", "score_id")
    joined_df = as_of_join(
        outcomes_df.distinct(),
        scores_df,
        EMPLOYEE_ID,
        CHECKIN_ORDER,
        score_order,
        per=MODEL,
    )
    age_weeks = whole_periods(
        F.unix_micros("taken_at") - F.unix_micros("scored_at"), timedelta(weeks=1)
    )
    with_age_df = joined_df.withColumn("age_weeks", age_weeks.cast("int"))
    return with_metrics(
        confusion_counts(with_age_df, ACTUAL, PREDICTED, [MODEL, "age_weeks"])
    ).select(
        MODEL,
        "age_weeks",
        F.col("cases").alias("pairs"),
        "positives",
        "flagged",
        "tp",
        "recall",
        "precision",
    )


def measure_drift(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute the monthly drift of check-in measures from the table the models were trained on."""
    timestamped_df = read_table(spark, data_dir, "checkins").filter(
        F.isnotnull("taken_at")
    )
    checkins_df = timestamped_df.select(
        "checkin_id", utc_month("taken_at").alias(MONTH), *MEASURES
    ).distinct()
    drift_df = compute_drift(
        checkins_df, read_clean(spark, data_dir), MEASURES, by=[MONTH]
    )
    return drift_df.withColumnRenamed("mean", "month_mean")


def _build_forecast_candidates(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return complete check-ins below the threshold, with history features and the next outcome."""
    checkins_df, slices = _read_checkin_histories(spark, data_dir, *MEASURES)
    history_df = slices.scan(
        checkins_df,
        so_far=running_sum(F.lit(1)),
        hundredths_so_far=running_sum(to_unscaled_value(BURN_RATE, 2)),
        peak_so_far=running_max(BURN_RATE),
        next_taken_at=next_non_null("taken_at"),
        next_high_risk=next_non_null(is_high_risk().cast("int")),
    )
    derived_features = {
        "mean_so_far": F.rint(ratio("hundredths_so_far", "so_far")) / 100,
        "burn_rate_by_peak": F.col(BURN_RATE) * F.col("peak_so_far"),
    }
    return (
        history_df.filter(~is_high_risk())
        .withColumns(derived_features)
        .select(
            EMPLOYEE_ID,
            *CHECKIN_ORDER,
            *FORECAST_FEATURES,
            "next_taken_at",
            "next_high_risk"
        )
    )


def forecast_next_checkin(
    spark: SparkSession, data_dir: Data, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Predict which employees below the threshold will be at high risk at their next check-in.

    A logistic regression is trained on outcomes known before the cutoff and scores check-ins at
    or after it. Features include the current burn rate and the employee's running mean and peak,
    since high risk tends to recur. The classes are not reweighted, so the probabilities can be
    interpreted as calibrated.
    """
    candidates_df = materialize(_build_forecast_candidates(spark, data_dir))
    train_df = candidates_df.filter(F.col("next_taken_at") < cutoff)
    training_set = TrainingSet.of(train_df, FORECAST_FEATURES, "next_high_risk")
    inference_df = candidates_df.filter(F.col("taken_at") >= cutoff)
    if training_set.has_both_classes:
        scored_df = with_probability(
            fit_logistic(training_set, balanced=False), inference_df, "probability"
        )
    else:
        scored_df = inference_df.withColumn("probability", F.lit(None).cast("double"))
    return scored_df.select("checkin_id", EMPLOYEE_ID, "next_high_risk", "probability")
