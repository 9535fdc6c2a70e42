"""Each factor's association with burnout, both unadjusted and controlling for other factors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.numbers import exact_mean, exact_sum, ratio
from emberwatch.operators.association import explained_variance
from emberwatch.operators.regression import least_squares
from emberwatch.plans.rules import is_high_risk, read_clean, read_eligible
from emberwatch.schema import (
    BURN_RATE,
    DESIGNATION,
    FATIGUE,
    FEATURES,
    NUMERIC_FEATURES,
    WORKLOAD,
)
from emberwatch.sources.inputs import Data

# Indicator variables for the regression: each is 1 where the column equals the given value.
INDICATORS = {
    "male": ("gender", "Male"),
    "service": ("company_type", "Service"),
    "wfh": ("wfh_setup_available", "Yes"),
}


def burn_rate_regression(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate each factor's association with burn rate, controlling for the other five."""
    employees = read_eligible(spark, data_dir).withColumns(
        {
            term: (F.col(name) == value).cast("int")
            for term, (name, value) in INDICATORS.items()
        }
    )
    return least_squares(employees, [*NUMERIC_FEATURES, *INDICATORS], BURN_RATE)


def driver_effect_sizes(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute the share of burn rate variance explained by each categorical or numeric feature."""
    effect_sizes = explained_variance(read_clean(spark, data_dir), FEATURES, BURN_RATE)
    return effect_sizes.withColumnRenamed("factor", "driver")


def workload_fatigue_grid(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Aggregate high-risk share and mean burn rate by integer workload and fatigue band."""
    clean_df = read_clean(spark, data_dir)
    return clean_df.groupBy(
        F.floor(F.col(WORKLOAD).cast("double")).cast("int").alias("workload_band"),
        F.floor(F.col(FATIGUE).cast("double")).cast("int").alias("fatigue_band"),
    ).agg(
        F.count("*").alias("headcount"),
        F.count_if(is_high_risk()).alias("high_risk_count"),
        ratio(F.count_if(is_high_risk()), F.count("*")).alias("high_risk_share"),
        exact_mean(clean_df, BURN_RATE).alias("avg_burn_rate"),
    )


def wfh_gap_by_peer_group(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute the work-from-home (WFH) burn rate gap per seniority and workload group.

    ``gap`` is the mean burn rate without a WFH setup minus the mean with one. ``adjusted_gap`` is
    the mean gap over all peer groups, weighted by group size.
    """
    clean_df = read_clean(spark, data_dir).filter(F.isnotnull(DESIGNATION))
    has_setup, lacks_setup = (
        F.col("wfh_setup_available") == value for value in ("Yes", "No")
    )
    yes_count = F.col("yes_count")
    no_count = F.col("no_count")
    # Use a common denominator so that equal means give a gap of exactly 0.
    gap_numerator = F.col("no_total") * yes_count - F.col("yes_total") * no_count
    peer_groups = (
        clean_df.groupBy(DESIGNATION, WORKLOAD)
        .agg(
            F.count_if(has_setup).alias("yes_count"),
            F.count_if(lacks_setup).alias("no_count"),
            exact_sum(clean_df, BURN_RATE, where=has_setup).alias("yes_total"),
            exact_sum(clean_df, BURN_RATE, where=lacks_setup).alias("no_total"),
        )
        .filter((yes_count > 0) & (no_count > 0))
        .select(
            DESIGNATION,
            WORKLOAD,
            yes_count,
            no_count,
            ratio("yes_total", yes_count).alias("yes_avg_burn_rate"),
            ratio("no_total", no_count).alias("no_avg_burn_rate"),
            ratio(gap_numerator, yes_count.cast("double") * no_count).alias("gap"),
        )
    )
    group_size = yes_count + no_count
    adjusted_gap = peer_groups.agg(
        ratio(F.sum(F.col("gap") * group_size), F.sum(group_size))
    )
    return peer_groups.withColumn("adjusted_gap", adjusted_gap.scalar())
