"""Business rules shared by all jobs: the high-risk definition and row eligibility.

*Clean* rows have all three measures but may have other quality issues; they feed reports and
dashboards. *Eligible* rows are the stricter subset used for training: one row per non-null
employee ID, with no null attributes and a burn rate in range.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.numbers import decimal_literal
from emberwatch.operators import classifiers, validation
from emberwatch.operators.cleaning import (
    complete_cases,
    with_month_name,
    with_rejection_reason,
    with_risk_label,
    drop_rows_with_duplicate_keys,
)
from emberwatch.schema import (
    ATTRIBUTES,
    BURN_RATE,
    DESIGNATION,
    EMPLOYEE_ID,
    FATIGUE,
    MEASURES,
    WORKFORCE_CLEAN,
    WORKLOAD,
)
from emberwatch.sources.inputs import Data, read_table

# Analysis defaults: the minimum burn rate classified as high risk, the fraction of employees
# held out for testing, and the seed for all random operations.
RISK_THRESHOLD = Decimal("0.70")
TEST_FRACTION = 0.25
SEED = 42

# Classifier names as shown in reports. The random forest is the production model unless a job
# specifies another.
LOGISTIC = "Logistic Regression"
TREE = "Decision Tree"
FOREST = "Random Forest"

# Record validation rules: the ID format, the inclusive range of each numeric column and the
# standard spellings of each attribute.
ID_PATTERN = "EMP[0-9]+"
VALID_RANGES = {
    DESIGNATION: (0, 5),
    WORKLOAD: (1, 10),
    FATIGUE: (0, 10),
    BURN_RATE: (0, 1),
}
STANDARD_SPELLINGS = {
    "gender": ("Female", "Male"),
    "company_type": ("Product", "Service"),
    "wfh_setup_available": ("No", "Yes"),
    DESIGNATION: ("0", "1", "2", "3", "4", "5"),
}


@dataclass(frozen=True)
class ModelSettings:
    """Classifier training settings. ``max_depth`` and ``trees`` apply to the random forest.

    The forest is fitted on all training rows, or on a random sample of about ``max_training_rows``
    rows if that is set. The other models, scoring and evaluation always use every row.
    """

    test_share: float = TEST_FRACTION
    max_depth: int = classifiers.FOREST_DEPTH
    trees: int = classifiers.FOREST_TREES
    tree_depth: int = classifiers.TREE_DEPTH
    max_training_rows: int | None = None

    def __post_init__(self):
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"the test share must lie between 0 and 1, not at {self.test_share}"
            )


def is_high_risk(threshold: Decimal = RISK_THRESHOLD) -> Column:
    return F.col(BURN_RATE) >= decimal_literal(threshold)


def any_missing(columns: Sequence[str]) -> Column:
    return reduce(or_, map(F.isnull, columns))


def with_derived_columns(
    raw_df: DataFrame, threshold: Decimal = RISK_THRESHOLD
) -> DataFrame:
    """Add ``joining_month`` and the ``risk`` label."""
    with_month_df = with_month_name(raw_df, "date_of_joining", "joining_month")
    return with_risk_label(with_month_df, BURN_RATE, threshold)


def clean_rows(raw_df: DataFrame, threshold: Decimal = RISK_THRESHOLD) -> DataFrame:
    """Return labelled rows with all measures, without imputation, correction or deduplication."""
    labelled_df = with_derived_columns(complete_cases(raw_df, MEASURES), threshold)
    return labelled_df.select(WORKFORCE_CLEAN.names)


def _invalid_row_conditions() -> dict[str, Column]:
    return {
        "missing_measure": any_missing(MEASURES),
        "missing_id": F.isnull(EMPLOYEE_ID),
        "missing_attribute": any_missing(ATTRIBUTES),
        "burn_rate_out_of_range": ~F.col(BURN_RATE).between(*VALID_RANGES[BURN_RATE]),
    }


def eligible_rows(df: DataFrame) -> DataFrame:
    """Filter to valid rows, then drop all that share an ID, since none of those can be trusted."""
    return drop_rows_with_duplicate_keys(
        df.filter(~reduce(or_, _invalid_row_conditions().values())), EMPLOYEE_ID
    )


def with_quarantine_reason(df: DataFrame) -> DataFrame:
    """Add a ``reason`` column stating why a row is ineligible; it is null for eligible rows."""
    return with_rejection_reason(
        df, _invalid_row_conditions(), EMPLOYEE_ID, repeated="repeated_id"
    )


def get_validation_checks() -> dict[str, validation.Gate]:
    """Return the checks that a table must pass before it is charted or modelled."""
    return {
        "unique_id": validation.unique(EMPLOYEE_ID),
        "burn_rate_in_range": validation.within(BURN_RATE, *VALID_RANGES[BURN_RATE]),
        "complete_features": validation.complete([WORKLOAD, FATIGUE]),
    }


def read_raw(spark: SparkSession, data_dir: Data) -> DataFrame:
    return read_table(spark, data_dir, "workforce_raw")


def read_clean(spark: SparkSession, data_dir: Data) -> DataFrame:
    return clean_rows(read_raw(spark, data_dir))


def read_eligible(spark: SparkSession, data_dir: Data) -> DataFrame:
    return eligible_rows(read_raw(spark, data_dir))


def filter_complete_checkins(checkins_df: DataFrame, *measures: str) -> DataFrame:
    """Keep check-ins with an employee ID, timestamp and the given measures; duplicates remain."""
    return complete_cases(checkins_df, [EMPLOYEE_ID, "taken_at", *measures])


def filter_valid_scores(score_log_df: DataFrame) -> DataFrame:
    """Keep scores in [0, 1]; upstream tools also log nulls, -1 and percentages."""
    return score_log_df.filter(F.col("probability").between(0.0, 1.0))
