"""The modelling cohort: employee features, target labels and the 75/25 train/test split."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.operators import sampling
from emberwatch.operators.classifiers import (
    TrainingSet,
    fit_forest,
    fit_logistic,
    fit_tree,
)
from emberwatch.operators.cleaning import HIGH_RISK, with_binary_target, with_risk_label
from emberwatch.operators.features import (
    ROW_COUNT_COLUMN,
    CategoryCodes,
    Scaler,
    balanced_weights,
    code_name,
    count_combinations,
)
from emberwatch.operators.frames import create_small_dataframe
from emberwatch.operators.scoring import Scorer
from emberwatch.plans.rules import (
    FOREST,
    LOGISTIC,
    RISK_THRESHOLD,
    SEED,
    TEST_FRACTION,
    TREE,
    ModelSettings,
    eligible_rows,
    read_raw,
)
from emberwatch.schema import (
    BURN_RATE,
    CATEGORIES,
    DESIGNATION,
    EMPLOYEE_ID,
    FATIGUE,
    FEATURES,
    NUMERIC_FEATURES,
    WORKLOAD,
)
from emberwatch.sources.inputs import Data
from emberwatch.sources.scratch import materialize

TARGET = "target"

# Excludes the id, which has no signal, and the burn rate, which would leak the target.
MODEL_INPUTS = (*map(code_name, CATEGORIES), *NUMERIC_FEATURES)

# Feature display names used in reports.
FEATURE_LABELS = (
    "Gender",
    "CompanyType",
    "WFH_Setup",
    "Designation",
    "ResourceAllocation",
    "MentalFatigueScore",
)

MODELS: dict[str, Callable[[TrainingSet, int, ModelSettings], PipelineModel]] = {
    LOGISTIC: lambda training, seed, settings: fit_logistic(training),
    TREE: lambda training, seed, settings: fit_tree(
        training, seed, settings.tree_depth
    ),
    FOREST: lambda training, seed, settings: fit_forest(
        training, seed, settings.trees, settings.max_depth, settings.max_training_rows
    ),
}


def with_target(
    eligible_df: DataFrame,
    threshold: Decimal = RISK_THRESHOLD,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Select the id, features and burn rate; add ``risk`` and ``target`` (1 if high risk, else 0)."""
    employees = eligible_df.select(EMPLOYEE_ID, *FEATURES, BURN_RATE, *carried)
    labelled_df = with_risk_label(employees, BURN_RATE, threshold)
    return with_binary_target(labelled_df, "risk", HIGH_RISK, TARGET)


def stored_employees(raw: DataFrame, threshold: Decimal = RISK_THRESHOLD) -> DataFrame:
    """Materialize the eligible employees for reuse in later passes and add their target."""
    eligible_df = eligible_rows(raw.select(EMPLOYEE_ID, *FEATURES, BURN_RATE))
    return with_target(materialize(eligible_df), threshold)


@dataclass(frozen=True)
class Cohort:
    """Employees, their category codes, and row counts by encoded features and target (``cells``)."""

    employees: DataFrame
    codes: CategoryCodes
    cells: DataFrame

    @classmethod
    def of(cls, employees: DataFrame, *split_columns: str) -> "Cohort":
        """Build a cohort, using ``split_columns`` as extra grouping keys for ``cells``."""
        counts_df = materialize(
            count_combinations(employees, [*FEATURES, TARGET, *split_columns])
        )
        codes = CategoryCodes.fit(counts_df, CATEGORIES)
        return cls(employees, codes, codes.encode(counts_df))

    @classmethod
    def held_out(
        cls, employees: DataFrame, seed: int, fraction: float = TEST_FRACTION
    ) -> "Cohort":
        """Build a cohort with a stratified ``fraction`` of employees marked ``is_test``."""
        split_df = sampling.stratified_split(
            employees, TARGET, EMPLOYEE_ID, fraction, seed
        )
        return cls.of(split_df, "is_test")

    @property
    def training_cells(self) -> DataFrame:
        """The ``cells`` in the training split, or all of them if there is no test split."""
        return (
            self.cells.filter("NOT is_test")
            if "is_test" in self.cells.columns
            else self.cells
        )

    def training_set(self, where: Column | None = None) -> TrainingSet:
        """Build a weighted training set from ``training_cells``, optionally filtered by ``where``."""
        train_df = (
            self.training_cells if where is None else self.training_cells.filter(where)
        )
        return TrainingSet.of(train_df, MODEL_INPUTS, TARGET, weight=ROW_COUNT_COLUMN)

    def scorer(self, model: PipelineModel) -> Scorer:
        return Scorer(model, self.codes, FEATURES)


def feature_matrix(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Encode the eligible employees as six numeric features and a binary target."""
    employees = stored_employees(read_raw(spark, data_dir))
    gender, company_type, wfh_setup = map(code_name, CATEGORIES)
    return (
        CategoryCodes.fit(employees, CATEGORIES)
        .encode(employees)
        .select(
            EMPLOYEE_ID,
            gender,
            company_type,
            F.col(wfh_setup).alias("wfh_setup_code"),
            DESIGNATION,
            F.col(WORKLOAD).cast("double"),
            F.col(FATIGUE).cast("double"),
            TARGET,
        )
    )


def stratified_split(
    spark: SparkSession, data_dir: Data, seed: int = SEED
) -> DataFrame:
    """Hold out a reproducible random 25% of employees, with exact sizes per risk class."""
    labels = with_target(eligible_rows(read_raw(spark, data_dir))).select(
        EMPLOYEE_ID, TARGET
    )
    return sampling.stratified_split(
        materialize(labels), TARGET, EMPLOYEE_ID, TEST_FRACTION, seed
    )


def scaled_features(spark: SparkSession, data_dir: Data, seed: int = SEED) -> DataFrame:
    """Standardize every employee's features with a scaler fitted on the training split only."""
    cohort = Cohort.held_out(stored_employees(read_raw(spark, data_dir)), seed)
    scaler = Scaler.fit(cohort.training_cells, MODEL_INPUTS)
    names = ("gender", "company_type", "wfh_setup", *NUMERIC_FEATURES)
    return cohort.codes.encode(cohort.employees).select(
        EMPLOYEE_ID,
        TARGET,
        "is_test",
        *(
            scaler.z_score(column).alias(f"z_{name}")
            for column, name in zip(MODEL_INPUTS, names)
        ),
    )


def class_weights(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Report each risk class's share, its split sizes and its balanced training weight."""
    employees = with_target(eligible_rows(read_raw(spark, data_dir)))
    class_sizes = dict(employees.groupBy(TARGET).count().collect())
    test_sizes = sampling.holdout_sizes(class_sizes, TEST_FRACTION)
    train_sizes = {
        target: size - test_sizes[target] for target, size in class_sizes.items()
    }
    weights = balanced_weights(train_sizes)
    total = sum(class_sizes.values())
    return create_small_dataframe(
        spark,
        [
            (
                target,
                size,
                size / total,
                test_sizes[target],
                train_sizes[target],
                weights.get(target),
            )
            for target, size in sorted(class_sizes.items())
        ],
        "target int, employees bigint, share double, test_rows bigint, train_rows bigint, "
        "weight double",
    )
