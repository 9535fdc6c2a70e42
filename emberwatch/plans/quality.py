"""Data quality reports for the raw table. Findings do not fail a run or modify the table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwatch.functions.numbers import sum_counts, exact_mean, exact_sum, ratio
from emberwatch.functions.text import normalize_spelling
from emberwatch.operators import profiling, validation
from emberwatch.operators.distributions import compute_box_plot_stats
from emberwatch.operators.features import ROW_COUNT_COLUMN
from emberwatch.operators.frames import inline_rows, stack_results, union_all
from emberwatch.operators.summaries import aggregate_by_dimension
from emberwatch.plans.rules import (
    ID_PATTERN,
    STANDARD_SPELLINGS,
    VALID_RANGES,
    any_missing,
    clean_rows,
    get_validation_checks,
    is_high_risk,
    read_raw,
)
from emberwatch.plans.run import Run
from emberwatch.schema import (
    ATTRIBUTES,
    BURN_RATE,
    EMPLOYEE_ID,
    FATIGUE,
    MEASURES,
    WORKLOAD,
)
from emberwatch.sources.inputs import Data
from emberwatch.sources.scratch import materialize

RAW_SCHEMA = "raw_schema"
QUALITY_REPORT = "quality_report"
WHOLE_TABLE = "*"


def build_quality_report(raw_df: DataFrame) -> DataFrame:
    """Return one metric value (``figure``) per ``check_name`` and ``column_name``.

    The table is scanned three times: to find duplicate rows, to profile IDs, and to build a small
    aggregate by attributes and fatigue from which all other metrics are derived. The IDs are
    shuffled once, both for the ID metrics and to find candidate duplicate rows.
    """

    def unpivot_metrics(
        df: DataFrame, metrics: dict[tuple[str, str | Column], Column]
    ) -> DataFrame:
        return df.select(
            inline_rows(
                {
                    "check_name": check,
                    "column_name": column,
                    "figure": metric.cast("long"),
                }
                for (check, column), metric in metrics.items()
            )
        )

    in_range = F.col(BURN_RATE).between(*VALID_RANGES[BURN_RATE])
    counts = {
        ("total_rows", WHOLE_TABLE): F.count("*"),
        **{("missing", name): F.count_if(F.isnull(name)) for name in raw_df.columns},
        ("out_of_range", BURN_RATE): F.count_if(~in_range),
    }
    count_exprs = (count.alias(f"count_{i}") for i, count in enumerate(counts.values()))
    counts_df = materialize(
        raw_df.groupBy(*ATTRIBUTES, FATIGUE).agg(
            F.count("*").alias(ROW_COUNT_COLUMN), *count_exprs
        )
    )
    totals = {check: sum_counts(f"count_{i}") for i, check in enumerate(counts)}
    id_metrics = (
        "unique_ids",
        "min_len",
        "max_len",
        "non_conforming_ids",
        "repeated_keys",
    )
    duplicates_df = profiling.find_duplicate_rows(raw_df, [EMPLOYEE_ID])
    return union_all(
        [
            unpivot_metrics(
                counts_df,
                {("total_columns", WHOLE_TABLE): F.lit(len(raw_df.columns)), **totals},
            ),
            unpivot_metrics(
                duplicates_df, {("repeated_rows", WHOLE_TABLE): F.count("*")}
            ),
            unpivot_metrics(
                profiling.key_profile(raw_df, EMPLOYEE_ID, ID_PATTERN),
                {(check, EMPLOYEE_ID): F.col(check) for check in id_metrics},
            ),
            unpivot_metrics(
                profiling.distinct_values(counts_df, ATTRIBUTES),
                {
                    ("distinct_values", c): F.count_if(F.col("column_name") == c)
                    for c in ATTRIBUTES
                },
            ),
            unpivot_metrics(
                compute_box_plot_stats(counts_df, [FATIGUE], weight=ROW_COUNT_COLUMN),
                {("low_outliers", FATIGUE): F.col("low_outliers")},
            ),
        ]
    )


def write_quality_report(run: Run) -> DataFrame:
    run.report(RAW_SCHEMA, profiling.describe_schema(run.raw))
    return run.report(QUALITY_REPORT, build_quality_report(run.raw))


def profile_raw_table(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Write the raw quality report: size, IDs, nulls, duplicates, cardinality, range, outliers."""
    return write_quality_report(Run.start(spark, data_dir, output_dir))


def column_profile(spark: SparkSession, data_dir: Data) -> DataFrame:
    """List the columns of the raw and clean tables with their data types and null counts."""
    raw_df = read_raw(spark, data_dir)

    def profile_columns(df: DataFrame) -> DataFrame:
        return profiling.describe_schema(df).join(
            profiling.null_counts(df), "column_name"
        )

    return stack_results(
        {"raw": profile_columns(raw_df), "clean": profile_columns(clean_rows(raw_df))},
        "stage",
    )


def id_profile(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return a one-row profile of employee ID completeness, uniqueness and format validity."""
    return profiling.key_profile(read_raw(spark, data_dir), EMPLOYEE_ID, ID_PATTERN)


def duplicate_keys(spark: SparkSession, data_dir: Data) -> DataFrame:
    """List duplicate employee IDs; ``versions`` above 1 means that the rows conflict."""
    return profiling.find_duplicate_keys(read_raw(spark, data_dir), [EMPLOYEE_ID])


def duplicate_rows(spark: SparkSession, data_dir: Data) -> DataFrame:
    """List the exact duplicate rows in the raw table."""
    return profiling.find_duplicate_rows(read_raw(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count rows per raw attribute value and map spelling variants to their standard values."""
    level = F.col("level")
    standard_value = F.coalesce(
        *(
            F.when(F.col("column_name") == name, normalize_spelling(level, spellings))
            for name, spellings in STANDARD_SPELLINGS.items()
        )
    )
    return profiling.level_counts(read_raw(spark, data_dir), ATTRIBUTES).select(
        "column_name",
        level,
        F.col("row_count").alias("employee_count"),
        F.coalesce(level == standard_value, F.lit(False)).alias("is_standard"),
        standard_value.alias("standard_value"),
    )


def range_violations(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count the values outside the valid range of each numeric column."""
    return profiling.count_range_violations(read_raw(spark, data_dir), VALID_RANGES)


def iqr_fences(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return exact quartiles, IQR bounds and outlier counts for the raw measures."""
    return compute_box_plot_stats(read_raw(spark, data_dir), MEASURES).select(
        "metric",
        "n",
        "q1",
        "q3",
        "iqr",
        "lower_bound",
        "upper_bound",
        "low_outliers",
        "high_outliers",
    )


def validation_gates(
    spark: SparkSession, data_dir: Data, strict: bool = False
) -> DataFrame:
    """Run the blocking validation checks against the raw and clean tables.

    By default, failures are only reported. With ``strict``, a failure on the clean table raises a
    ``GateError`` with the check name and its violation count.
    """
    raw_df = read_raw(spark, data_dir)
    stages = {"raw": raw_df, "clean": clean_rows(raw_df)}
    if strict:
        validation.enforce(stages["clean"], get_validation_checks())
    reports = {
        stage: validation.gate_report(df, get_validation_checks())
        for stage, df in stages.items()
    }
    return stack_results(reports, "stage")


def missing_patterns(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Report which measures are null together and how many rows cleaning drops per pattern."""
    raw_df = read_raw(spark, data_dir)
    # An unpartitioned window is safe here: there are at most eight patterns.
    total_rows = F.sum(F.count("*")).over(Window.partitionBy())
    return raw_df.groupBy(
        F.isnull(WORKLOAD).alias("missing_resource"),
        F.isnull(FATIGUE).alias("missing_fatigue"),
        F.isnull(BURN_RATE).alias("missing_burn_rate"),
    ).agg(
        F.count("*").alias("row_count"),
        ratio(F.count("*"), total_rows).alias("share"),
        F.count_if(is_high_risk()).alias("high_risk_count"),
        exact_mean(raw_df, BURN_RATE).alias("avg_burn_rate"),
    )


def complete_case_loss(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Report row loss and bias in the mean from dropping incomplete rows, per employee group.

    The baseline drops only the rows with a null burn rate (``target_rows``).
    """
    raw_df = read_raw(spark, data_dir)
    is_clean = ~any_missing(MEASURES)
    return aggregate_by_dimension(
        raw_df,
        ATTRIBUTES,
        raw_rows=F.count("*"),
        target_rows=F.count(BURN_RATE),
        clean_rows=F.count_if(is_clean),
        target_total=exact_sum(raw_df, BURN_RATE),
        clean_total=exact_sum(raw_df, BURN_RATE, where=is_clean),
    ).select(
        "dimension",
        "level",
        "raw_rows",
        "target_rows",
        "clean_rows",
        ratio(F.col("raw_rows") - F.col("clean_rows"), "raw_rows").alias("loss_share"),
        ratio("target_total", "target_rows").alias("target_avg_burn_rate"),
        ratio("clean_total", "clean_rows").alias("clean_avg_burn_rate"),
    )
