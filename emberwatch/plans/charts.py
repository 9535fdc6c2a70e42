"""Build the datasets for the nine exploratory charts, for use with any plotting tool."""

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.numbers import as_column
from emberwatch.functions.text import display_label
from emberwatch.operators import association, distributions
from emberwatch.operators.frames import stack_results
from emberwatch.operators.profiling import null_counts, table_shape
from emberwatch.operators.sampling import sample_n
from emberwatch.operators.summaries import level_means
from emberwatch.plans.preparation import (
    CLEAN_EXPORT,
    SCREENED,
    accepted,
    write_clean_export,
    write_screened,
)
from emberwatch.plans.rules import RISK_THRESHOLD, SEED, read_clean
from emberwatch.plans.run import Run
from emberwatch.schema import (
    BURN_RATE,
    CATEGORIES,
    DESIGNATION,
    EMPLOYEE_ID,
    FATIGUE,
    MEASURES,
    WORKFORCE_CLEAN,
    WORKLOAD,
)
from emberwatch.session import run_concurrently
from emberwatch.sources.csv_files import read_csv
from emberwatch.sources.inputs import Data
from emberwatch.sources.scratch import materialize

# Chart settings: histogram bins, scatter sample size, and the trend line's range and point count.
HISTOGRAM_BINS = 30
SCATTER_POINTS = 3000
TREND_SPAN = (0, 10)
TREND_POINTS = 100

NUMERIC_COLUMNS = (DESIGNATION, *MEASURES)

# Grouping column for each mean burn rate chart, keyed by chart number.
MEAN_CHARTS = {
    2: "gender",
    3: "company_type",
    4: "wfh_setup_available",
    5: DESIGNATION,
    7: WORKLOAD,
}

# Output dataset names, prefixed with the chart number.
HISTOGRAM = "charts/1_histogram"
MEANS = {number: f"charts/{number}_{column}" for number, column in MEAN_CHARTS.items()}
SCATTER = "charts/6_scatter_points"
TREND = "charts/6_trend_line"
CORRELATIONS = "charts/8_correlations"
HEATMAP = "charts/8_heatmap"
BOXES = "charts/9_boxes"
OUTLIERS = "charts/9_outliers"
KEY_FIGURES = "charts/key_figures"
CHART_RESULTS = (
    HISTOGRAM,
    *MEANS.values(),
    SCATTER,
    TREND,
    CORRELATIONS,
    HEATMAP,
    BOXES,
    OUTLIERS,
    KEY_FIGURES,
)


def _build_histogram(df: DataFrame, threshold: Decimal) -> DataFrame:
    return distributions.histogram(
        df, BURN_RATE, HISTOGRAM_BINS, marker=threshold
    ).select(
        "bin_no",
        F.round("bin_low", 6).alias("bin_low"),
        F.round("bin_high", 6).alias("bin_high"),
        F.col("rows").alias("employee_count"),
        F.col("holds_marker").alias("holds_threshold"),
    )


def _build_trend_line(df: DataFrame) -> DataFrame:
    fit = association.linear_fit(df, FATIGUE, BURN_RATE)
    return association.trend_line(fit, *TREND_SPAN, TREND_POINTS).select(
        "point_no",
        F.col("x").alias("fatigue"),
        F.col("fitted").alias("fitted_burn_rate"),
        "slope",
        "intercept",
        "r",
        "n",
    )


def _sample_scatter_points(df: DataFrame, seed: int) -> DataFrame:
    return sample_n(df.select(EMPLOYEE_ID, FATIGUE, BURN_RATE), SCATTER_POINTS, seed)


def _compute_box_plot_stats(df: DataFrame) -> DataFrame:
    outlier_count = (F.col("low_outliers") + F.col("high_outliers")).alias("outliers")
    return distributions.compute_box_plot_stats(df, MEASURES).select(
        "metric",
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        outlier_count,
    )


def _find_outliers(df: DataFrame) -> DataFrame:
    return distributions.find_outliers(df, [EMPLOYEE_ID], MEASURES)


def burn_rate_histogram(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count clean rows in 30 equal-width burn rate bins and mark the high-risk threshold."""
    return _build_histogram(read_clean(spark, data_dir), RISK_THRESHOLD)


def correlation_matrix(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the Pearson correlation of every pair of numeric columns in the clean table."""
    return association.correlation_matrix(read_clean(spark, data_dir), NUMERIC_COLUMNS)


def fatigue_trend_line(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Regress burn rate on mental fatigue over all clean rows and return 100 fitted points."""
    return _build_trend_line(read_clean(spark, data_dir)).drop("n")


def scatter_sample(spark: SparkSession, data_dir: Data, seed: int = SEED) -> DataFrame:
    """Draw a reproducible sample of 3,000 clean rows for the fatigue vs. burn rate scatter plot."""
    return _sample_scatter_points(read_clean(spark, data_dir), seed)


def box_stats(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return quartiles, whiskers and outlier counts for the three measures in the clean table."""
    return _compute_box_plot_stats(read_clean(spark, data_dir))


def outlier_rows(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return clean values beyond the box plot whiskers. They are valid and remain in the data."""
    return _find_outliers(read_clean(spark, data_dir))


def write_charts(run: Run, employees: DataFrame) -> DataFrame:
    """Write each chart's dataset under ``charts/``, followed by one table of key metrics."""
    charts = {
        HISTOGRAM: _build_histogram(employees, run.threshold),
        SCATTER: _sample_scatter_points(employees, run.seed),
        TREND: _build_trend_line(employees),
        CORRELATIONS: association.correlation_matrix(
            employees, NUMERIC_COLUMNS, places=2
        ),
        BOXES: _compute_box_plot_stats(employees).withColumn(
            "title", display_label(F.col("metric"))
        ),
        OUTLIERS: _find_outliers(employees),
    }
    means = materialize(level_means(employees, list(MEAN_CHARTS.values()), BURN_RATE))
    for number, column in MEAN_CHARTS.items():
        level = F.col("level").cast(employees.schema[column].dataType).alias(column)
        group_means = means.filter(F.col("dimension") == column).select(
            level, F.col("mean").alias("avg_burn_rate")
        )
        sort_cols = [F.desc("avg_burn_rate")] if column in CATEGORIES else []
        charts[MEANS[number]] = group_means.orderBy(*sort_cols, column)
    writes = (partial(run.out.replace, name, df) for name, df in charts.items())
    stored = dict(zip(charts, run_concurrently(run.spark, writes)))
    run.out.replace(
        HEATMAP, association.as_heatmap(stored[CORRELATIONS], NUMERIC_COLUMNS)
    )
    return run.out.replace(KEY_FIGURES, _compute_key_metrics(stored))


def _compute_key_metrics(charts: dict[str, DataFrame]) -> DataFrame:
    def select_metrics(df: DataFrame, label: Column | str, value_col: str) -> DataFrame:
        return df.select(
            as_column(label).cast("string").alias("label"),
            F.col(value_col).cast("double").alias("figure"),
        )

    has_rows = F.col("n") > 0
    trend = charts[TREND].filter(has_rows & (F.col("point_no") == 0))
    coefficients = trend.unpivot([], ["slope", "intercept"], "term", "value")
    correlations = charts[CORRELATIONS].filter(has_rows)
    box_plot_df = charts[BOXES].filter(has_rows)
    quartiles = box_plot_df.unpivot(
        "metric", list(distributions.QUARTILES), "quartile", "value"
    )
    by_chart = {
        1: select_metrics(charts[HISTOGRAM], "bin_no", "employee_count"),
        6: select_metrics(coefficients, "term", "value"),
        8: select_metrics(correlations, F.concat_ws(":", "col_a", "col_b"), "r"),
        9: select_metrics(quartiles, F.concat_ws(":", "metric", "quartile"), "value"),
    }
    for number, column in MEAN_CHARTS.items():
        by_chart[number] = select_metrics(
            charts[MEANS[number]], column, "avg_burn_rate"
        )
    return stack_results(by_chart, "chart")


def explore_clean_export(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    threshold: Decimal = RISK_THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Read and validate the clean CSV export, then publish the datasets for the nine charts.

    The export is written first if it is missing from the output directory or stale. Ineligible
    rows are quarantined. Returns one ``figure`` per ``chart`` and ``label``.
    """
    run = Run.start(spark, data_dir, output_dir, threshold, seed)
    if not run.out.is_current(CLEAN_EXPORT):
        write_clean_export(run)
    screened = write_screened(
        run.out, SCREENED, read_csv(spark, run.out.path(CLEAN_EXPORT), WORKFORCE_CLEAN)
    )
    # The screened table contains every exported row and is cheaper to re-read than the CSV.
    exported = screened.select(WORKFORCE_CLEAN.names)
    run.report("export_shape", table_shape(exported))
    run.report("export_missing_values", null_counts(exported))
    return write_charts(run, accepted(screened))
