"""End-to-end pipelines that build the watchlist from source files, the raw table or a clean CSV."""

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.numbers import sum_counts, rounded_ratio
from emberwatch.operators.cleaning import HIGH_RISK, with_binary_target
from emberwatch.operators.frames import stack_results, union_all
from emberwatch.operators.interpretation import feature_importances
from emberwatch.operators.profiling import describe_schema, null_counts, table_shape
from emberwatch.operators.validation import complete, enforce
from emberwatch.plans.charts import CHART_RESULTS, write_charts
from emberwatch.plans.cohort import FEATURE_LABELS, MODELS, TARGET, Cohort, with_target
from emberwatch.plans.intake import CURRENT_WORKFORCE, write_current_workforce
from emberwatch.plans.predictions import (
    CONFUSION_MATRIX,
    FLAG_RATE,
    PREDICTIONS_EXPORT,
    SAVED_MODEL,
    WATCHLIST_EXPORT,
    read_predictions,
    score_held_out,
    write_predictions,
    write_watchlist,
)
from emberwatch.plans.preparation import (
    CLEAN_EXPORT,
    CLEAN_TABLE,
    SCREENED,
    SCREENED_RAW,
    accepted,
    quarantined,
    write_clean_export,
    write_clean_table,
    write_screened,
)
from emberwatch.plans.quality import QUALITY_REPORT, RAW_SCHEMA, write_quality_report
from emberwatch.plans.questions import BUSINESS_ANSWERS, write_business_answers
from emberwatch.plans.rules import (
    FOREST,
    RISK_THRESHOLD,
    SEED,
    ModelSettings,
    get_validation_checks,
)
from emberwatch.plans.run import Run, log
from emberwatch.plans.training import (
    CLASS_BALANCE,
    MODEL_COMPARISON,
    fit_all,
    write_comparison,
)
from emberwatch.schema import (
    ACTUAL,
    BURN_RATE,
    EMPLOYEE_ID,
    FEATURES,
    PREDICTIONS,
    PROBABILITY,
    WORKFORCE_CLEAN,
)
from emberwatch.session import run_concurrently
from emberwatch.sources.csv_files import read_csv, read_numbered_csv
from emberwatch.sources.inputs import Data, files_fingerprint
from emberwatch.sources.scratch import materialize
from emberwatch.sources.store import Workspace

FOREST_IMPORTANCES = "forest_importances"
HELD_OUT_SCORES = "held_out_scores"
MODEL_PREDICTIONS = "model_predictions"

_MODEL_RESULTS = (
    CLASS_BALANCE,
    MODEL_COMPARISON,
    MODEL_PREDICTIONS,
    FOREST_IMPORTANCES,
    SAVED_MODEL,
    HELD_OUT_SCORES,
)


class Stage(NamedTuple):
    """A pipeline stage. It is complete once all its results are stored under the run's tag."""

    name: str
    write: Callable[[Run], object]
    results: Sequence[str]


def run_raw_to_watchlist(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    threshold: Decimal = RISK_THRESHOLD,
    seed: int = SEED,
    model: str = FOREST,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run the pipeline from the raw table to the watchlist and return its summary counts.

    A rerun in the same output directory skips stages already completed with the same input
    files and settings, and produces the same results as an uninterrupted run.
    """
    run = Run.start(spark, data_dir, output_dir, threshold, seed, model, settings)
    _run_pending_stages(
        run,
        Stage("profile", write_quality_report, [RAW_SCHEMA, QUALITY_REPORT]),
        Stage("clean", write_clean_table, [CLEAN_TABLE]),
    )
    _run_pending_stages(
        run,
        Stage("export", write_clean_export, [CLEAN_EXPORT]),
        Stage("quarantine", _screen_clean_table, [SCREENED]),
    )
    employees = with_target(accepted(run.out.read(SCREENED)), run.threshold)
    _analyse(
        run, employees, Stage("answers", write_business_answers, [BUSINESS_ANSWERS])
    )
    return _compute_summary_counts(run)


def analyse_clean_file(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    threshold: Decimal = RISK_THRESHOLD,
    seed: int = SEED,
    model: str = FOREST,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Build the charts, the three models and the watchlist from a clean CSV, without a raw table.

    The file's ``risk`` column is the label; ``threshold`` only annotates the histogram. A duplicate
    id, an out-of-range burn rate or a missing feature fails the run. Returns each model's
    prediction for each employee in the test set.
    """
    fingerprint = files_fingerprint(spark, csv_path)
    clean_df = materialize(read_csv(spark, csv_path, WORKFORCE_CLEAN))
    run = Run.of(clean_df, fingerprint, output_dir, threshold, seed, model, settings)
    run.report("file_shape", table_shape(clean_df))
    run.report("file_columns", describe_schema(clean_df))
    run.report("file_missing_values", null_counts(clean_df))
    valid_df = enforce(
        clean_df,
        get_validation_checks()
        | {"complete_features": complete([EMPLOYEE_ID, *FEATURES])},
    )
    _analyse(run, with_binary_target(valid_df, "risk", HIGH_RISK, TARGET))
    return run.out.read(MODEL_PREDICTIONS)


def run_deliveries_to_watchlist(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    delivered_files: str | None = None,
    threshold: Decimal = RISK_THRESHOLD,
    seed: int = SEED,
    model: str = FOREST,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Ingest source files, apply the change log, clean the result and publish the watchlist.

    Reads from ``delivered_files`` if given, otherwise from the ``source_lines`` table. Returns every
    eligible employee with the ``origin`` of their record. Employees in the test set have a
    probability, and those on the watchlist have their rank in ``row_no``.
    """
    workspace = Workspace(spark, output_dir)
    workforce = write_current_workforce(workspace, data_dir, delivered_files)
    source_path = workspace.path(CURRENT_WORKFORCE)
    run = Run.of(
        workforce, source_path, workspace.folder.path, threshold, seed, model, settings
    )
    write_clean_table(run)
    eligible_df = accepted(write_screened(run.out, SCREENED_RAW, workforce))

    employees = with_target(eligible_df, run.threshold, carried=["origin"])
    cohort = Cohort.held_out(employees, seed, settings.test_share)
    scorer = cohort.scorer(MODELS[model](cohort.training_set(), seed, settings))
    scored_df = score_held_out(cohort, scorer)
    write_predictions(run, scored_df)
    watchlist = read_numbered_csv(
        spark, write_watchlist(run, scored_df), scored_df.schema
    )
    columns = [
        EMPLOYEE_ID,
        "origin",
        *FEATURES,
        BURN_RATE,
        F.col(TARGET).alias(ACTUAL),
        "is_test",
    ]
    return (
        cohort.employees.select(columns)
        .join(
            read_predictions(run).select(EMPLOYEE_ID, PROBABILITY), EMPLOYEE_ID, "left"
        )
        .join(watchlist.select(EMPLOYEE_ID, "row_no"), EMPLOYEE_ID, "left")
    )


def _analyse(run: Run, employees: DataFrame, *extra_stages: Stage) -> None:
    """Build charts and models from materialized, labelled employees and publish the predictions."""
    _run_pending_stages(
        run,
        Stage("models", partial(_write_models, employees=employees), _MODEL_RESULTS),
        Stage("charts", partial(write_charts, employees=employees), CHART_RESULTS),
        *extra_stages,
    )
    scores = run.out.read(HELD_OUT_SCORES)
    prediction_outputs = [CONFUSION_MATRIX, PREDICTIONS_EXPORT]
    _run_pending_stages(
        run,
        Stage(
            "predictions", partial(write_predictions, scored=scores), prediction_outputs
        ),
        Stage(
            "watchlist",
            partial(write_watchlist, scored=scores),
            [FLAG_RATE, WATCHLIST_EXPORT],
        ),
    )


def _run_pending_stages(run: Run, *stages: Stage) -> None:
    """Run independent stages concurrently, skipping any that are already complete."""
    pending = [stage for stage in stages if not run.out.is_current(*stage.results)]
    for stage in stages:
        log.info(
            "stage %s: %s",
            stage.name,
            "running" if stage in pending else "already finished",
        )
    run_concurrently(run.spark, (partial(stage.write, run) for stage in pending))


def _screen_clean_table(run: Run) -> None:
    write_screened(run.out, SCREENED, run.out.read(CLEAN_TABLE))


def _write_models(run: Run, employees: DataFrame) -> None:
    """Train and compare the models, and store the test-set scores shared by both exports."""
    cohort = Cohort.held_out(employees, run.seed, run.settings.test_share)
    models = fit_all(cohort, run.seed, run.settings)
    scorers = {name: cohort.scorer(model) for name, model in models.items()}
    importances = feature_importances(run.spark, models[FOREST], FEATURE_LABELS)
    task_results = run_concurrently(
        run.spark,
        [
            *(partial(score_held_out, cohort, scorer) for scorer in scorers.values()),
            lambda: write_comparison(run, cohort, models),
            lambda: run.report(FOREST_IMPORTANCES, importances),
            lambda: run.out.commit(SAVED_MODEL, scorers[run.model].save),
        ],
    )
    scores_by_model = dict(zip(scorers, task_results))
    predictions = stack_results(scores_by_model, "model")
    run.out.replace(MODEL_PREDICTIONS, predictions.select("model", *PREDICTIONS.names))
    run.out.replace(HELD_OUT_SCORES, scores_by_model[run.model])


def _compute_summary_counts(run: Run) -> DataFrame:
    """Return one row of summary counts computed from the run's stored outputs."""
    outputs = run.out
    total_rows = outputs.read(QUALITY_REPORT).filter(
        F.col("check_name") == "total_rows"
    )
    watchlist = read_csv(
        run.spark, outputs.path(WATCHLIST_EXPORT), outputs.read(HELD_OUT_SCORES).schema
    )
    n_rows = F.count("*")
    positives = sum_counts(ACTUAL)
    counts_df = union_all(
        [
            total_rows.select(F.col("figure").alias("raw_rows")),
            outputs.read(CLEAN_TABLE).agg(n_rows.alias("clean_rows")),
            quarantined(outputs.read(SCREENED)).agg(n_rows.alias("quarantined_rows")),
            read_predictions(run).agg(
                n_rows.alias("test_rows"), positives.alias("test_positives")
            ),
            watchlist.agg(n_rows.alias("flagged"), positives.alias("true_positives")),
        ]
    )
    train_rows = F.col("clean_rows") - F.col("quarantined_rows") - F.col("test_rows")
    flagged_pct = rounded_ratio(100 * F.col("flagged"), "test_rows", 1, half_even=True)
    return counts_df.agg(
        *(F.max(name).alias(name) for name in counts_df.columns)
    ).select(
        "raw_rows",
        "clean_rows",
        "quarantined_rows",
        train_rows.alias("train_rows"),
        "test_rows",
        "test_positives",
        "flagged",
        "true_positives",
        flagged_pct.alias("flagged_pct"),
    )
