"""Release the best random forest found by hyperparameter tuning."""

import json
from dataclasses import asdict, replace
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.operators.evaluation import CONFUSION_CELLS
from emberwatch.operators.frames import create_small_dataframe
from emberwatch.operators.validation import enforce
from emberwatch.plans.cohort import MODELS, Cohort, stored_employees
from emberwatch.plans.predictions import (
    SAVED_MODEL,
    load_model,
    score_held_out,
    write_predictions,
    write_watchlist,
)
from emberwatch.plans.rules import (
    FOREST,
    RISK_THRESHOLD,
    SEED,
    ModelSettings,
    get_validation_checks,
    read_raw,
)
from emberwatch.plans.run import Run
from emberwatch.plans.training import compare_models, run_tuning_trials
from emberwatch.session import run_concurrently
from emberwatch.sources.files import Location
from emberwatch.sources.inputs import Data
from emberwatch.sources.scratch import materialize

SETTINGS_FILE = "settings.json"


def release_tuned_forest(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    threshold: Decimal = RISK_THRESHOLD,
    seed: int = SEED,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Tune the forest, save the best model, publish its watchlist and compare it with the default.

    Both forests are evaluated on a test set excluded from tuning and training. The outputs are
    tagged with the tuned settings, so a later job with the same settings reuses the saved model
    instead of retraining.
    """
    employees_df = enforce(
        stored_employees(read_raw(spark, data_dir), threshold), get_validation_checks()
    )
    trials_df = materialize(run_tuning_trials(employees_df, seed, settings))
    best_trial = trials_df.filter("is_best").first()
    tuned_settings = replace(
        settings, max_depth=best_trial.max_depth, trees=best_trial.trees
    )
    run = Run.start(
        spark, data_dir, output_dir, threshold, seed, settings=tuned_settings
    )
    run.report("forest_tuning", trials_df)

    cohort = Cohort.held_out(employees_df, seed, settings.test_share)
    training_set = cohort.training_set()
    unique_configs = list(dict.fromkeys([settings, tuned_settings]))
    fit_tasks = (
        partial(MODELS[FOREST], training_set, seed, config) for config in unique_configs
    )
    forests = dict(zip(unique_configs, run_concurrently(spark, fit_tasks)))

    def save_artifacts(model_dir: Location) -> None:
        cohort.scorer(forests[tuned_settings]).save(model_dir)
        metadata = {
            **asdict(tuned_settings),
            "seed": seed,
            "threshold": str(run.threshold),
        }
        (model_dir / SETTINGS_FILE).create(json.dumps(metadata))

    run.out.commit(SAVED_MODEL, save_artifacts)
    scored_df = score_held_out(cohort, load_model(run.out))
    write_predictions(run, scored_df)
    write_watchlist(run, scored_df)

    configs = {"default": settings, "tuned": tuned_settings}
    config_rows = [
        (name, config.max_depth, config.trees, training_set.rows)
        for name, config in configs.items()
    ]
    schema = "forest string, max_depth int, trees int, train_rows long"
    configs_df = create_small_dataframe(spark, config_rows, schema)
    metrics_df = compare_models(
        cohort, {name: forests[config] for name, config in configs.items()}
    )
    comparison_df = configs_df.join(
        metrics_df, F.col("forest") == F.col("model")
    ).select(
        *configs_df.columns,
        "test_rows",
        "test_positives",
        *CONFUSION_CELLS,
        "precision",
        "recall",
        "roc_auc"
    )
    return run.report("forest_comparison", comparison_df)
