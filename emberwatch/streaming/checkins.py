"""Streaming jobs for check-ins, which have at-least-once delivery and can arrive weeks late.

Each job processes the files that arrived since its last run and returns the stored table. Rerun it
with the same output folder to resume; ``files_per_batch`` limits the micro-batch size. Watermarks
are not used because they would drop rows depending on the order in which files are read.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwatch.functions.dates import to_micros, utc_day, utc_week
from emberwatch.functions.numbers import sum_counts, to_unscaled_value, ratio
from emberwatch.functions.text import is_full_match
from emberwatch.operators.cleaning import complete_cases
from emberwatch.operators.frames import union_all
from emberwatch.operators.joins import lookup_join
from emberwatch.plans.cohort import MODELS, Cohort, stored_employees
from emberwatch.plans.predictions import load_model, with_prediction
from emberwatch.plans.rules import (
    FOREST,
    ID_PATTERN,
    SEED,
    VALID_RANGES,
    ModelSettings,
    any_missing,
    filter_complete_checkins,
    is_high_risk,
)
from emberwatch.plans.run import Run
from emberwatch.plans.trends import CHECKIN_ORDER
from emberwatch.schema import (
    ATTRIBUTES,
    BURN_RATE,
    CHECKINS,
    EMPLOYEE_ID,
    FATIGUE,
    MEASURES,
    PREDICTED,
    PREDICTIONS,
    PROBABILITY,
    WORKLOAD,
)
from emberwatch.sources.inputs import Data, read_stream
from emberwatch.sources.scratch import materialize
from emberwatch.sources.store import Workspace
from emberwatch.streaming.buckets import Buckets
from emberwatch.streaming.runner import process_available_files, for_each_batch
from emberwatch.streaming.sinks import AppendTable, ReportTable, SeenIds, UpsertTable

LATENESS_THRESHOLD = timedelta(hours=168)
RECENT_CHECKINS = 3
ELEVATED_FATIGUE = 8

EARLY_WARNING_FOREST = "early_warning_forest"
ROSTER = "early_warning_employees"
RETRIED_SCORES = "retried_checkin_scores"

_NUM_SALTS = 64


def _sum_counts(
    dfs: Sequence[DataFrame], key: str, count_cols: Sequence[str]
) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy(key)
        .agg(*(sum_counts(name).alias(name) for name in count_cols))
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run data quality checks on incoming check-ins and maintain a report by arrival date.

    ``deliveries`` counts every row; all other metrics are deduplicated by check-in ID.
    """
    out = Workspace(spark, output_dir)
    name = "checkin_quality"
    stream_df = read_stream(spark, data_dir, "checkins", files_per_batch)
    received_on = utc_day("received_at").alias("received_on")
    checks = {
        "missing_id": F.isnull(EMPLOYEE_ID),
        "non_conforming_id": ~is_full_match(F.col(EMPLOYEE_ID), ID_PATTERN),
        "incomplete": any_missing(MEASURES),
        "out_of_range": ~F.col(BURN_RATE).between(*VALID_RANGES[BURN_RATE]),
        "undated": F.isnull("taken_at"),
    }
    flagged_df = stream_df.select(
        "checkin_id",
        received_on,
        *(condition.cast("int").alias(name) for name, condition in checks.items()),
    )
    count_cols = ["deliveries", "checkin_count", *checks]
    report_ddl = ", ".join(
        ["received_on date", *(f"{col_name} bigint" for col_name in count_cols)]
    )
    report = ReportTable(out, name, StructType.fromDDL(report_ddl))
    seen_ids = SeenIds(out, f"{name}_seen_ids", "checkin_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen_ids.first_arrivals(batch_df, batch_id) as new_checkins:
            partial_counts = [
                batch_df.select("received_on", F.lit(1).alias("deliveries")),
                new_checkins.withColumn("checkin_count", F.lit(1)),
                report.read(),
            ]
            report.replace(
                _sum_counts(partial_counts, "received_on", count_cols), batch_id
            )

    process_available_files(for_each_batch(flagged_df, process_batch), out, name)
    return report.read()


def _is_late() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("taken_at") > to_micros(
        LATENESS_THRESHOLD
    )


def _aggregate_weekly_metrics(
    checkins: DataFrame, *previous_metrics: DataFrame
) -> DataFrame:
    """Aggregate new, deduplicated check-ins by week and merge them with any previous metrics."""
    on_time = ~_is_late()
    metrics = {
        "checkin_count": on_time.cast("long"),
        "high_risk_count": (on_time & is_high_risk()).cast("long"),
        "burn_rate_hundredths": F.when(on_time, to_unscaled_value(BURN_RATE, 2)),
        "late_count": _is_late().cast("long"),
    }
    increments = checkins.withColumns({"week_start": utc_week("taken_at"), **metrics})
    return _sum_counts(
        [increments, *previous_metrics], "week_start", list(metrics)
    ).withColumn(
        "avg_burn_rate", ratio("burn_rate_hundredths", 100 * F.col("checkin_count"))
    )


def stream_weekly_kpis(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update weekly burnout KPIs, separating out check-ins over a week late.

    Late check-ins are stored in ``late_checkins`` and contribute only to ``late_count``.
    """
    out = Workspace(spark, output_dir)
    name = "weekly_kpis"
    stream_df = read_stream(spark, data_dir, "checkins", files_per_batch)
    checkins = filter_complete_checkins(stream_df, BURN_RATE).select(
        "checkin_id", EMPLOYEE_ID, "taken_at", "received_at", BURN_RATE
    )
    late_table = AppendTable(out, "late_checkins", checkins.schema)
    report = ReportTable(out, name, _aggregate_weekly_metrics(checkins).schema)
    seen_ids = SeenIds(out, f"{name}_seen_ids", "checkin_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen_ids.first_arrivals(batch_df, batch_id) as new_checkins:
            late_table.append(new_checkins.filter(_is_late()), batch_id)
            report.replace(
                _aggregate_weekly_metrics(new_checkins, report.read()), batch_id
            )

    process_available_files(for_each_batch(checkins, process_batch), out, name)
    return report.read().select(
        "week_start", "checkin_count", "high_risk_count", "avg_burn_rate", "late_count"
    )


def _get_recent_candidates(checkins: DataFrame) -> DataFrame:
    """Return a small set of distinct check-ins per employee that includes their latest three.

    Spark applies the rank limit before the only shuffle. Duplicates of a check-in share a rank and
    all pass the limit, so the window key is salted by partition ID to spread them across tasks.
    """
    recency_window = Window.partitionBy(EMPLOYEE_ID, "_lane").orderBy(
        *map(F.desc, CHECKIN_ORDER)
    )
    salted_df = checkins.withColumn("_lane", F.spark_partition_id() % _NUM_SALTS)
    ranked_df = salted_df.withColumn("_age", F.dense_rank().over(recency_window))
    return (
        ranked_df.filter(F.col("_age") <= RECENT_CHECKINS)
        .distinct()
        .select(checkins.columns)
    )


def _compute_statuses(candidates: DataFrame) -> DataFrame:
    """Compute one fatigue status row per employee from a small set of candidate check-ins."""
    sorted_checkins = F.sort_array(
        F.collect_set(F.struct(*CHECKIN_ORDER, FATIGUE)), asc=False
    )
    recent_count = F.array_size("recent")
    fatigue_sum_tenths = F.aggregate(
        "recent",
        F.lit(0).cast("long"),
        lambda acc, checkin: acc + to_unscaled_value(checkin[FATIGUE], 1),
    )
    is_high_fatigue = fatigue_sum_tenths >= 10 * ELEVATED_FATIGUE * recent_count
    return (
        candidates.groupBy(EMPLOYEE_ID)
        .agg(F.slice(sorted_checkins, 1, RECENT_CHECKINS).alias("recent"))
        .withColumns(
            {
                "recent_count": recent_count,
                "last_taken_at": F.col("recent")[0]["taken_at"],
                "last_fatigue": F.col("recent")[0][FATIGUE],
                "recent_avg_fatigue": ratio(fatigue_sum_tenths, 10 * recent_count),
                "is_elevated": (recent_count == RECENT_CHECKINS) & is_high_fatigue,
            }
        )
    )


def stream_employee_status(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor employees for elevated mental fatigue over their three most recent check-ins.

    Each status row stores those check-ins, which is enough state to handle late or duplicate ones.
    """
    out = Workspace(spark, output_dir)
    name = "employee_status"
    stream_df = read_stream(spark, data_dir, "checkins", files_per_batch)
    checkins = filter_complete_checkins(stream_df, FATIGUE).select(
        EMPLOYEE_ID, *CHECKIN_ORDER, FATIGUE
    )
    status_table = UpsertTable(
        out, name, EMPLOYEE_ID, _compute_statuses(checkins).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates = materialize(_get_recent_candidates(batch_df))
        stored_checkins = status_table.last_written(candidates).select(
            EMPLOYEE_ID, F.inline("recent")
        )
        status_table.upsert(
            _compute_statuses(union_all([candidates, stored_checkins])), batch_id
        )

    process_available_files(for_each_batch(checkins, process_batch), out, name)
    return status_table.read().drop("recent")


def stream_risk_scores(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    seed: int = SEED,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Score incoming check-ins with a saved random forest to give early warning of burnout.

    The first run trains the model on all eligible employees; later runs reuse it. Workload and
    fatigue come from the check-in, and the other four features from a stored employee roster that
    is kept in sync with the raw table. Unmatched check-ins are stored and scored once the employee
    appears in the roster. Scores for employees removed from the roster are retained but not
    returned. Categories unseen in training are replaced with the most frequent known category.
    """
    out = Workspace(spark, output_dir)
    name = "checkin_scores"
    run = Run.start(spark, data_dir, out.folder.path)
    get_employees = cache(partial(stored_employees, run.raw))
    if not out.is_current(EARLY_WARNING_FOREST):
        cohort = Cohort.of(get_employees())
        fitted_model = MODELS[FOREST](cohort.training_set(), seed, settings)
        out.commit(EARLY_WARNING_FOREST, cohort.scorer(fitted_model).save)
    model = load_model(out, EARLY_WARNING_FOREST)

    input_cols = ["checkin_id", EMPLOYEE_ID, WORKLOAD, FATIGUE]
    stream_df = read_stream(spark, data_dir, "checkins", files_per_batch).select(
        input_cols
    )
    score_schema = StructType(
        [
            CHECKINS["checkin_id"],
            *(PREDICTIONS[c] for c in (EMPLOYEE_ID, PREDICTED, PROBABILITY)),
        ]
    )
    scores_table = AppendTable(out, name, score_schema)
    unmatched_table = AppendTable(out, "unmatched_checkins", stream_df.schema)
    seen_ids = SeenIds(out, f"{name}_seen_ids", "checkin_id")
    roster = Buckets(out.result(ROSTER), F.xxhash64(EMPLOYEE_ID))

    if not run.out.is_current(ROSTER, RETRIED_SCORES):
        attributes = model.codes.fill_unknown(
            get_employees().select(EMPLOYEE_ID, *ATTRIBUTES)
        )
        run.out.commit(ROSTER, partial(roster.write, attributes))
        matched_df = lookup_join(
            unmatched_table.read(),
            roster.rows_near(unmatched_table.read()),
            [EMPLOYEE_ID],
        )
        run.out.replace(
            RETRIED_SCORES,
            with_prediction(model, matched_df).select(score_schema.names),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen_ids.first_arrivals(batch_df, batch_id) as new_checkins:
            joined_df = materialize(
                lookup_join(
                    new_checkins, roster.rows_near(new_checkins), [EMPLOYEE_ID], "left"
                )
            )
            scores_table.append(
                with_prediction(model, joined_df.filter(~any_missing(ATTRIBUTES))),
                batch_id,
            )
            unmatched_table.append(joined_df.filter(any_missing(ATTRIBUTES)), batch_id)

    process_available_files(
        for_each_batch(complete_cases(stream_df, input_cols), process_batch), out, name
    )
    stream_scores = lookup_join(
        scores_table.read(),
        out.read(ROSTER).select(EMPLOYEE_ID),
        [EMPLOYEE_ID],
        "left_semi",
    )
    return out.read(RETRIED_SCORES).unionByName(stream_scores)
