"""Job registry. Each job takes a session and its input (usually a path) and returns a DataFrame."""

from emberwatch.plans import (
    catalog,
    charts,
    cohort,
    dashboard,
    estimates,
    factors,
    followup,
    full_run,
    intake,
    logged_scores,
    predictions,
    preparation,
    quality,
    questions,
    release,
    training,
    trends,
)
from emberwatch.streaming import checkins, workforce

_ALL_JOBS = (
    intake.load_source_files,
    intake.source_file_audit,
    intake.merge_workforce_changes,
    intake.workforce_history,
    quality.profile_raw_table,
    quality.column_profile,
    quality.id_profile,
    quality.duplicate_keys,
    quality.duplicate_rows,
    quality.category_counts,
    quality.range_violations,
    quality.iqr_fences,
    quality.validation_gates,
    quality.missing_patterns,
    quality.complete_case_loss,
    preparation.build_clean_table,
    preparation.export_clean_csv,
    preparation.quarantine_rows,
    catalog.rebuild_clean_table,
    questions.answer_business_questions,
    questions.risk_split,
    questions.burn_rate_by_designation,
    questions.burn_rate_by_workload,
    questions.summary_stats,
    questions.top_fatigue,
    charts.burn_rate_histogram,
    charts.correlation_matrix,
    charts.fatigue_trend_line,
    charts.scatter_sample,
    charts.box_stats,
    charts.outlier_rows,
    charts.explore_clean_export,
    factors.burn_rate_regression,
    factors.driver_effect_sizes,
    factors.workload_fatigue_grid,
    factors.wfh_gap_by_peer_group,
    followup.workload_review_list,
    followup.peer_fatigue_ranks,
    followup.wellness_segments,
    followup.alert_follow_up,
    cohort.feature_matrix,
    cohort.stratified_split,
    cohort.scaled_features,
    cohort.class_weights,
    training.train_and_compare_models,
    training.logistic_coefficients,
    training.tree_rules,
    training.forest_importances,
    training.cross_validate_models,
    training.tune_forest,
    release.release_tuned_forest,
    predictions.export_test_predictions,
    predictions.publish_watchlist,
    predictions.score_workforce,
    predictions.explain_flags,
    logged_scores.model_scorecard,
    logged_scores.confusion_cells,
    logged_scores.metric_intervals,
    logged_scores.roc_points,
    logged_scores.threshold_for_recall,
    logged_scores.capacity_gains,
    logged_scores.calibration_bins,
    logged_scores.recalibrate_scores,
    logged_scores.logged_watchlist,
    logged_scores.missed_high_risk,
    logged_scores.model_agreement,
    dashboard.overview_kpis,
    dashboard.driver_ranking,
    dashboard.prediction_kpis,
    dashboard.slicer_totals,
    dashboard.refresh_dashboard,
    trends.monthly_kpi_trend,
    trends.risk_transitions,
    trends.high_risk_episodes,
    trends.rolling_fatigue,
    trends.intervention_effect,
    trends.early_warning_backtest,
    trends.measure_drift,
    trends.forecast_next_checkin,
    estimates.approx_fences,
    estimates.approx_respondents,
    estimates.approx_heavy_ids,
    estimates.approx_score_percentiles,
    estimates.approx_auc,
    full_run.run_raw_to_watchlist,
    full_run.run_deliveries_to_watchlist,
    full_run.analyse_clean_file,
    workforce.stream_clean_table,
    workforce.stream_overview_kpis,
    workforce.stream_apply_changes,
    checkins.stream_quality_monitor,
    checkins.stream_weekly_kpis,
    checkins.stream_employee_status,
    checkins.stream_risk_scores,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
