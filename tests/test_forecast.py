"""Test the next-check-in forecast for correct labels, ranking quality and no future data leakage."""

from decimal import Decimal

import pytest

from emberwatch.plans.trends import FORECAST_CUTOFF, forecast_next_checkin
from emberwatch.schema import MEASURES
from tests.datasets import make_edge_case_tables, write_tables
from tests.support import auc, group_by, rows, table_rows

THRESHOLD = Decimal("0.70")


def expected_candidates(data_dir: str) -> dict[int, dict]:
    """Return the check-ins to forecast, keyed by ID, with the next check-in's outcome if any."""
    required_columns = ("employee_id", "taken_at", *MEASURES)
    valid_rows = [
        r
        for r in table_rows(data_dir, "checkins")
        if all(r[c] is not None for c in required_columns)
    ]
    deduplicated = {r["checkin_id"]: r for r in valid_rows}.values()
    candidates = {}
    for history in group_by(deduplicated, lambda r: r["employee_id"]).values():
        history.sort(key=lambda r: (r["taken_at"], r["checkin_id"]))
        for r, next_checkin in zip(history, [*history[1:], None]):
            if r["burn_rate"] < THRESHOLD and r["taken_at"] >= FORECAST_CUTOFF:
                outcome = next_checkin and int(next_checkin["burn_rate"] >= THRESHOLD)
                candidates[r["checkin_id"]] = r | {"next": outcome}
    return candidates


def test_outcomes_match_reference_on_edge_cases(spark, awkward_data, large_scale_paths):
    forecast = rows(forecast_next_checkin(spark, awkward_data))
    assert sorted((r["checkin_id"], r["next_high_risk"]) for r in forecast) == sorted(
        (key, r["next"]) for key, r in expected_candidates(awkward_data).items()
    )
    assert all(0 <= r["probability"] <= 1 for r in forecast)


def test_forecast_auc_is_at_least_burn_rate_baseline(spark, sample_data):
    expected = expected_candidates(sample_data)
    labelled_forecast = rows(
        forecast_next_checkin(spark, sample_data).filter("next_high_risk IS NOT NULL")
    )
    labelled_candidates = [r for r in expected.values() if r["next"] is not None]
    baseline_auc = auc((r["next"], r["burn_rate"]) for r in labelled_candidates)
    assert (
        auc((r["next_high_risk"], r["probability"]) for r in labelled_forecast)
        >= baseline_auc
    )


def test_later_checkins_do_not_change_forecast(spark, awkward_data, tmp_path):
    as_of = FORECAST_CUTOFF.replace(day=15)
    earlier_checkins = [
        r
        for r in make_edge_case_tables()["checkins"]
        if r["taken_at"] and r["taken_at"] < as_of
    ]
    earlier_forecast = rows(
        forecast_next_checkin(spark, write_tables(tmp_path, checkins=earlier_checkins))
    )
    full_forecast = rows(forecast_next_checkin(spark, awkward_data))
    expected = {r["checkin_id"]: r["probability"] for r in full_forecast}
    assert earlier_forecast
    assert all(
        r["probability"] == pytest.approx(expected[r["checkin_id"]], abs=1e-9)
        for r in earlier_forecast
    )


def test_probability_is_null_without_both_training_classes(spark, tmp_path):
    dated_checkins = [r for r in make_edge_case_tables()["checkins"] if r["taken_at"]]
    recent_checkins = [r for r in dated_checkins if r["taken_at"] >= FORECAST_CUTOFF]
    forecast = rows(
        forecast_next_checkin(spark, write_tables(tmp_path, checkins=recent_checkins))
    )
    assert {r["probability"] for r in forecast} == {None}
