"""Test metrics, curves and calibration against known values and brute-force references."""

import random
from fractions import Fraction

import pytest

from emberwatch.operators import evaluation
from emberwatch.operators.calibration import isotonic_calibration
from emberwatch.operators.frames import create_small_dataframe
from emberwatch.plans import logged_scores
from emberwatch.plans.logged_scores import model_agreement, recalibrate_scores
from tests.datasets import make_logged_score, write_tables
from tests.support import assert_matches_statement, cases, group_by, tuples

CELLS_SCHEMA = "label int, prediction int, rows long"


def metrics(spark, cells, places=None):
    df = create_small_dataframe(spark, cells, CELLS_SCHEMA)
    counts_df = evaluation.confusion_counts(df, "label", "prediction", weight="rows")
    return evaluation.with_metrics(counts_df, places).first()


def reference_isotonic_regression(pairs) -> dict[float, float]:
    """Fit isotonic regression with the pool adjacent violators algorithm, using exact fractions."""
    blocks: list[tuple[int, int, list]] = []
    for score, group in sorted(group_by(pairs, lambda pair: pair[1]).items()):
        positives, size, scores = sum(label for label, _ in group), len(group), [score]
        while blocks and Fraction(*blocks[-1][:2]) > Fraction(positives, size):
            positives, size, scores = (
                a + b for a, b in zip(blocks.pop(), (positives, size, scores))
            )
        blocks.append((positives, size, scores))
    return {
        score: positives / size
        for positives, size, scores in blocks
        for score in scores
    }


def test_metrics_match_known_confusion_matrix(spark):
    m = metrics(spark, [(0, 0, 3855), (0, 1, 275), (1, 0, 13), (1, 1, 505)], places=4)
    assert (m.accuracy, m.precision, m.recall, m.f1) == (0.9380, 0.6474, 0.9749, 0.7781)
    assert (m.flagged, m.cases, m.flagged_pct) == (780, 4648, 16.8)


def test_undefined_rates_are_zero(spark):
    m = metrics(spark, [(0, 0, 5)])
    assert (m.accuracy, m.precision, m.recall, m.f1, m.false_alarm_rate) == (
        1,
        0,
        0,
        0,
        0,
    )


def test_metrics_round_half_to_even(spark):
    m = metrics(spark, [(1, 1, 1), (1, 0, 31), (0, 0, 368)], places=4)
    assert (m.recall, m.flagged_pct) == (0.0312, 0.2)


def test_confusion_matrix_keeps_empty_cells(spark):
    cells_df = create_small_dataframe(spark, [(1, 0, 2)], CELLS_SCHEMA)
    matrix_df = evaluation.confusion_matrix(
        cells_df, "label", "prediction", weight="rows"
    )
    assert sorted(tuples(matrix_df)) == [(0, 0, 0), (0, 1, 0), (1, 0, 2), (1, 1, 0)]


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_recalibration_matches_reference_isotonic_regression(
    spark, request, large_scale_paths, data
):
    data = request.getfixturevalue(data)
    expected = {}
    for model, model_cases in group_by(cases(data), lambda c: c["model_name"]).items():
        calibrated = reference_isotonic_regression(
            [(c["target"], c["probability"]) for c in model_cases]
        )
        for score, group in group_by(model_cases, lambda c: c["probability"]).items():
            expected[model, score] = (len(group), calibrated[score])
    actual = tuples(recalibrate_scores(spark, data))
    assert sorted(actual) == sorted((*key, *value) for key, value in expected.items())


def test_calibration_pools_high_weight_violator_across_all_partitions(
    spark, large_scale_paths
):
    monotonic_pairs = [
        (int(i < step), step / 100) for step in range(40) for i in range(40)
    ]
    pairs = monotonic_pairs + [(0, 0.9)] * 5000
    scored_df = create_small_dataframe(spark, pairs, "label int, score double")
    calibrated_df = isotonic_calibration(scored_df, "label", "score")
    assert {
        r.score: r.calibrated for r in calibrated_df.collect()
    } == reference_isotonic_regression(pairs)


@pytest.mark.parametrize("most_models", [1, logged_scores.MAX_MODELS_SIDE_BY_SIDE])
def test_agreement_compares_latest_valid_scores(
    spark, tmp_path, monkeypatch, most_models
):
    monkeypatch.setattr(logged_scores, "MAX_MODELS_SIDE_BY_SIDE", most_models)
    score_log = [
        make_logged_score(1, "EMP1", "m", 1.0, day=2),
        make_logged_score(2, "EMP1", "m", 0.5, day=2),
        make_logged_score(3, "EMP1", "m", 1.0, day=1),
        make_logged_score(4, "EMP1", "m", 1.0, day=None),
        make_logged_score(5, "EMP1", "n", 0.75, day=None),
        make_logged_score(6, "EMP1", "n", 73.0, day=3),
        make_logged_score(7, "EMP1", "n", None, day=3),
        make_logged_score(8, "", "m", 0.0),
        make_logged_score(9, "", "n", 0.25),
        make_logged_score(10, None, "m", 1.0),
        make_logged_score(11, None, "n", 1.0),
        make_logged_score(12, "EMP2", "m", 1.0),
        make_logged_score(13, "EMP3", "alone", 1.0),
    ]
    data = write_tables(tmp_path, score_log=score_log + score_log[:2])
    assert tuples(model_agreement(spark, data)) == [("m", "n", 2, 0, 0, 1, 1, 0.25)]


@pytest.mark.parametrize(
    "models",
    [
        ["m"],
        ["m", "n", None],
        [
            "m",
            "M",
            "m ",
            "",
            "a.`b",
            "employee_id",
            "\N{GRINNING FACE}",
            "\N{FULLWIDTH DIGIT ONE}",
        ],
        [f"model {i}" for i in range(logged_scores.MAX_MODELS_SIDE_BY_SIDE + 3)],
    ],
    ids=["one", "null", "odd", "many"],
)
def test_agreement_handles_arbitrary_model_names_and_counts(spark, tmp_path, models):
    rng = random.Random(5)
    score_log = [
        make_logged_score(i, f"EMP{i % 20}", rng.choice(models), rng.random())
        for i in range(200)
    ]
    data = write_tables(tmp_path, score_log=score_log)
    assert_matches_statement(model_agreement, model_agreement(spark, data), data)


def test_agreement_preserves_invalid_utf8_model_name(spark, tmp_path):
    # X'FF' is a synthetic model name that is not valid UTF-8.
    spark.range(2).selectExpr(
        "id AS score_id",
        "if(id = 0, 'm', string(X'FF')) AS model_name",
        "'EMP1' AS employee_id",
        "timestamp_seconds(id) AS scored_at",
        "double(id) AS probability",
    ).write.parquet(str(tmp_path / "score_log.parquet"))
    agreement_df = model_agreement(spark, str(tmp_path))
    assert tuples(agreement_df.selectExpr("model_a", "hex(model_b)", "only_b")) == [
        ("m", "FF", 1)
    ]
