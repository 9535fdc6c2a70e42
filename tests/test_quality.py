"""Test profiling, validation gates and cleaning on twelve synthetic rows that can be checked by hand."""

from collections import Counter
from decimal import Decimal

import pytest

from emberwatch.operators import profiling, summaries
from emberwatch.operators.cleaning import complete_cases, with_risk_label
from emberwatch.operators.frames import create_small_dataframe
from emberwatch.plans import quality, questions, rules
from emberwatch.schema import WORKFORCE_CLEAN, WORKFORCE_RAW
from tests.datasets import make_employee, write_tables
from tests.support import assert_matches_statement, tuples


def make_employee_with_measures(
    employee_id, workload, fatigue, burn_rate, **overrides
) -> dict:
    measures = {"resource_allocation": workload, "mental_fatigue_score": fatigue}
    return make_employee(employee_id, burn_rate=burn_rate, **measures, **overrides)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    raw_rows = [
        make_employee_with_measures("EMP000001", 1, 0, 0),
        make_employee_with_measures("EMP000002", 4, 6, 0.69),
        make_employee_with_measures("EMP000003", 6, 7, 0.70),
        make_employee_with_measures("EMP000005", 8, 10, 0.90),
        make_employee_with_measures("EMP000004", 10, 10, 1),
        make_employee_with_measures("EMP000006", None, 5, 0.30),
        make_employee_with_measures("EMP000007", 3, None, 0.40),
        make_employee_with_measures("EMP000008", 5, 6.5, None),
        make_employee_with_measures("EMP000002", 4, 6, 0.69),
        make_employee_with_measures("EMP000003", 6, 7, 1.20, gender="female"),
        make_employee_with_measures("X-9", 2, 5.5, -0.10, wfh_setup_available=None),
        make_employee_with_measures(None, 2, 6, 0.20, date_of_joining=None),
    ]
    return write_tables(tmp_path_factory.mktemp("twelve"), workforce_raw=raw_rows)


def test_id_profile(spark, data):
    assert quality.id_profile(spark, data).first().asDict() == {
        "total_ids": 12,
        "missing_ids": 1,
        "unique_ids": 9,
        "repeated_keys": 2,
        "min_len": 3,
        "max_len": 9,
        "non_conforming_ids": 1,
    }


def test_column_profile(spark, data):
    profile = quality.column_profile(spark, data).orderBy("position").collect()
    raw_profile = [r for r in profile if r.stage == "raw"]
    assert [r.column_name for r in raw_profile] == WORKFORCE_RAW.names
    assert [r.missing for r in raw_profile] == [1, 1, 0, 0, 1, 0, 1, 1, 1]
    assert raw_profile[-1].data_type == "decimal(3,2)"
    clean_profile = [r for r in profile if r.stage == "clean"]
    assert [r.column_name for r in clean_profile] == WORKFORCE_CLEAN.names
    assert {r.missing + r.present for r in clean_profile} == {9}


def test_distinguishes_exact_duplicates_from_key_conflicts(spark, data):
    duplicate_keys = sorted(tuples(quality.duplicate_keys(spark, data)))
    assert duplicate_keys == [("EMP000002", 2, 1), ("EMP000003", 2, 2)]
    duplicates_df = quality.duplicate_rows(spark, data).select("employee_id", "cnt")
    assert tuples(duplicates_df) == [("EMP000002", 2)]


# Synthetic tables where comparing only IDs or hashes would misidentify duplicate rows.
DUPLICATE_EDGE_CASES = {
    "no_repeats": [
        make_employee("EMP1"),
        make_employee("EMP22"),
        make_employee(""),
        make_employee(None),
    ],
    "only_repeats": [make_employee("EMP1"), make_employee("x"), make_employee("")] * 3,
    "only_null_ids": [
        make_employee(None),
        make_employee(None),
        make_employee(None, gender=None),
    ],
    "null_rows": [dict.fromkeys(WORKFORCE_RAW.names)] * 2 + [make_employee("EMP1")],
    "conflicts": [
        make_employee("EMP1", gender=gender)
        for gender in (None, "", "Male", "male", "Male ")
    ],
    "equal_hashes": [
        make_employee("EMP1", gender=None, company_type="x"),
        make_employee("EMP1", gender="x", company_type=None),
    ],
    "shared_id": [make_employee("EMP1", designation=i // 2) for i in range(9)],
}


@pytest.mark.parametrize("sieve_words", [1, profiling.SIEVE_WORDS])
@pytest.mark.parametrize("table", DUPLICATE_EDGE_CASES)
@pytest.mark.parametrize("job", [quality.profile_raw_table, quality.duplicate_rows])
def test_duplicate_detection_handles_edge_cases(
    spark, tmp_path, monkeypatch, job, table, sieve_words
):
    monkeypatch.setattr(profiling, "SIEVE_WORDS", sieve_words)
    data = write_tables(tmp_path, workforce_raw=DUPLICATE_EDGE_CASES[table])
    assert_matches_statement(job, job(spark, data), data)


@pytest.mark.parametrize(
    "one, other",
    [
        ("double('0.0')", "double('-0.0')"),
        (
            "array(double('NaN'), double('0.0'))",
            "array(-double('NaN'), double('-0.0'))",
        ),
        ("map(1, 'a', 2, 'b')", "map(2, 'b', 1, 'a')"),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
    ],
)
def test_equal_values_with_different_representations_are_duplicates(spark, one, other):
    df = spark.range(2).selectExpr(f"if(id = 0, {one}, {other}) AS value")
    assert [row.cnt for row in profiling.find_duplicate_rows(df).collect()] == [2]


def test_value_counts_sorts_nulls_last(spark, data):
    counts_df = summaries.value_counts(
        rules.read_raw(spark, data), "wfh_setup_available"
    )
    assert tuples(counts_df) == [("Yes", 11), (None, 1)]


def test_iqr_fences(spark, data):
    fatigue_df = quality.iqr_fences(spark, data).filter(
        "metric = 'mental_fatigue_score'"
    )
    assert tuples(fatigue_df) == [
        ("mental_fatigue_score", 11, 5.75, 7.0, 1.25, 3.875, 8.875, 1, 2)
    ]


def test_high_risk_threshold_is_inclusive(spark, data):
    clean_rows = rules.read_clean(spark, data).collect()
    assert Counter(r.risk for r in clean_rows) == {"High Risk": 4, "Low Risk": 5}
    risks = {r.burn_rate: r.risk for r in clean_rows}
    assert (risks[Decimal("0.69")], risks[Decimal("0.70")]) == ("Low Risk", "High Risk")


def test_nan_is_treated_as_missing_and_not_high_risk(spark):
    df = create_small_dataframe(spark, [(0.7,), (float("nan"),), (None,)], "x double")
    assert tuples(complete_cases(df, ["x"])) == [(0.7,)]
    labels = [r.risk for r in with_risk_label(df, "x", 0.7).collect()]
    assert labels == ["High Risk", "Low Risk", "Low Risk"]
    assert tuples(profiling.null_counts(df)) == [("x", 2, 1)]


def test_top_fatigue_breaks_ties_by_employee_id(spark, data):
    top_rows = questions.top_fatigue(spark, data).collect()
    assert [r.employee_id for r in top_rows[:2]] == ["EMP000004", "EMP000005"]


def test_null_is_not_range_violation_but_fails_validation_gate(spark, data):
    violations_df = quality.range_violations(spark, data).filter(
        "column_name = 'burn_rate'"
    )
    assert tuples(violations_df) == [("burn_rate", 1, 1, 9, 1)]
    gates_df = quality.validation_gates(spark, data).filter("stage = 'raw'")
    assert {r.gate: r.violations for r in gates_df.collect()} == {
        "unique_id": 2,
        "burn_rate_in_range": 3,
        "complete_features": 2,
    }
