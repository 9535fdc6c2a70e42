"""Brute-force reference implementations and assertion helpers shared by the tests."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from emberwatch.statements import load_statement


def query(data_dir: str, statement: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def table_rows(data_dir: str, table: str) -> list[dict]:
    return query(data_dir, f"SELECT * FROM {table}").to_pylist()


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def read_eligible_employees(data_dir: str) -> dict[str, dict]:
    """Return eligible employees keyed by ID, each with a ``target`` label."""
    rows_by_id: dict[str, list[dict]] = {}
    for row in table_rows(data_dir, "workforce_raw"):
        required_values = [
            value for name, value in row.items() if name != "date_of_joining"
        ]
        if None not in required_values and 0 <= row["burn_rate"] <= 1:
            target = int(100 * row["burn_rate"] >= 70)
            rows_by_id.setdefault(row["employee_id"], []).append(
                row | {"target": target}
            )
    return {
        employee_id: group[0]
        for employee_id, group in rows_by_id.items()
        if len(group) == 1
    }


def cases(data_dir: str) -> list[dict]:
    """Return valid scores for eligible employees, joined with each employee's ``target``."""
    employees = read_eligible_employees(data_dir)
    return [
        row | {"target": employees[row["employee_id"]]["target"]}
        for row in table_rows(data_dir, "score_log")
        if row["employee_id"] in employees
        and row["probability"] is not None
        and 0 <= row["probability"] <= 1
    ]


def group_by(items: Iterable, key) -> dict:
    groups: dict = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def auc(pairs: Iterable[tuple]) -> float | None:
    """Compute ROC AUC from (label, score) pairs, or return None if a class is missing."""
    by_label = group_by(pairs, lambda pair: int(pair[0]))
    if len(by_label) < 2:
        return None
    negatives = sorted(score for _, score in by_label[0])
    twice_u_statistic = sum(
        bisect_left(negatives, s) + bisect_right(negatives, s) for _, s in by_label[1]
    )
    return twice_u_statistic / (2 * len(negatives) * len(by_label[1]))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""

    def sort_key(row: dict) -> tuple:
        non_float_values = [str(v) for v in row.values() if not isinstance(v, float)]
        return non_float_values, [
            round(v, 7) for v in row.values() if isinstance(v, float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for a, b in zip(actual_row.values(), expected_row.values()):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12), (
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (actual_row, expected_row)


def assert_matches_statement(job, result: DataFrame, data_dir: str) -> None:
    """Assert that a job's result has the same columns, types and rows as its reference SQL."""
    actual = result.toArrow()
    expected = query(data_dir, load_statement(job))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
