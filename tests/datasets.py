"""Small input tables for tests. All employees, responses and malformed lines are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from emberwatch.schema import INPUT_TABLES, MEASURES, WORKFORCE_RAW

HEADER = ",".join(WORKFORCE_RAW.names)
SHARED_ID = "EMP1"

EDGE_CASE_TEXTS = [
    None,
    "",
    "NULL",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn\r\n",
    "#hash",
    "\N{FULLWIDTH LATIN CAPITAL LETTER M}ale",
    "\N{GRINNING FACE}",
]


def add_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append a new Parquet file to an input table."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table]))
    pq.write_table(arrow_table, table_dir / f"{uuid4().hex}.parquet")


def write_tables(data_dir: Path, files: int = 3, **tables: list[dict]) -> str:
    """Write all input tables, splitting rows round-robin across files. Omitted tables are empty."""
    for table in INPUT_TABLES:
        rows = tables.get(table, [])
        for part in range(files if rows else 1):
            add_file(data_dir, table, rows[part::files])
    return str(data_dir)


def make_employee(employee_id: str | None, **overrides) -> dict:
    """Build a raw employee row from valid defaults and the given overrides."""
    row = {
        "employee_id": employee_id,
        "date_of_joining": date(2020, 5, 1),
        "gender": "Female",
        "company_type": "Service",
        "wfh_setup_available": "Yes",
        "designation": 2,
        "resource_allocation": 4,
        "mental_fatigue_score": 5,
        "burn_rate": 0.4,
        **overrides,
    }
    return row | {
        name: Decimal(str(row[name])) for name in MEASURES if row[name] is not None
    }


def make_logged_score(
    score_id: int, employee_id, model_name, probability, day: int | None = 1
) -> dict:
    """Build a score log row for a run on the given day of January 2025."""
    return {
        "score_id": score_id,
        "model_name": model_name,
        "employee_id": employee_id,
        "scored_at": day and datetime(2025, 1, day, tzinfo=UTC),
        "probability": probability,
    }


def make_source_lines(file_name: str, *lines: str, first: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, first)
    ]


def make_edge_case_tables(seed: int = 7, size: int = 240) -> dict[str, list[dict]]:
    """Build tables with nulls, ties, duplicates, boundary values and a hot key (1/3 of rows)."""
    rng = random.Random(seed)
    ids = [f"EMP{i}" for i in range(2, size)]
    edge_case_ids = [
        None,
        "",
        "emp7",
        "EMP8\n",
        "EMP9 ",
        "fffe3100",
        "EMP\N{FULLWIDTH DIGIT ONE}",
    ]

    def sample_value(common: list, rare: list):
        return rng.choice(common if rng.random() < 0.9 else rare)

    def sample_skewed_id(num_ids: int) -> str | None:
        return (
            SHARED_ID
            if rng.random() < 1 / 3
            else sample_value(ids[:num_ids], edge_case_ids)
        )

    def sample_timestamp() -> datetime:
        days = rng.choice([7 * rng.randrange(26), rng.choice([0, 31, 62, 90, 121])])
        offset = timedelta(days=days, microseconds=rng.choice([0, 0, 0, -1, 1]))
        return datetime(2024, 12, 1, tzinfo=UTC) + offset

    def make_record(employee_id: str | None) -> dict:
        fatigue = rng.randrange(35, 91)
        burn_rate = (fatigue + rng.randrange(-10, 11)) / 100
        return make_employee(
            employee_id,
            date_of_joining=sample_value(
                [date(2020, month, 28) for month in range(1, 13)],
                [None, date(1900, 1, 1), date(2099, 12, 31)],
            ),
            gender=sample_value(
                ["Female", "Male"], [" male", "FEMALE ", *EDGE_CASE_TEXTS]
            ),
            company_type=sample_value(["Product", "Service"], EDGE_CASE_TEXTS),
            wfh_setup_available=sample_value(
                ["No", "Yes"], [None, "yes", "Yes\N{NO-BREAK SPACE}"]
            ),
            designation=sample_value([1, 2, 3], [None, -1, 0, 5, 9]),
            resource_allocation=sample_value(
                [3, 4, 5], [None, -0.5, 0, 1, 4.5, 10, 16]
            ),
            mental_fatigue_score=sample_value(
                [fatigue / 10, 8], [None, -0.5, 0, 10, 12.5]
            ),
            burn_rate=sample_value([burn_rate], [None, -0.2, 0, 0.69, 0.7, 1, 1.3]),
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        duplicated = (
            rows + rng.choices(rows, k=len(rows) // 12) + [rows[0]] * (len(rows) // 3)
        )
        return rng.sample(duplicated, len(duplicated))

    def make_checkin(checkin_id: int) -> dict:
        taken_at = sample_timestamp()
        delay = timedelta(
            days=rng.choice([0, 0, 7, 20]), microseconds=rng.choice([0, 1, -1])
        )
        return make_record(sample_skewed_id(25)) | {
            "checkin_id": checkin_id,
            "taken_at": sample_value([taken_at], [None, taken_at]),
            "received_at": taken_at + delay,
        }

    def make_change(change_id: int) -> dict:
        employee_id = sample_skewed_id(40) or f"EMP{size + change_id % 9}"
        metadata = {
            "change_id": change_id,
            "changed_at": sample_timestamp(),
            "is_deleted": rng.random() < 0.25,
        }
        return make_record(employee_id) | metadata

    def make_score(score_id: int) -> dict:
        model = sample_value(
            ["fine", "fine", "tied"], ["timid", "", "\N{GRINNING FACE}"]
        )
        probability = {"fine": rng.random(), "timid": 0.25}.get(
            model, rng.randrange(11) / 10
        )
        return {
            "score_id": score_id,
            "model_name": model,
            "employee_id": sample_skewed_id(80),
            "scored_at": sample_timestamp(),
            "probability": sample_value(
                [probability], [None, -1.0, 73.0, float("nan"), 0.0, 0.5, 1.0]
            ),
        }

    def make_enrolment(enrolment_id: int) -> dict:
        return {
            "enrolment_id": enrolment_id,
            "employee_id": sample_skewed_id(12),
            "program_name": sample_value(["coaching", "leave"], [None, "Coaching"]),
            "started_on": sample_value([sample_timestamp().date()], [None]),
        }

    raw = [
        make_record(key)
        for key in ["EMP0"] * (size // 6) + ids + edge_case_ids + [None, None]
    ]
    return {
        "workforce_raw": add_duplicates(raw)
        + [make_employee(SHARED_ID, burn_rate=0.7)],
        "workforce_changes": add_duplicates([make_change(i) for i in range(size // 2)]),
        "checkins": add_duplicates([make_checkin(i) for i in range(3 * size)]),
        "score_log": [make_score(i) for i in rng.sample(range(3 * size), 3 * size)],
        "enrolments": [make_enrolment(i) for i in range(size // 6)],
        "source_lines": _make_edge_case_lines(rng, size),
    }


def _make_edge_case_lines(rng: random.Random, size: int) -> list[dict]:
    valid_row = [
        "EMP1",
        "2020-02-29",
        "Male",
        "Service",
        "No",
        "3",
        "4.0",
        "5.5",
        "0.45",
    ]
    texts = ["", " x ", "fffe31", "a\rb", ","]
    texts += ['""', '""""', '"a,b"', '"a""b"', 'a"b', '"open', '"a"b']
    dates = ["", "2021-02-29", "2020-2-3", '"2020-01-31"', "2020-01-01 "]
    dates += ["0000-01-01", "0001-01-01", "1582-10-10", "9999-12-31"]
    numbers = ["", '"7"', "-0", "007", "4.50", "4.55", "0.125", "100"]
    numbers += ["1e1", "+1", ".5", "5.", " 5"]
    numbers += ["-9.9", "NaN", "2147483648", "\N{FULLWIDTH DIGIT ONE}", "1." + "0" * 45]
    variants = [texts, dates, texts, texts, texts, numbers, numbers, numbers, numbers]

    def make_line() -> str:
        fields = [
            rng.choice(v) if rng.random() < 0.15 else s
            for s, v in zip(valid_row, variants)
        ]
        return ",".join(fields) + rng.choice(["", "", "", "", "\r", "\r", "\r\r"])

    quoted_header = ",".join(f'"{name}"' for name in WORKFORCE_RAW.names)
    title_case_header = (
        "\N{BYTE ORDER MARK}" + quoted_header.replace("_", " ").title() + "\r"
    )
    data_lines = [make_line() for _ in range(3 * size)]
    return [
        *make_source_lines("large.csv", HEADER, *data_lines, "", "\r", HEADER, "EMP2"),
        *make_source_lines(
            "titled.csv", title_case_header, *(make_line() for _ in range(20)), first=-5
        ),
        *make_source_lines(
            "semicolons.csv", HEADER.replace(",", ";"), ";".join(valid_row), make_line()
        ),
        *make_source_lines("stray_quote.csv", '"' + HEADER, make_line()),
        *make_source_lines("blank_header.csv", "", HEADER, make_line()),
        *make_source_lines("header_only.csv", HEADER),
    ]
