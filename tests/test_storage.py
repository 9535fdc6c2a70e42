"""Tests for input validation, atomic overwrites and lossless exports."""

import csv
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwatch.operators.frames import create_small_dataframe
from emberwatch.plans import intake, questions
from emberwatch.schema import WORKFORCE_RAW
from emberwatch.sources import deliveries, scratch
from emberwatch.sources.csv_files import read_csv, write_csv
from emberwatch.sources.inputs import SchemaError, read_table, require_columns
from emberwatch.sources.store import APPENDED, WHOLE, Workspace, write_parquet
from emberwatch.streaming.workforce import stream_clean_table
from tests.datasets import (
    EDGE_CASE_TEXTS,
    HEADER,
    add_file,
    make_employee,
    make_source_lines,
    write_tables,
)
from tests.support import assert_matches_statement, tuples

EDGE_CASE_TEXT_STRATEGY = (
    st.none()
    | st.sampled_from(EDGE_CASE_TEXTS)
    | st.text('",\\\r\n\t #\0aé')
    | st.text()
)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            EDGE_CASE_TEXT_STRATEGY, st.none() | st.dates(), EDGE_CASE_TEXT_STRATEGY
        ),
        min_size=40,
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, values):
    records = [
        (first, number, day, last) for number, (first, day, last) in enumerate(values)
    ]
    df = create_small_dataframe(
        spark, records, "first string, number int, day date, last string"
    )
    path = str(tmp_path_factory.mktemp("csv") / "export")
    write_csv(df, path)
    assert tuples(read_csv(spark, path, df.schema).orderBy("number")) == records


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "text", ["b,a\n1,2\n", "a,b\n1,x\n", "a,b\n1\n", "a,b\n1,2,3\n"]
)
def test_read_csv_fails_on_invalid_header_or_record(spark, tmp_path, text):
    (tmp_path / "part.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "part.csv").write_bytes(b"a,b\r\n1,0.5\r\n,1.5\r\n")
    assert tuples(read_csv(spark, str(tmp_path))) == [(1, 0.5), (None, 1.5)]


def test_schema_validation_rejects_missing_and_mistyped_columns(spark):
    raw_df = spark.createDataFrame([], WORKFORCE_RAW)
    invalid_df = raw_df.drop("gender").withColumn(
        "burn_rate", F.col("burn_rate").cast("double")
    )
    with pytest.raises(
        SchemaError, match="gender .* missing; burn_rate .* but is double"
    ):
        require_columns(invalid_df, WORKFORCE_RAW)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    workspace.replace("table", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        workspace.replace(
            "table", spark.range(9).filter("assert_true(id < 8, 'stopped') IS NULL")
        )
    assert workspace.read("table").count() == 3
    assert (
        workspace.replace("table", spark.range(5)).count()
        == workspace.read("table").count()
        == 5
    )


def test_only_superseded_versions_are_eligible_for_expiry(spark, tmp_path):
    result = Workspace(spark, str(tmp_path)).result("table")
    version_paths = [
        result.commit(partial(write_parquet, spark.range(row_count)), tag).folder.path
        for row_count, tag in [
            (1, WHOLE),
            (2, APPENDED),
            (4, WHOLE),
            (8, APPENDED),
            (16, APPENDED),
        ]
    ]
    assert sorted(result.superseded()) == version_paths[:2]
    assert result.read().count() == 4 + 8 + 16


def test_business_answers_do_not_use_stale_clean_table(spark, tmp_path):
    raw_rows = [
        make_employee("EMP1", resource_allocation=10, gender="Male", burn_rate=0.9)
    ]
    data_dir = write_tables(tmp_path / "data", workforce_raw=raw_rows)
    output_dir = str(tmp_path / "out")
    questions.answer_business_questions(spark, data_dir, output_dir)
    add_file(data_dir, "workforce_raw", [make_employee("EMP2", resource_allocation=2)])
    questions.answer_business_questions(spark, data_dir, output_dir)

    stored_rows = pq.read_table(
        Workspace(spark, output_dir).path("business_answers")
    ).to_pylist()
    workloads = [
        r["level"] for r in stored_rows if r["dimension"] == "resource_allocation"
    ]
    assert workloads == ["2.0", "10.0"]
    assert [r["level"] for r in stored_rows if r["dimension"] == "gender"] == [
        "Male",
        "Female",
    ]


def test_merge_workforce_changes_is_idempotent(spark, awkward_data, tmp_path):
    intake.merge_workforce_changes(spark, awkward_data, str(tmp_path))
    rerun_df = intake.merge_workforce_changes(spark, awkward_data, str(tmp_path))
    assert_matches_statement(intake.merge_workforce_changes, rerun_df, awkward_data)


def test_source_files_are_loaded_exactly_once(spark, tmp_path):
    record = "EMP1,2020-01-31,Male,Service,No,3,4.0,5.5,0.45"
    data_dir = write_tables(
        tmp_path / "data", source_lines=make_source_lines("a.csv", HEADER, record, "x")
    )
    output_dir = str(tmp_path / "out")
    assert intake.load_source_files(spark, data_dir, output_dir).count() == 2
    assert intake.load_source_files(spark, data_dir, output_dir).count() == 2
    add_file(data_dir, "source_lines", make_source_lines("b.csv", HEADER, record))
    loaded_df = intake.load_source_files(spark, data_dir, output_dir)
    assert_matches_statement(intake.load_source_files, loaded_df, data_dir)


def test_csv_ingestion_quarantines_bad_records_with_raw_text(spark, tmp_path):
    # Synthetic source file: one record with a very long quoted note, and one with an invalid date.
    note = 'a "long", note ' * 5000
    escaped_note = note.replace('"', '""')
    bad_record = "EMP2,2021-02-30,Male,Service,No,3,4,5,0.5"
    text = f'{HEADER}\r\nEMP1,2020-01-31,,"{escaped_note}",No,3,4,5.50,0.4\r\n\r\n{bad_record}\r\n'
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(text.encode("utf-8-sig"))

    lines_df = deliveries.read_lines(spark, str(tmp_path / "in"))
    raw_df, quarantine_df = intake.load_lines(
        lines_df, Workspace(spark, str(tmp_path / "out"))
    )
    expected_values = (
        "EMP1",
        date(2020, 1, 31),
        None,
        note,
        "No",
        3,
        4,
        Decimal("5.5"),
        Decimal("0.4"),
    )
    file_name = f"file:{tmp_path}/in/a.csv"
    assert tuples(raw_df) == [(file_name, 2, "loaded", *expected_values)]
    assert tuples(quarantine_df) == [(file_name, 4, "bad_value", bad_record)]


def test_intermediate_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with scratch.scratch_scope():
        file_uri, *_ = scratch.materialize(spark.range(3)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
