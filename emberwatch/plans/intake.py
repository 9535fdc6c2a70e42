"""Ingest employee records into the raw table from source files and the change log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.operators.changes import (
    apply_changes,
    merge_changes,
    build_version_history,
)
from emberwatch.operators.frames import stack_results, union_all
from emberwatch.operators.ordering import latest_per_key
from emberwatch.operators.profiling import key_profile
from emberwatch.plans.rules import ID_PATTERN
from emberwatch.plans.run import Run
from emberwatch.schema import EMPLOYEE_ID, WORKFORCE_RAW
from emberwatch.sources import deliveries
from emberwatch.sources.inputs import Data, read_table
from emberwatch.sources.loads import IncrementalLoader
from emberwatch.sources.scratch import materialize
from emberwatch.sources.store import Workspace

# Ids from the legacy source system are hex-encoded UTF-16 and start with a byte-order mark.
LEGACY_ID_PREFIX = "fffe"

CHANGE_ORDER = ("changed_at", "change_id")

CURRENT_WORKFORCE = "current_workforce"


def load_lines(lines: DataFrame, workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Load new and modified files into ``workspace`` and return its raw and quarantine tables."""
    loader = IncrementalLoader(workspace, WORKFORCE_RAW)
    loader.load(lines)
    return loader.raw(), loader.quarantine()


def load_source_files(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Load source CSV files into a typed raw table and quarantine records that cannot be parsed.

    Returns every record with its file, line and ``status``; only loaded records have values.
    Malformed ids, duplicates and out-of-range scores load as is and are left to the quality checks.
    """
    lines = read_table(spark, data_dir, "source_lines")
    raw_df, quarantine_df = load_lines(lines, Workspace(spark, output_dir))
    return union_all([raw_df, quarantine_df.drop("line_text")])


def source_file_audit(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Audit each source file's header and ids to detect a source that reverts to legacy ids.

    The audit must also work on files that fail to load, so a record's id is read as the text
    before the first comma, with quotes removed.
    """
    lines = read_table(spark, data_dir, "source_lines")
    header_ok = F.replace("header", F.lit('"')) == ",".join(WORKFORCE_RAW.names)
    file_listing = materialize(
        deliveries.list_files(lines).select("file_name", "header_no")
    )
    headers = deliveries.with_headers(file_listing, lines)
    files = materialize(
        headers.select("file_name", "header_no", header_ok.alias("header_ok"))
    )
    first_field = F.replace(F.substring_index("line_text", ",", 1), F.lit('"'))
    ids = deliveries.extract_records(lines, files).select(
        "file_name", F.nullif(first_field, F.lit("")).alias(EMPLOYEE_ID)
    )
    is_legacy = F.col(EMPLOYEE_ID).startswith(LEGACY_ID_PREFIX)
    profile = key_profile(
        ids, EMPLOYEE_ID, ID_PATTERN, by=["file_name"], legacy_ids=is_legacy
    )
    return (
        files.join(
            profile.withColumnRenamed("total_ids", "records"), "file_name", "left"
        )
        .fillna(
            0,
            [
                "records",
                "missing_ids",
                "unique_ids",
                "non_conforming_ids",
                "legacy_ids",
            ],
        )
        .drop("header_no", "repeated_keys")
    )


def merge_workforce_changes(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Merge upserts and deletes from the change log into a snapshot of the raw table.

    The latest change per employee applies. ``origin`` records whether a row was ``kept``,
    ``updated`` or ``inserted``. The first run starts from the raw table and later runs from the
    previous snapshot, which stays readable until the new one is fully written.
    """
    run = Run.start(spark, data_dir, output_dir)
    table_name = "merged_workforce"
    previous_df = run.out.read(table_name) if run.out.is_current(table_name) else None
    changes = read_table(spark, data_dir, "workforce_changes")
    merged_df = merge_changes(
        run.raw, changes, EMPLOYEE_ID, CHANGE_ORDER, "is_deleted", previous_df
    )
    return run.out.replace(table_name, merged_df)


def write_current_workforce(
    workspace: Workspace, data_dir: Data, source_path: str | None = None
) -> DataFrame:
    """Union the raw table with the ingested records, apply the change log and store the result.

    ``origin`` is ``raw``, ``file`` or ``change``. Any job can use the result as its raw table.
    """
    read = partial(read_table, workspace.spark, data_dir)
    if source_path:
        loaded_df, _ = load_lines(
            deliveries.read_lines(workspace.spark, source_path), workspace
        )
    else:
        loaded_df, _ = load_lines(read("source_lines"), workspace)
    sources = {
        "raw": read("workforce_raw"),
        "file": loaded_df.select(WORKFORCE_RAW.names),
    }
    records = stack_results(sources, "origin")
    changes = read("workforce_changes")
    unchanged_df, upserts = apply_changes(
        records, changes, EMPLOYEE_ID, CHANGE_ORDER, "is_deleted"
    )
    changed_df = upserts.select(F.lit("change").alias("origin"), *WORKFORCE_RAW.names)
    return workspace.replace(CURRENT_WORKFORCE, unchanged_df.unionByName(changed_df))


def workforce_history(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Store every version of each employee's record with its validity interval (SCD Type 2).

    Point-in-time queries on the result can reproduce past metrics. Raw rows have no start bound,
    and current rows have no ``valid_to``. Changes with the same employee and timestamp are
    deduplicated to the last to arrive. Changes are persisted across runs, so late-arriving ones
    are ordered correctly even if the change log has since been truncated.
    """
    run = Run.start(spark, data_dir, output_dir)
    log_table = "counted_changes"
    changes = read_table(spark, data_dir, "workforce_changes")
    if run.out.is_current(log_table):
        changes = changes.union(run.out.read(log_table))
    deduped_df = run.out.replace(
        log_table, latest_per_key(changes, [EMPLOYEE_ID, "changed_at"], ["change_id"])
    )
    history = build_version_history(
        run.raw, deduped_df, EMPLOYEE_ID, "changed_at", "is_deleted"
    )
    columns = [*WORKFORCE_RAW.names, "change_id", "valid_from", "valid_to"]
    return run.out.replace("workforce_history", history.select(columns))
