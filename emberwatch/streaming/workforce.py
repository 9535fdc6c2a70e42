"""Streaming jobs for employee records and their change events.

Each job processes the files that arrived since its last run and returns the output table. Rerun it
with the same output directory to resume; ``files_per_batch`` limits the micro-batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.operators.frames import union_all
from emberwatch.operators.ordering import latest_per_key
from emberwatch.plans.dashboard import burnout_sums, with_burnout_rates
from emberwatch.plans.intake import CHANGE_ORDER
from emberwatch.plans.rules import (
    any_missing,
    clean_rows,
    read_clean,
    with_derived_columns,
)
from emberwatch.schema import DESIGNATION, EMPLOYEE_ID, MEASURES, WORKFORCE_CLEAN
from emberwatch.sources.inputs import Data, read_stream
from emberwatch.sources.scratch import materialize
from emberwatch.sources.store import Workspace
from emberwatch.streaming.runner import process_available_files, for_each_batch
from emberwatch.streaming.sinks import ReportTable, UpsertTable

LIVE_CLEAN_TABLE = "live_clean_table"


def stream_clean_table(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new raw records to the clean table, dropping incomplete ones."""
    out = Workspace(spark, output_dir)
    name = "streamed_clean_table"
    table_path = (out.folder / name).path
    clean = clean_rows(read_stream(spark, data_dir, "workforce_raw", files_per_batch))
    process_available_files(
        clean.writeStream.format("parquet").option("path", table_path), out, name
    )
    return spark.read.schema(WORKFORCE_CLEAN).parquet(table_path)


def stream_overview_kpis(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update burnout KPIs by designation and work-from-home setup."""
    out = Workspace(spark, output_dir)
    name = "live_overview"
    clean = clean_rows(read_stream(spark, data_dir, "workforce_raw", files_per_batch))
    sums = (total.alias(column) for column, total in burnout_sums(clean).items())
    kpis = with_burnout_rates(
        clean.groupBy(DESIGNATION, "wfh_setup_available").agg(*sums)
    )
    report = ReportTable(out, name, kpis.schema)
    process_available_files(for_each_batch(kpis, report.replace, "complete"), out, name)
    return report.read()


def stream_apply_changes(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply CDC events (inserts, updates and deletes) to the clean table, in any arrival order.

    Each row tracks the change that wrote it. Deleted records and those with a missing measure are
    kept as tombstones (``is_hidden``), so a late-arriving older change cannot restore them.
    """
    out = Workspace(spark, output_dir)
    name = LIVE_CLEAN_TABLE
    raw_changes = read_stream(spark, data_dir, "workforce_changes", files_per_batch)
    is_hidden = (F.col("is_deleted") | any_missing(MEASURES)).alias("is_hidden")
    enriched = with_derived_columns(raw_changes)
    changes = enriched.select(*WORKFORCE_CLEAN.names, *CHANGE_ORDER, is_hidden)

    table = UpsertTable(out, name, EMPLOYEE_ID, changes.schema)
    cdc_defaults = {
        **dict.fromkeys(CHANGE_ORDER, F.lit(None)),
        "is_hidden": F.lit(False),
    }
    table.start_from(read_clean(spark, data_dir).withColumns(cdc_defaults))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(latest_per_key(batch, [EMPLOYEE_ID], CHANGE_ORDER))
        existing = table.last_written(incoming, where=F.isnotnull("change_id"))
        latest = latest_per_key(
            union_all([incoming, existing]), [EMPLOYEE_ID], CHANGE_ORDER
        )
        table.upsert(latest, batch_id)

    process_available_files(for_each_batch(changes, upsert_batch), out, name)
    return read_live_clean_table(out)


def read_live_clean_table(out: Workspace) -> DataFrame:
    """Read the clean table as of the last batch committed by ``stream_apply_changes``."""
    snapshot = UpsertTable(out, LIVE_CLEAN_TABLE, EMPLOYEE_ID).read()
    return snapshot.filter(~F.col("is_hidden")).select(WORKFORCE_CLEAN.names)
