"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from emberwatch.operators.frames import create_small_dataframe
from emberwatch.plans.rules import ModelSettings
from emberwatch.schema import FATIGUE, PROBABILITY, WORKLOAD
from emberwatch.sources.store import Layer, StoredResult, Workspace, plan_compaction
from emberwatch.streaming import checkins, workforce
from emberwatch.streaming.sinks import AppendTable, ReportTable, SeenIds, UpsertTable
from tests.datasets import add_file, make_edge_case_tables, make_employee, write_tables
from tests.support import auc, read_eligible_employees, rows, table_rows, tuples

STREAMED_TABLES = {
    workforce.stream_clean_table: "workforce_raw",
    workforce.stream_overview_kpis: "workforce_raw",
    workforce.stream_apply_changes: "workforce_changes",
    checkins.stream_quality_monitor: "checkins",
    checkins.stream_weekly_kpis: "checkins",
    checkins.stream_employee_status: "checkins",
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing and committing a batch."""
    (commits_dir,) = output_dir.glob("checkpoints/*/commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_a_crash(spark, job, table_name: str, base_dir: Path):
    """Stream a table in four micro-batches over two runs; the second run replays the second batch."""
    tables = make_edge_case_tables()
    stream_rows = tables.pop(table_name)
    data_dir = write_tables(base_dir / "data", **tables, **{table_name: []})
    output_dir = base_dir / "out"
    for batch_id in (0, 1):
        add_file(data_dir, table_name, stream_rows[batch_id::4])
    job(spark, data_dir, str(output_dir), files_per_batch=1)
    delete_last_commit(output_dir)
    for batch_id in (2, 3):
        add_file(data_dir, table_name, stream_rows[batch_id::4])
    return job(spark, data_dir, str(output_dir), files_per_batch=1), data_dir


def test_late_checkins_are_written_to_side_output_exactly_once(spark, tmp_path):
    weekly_df, _ = run_with_a_crash(
        spark, checkins.stream_weekly_kpis, "checkins", tmp_path
    )
    late_rows = rows(Workspace(spark, str(tmp_path / "out")).read("late_checkins"))
    assert len({r["checkin_id"] for r in late_rows}) == len(late_rows) > 0
    assert len(late_rows) == sum(week.late_count for week in weekly_df.collect())
    assert all(
        (r["received_at"] - r["taken_at"]).total_seconds() > 168 * 3600
        for r in late_rows
    )


def scorable_checkins(data_dir: str) -> dict[int, dict]:
    employees = read_eligible_employees(data_dir)
    return {
        r["checkin_id"]: r
        for r in table_rows(data_dir, "checkins")
        if r["employee_id"] in employees and None not in (r[WORKLOAD], r[FATIGUE])
    }


def test_risk_scores_are_independent_of_batching(spark, awkward_data, tmp_path):
    resumed_df, _ = run_with_a_crash(
        spark, checkins.stream_risk_scores, "checkins", tmp_path
    )
    baseline_rows = sorted(checkins.stream_risk_scores(spark, awkward_data).collect())
    assert sorted(resumed_df.collect()) == baseline_rows
    assert [r.checkin_id for r in baseline_rows] == sorted(
        scorable_checkins(awkward_data)
    )
    saved_model = Workspace(spark, str(tmp_path / "out")).result("early_warning_forest")
    assert len(list(saved_model.newest_first())) == 1


def test_risk_scores_predict_checkin_labels(spark, sample_data):
    checkins_by_id = scorable_checkins(sample_data)
    scores = {
        r["checkin_id"]: r
        for r in rows(checkins.stream_risk_scores(spark, sample_data))
    }
    assert set(scores) == set(checkins_by_id)
    assert all(r["predicted_risk"] == (r[PROBABILITY] > 0.5) for r in scores.values())
    labeled_rows = [r for r in checkins_by_id.values() if r["burn_rate"] is not None]
    labels = [r["burn_rate"] >= Decimal("0.7") for r in labeled_rows]
    model_auc = auc(
        zip(labels, (scores[r["checkin_id"]][PROBABILITY] for r in labeled_rows))
    )
    assert model_auc > auc(zip(labels, (r[FATIGUE] for r in labeled_rows))) - 0.02


def test_risk_scores_reflect_workforce_changes_without_retraining(spark, tmp_path):
    def make_record(employee_id: str, **overrides) -> dict:
        return make_employee(employee_id, **overrides) | {
            "received_at": datetime(2025, 1, 1, tzinfo=UTC)
        }

    def add_input_files(employees: list[dict], **checkin_ids: int) -> None:
        add_file(data_dir, "workforce_raw", employees)
        add_file(
            data_dir,
            "checkins",
            [make_record(key, checkin_id=i) for key, i in checkin_ids.items()],
        )

    def run_scoring(output_subdir: str) -> list[tuple]:
        job_args = spark, data_dir, str(tmp_path / output_subdir)
        scores_df = checkins.stream_risk_scores(
            *job_args, settings=ModelSettings(trees=5)
        )
        return sorted(tuples(scores_df.select("checkin_id", PROBABILITY)))

    data_dir = write_tables(tmp_path / "data")
    add_input_files(
        [make_record("STAYS", burn_rate=0.9), make_record("DOUBLED")],
        STAYS=1,
        HIRED_LATE=2,
        DOUBLED=3,
    )
    assert list(dict(run_scoring("out"))) == [1, 3]
    add_input_files(
        [
            make_record("HIRED_LATE"),
            make_record("HIRED", gender="never seen"),
            make_record("DOUBLED"),
        ],
        HIRED=4,
    )
    resumed_scores = run_scoring("out")
    assert (
        [checkin_id for checkin_id, _ in resumed_scores]
        == list(dict(run_scoring("fresh")))
        == [1, 2, 4]
    )
    assert len({probability for _, probability in resumed_scores}) == 1
    saved_model = Workspace(spark, str(tmp_path / "out")).result(
        checkins.EARLY_WARNING_FOREST
    )
    assert saved_model.current().number == 1


@pytest.fixture
def layers_read(monkeypatch) -> list[Layer]:
    recorded_layers = []
    original_read_layers = StoredResult.read_layers

    def read_layers_spy(self, layers, schema):
        recorded_layers.extend(layers)
        return original_read_layers(self, layers, schema)

    monkeypatch.setattr(StoredResult, "read_layers", read_layers_spy)
    return recorded_layers


def test_small_batch_reads_and_rewrites_only_affected_bucket(
    spark, tmp_path, layers_read
):
    workspace = Workspace(spark, str(tmp_path))
    initial_df = spark.range(800).selectExpr("id", "0 AS value")
    table = UpsertTable(workspace, "table", "id", initial_df.schema)
    table.start_from(initial_df)
    base_layers = workspace.result("table").layers()
    for batch_id in range(3):
        batch_df = create_small_dataframe(
            spark, [(7, batch_id + 1)], "id long, value int"
        )
        assert tuples(table.last_written(batch_df)) == [(7, batch_id)]
        table.upsert(batch_df, batch_id)

    (added_layer,) = set(workspace.result("table").layers()) ^ set(base_layers)
    assert len(base_layers) == 8 and {layer.bucket for layer in layers_read} == {
        added_layer.bucket
    }
    assert spark.read.parquet(f"{tmp_path}/table/{added_layer.path}").count() == 1
    assert dict(tuples(table.read())) == dict.fromkeys(range(800), 0) | {7: 3}


def test_deduplicating_old_id_does_not_scan_full_history(spark, tmp_path, layers_read):
    seen_ids = SeenIds(Workspace(spark, str(tmp_path)), "seen", "id")
    ids_per_bucket = 2**24
    with seen_ids.first_arrivals(spark.range(0, 8 * ids_per_bucket, ids_per_bucket), 0):
        pass
    with seen_ids.first_arrivals(
        create_small_dataframe(spark, [(0,), (7 * ids_per_bucket + 1,)], "id long"), 1
    ) as new_df:
        assert tuples(new_df) == [(7 * ids_per_bucket + 1,)]
    assert {layer.bucket for layer in layers_read} == {0, 7}


def test_compaction_bounds_layer_count_and_write_amplification(spark, tmp_path):
    layers, total_written = [], 0
    for _ in range(10_000):
        retained_layers, _, compacted_size = plan_compaction(layers, 1)
        layers = [*retained_layers, Layer("", compacted_size)]
        total_written = total_written + compacted_size
        assert len(layers) <= 14
    assert total_written < 14 * 10_000

    workspace = Workspace(spark, str(tmp_path))
    table = AppendTable(workspace, "table", spark.range(1).schema)
    for batch_id in range(5):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(tuples(workspace.read("table"))) == list(zip(range(5)))
    assert len(workspace.result("table").layers()) == 1


def test_upserts_survive_compaction_and_replay(spark, tmp_path):
    schema_ddl = "key string, value int"
    workspace = Workspace(spark, str(tmp_path))
    table = UpsertTable(workspace, "table", "key", StructType.fromDDL(schema_ddl))
    expected = [(None, 0), ("a", 0), ("a", 0), ("z", 0), ("z", 0)]
    table.start_from(create_small_dataframe(spark, expected, schema_ddl))
    for batch_id, key in enumerate("abacba"):
        table.upsert(
            create_small_dataframe(spark, [(key, batch_id + 1)], schema_ddl), batch_id
        )
        table.upsert(create_small_dataframe(spark, [(key, -1)], schema_ddl), batch_id)
        expected = [row for row in expected if row[0] != key] + [(key, batch_id + 1)]
        assert Counter(
            tuples(UpsertTable(workspace, "table", "key").read())
        ) == Counter(expected)
    table.upsert(create_small_dataframe(spark, [("a", 9)], schema_ddl), 6)
    with pytest.raises(ValueError, match="holds upserts"):
        workspace.read("table")


def test_seen_ids_deduplicates_across_batches_and_retries(
    spark, tmp_path, large_scale_paths
):
    seen_ids = SeenIds(Workspace(spark, str(tmp_path)), "seen", "id")
    min_long, max_long = -(2**63), 2**63 - 1
    batches = [
        [0, 63, 63, -1],
        [],
        [64, 63, min_long, 31],
        [max_long, -1, -64, 1],
        [max_long, 64, 32],
    ]
    processed_ids: set[int] = set()
    for batch_id, ids in enumerate(batches):
        batch_df = create_small_dataframe(spark, zip(ids), "id bigint")
        with pytest.raises(ConnectionError), seen_ids.first_arrivals(
            batch_df, batch_id
        ):
            raise ConnectionError("stopped before the outputs were stored")
        with seen_ids.first_arrivals(batch_df, batch_id) as new_df:
            assert sorted(row.id for row in new_df.collect()) == sorted(
                set(ids) - processed_ids
            )
        processed_ids.update(ids)


def test_sink_expires_only_its_own_versions(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    schema = spark.range(1).schema
    previous_sink = ReportTable(workspace, "report", schema)
    current_sink = ReportTable(workspace, "report", schema)
    for batch_id in range(6):
        (previous_sink if batch_id < 2 else current_sink).replace(
            spark.range(batch_id), batch_id
        )
    assert [
        version.number for version in workspace.result("report").newest_first()
    ] == [6, 5, 2, 1]
    assert current_sink.read().count() == 5
