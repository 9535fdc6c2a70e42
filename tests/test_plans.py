"""Test that physical query plans scale to large tables."""

import re

import pytest

from emberwatch.operators import profiling
from emberwatch.plans import charts, followup, logged_scores, quality, questions, trends
from emberwatch.plans.rules import read_eligible, read_raw
from emberwatch.sources import deliveries
from emberwatch.sources.inputs import read_table
from emberwatch.sources.scratch import materialize
from emberwatch.streaming.checkins import _get_recent_candidates
from tests.datasets import make_employee, make_logged_score, write_tables
from tests.support import assert_matches_statement


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_exchanges(df, node_name: str = "Exchange") -> list[tuple[list[str], int]]:
    """Execute ``df`` and return the columns and row count of each shuffle or broadcast exchange."""
    metric_name = {
        "Exchange": "shuffleRecordsWritten",
        "BroadcastExchange": "numOutputRows",
    }[node_name]
    df.collect()
    exchanges = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == node_name:
            exchanges.append(
                (list(node.schema().names()), node.metrics().apply(metric_name).value())
            )
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return exchanges


@pytest.fixture(scope="module")
def few_copies(tmp_path_factory) -> str:
    """Write 1,000 synthetic employees plus ten duplicate rows and return the data directory."""
    raw_rows = [make_employee(f"EMP{i}") for i in range(1000)]
    return write_tables(
        tmp_path_factory.mktemp("few_copies"), workforce_raw=raw_rows + raw_rows[:10]
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, capsys):
    questions.burn_rate_by_designation(spark, small_data).explain("formatted")
    plan = capsys.readouterr().out
    measures = ["resource_allocation", "mental_fatigue_score", "burn_rate"]
    assert re.findall(r"IsNotNull\((\w+)\)", plan) == measures
    read_schema = re.search("ReadSchema: (.*)", plan)[1]
    assert re.findall(r"(\w+):", read_schema) == ["designation", *measures]


def test_top_n_limit_is_applied_before_shuffle(spark, small_data):
    assert "TakeOrderedAndProject" in final_plan(
        questions.top_fatigue(spark, small_data)
    )
    recent_df = _get_recent_candidates(read_table(spark, small_data, "checkins"))
    assert re.search(r"WindowGroupLimit .* Partial", final_plan(recent_df))
    assert final_plan(recent_df).count("Exchange") == 1


def test_eligible_rows_and_file_headers_avoid_sort(spark, small_data):
    lines_df = read_table(spark, small_data, "source_lines")
    files_df = deliveries.list_files(lines_df)
    assert "Sort" not in final_plan(files_df)
    headers_df = deliveries.with_headers(materialize(files_df), lines_df)
    for df in (headers_df, read_eligible(spark, small_data)):
        assert not re.search("Sort|hashpartitioning", final_plan(df))


@pytest.mark.parametrize("job", [charts.scatter_sample, quality.duplicate_keys])
def test_broadcast_join_filters_rows_before_first_shuffle(spark, small_data, job):
    pre_shuffle_plan = final_plan(job(spark, small_data)).rpartition(
        "hashpartitioning"
    )[2]
    assert re.search("BroadcastHashJoin.*FileScan", pre_shuffle_plan, re.DOTALL)


def test_quality_report_final_plan_scans_raw_table_twice(spark, small_data):
    plan = final_plan(quality.build_quality_report(read_raw(spark, small_data)))
    assert len(re.findall(r"FileScan parquet \[employee_id", plan)) == 2
    assert len(re.findall(r"FileScan parquet \[[^\]]*burn_rate", plan)) == 1


def test_quality_report_shuffles_full_rows_only_for_duplicate_ids(spark, few_copies):
    shuffles = collect_exchanges(
        quality.build_quality_report(read_raw(spark, few_copies))
    )
    assert (
        10
        <= sum(row_count for columns, row_count in shuffles if "burn_rate" in columns)
        <= 20
    )
    assert [columns for columns, row_count in shuffles if row_count >= 1000] == [
        ["employee_id", "count"]
    ]


def test_duplicate_rows_shuffles_full_rows_only_for_duplicate_hashes(spark, few_copies):
    shuffles = collect_exchanges(quality.duplicate_rows(spark, few_copies))
    assert (
        10
        <= sum(row_count for columns, row_count in shuffles if "burn_rate" in columns)
        <= 20
    )


def test_duplicate_key_broadcast_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(profiling, "SIEVE_WORDS", 16)
    duplicates_df = profiling.find_duplicate_rows(
        spark.range(9000).union(spark.range(5000)), ["id"]
    )
    assert [
        row_count
        for _, row_count in collect_exchanges(duplicates_df, "BroadcastExchange")
    ] == [16]
    assert duplicates_df.count() == 5000


def test_model_agreement_shuffles_scores_once(spark, small_data):
    agreement_df = logged_scores.model_agreement(spark, small_data)
    assert (
        sum("employee_id" in columns for columns, _ in collect_exchanges(agreement_df))
        == 1
    )
    assert not re.search("Join|ReusedExchange", final_plan(agreement_df))


def test_scores_for_same_employee_are_aggregated_before_shuffle(spark, tmp_path):
    score_log = [
        make_logged_score(i, "EMP1", f"model {i % 4}", 0.5) for i in range(600)
    ]
    agreement_df = logged_scores.model_agreement(
        spark, write_tables(tmp_path, files=3, score_log=score_log)
    )
    assert (
        sum(
            row_count
            for columns, row_count in collect_exchanges(agreement_df)
            if "employee_id" in columns
        )
        <= 3
    )


def test_peers_are_ranked_without_sorting_employees(spark, small_data):
    plan = final_plan(followup.peer_fatigue_ranks(spark, small_data))
    assert not re.search("Sort|Window|hashpartitioning", plan)


@pytest.mark.parametrize(
    "job",
    [logged_scores.logged_watchlist, trends.rolling_fatigue],
    ids=lambda job: job.__name__,
)
def test_results_survive_executor_loss(spark, awkward_data, large_scale_paths, job):
    result_df = job(spark, awkward_data)
    result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_matches_statement(job, result_df, awkward_data)
