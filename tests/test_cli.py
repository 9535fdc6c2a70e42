import pytest

from emberwatch import cli
from emberwatch.jobs import JOBS
from emberwatch.sources.store import Workspace


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_report_is_printed_and_stored(spark, small_data, tmp_path, capsys):
    assert cli.main(["risk_split", small_data, "--output-dir", str(tmp_path)]) == 0
    assert "High Risk" in capsys.readouterr().out
    assert Workspace(spark, str(tmp_path)).read("risk_split").count() == 2


def test_model_options_and_input_overrides_are_passed_to_job(
    spark, small_data, tmp_path
):
    source = f"workforce_raw={small_data}/workforce_raw.parquet"
    options = ["--input", source, "--output-dir", str(tmp_path), "--tree-depth", "1"]
    assert (
        cli.main(["tree_rules", "nowhere", *options, "--max-training-rows", "all"]) == 0
    )
    assert Workspace(spark, str(tmp_path)).read("tree_rules").count() == 2


def test_validation_failure_exits_nonzero_in_strict_mode(awkward_data, caplog):
    assert cli.main(["validation_gates", awkward_data]) == 0
    assert cli.main(["validation_gates", awkward_data, "--strict"]) == 1
    assert "unique_id" in caplog.text
