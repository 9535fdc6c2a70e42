import pytest

from emberwatch.llm import cli, warc
from emberwatch.sources.store import Workspace
from tests.llm.support import read_table_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_passes_options_to_job_and_writes_result(spark, small_data, tmp_path, capsys):
    cli.main(["shard_documents", small_data, str(tmp_path), "--shards", "3"])
    out = Workspace(spark, str(tmp_path))
    row_count = len(read_table_rows(small_data, "documents"))
    assert (
        capsys.readouterr().out
        == f"{row_count} rows in {out.path('shard_documents')}\n"
    )
    assert {row.shard for row in out.read("shard_documents").collect()} == {0, 1, 2}


def test_job_writes_side_outputs_to_output_dir(spark, small_data, tmp_path):
    cli.main(["archive_pages", small_data, str(tmp_path)])
    archive = Workspace(spark, str(tmp_path)).path("page_archive")
    assert warc.read_pages(spark, archive).count() == len(
        read_table_rows(small_data, "pages")
    )
