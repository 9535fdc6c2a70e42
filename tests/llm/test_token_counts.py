from collections import Counter

import pytest
import tokenizers
from pyspark.sql import functions as F

from emberwatch.llm import jobs
from emberwatch.llm.token_counts import (
    Tokenizer,
    TokenRollup,
    count_tokens,
    deletes,
    inserts,
    compute_revision_deltas,
)
from emberwatch.llm.vocabularies import vocabulary_path
from emberwatch.operators.frames import create_small_dataframe
from tests.llm.support import make_documents, make_edge_case_rows, results
from tests.support import tuples


def make_token_counts(spark, *records: tuple):
    schema = "source string, lang string, tokenizer string, n_tokens long, n_bytes long"
    return create_small_dataframe(spark, records, schema).withColumn(
        "n_documents", F.lit("ignored")
    )


def test_counts_match_hugging_face_tokenizer(spark):
    reference = tokenizers.Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    tokenizer = Tokenizer.from_rank_file(vocabulary_path("byte_bpe_50k.tiktoken"))
    long_runs = [(2, "x" * 1_200_000), (3, "a" + " " * 1_200_000 + "b")]
    input_rows = [*make_edge_case_rows(), (1, "It's <|endoftext|>  here"), *long_runs]
    counts_df = count_tokens(make_documents(spark, input_rows), tokenizer)
    assert results(counts_df, "doc_id", "n_tokens", "n_bytes") == Counter(
        (doc_id, len(reference.encode(text or "")), len((text or "").encode()))
        for doc_id, text in input_rows
    )
    assert count_tokens(make_documents(spark, []), tokenizer).collect() == []


def test_tokenizer_version_depends_on_vocabulary_and_pattern():
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    version = Tokenizer.from_rank_file(path).version
    assert version.startswith("byte_bpe_50k@")
    assert Tokenizer.from_rank_file(path, r"\S+|\s+").version != version


def test_batch_commits_are_idempotent_and_cumulative(spark, tmp_path):
    en_row = ("web", "en", "v1", 10, 40)
    null_key_row = (None, None, "v1", 0, 0)
    de_row = ("web", "de", "v1", 7, 30)
    revised_df = make_token_counts(
        spark, ("web", "en", "v1", 12, 44), ("web", "en", "v2", 5, 30)
    )
    rollup = TokenRollup(spark, str(tmp_path))
    assert tuples(rollup.totals()) == []
    assert rollup.commit(
        "load",
        inserts(make_token_counts(spark, en_row, en_row, en_row, null_key_row, de_row)),
    )
    assert rollup.commit("empty", inserts(make_token_counts(spark)))
    deltas = [
        compute_revision_deltas(make_token_counts(spark, en_row, de_row), revised_df),
        deletes(make_token_counts(spark, en_row)),
    ]
    assert rollup.commit("changes", *deltas)

    reopened = TokenRollup(spark, str(tmp_path))
    assert not reopened.commit("changes", *deltas)
    assert not reopened.commit("load", inserts(make_token_counts(spark, en_row)))
    assert set(tuples(reopened.totals())) == {
        ("web", "en", "v1", 2, 22, 84),
        ("web", "en", "v2", 1, 5, 30),
        (None, None, "v1", 1, 0, 0),
    }


def test_batches_can_be_retried_and_committed_out_of_order(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    counts_df = make_token_counts(spark, ("web", "en", "v1", 3, 9))
    rollup.commit("delete", deletes(counts_df))
    failing_df = counts_df.withColumn(
        "n_tokens", F.raise_error("executor lost").cast("long")
    )
    with pytest.raises(Exception, match="executor lost"):
        rollup.commit("insert", inserts(failing_df))
    assert tuples(rollup.totals()) == [("web", "en", "v1", -1, -3, -9)]
    assert rollup.commit("insert", inserts(counts_df))
    assert tuples(rollup.totals()) == []


def write_documents(spark, data_dir, *records: tuple) -> str:
    """Overwrite the documents table in ``data_dir`` with the given (source, text) records."""
    docs = create_small_dataframe(spark, records, "source string, text string")
    docs = docs.withColumns({"doc_id": F.lit(1), "lang": F.lit("en")})
    docs.write.parquet(f"{data_dir}/documents.parquet", mode="overwrite")
    return str(data_dir)


def run_totals_update(spark, data_dir: str, output_dir) -> set[tuple]:
    totals_df = jobs.update_token_totals(spark, data_dir, str(output_dir))
    return set(tuples(totals_df.select("source", "n_documents", "n_tokens")))


def test_totals_update_incrementally_and_skip_unchanged_inputs(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    first_dir = write_documents(
        spark, tmp_path / "first", ("web", "one two"), ("books", "three")
    )
    assert run_totals_update(spark, first_dir, output_dir) == {
        ("web", 1, 2),
        ("books", 1, 1),
    }
    second_dir = write_documents(
        spark, tmp_path / "second", ("web", "four"), (None, None)
    )
    assert run_totals_update(spark, second_dir, output_dir) == {
        ("web", 2, 3),
        ("books", 1, 1),
        (None, 1, 0),
    }
    write_documents(spark, first_dir, ("web", "one two five"))
    assert run_totals_update(spark, first_dir, output_dir) == {
        ("web", 2, 4),
        (None, 1, 0),
    }
    monkeypatch.setattr(jobs, "count_tokens", lambda *_: pytest.fail("counted again"))
    assert run_totals_update(spark, f"{first_dir}/", output_dir) == {
        ("web", 2, 4),
        (None, 1, 0),
    }


def test_recovers_uncommitted_counts_from_interrupted_run(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"
    data_dir = write_documents(spark, tmp_path / "data", ("web", "one two"))
    with monkeypatch.context() as patch:
        patch.setattr(TokenRollup, "commit", lambda *_: False)
        assert run_totals_update(spark, data_dir, output_dir) == set()
    write_documents(spark, data_dir, ("books", "three"))
    assert run_totals_update(spark, data_dir, output_dir) == {("books", 1, 1)}
