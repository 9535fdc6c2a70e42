import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emberwatch.operators.frames import create_small_dataframe
from emberwatch.sources.scratch import materialize
from tests.llm.support import make_documents, make_edge_case_rows, random_text, results
from tests.support import rows


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with edge cases and one or two documents for each stage to drop."""
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("corpus")
    duplicate = random_text(rng, 60)
    near_duplicate = random_text(rng, 200)
    benchmark_text = random_text(rng, 25)
    texts = [
        random_text(rng, 50),
        "0123 4567",
        "שלום עולם ומלואו",
        duplicate,
        duplicate,
    ]
    texts += [
        near_duplicate,
        f"{near_duplicate} lomu",
        f"{random_text(rng, 90)} {benchmark_text}",
        random_text(rng, 40),
    ]
    docs = make_documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    labelled_df = docs.withColumn("lang", F.when(~F.col("doc_id").isin(2, 8), "xx"))
    labelled_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, [(1, benchmark_text), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, corpus))
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids = results(docs, "doc_id") - results(filtered_df, "doc_id")
        dropped_by_stage[name], docs = (
            Counter(doc_id for (doc_id,) in dropped_ids.elements()),
            filtered_df,
        )
    assert dropped_by_stage == {
        "language_id": Counter([1, 2, -1, -2, -3, -4, None]),
        "exact_dedup": Counter([3, -6, None]),
        "near_dedup": Counter([6]),
        "decontamination": Counter([7]),
    }
    encoded = rows(corpus_pipeline.STAGES[-1][1](spark, docs, corpus))
    assert Counter(r["doc_id"] for r in encoded) == Counter(
        [0, 4, 5, 8, -5, -6, -6, -7, None]
    )
    assert all(r["round_trip"] and r["n_tokens"] > 0 for r in encoded)


def test_downstream_stages_handle_edge_cases_in_isolation(spark, corpus):
    docs = make_documents(spark, make_edge_case_rows())
    row_counts = [
        stage(spark, docs, corpus).count() for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert row_counts == [8, 11, 12, 12]


def test_pipeline_handles_empty_corpus(spark, corpus, tmp_path):
    for table in ("documents.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{corpus}/{table}").limit(0).write.parquet(
            f"{tmp_path}/{table}"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
    assert result.collect() == []
