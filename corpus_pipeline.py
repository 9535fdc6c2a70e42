"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Every stage takes the SparkSession, the previous stage's output, and the data directory.
All but the last preserve the input columns, including extra ones. Each stage processes texts in
full, allows nulls in other columns, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from emberwatch.llm import jobs
from emberwatch.llm.decontamination import drop_contaminated
from emberwatch.llm.exact_dedup import drop_exact_duplicates
from emberwatch.llm.language_id import fit_profiles, filter_by_language
from emberwatch.llm.near_dedup import drop_near_duplicates
from emberwatch.session import start_session
from emberwatch.sources.scratch import scratch_scope
from emberwatch.sources.store import Workspace

# Unrelated profiles have a cosine similarity of about 0.02; this is well above that noise floor.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop texts that match no profile.

    Texts that are null, empty or have no letters are dropped. Unlabelled and duplicate rows are
    scored like any other. If no document has a label, there are no profiles and all rows are
    dropped. Every document is scored, but ``fit_profiles`` caps the training sample per language.
    """
    return filter_by_language(docs, fit_profiles(docs), MIN_LANGUAGE_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id even on ties. Null equals empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster linked by a 5-word shingle similarity of at least 0.8.

    Null texts, texts without words, and all rows that share a cluster's smallest id are kept.
    """
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a match for a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids, validated by a decoding round trip. Null texts get null ids."""
    return jobs.tokenize_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet for the next.

    Results are kept in the output directory under the stage names. A stage's scratch tables are
    deleted as soon as its result is written.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope():
            docs = workspace.replace(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    args = parser.parse_args()
    spark = start_session()
    run(spark, args.data_dir, args.output_dir)
    workspace = Workspace(spark, args.output_dir)
    for name, _ in STAGES:
        print(
            f"{name}: {workspace.read(name).count()} documents in {workspace.path(name)}"
        )


if __name__ == "__main__":
    main()
