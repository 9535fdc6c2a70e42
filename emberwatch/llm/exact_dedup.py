"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Only built-in functions are used. A text with a unique length, or a unique length and prefix, is
resolved map-side and needs neither a full hash nor a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.corpus import KEYS, Corpus
from emberwatch.llm.grouping import split_by_bloom_filter, with_group_aggregates
from emberwatch.sources.scratch import materialize

PREFIX_BYTES = 256


def find_exact_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (text SHA-256).

    Among identical texts, the row with the largest id is kept. Text is never materialized or
    shuffled, and texts that the prefilter proves unique are hashed only if ``digest`` is selected.

    Null text is treated as empty, and long texts are compared in full. Null ids rank last. Every
    row counts toward ``group_size`` and exactly one row per group is kept, even with duplicate
    rows or tied ids. Other columns are ignored, and empty input returns no rows.
    """
    candidates_df, unique_df = _split_duplicate_candidates(
        Corpus(docs, id_column, text_column), prefix_bytes
    )
    hashed_df = materialize(candidates_df.select("doc", "digest", "row"))
    aggregates = {"winner": _canonical_row(), "group_size": F.count("*")}
    grouped_df = with_group_aggregates(
        hashed_df, ["digest"], aggregates, spread_by=["row"]
    ).selectExpr(
        "doc",
        "winner.doc AS keep_id",
        "group_size",
        "row = winner.row AS kept",
        "digest",
    )
    singletons_df = unique_df.selectExpr(
        "doc", "doc AS keep_id", "1L AS group_size", "true AS kept", "digest"
    )
    return grouped_df.union(singletons_df).withColumnRenamed("doc", id_column)


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicate_groups`` keeps, with their columns unchanged.

    A Bloom filter prunes discarded duplicates before any text is shuffled.
    """
    corpus = Corpus(docs, id_column, text_column)
    candidates_df, unique_df = _split_duplicate_candidates(corpus, prefix_bytes)
    hashed_df = materialize(candidates_df)
    canonical_df = materialize(
        hashed_df.groupBy("digest")
        .agg(_canonical_row().alias("best"))
        .select("best.row")
    )
    prefiltered_df, _ = split_by_bloom_filter(hashed_df, canonical_df, ["row"])
    return corpus.restore(prefiltered_df.join(canonical_df, "row", "semi")).union(
        corpus.restore(unique_df)
    )


def _split_duplicate_candidates(
    corpus: Corpus, prefix_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicate candidates and unique rows.

    Each candidate gets a ``row`` id, which is stable only once materialized.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    rows = corpus.rows.drop(*KEYS).withColumns(
        {
            "length": F.length(text_bytes),
            "prefix": F.xxhash64(F.substring(text_bytes, 1, prefix_bytes)),
        }
    )
    candidates_df, unique_df = (
        df.withColumn("digest", F.unhex(F.sha2(text_bytes, 256)))
        for df in split_by_bloom_filter(
            rows, _find_candidate_groups(rows), ["length", "prefix"]
        )
    )
    return candidates_df.withColumn("row", F.monotonically_increasing_id()), unique_df


def _find_candidate_groups(rows: DataFrame) -> DataFrame:
    """Return the (length, prefix) keys shared by multiple rows, filtering by length first."""
    keys_df = materialize(rows.select("length", "prefix"))
    shared_lengths_df = keys_df.groupBy("length").count().filter("count > 1")
    same_length_df, _ = split_by_bloom_filter(keys_df, shared_lengths_df, ["length"])
    shared_prefixes_df = (
        same_length_df.groupBy("length", "prefix").count().filter("count > 1")
    )
    return materialize(shared_prefixes_df.drop("count"))


def _canonical_row() -> Column:
    return F.max(F.struct("doc", "row"))
