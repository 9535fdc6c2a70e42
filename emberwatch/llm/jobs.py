"""Report jobs that apply each corpus operator to the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from emberwatch.llm import language_id, sentence_pieces, warc
from emberwatch.llm.decontamination import mark_contaminated
from emberwatch.llm.exact_dedup import find_exact_duplicate_groups
from emberwatch.llm.near_dedup import near_duplicate_components
from emberwatch.llm.sentence_spans import remove_repeated_spans
from emberwatch.llm.sharding import assign_shards
from emberwatch.llm.suffix_dedup import remove_repeated_substrings
from emberwatch.llm.token_counts import DIMENSIONS, Tokenizer, TokenRollup, count_tokens
from emberwatch.llm.vocabularies import vocabulary_path
from emberwatch.sources.inputs import files_fingerprint
from emberwatch.sources.store import Workspace

PIECE_MODEL_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each page as a WARC record, then read the archive back and return record metadata."""
    pages_df = read_table(spark, data_dir, "pages")
    workspace = Workspace(spark, output_dir)
    workspace.commit(
        "page_archive", lambda folder: warc.archive_pages(pages_df, folder.path)
    )
    return warc.read_pages(spark, workspace.path("page_archive")).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.sha1("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
        F.length("record").cast("long").alias("record_bytes"),
    )


def cut_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence spans from each document and report removal metrics."""
    deduped_df = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", *_removal_metrics(), "kept_text")


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to its text."""
    return tokenize_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``; null text has 0 tokens."""
    encoded_df = sentence_pieces.encode(
        docs, vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir), verify=True
    )
    n_tokens = F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long")
    return encoded_df.select(
        "doc_id", "token_ids", n_tokens.alias("n_tokens"), "round_trip"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = 16, seed: int = 42
) -> DataFrame:
    """Build a manifest of shuffled shards with equal row counts, with a size and checksum per text.

    Shards are balanced by row count, so adding one would move most rows: ``grown_shard`` is null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), shards, seed).select(
        "doc_id",
        (F.length(_to_binary("text")).cast("long") + 1).alias("size"),
        F.crc32(_to_binary("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document by exact or fuzzy matching."""
    docs, benchmark_df = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return mark_contaminated(docs, benchmark_df).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.col("matches.item_id").alias("item_ids"),
        F.array_min("matches.distance").alias("min_distance"),
    )


def cut_repeated_substrings(
    spark: SparkSession, data_dir: str, length: int = 400
) -> DataFrame:
    """Remove long repeated substrings from each document and report removal metrics and a digest.

    The digest covers the remaining bytes. In ``kept_text``, a split character appears as U+FFFD.
    """
    deduped_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length
    )
    digest = F.sha2(_to_binary("kept_bytes"), 256)
    return deduped_df.select(
        "doc_id", *_removal_metrics(), digest.alias("kept_sha256"), "kept_text"
    )


def update_token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Incrementally update and return the token totals of all inputs counted into ``output_dir``.

    A data directory is identified by its path as given. A new directory adds its documents, one
    whose files or vocabulary have changed replaces its earlier counts, and an unchanged one is
    skipped.
    """
    tokenizer = Tokenizer.from_rank_file(vocabulary_path(RANK_FILE, tokenizer_dir))
    path = f"{data_dir.rstrip('/')}/documents.parquet"
    input_fingerprint = f"{files_fingerprint(spark, path)} {tokenizer.version}"
    workspace = Workspace(
        spark, output_dir, tag=xxh3_64_hexdigest(input_fingerprint.encode())
    )
    counts_table = f"token_counts/{xxh3_64_hexdigest(path.encode())}"
    rollup = TokenRollup(spark, (workspace.folder / "token_rollup").path)
    # An earlier run may have stopped between writing its counts and committing them.
    rollup.follow(workspace.result(counts_table))
    if not workspace.is_current(counts_table):
        counts_df = count_tokens(spark.read.parquet(path), tokenizer)
        workspace.replace(
            counts_table, counts_df.select("doc_id", *DIMENSIONS, "n_tokens", "n_bytes")
        )
        rollup.follow(workspace.result(counts_table))
    return rollup.totals()


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir, "documents")
    profiles = language_id.fit_profiles(docs.filter(fold != 2))
    return language_id.identify_language(docs, profiles).select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    groups_df = find_exact_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def find_near_copies(
    spark: SparkSession, data_dir: str, similarity: float = 0.85
) -> DataFrame:
    """Map each document to the canonical document of its near-duplicate component."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), similarity
    )


def _to_binary(column: str) -> Column:
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def _removal_metrics() -> list[Column]:
    n_bytes = F.length(_to_binary("text")).cast("long")
    return [
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length(_to_binary("kept_bytes"))).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]
