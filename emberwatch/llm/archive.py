"""A content-addressed archive of WARC records.

A record consists of header bytes, a payload and a fixed trailer, stored in two Parquet tables::

    <archive>/payloads   address (the SHA-256 of the payload), payload: one row per unique payload
    <archive>/headers    header (exact bytes), address, has_payload: one row per record

A revisit record references a payload by address but does not contain it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.llm.grouping import split_by_bloom_filter, salted_join

TRAILER = b"\r\n\r\n"

_HEADERS_SCHEMA = "header binary, address binary, has_payload boolean, entry long"
_PAYLOADS_SCHEMA = "address binary, payload binary"


class ArchiveError(ValueError):
    """Raised when an archive or WARC file fails an integrity check."""


def address_of(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def write_archive(headers_df: DataFrame, payloads_df: DataFrame, path: str) -> None:
    """Write records to a new directory, given their header rows and one ``payload`` row for each.

    Only payloads with duplicate addresses are shuffled, after map-side deduplication.
    Duplicates are compared byte by byte, so a hash collision raises ``ArchiveError``.
    """
    spark = headers_df.sparkSession
    entry_id = F.monotonically_increasing_id().alias("entry")
    _write_parquet(
        headers_df.select("header", "address", "has_payload", entry_id),
        f"{path}/headers",
    )

    hashed_df = payloads_df.select(
        address_of(F.col("payload")).alias("address"), "payload"
    )
    candidates_df, unique_df = split_by_bloom_filter(
        hashed_df, _find_duplicate_addresses(_read_headers(spark, path)), ["address"]
    )
    _write_parquet(candidates_df.distinct().union(unique_df), f"{path}/payloads")
    if not _find_duplicate_addresses(_read_payloads(spark, path)).isEmpty():
        raise ArchiveError(f"different payloads share an address in {path}")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct each record's ``header``, full ``payload`` and exact ``record`` bytes.

    Each payload is verified against its address; a missing or corrupt payload fails the job.
    """
    joined_df = salted_join(
        _read_headers(spark, path),
        _read_payloads(spark, path),
        "address",
        spread_by=["entry"],
        how="left",
    )
    error_message = F.concat(F.lit("missing or damaged payload "), F.hex("address"))
    hash_matches = address_of(F.col("payload")) == F.col("address")
    payload = F.when(hash_matches, F.col("payload")).otherwise(
        F.raise_error(error_message)
    )
    record_body = F.when(F.col("has_payload"), F.col("payload")).otherwise(F.lit(b""))
    record = F.concat("header", record_body, F.lit(TRAILER))
    return joined_df.withColumn("payload", payload).select(
        "header", "payload", record.alias("record")
    )


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/headers")


def _read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")


def _find_duplicate_addresses(rows: DataFrame) -> DataFrame:
    return rows.groupBy("address").count().filter("count > 1")


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path, compression="zstd")
