"""Build WARC 1.1 records from web pages, and import and export WARC files."""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import islice
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.llm.archive import (
    TRAILER,
    ArchiveError,
    address_of,
    read_records,
    write_archive,
)
from emberwatch.llm.batches import Batches, rows_to_columns, map_batches
from emberwatch.llm.grouping import with_group_aggregates
from emberwatch.sources.scratch import materialize

RECORDS_PER_FILE = 50_000

# Standard WARC profile for a revisit record whose payload matches the record it refers to.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Spark's base-32 digits and the RFC 4648 base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_RECORDS_PER_BATCH = 256


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per page to a new archive, timestamped ``captured_at`` (default: now).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes the response record and the rest become revisit records. Null IDs sort last, and
    ties or duplicate rows still produce a single response. Null HTML becomes an empty payload, and
    long HTML is never truncated. A null or empty URL becomes ``about:blank``, and line breaks in
    URLs are percent-encoded. Other columns are ignored. Empty input produces an empty archive.
    """
    payload = F.coalesce(html_column, F.lit("")).cast("binary")
    captures = materialize(
        pages.select(
            F.col(id_column).alias("page"),
            _target_uri(F.col(url_column)).alias("uri"),
            address_of(payload).alias("address"),
            F.unhex(F.sha1(payload)).alias("sha1"),
            F.length(payload).alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    first_capture = F.min(
        F.struct(F.col("page").isNull().alias("unnamed"), "page", "row")
    )
    rows = with_group_aggregates(
        captures, ["address"], {"first": first_capture}, spread_by=["row"]
    )
    is_response = (F.col("row") == F.col("first.row")) | (
        F.col("size") < min_revisit_bytes
    )
    headers = rows.withColumn("has_payload", is_response).withColumn(
        "header", _page_header(captured_at or datetime.now(UTC))
    )
    write_archive(headers, pages.select(payload.alias("payload")), path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's records and parse the page metadata from their headers."""
    return read_records(spark, path).select(
        _extract_header_field("Page-ID").cast("long").alias("page_id"),
        _extract_header_field("WARC-Target-URI").alias("url"),
        _extract_header_field("WARC-Type").alias("record_type"),
        _extract_header_field("Refers-To-Page-ID").cast("long").alias("refers_to"),
        _extract_header_field("WARC-Payload-Digest").alias("stated_digest"),
        "payload",
        "record",
    )


def archive_warc_files(spark: SparkSession, files: str, path: str) -> None:
    """Ingest plain or gzipped WARC files into a new archive, preserving each record exactly.

    Each task holds one raw file in memory at a time. A malformed or truncated record fails the job.
    """
    contents = spark.read.format("binaryFile").load(files).select("content")
    records = materialize(
        map_batches(contents, _split_files, "header binary, payload binary")
    )
    headers = records.withColumns(
        {"address": address_of(F.col("payload")), "has_payload": F.lit(True)}
    )
    write_archive(headers, records, path)


def export_warc_files(
    spark: SparkSession,
    path: str,
    target: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Export an archive to a new directory as gzipped WARC files. Record order is not guaranteed."""
    body = F.substring("record", 1, F.length("record") - len(TRAILER))
    # The text writer passes bytes through unchanged and restores the trailer as its line separator.
    writer = read_records(spark, path).select(body.cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        target, "gzip", TRAILER.decode()
    )


def base32_sha1(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to uppercase base32, eight characters per ten hex digits."""
    groups = [
        F.conv(F.substring(hex_digest, start, 10), 16, 32) for start in range(1, 40, 10)
    ]
    return F.translate(
        F.concat(*(F.lpad(group, 8, "0") for group in groups)),
        _BASE32HEX_ALPHABET,
        _BASE32_ALPHABET,
    )


def _page_header(captured_at: datetime) -> Column:
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    is_revisit = ~F.col("has_payload")

    def build_record_id(row_id_column: str) -> Column:
        digest = F.md5(
            F.concat_ws(" ", F.lit(warc_date), F.hex("address"), row_id_column)
        )
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    http_header = _header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    warc_header = _header_block(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": build_record_id("row"),
            "WARC-Date": F.lit(warc_date),
            "WARC-Target-URI": F.col("uri"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.hex("sha1"))),
            "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, build_record_id("first.row")),
            "Page-ID": F.col("page"),
            "Refers-To-Page-ID": F.when(is_revisit, F.col("first.page")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header)
            + F.when(is_revisit, 0).otherwise(F.col("size")),
        },
    )
    return F.concat(warc_header, http_header).cast("binary")


def _header_block(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header with one line per non-null field, terminated by a blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _target_uri(url: Column) -> Column:
    uri = F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))
    return F.replace(
        F.replace(uri, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _extract_header_field(name: str) -> Column:
    """Extract a WARC field from the ``header`` column, or null if the field is absent."""
    warc_header = F.substring_index(F.col("header").cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(warc_header, rf"\r\n(?i:{name}):[ \t]*([^\r]*)", 1), F.lit("")
    )


def _split_files(batches: Batches) -> Iterator[list]:
    for batch in batches:
        for content in batch["content"]:
            data = content.as_py()
            stream = io.BytesIO(data)
            records = _split_records(
                gzip.open(stream) if data.startswith(_GZIP_MAGIC) else stream
            )
            while columns := rows_to_columns(islice(records, _RECORDS_PER_BATCH)):
                yield columns


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and payload. Any HTTP header is appended to the WARC header."""
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ArchiveError(f"not the start of a WARC record: {header[:80]!r}")
        while not header.endswith(b"\r\n\r\n") and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else None
        if block is None or stream.read(len(TRAILER)) != TRAILER:
            raise ArchiveError(
                f"a WARC record does not have its stated length: {header[:200]!r}"
            )
        if _HTTP_CONTENT_TYPE.search(header):
            http_header, blank_line, block = block.partition(b"\r\n\r\n")
            header += http_header + blank_line
        yield header, block
