import base64
import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from emberwatch.llm import archive, grouping, jobs, warc
from emberwatch.operators.frames import create_small_dataframe
from tests.llm.support import CONFLICTING_COLUMNS, read_table_rows
from tests.support import rows, tuples

# Synthetic pages. One URL attempts header injection, and one payload mimics a WARC record.
PAGES = [
    (5, "http://example.com/a", "<p>é</p>"),
    (3, "http://example.com/b\r\nWARC-Type: forged", "<p>é</p>"),
    (None, "http://example.com/c", "<p>é</p>"),
    (7, None, None),
    (8, "", ""),
    (9, "http://example.com/long", "\r\n\r\nWARC/1.1\r\n\0" * 50_000),
    (10, "http://example.com/twice", "twice"),
    (10, "http://example.com/twice", "twice"),
    *((page_id, "http://example.com/hot", "hot") for page_id in range(100, 140)),
]


def make_page_table(spark, pages=PAGES):
    pages_df = create_small_dataframe(
        spark, pages, "page_id long, url string, html string"
    ).repartition(3)
    return pages_df.select(
        "*",
        *(F.lit(0).alias(name) for name in (*CONFLICTING_COLUMNS, "payload", "size")),
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("warc") / "archive")
    warc.archive_pages(make_page_table(spark), path, datetime(2025, 1, 2, tzinfo=UTC))
    return path


def test_first_page_per_payload_is_response_and_duplicates_are_revisits(
    spark, archived, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_SALT", 4)
    actual = tuples(
        warc.read_pages(spark, archived).select("page_id", "record_type", "refers_to")
    )
    assert Counter(actual) == Counter(
        [(page_id, "response", None) for page_id in (3, 7, 9, 10, 100)]
        + [
            (page_id, "revisit", original_id)
            for page_id, original_id in [(5, 3), (None, 3), (8, 7), (10, 10)]
        ]
        + [(page_id, "revisit", 100) for page_id in range(101, 140)]
    )
    assert spark.read.parquet(f"{archived}/payloads").count() == 5


def test_records_are_well_formed_and_preserve_payloads(spark, archived):
    actual = rows(warc.read_pages(spark, archived))
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    assert Counter((r["page_id"], r["payload"]) for r in actual) == expected
    headers = {}
    for r in actual:
        header, _, rest = r["record"].partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest(r['payload'])}"
        assert rest[int(fields["Content-Length"]) :] == archive.TRAILER
        body = rest[:-4].partition(b"\r\n\r\n")[2]
        assert body == (r["payload"] if fields["WARC-Type"] == "response" else b"")
        headers[fields["WARC-Record-ID"]] = fields
    assert len(headers) == len(PAGES)
    for fields in headers.values():
        if fields["WARC-Type"] == "revisit":
            response = headers[fields["WARC-Refers-To"]]
            assert response["WARC-Type"] == "response"
            assert response["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]


def test_files_round_trip_byte_for_byte(spark, archived, tmp_path):
    warc.export_warc_files(spark, archived, str(tmp_path / "files"))
    # A synthetic third-party record with different header formatting and a binary payload.
    external_record = b"WARC/1.0\r\nwarc-type:resource\r\ncontent-length:  3\r\n\r\n\xff\xfe\0\r\n\r\n"
    (tmp_path / "files" / "plain.warc").write_bytes(external_record * 2)
    warc.archive_warc_files(spark, str(tmp_path / "files"), str(tmp_path / "again"))

    def collect_records(path: str) -> Counter:
        return Counter(r["record"] for r in rows(archive.read_records(spark, path)))

    assert collect_records(str(tmp_path / "again")) == collect_records(
        archived
    ) + Counter([external_record] * 2)
    warc.export_warc_files(spark, str(tmp_path / "again"), str(tmp_path / "out"))
    exported_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    )
    assert exported_bytes.count(external_record) == 2


def test_payloads_below_min_revisit_bytes_are_written_as_responses(spark, tmp_path):
    warc.archive_pages(make_page_table(spark), str(tmp_path / "a"), min_revisit_bytes=4)
    revisits_df = warc.read_pages(spark, str(tmp_path / "a")).filter(
        "record_type = 'revisit'"
    )
    assert {row.page_id for row in revisits_df.collect()} == {5, None, 10}


def test_detects_corrupt_payloads_and_truncated_files(spark, archived, tmp_path):
    # The payloads and the file below are corrupted on purpose.
    spark.read.parquet(f"{archived}/headers").write.parquet(f"{tmp_path}/a/headers")
    payloads_df = spark.read.parquet(f"{archived}/payloads")
    payloads_df.withColumn("payload", F.lit(b"x")).write.parquet(
        f"{tmp_path}/a/payloads"
    )
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_records(spark, f"{tmp_path}/a").collect()

    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(Exception, match="stated length"):
        warc.archive_warc_files(spark, f"{tmp_path}/cut.warc", f"{tmp_path}/b")


def test_rejects_payload_hash_collisions(spark, tmp_path, monkeypatch):
    for module in (archive, warc):
        monkeypatch.setattr(
            module, "address_of", lambda payload: F.substring(payload, 1, 1)
        )
    with pytest.raises(archive.ArchiveError, match="share an address"):
        warc.archive_pages(
            make_page_table(spark, [(1, "u", "ab"), (2, "u", "ac")]), f"{tmp_path}/a"
        )


def test_empty_table(spark, tmp_path):
    warc.archive_pages(make_page_table(spark, []), str(tmp_path / "a"))
    assert warc.read_pages(spark, str(tmp_path / "a")).collect() == []


def test_report_lists_every_page(spark, small_data):
    payloads = {
        p["page_id"]: (p["html"] or "").encode()
        for p in read_table_rows(small_data, "pages")
    }
    report = rows(jobs.archive_pages(spark, small_data))
    assert {
        r["page_id"]: (r["payload_bytes"], r["payload_digest"]) for r in report
    } == {
        page_id: (len(payload), digest(payload))
        for page_id, payload in payloads.items()
    }
