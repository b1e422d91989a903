import gzip
import hashlib
import io
import shutil
import tracemalloc
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from basketloom.llm import warc, warc_format
from tests.llm.corpora import EDGE_CASE_TEXTS, SCHEMAS, index_rows_by_key, prose
from tests.support import make_dataframe, collect_sorted_rows

# Synthetic third-party archive with a folded header and a dangling revisit record.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <a>\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <b>\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\n"
    b"Content-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <c>\r\nWARC-Refers-To: <gone>\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n"
)


def pages(spark, htmls):
    return make_dataframe(
        spark,
        [(n, f"http://a.example/{n}", html) for n, html in enumerate(htmls)],
        SCHEMAS["pages"],
    )


def test_chunked_payloads_round_trip_with_running_digests(spark, tmp_path):
    records = warc.plan_records(pages(spark, EDGE_CASE_TEXTS), min_revisit_bytes=10**9)
    manifest = warc.write_archives(
        records, str(tmp_path / "a b%"), chunk_bytes=1001, file_bytes=1
    )
    assert [row.records for row in manifest.collect()] == [1] * len(EDGE_CASE_TEXTS)
    payloads = dict.fromkeys(range(len(EDGE_CASE_TEXTS)), b"")
    for row in (
        warc.read_chunks(manifest, chunk_bytes=2500).orderBy("chunk_no").collect()
    ):
        payloads[row.page_id] += row.chunk
        payload_prefix = payloads[row.page_id]
        assert len(row.chunk) <= 2500
        assert (row.bytes_so_far, row.digest_so_far) == (
            len(payload_prefix),
            hashlib.sha256(payload_prefix).hexdigest(),
        )
        assert row.is_last == (
            payload_prefix == (EDGE_CASE_TEXTS[row.page_id] or "").encode()
        )
    assert list(payloads.values()) == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]


def test_archives_follow_warc_spec_and_revisits_omit_payload(spark, tmp_path):
    html = prose(1).encode()
    captured_at = datetime(2025, 1, 2, tzinfo=timezone.utc)
    warc.write_archives(
        warc.plan_records(pages(spark, [prose(1)] * 2)).coalesce(1),
        str(tmp_path),
        captured_at=captured_at,
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    decompressor = zlib.decompressobj(31)
    response, revisit = sorted(
        [
            decompressor.decompress(archive.read_bytes()),
            gzip.decompress(decompressor.unused_data),
        ]
    )
    for record in (response, revisit):
        header, block = record.split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2025-01-02T00:00:00Z" in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert response.endswith(html + b"\r\n\r\n") and html not in revisit


def test_ignores_orphan_files_from_failed_task_attempts(spark, tmp_path):
    records = warc.plan_records(pages(spark, ["a", "b"]))
    warc.write_archives(records, str(tmp_path))
    shutil.copy(
        next(tmp_path.glob("*.warc.gz")), tmp_path / "pages-of-a-lost-executor.warc.gz"
    )
    assert warc.read_chunks(warc.list_archives(spark, str(tmp_path))).count() == 2
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(records, str(tmp_path))


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(THIRD_PARTY_WARC)
    records = index_rows_by_key(
        warc.describe_records(
            warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
        ),
        "record_id",
    )
    assert {record_id: row["payload_bytes"] for record_id, row in records.items()} == {
        "<a>": 4,
        "<b>": 4,
        "<c>": None,
    }
    assert records["<b>"]["payload_digest"] == hashlib.sha256(b"body").hexdigest()


# These inputs are deliberately corrupted.
@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_WARC[:75],
        THIRD_PARTY_WARC[:30],
        b"<html>",
        THIRD_PARTY_WARC.replace(b": 4", b": -4"),
    ],
)
def test_corrupt_archive_raises(damaged):
    with pytest.raises(ValueError):
        list(warc_format.read_records(io.BytesIO(damaged), 10))


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    chunk = b"0123456789abcdef" * 4096
    num_chunks = 1024
    digest = hashlib.sha256(chunk * num_chunks).hexdigest()
    record = {
        "record_type": "response",
        "record_id": "<a>",
        "target_uri": "a:b",
        "refers_to_record": None,
    }
    record |= {
        "page_id": 1,
        "payload_bytes": len(chunk) * num_chunks,
        "payload_digest": digest,
    }
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as out:
        warc_format.write_record(
            out, record, [chunk] * num_chunks, "2025-01-01T00:00:00Z", 1
        )
    digests = [
        row["digest_so_far"]
        for row in warc_format.read_archive(f"file:{tmp_path}/huge.warc.gz", len(chunk))
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert digests[-1] == digest and peak_bytes < len(chunk) * num_chunks / 20
    with pytest.raises(ValueError, match="incomplete"):
        warc_format.write_record(
            io.BytesIO(), record, [chunk], "2025-01-01T00:00:00Z", 1
        )


def test_handles_edge_case_rows(unbroadcast, tmp_path):
    rows = [(page_id, None, prose(1), "mine", "mine") for page_id in (None, 5, 5, 7, 7)]
    pages_df = make_dataframe(
        unbroadcast, rows, SCHEMAS["pages"] + ", payload string, record_id string"
    )
    records = warc.describe_records(
        warc.read_chunks(
            warc.write_archives(warc.plan_records(pages_df), str(tmp_path))
        )
    )
    expected = [
        (None, "revisit", 5, True),
        *[(5, "response", None, True)] * 2,
        *[(7, "revisit", 5, True)] * 2,
    ]
    assert (
        collect_sorted_rows(
            records.select("page_id", "record_type", "refers_to", "digest_matches")
        )
        == expected
    )
