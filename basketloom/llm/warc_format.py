"""Streaming WARC 1.1 reader and writer. Each task processes one file in chunks."""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
URI_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"
RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 20
GZIP_WINDOW_BITS = 31
# Map Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), re.sub("^/+", "/", location)
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def write_record(
    out: BinaryIO, record: Mapping, chunks: Iterable[bytes], date: str, level: int
) -> None:
    """Append one record as a separate gzip member, raising if the payload does not match the declared digest."""
    is_revisit = record["record_type"] == "revisit"
    http_header = HTTP_HEADER_TEMPLATE.format(record["payload_bytes"])
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["target_uri"], safe=URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{record['payload_digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to_record"],
        "WARC-Truncated": "length" if is_revisit else None,
        PAGE_ID_FIELD: record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(level, zlib.DEFLATED, GZIP_WINDOW_BITS)
    digest = hashlib.sha256()
    out.write(
        compressor.compress(f"WARC/1.1\r\n{warc_header}\r\n{http_header}".encode())
    )
    for chunk in chunks:
        digest.update(chunk)
        out.write(compressor.compress(chunk))
    if not is_revisit and digest.hexdigest() != record["payload_digest"]:
        raise ValueError(
            f"the chunks of {record['record_id']} are incomplete or out of order"
        )
    out.write(compressor.compress(RECORD_END) + compressor.flush())


def read_archive(uri: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows from a plain or gzipped archive, holding at most one chunk in memory."""
    file_system, path = resolve_uri(uri)
    try:
        with io.BufferedReader(file_system.open_input_stream(path), 1 << 16) as stream:
            for chunk in read_records(stream, chunk_bytes):
                yield {"archive": uri, **chunk}
    except (OSError, ValueError) as error:
        raise ValueError(f"cannot read {uri}: {error}") from error


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield one row per chunk of each record's payload (its content block without any HTTP headers)."""
    while version_line := stream.readline(MAX_HEADER_BYTES):
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version_line[:40]!r}")
        fields, _ = _read_fields(stream, MAX_HEADER_BYTES)
        if not fields.get("content-length", "").isdigit():
            raise ValueError("a record has no valid Content-Length")
        remaining_bytes = int(fields["content-length"])
        if fields.get("content-type", "").lower().startswith("application/http"):
            remaining_bytes -= _read_fields(
                stream, min(remaining_bytes, MAX_HEADER_BYTES)
            )[1]
        record = {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
            "page_id": fields.get(PAGE_ID_FIELD.lower()),
            "refers_to_record": fields.get("warc-refers-to"),
            "declared_digest": fields.get("warc-payload-digest"),
        }
        for chunk in _read_payload(stream, remaining_bytes, chunk_bytes):
            yield {**record, **chunk}


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to the next blank line. Return them by lowercase name, with the byte count read."""
    fields, bytes_read, name = {}, 0, ""
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields, bytes_read


def _read_payload(stream: BinaryIO, size: int, chunk_bytes: int) -> Iterator[dict]:
    digest = hashlib.sha256()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(size, start + chunk_bytes)
        chunk = stream.read(end - start)
        if len(chunk) < end - start:
            raise ValueError("the last record is cut off")
        digest.update(chunk)
        yield {
            "chunk_no": chunk_no,
            "is_last": end == size,
            "chunk": chunk,
            "bytes_so_far": end,
            "digest_so_far": digest.hexdigest(),
        }
