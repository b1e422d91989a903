"""Read and write WARC archives using a table of payload chunks.

Payloads are streamed as ``record_id, chunk_no, chunk`` rows, so Python never buffers a whole record.
On read, each chunk includes the payload's running length and SHA-256, so a record's last chunk
describes the full payload and no reassembly is needed.

Tasks open archives directly through Arrow file systems, so the folder must be accessible from
every executor.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from basketloom.llm import warc_format
from basketloom.llm.batches import BLOCK_BYTES, repartition_if_small
from basketloom.operators.joins import join_lookup
from basketloom.operators.partitioning import MEGABYTE, task_count
from basketloom.sources import files
from basketloom.sources.scratch import materialize, write_and_read

CHUNK_BYTES = 64 << 10
MIN_REVISIT_BYTES = 100
MANIFEST = "manifest"
MANIFEST_SCHEMA = pa.schema(
    {"archive": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "page_id": pa.string(),
        "refers_to_record": pa.string(),
        "declared_digest": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "chunk": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)
HEADER_BYTES_PER_ROW = 512


def plan_records(
    pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one WARC record per ``page_id, url, html`` row; other columns are ignored.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` becomes
    the response, and the rest become revisits that reference it and store no payload. Only digests are aggregated.

    A null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``about:blank``. Null ids
    are ordered last, and ties are broken by record id. The record id is a hash of all three columns, so
    duplicate rows produce identical records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    digest = col("payload_digest")
    target_uri = coalesce(nullif("url", lit("")), lit("about:blank"))
    records = (
        repartition_if_small(
            pages.select(
                col("page_id").cast("long"),
                target_uri.alias("target_uri"),
                payload.alias("payload"),
            )
        )
        .withColumn("payload_bytes", octet_length("payload").cast("long"))
        .withColumn("payload_digest", sha2("payload", 256))
        .withColumn(
            "record_id", _uuid_urn(concat_ws(" ", "page_id", digest, "target_uri"))
        )
    )
    first_record_id = F.min(struct(col("page_id").isNull(), "page_id", "record_id"))[
        "record_id"
    ]
    originals = (
        records.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy(digest)
        .agg(first_record_id.alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    originals = materialize(originals.coalesce(task_count(pages)), "originals")
    refers_to = nullif("original", "record_id")
    return join_lookup(
        records, originals, "payload_digest", "left", frequency="copies"
    ).select(
        "record_id",
        when(refers_to.isNull(), "response").otherwise("revisit").alias("record_type"),
        "page_id",
        "target_uri",
        refers_to.alias("refers_to_record"),
        "payload_bytes",
        digest,
        when(refers_to.isNull(), col("payload")).otherwise(lit(b"")).alias("payload"),
    )


def write_archives(
    records: DataFrame,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = 256 * MEGABYTE,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Write the records from :func:`plan_records` as ``.warc.gz`` files and return their manifest.

    The manifest (``archive, records, bytes``) is a Parquet table in ``folder``, committed by Spark. Each
    task attempt writes its own files and only those from committed attempts are listed, so failed or
    retried tasks cannot lose or duplicate records. The write fails if the folder already has a
    manifest. Empty input produces an empty manifest.
    """
    folder = files.qualify_path(records.sparkSession, folder)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    num_chunks = greatest(ceil(octet_length("payload") / chunk_bytes), lit(1)).cast(
        "int"
    )
    exploded = records.select(
        "*",
        num_chunks.alias("chunks"),
        explode(sequence(lit(0), num_chunks - 1)).alias("chunk_no"),
    )
    chunks = exploded.withColumn(
        "chunk", substring("payload", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    )
    write_partition = partial(
        _write_files,
        folder=folder,
        file_bytes=file_bytes,
        date=date,
        level=compression_level,
    )
    manifest = chunks.drop("payload").mapInArrow(
        write_partition, from_arrow_schema(MANIFEST_SCHEMA)
    )
    return write_and_read(manifest, posixpath.join(folder, MANIFEST))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``archive`` paths in a folder's manifest, or all its WARC files if it has no manifest."""
    manifest_path = posixpath.join(folder, MANIFEST)
    if files.exists(spark, manifest_path):
        return spark.read.parquet(manifest_path).select("archive")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select(col("path").alias("archive"))


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all records in the ``archive`` files into a chunk table (see ``CHUNK_SCHEMA``), one task per file.

    An empty payload yields one empty chunk. A corrupt archive fails the job with an error naming the file.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["archive"].to_pylist())
        return _iter_record_batches(
            row for uri in uris for row in warc_format.read_archive(uri, chunk_bytes)
        )

    partitioned_archives = archives.select("archive").repartitionByRange(
        max(1, archives.count()), "archive"
    )
    chunks = partitioned_archives.mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )
    return chunks.withColumn("page_id", col("page_id").try_cast("long"))


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record in a chunk table, with the size and SHA-256 of its full payload.

    Revisits take both values from the referenced record, whose ``page_id`` is returned as ``refers_to``;
    all three are null if that record is missing from the input. ``digest_matches`` compares the digest
    with the one declared in the header, and is null unless the latter is a hex-encoded SHA-256.
    """
    last_chunks = chunks.filter("is_last").drop("chunk", "chunk_no", "is_last")
    records = materialize(last_chunks, "records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload = struct(
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
        col("page_id").alias("refers_to"),
    )
    payload_records = records.filter(~is_revisit).withColumn("payload", payload)
    revisits = records.filter(is_revisit)
    originals = payload_records.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min("payload").alias("payload")
    )
    referenced = originals.join(
        revisits.groupBy("refers_to_record").count(), "refers_to_record"
    )
    referenced = materialize(referenced.coalesce(task_count(records)), "revisited")
    resolved_revisits = join_lookup(
        revisits, referenced, "refers_to_record", "left", frequency="count"
    ).drop("count")

    non_revisits = payload_records.withColumn(
        "payload", col("payload").withField("refers_to", lit(None).cast("long"))
    )
    declared_digest = nullif(
        regexp_extract(lower("declared_digest"), "^sha-?256:([0-9a-f]{64})$", 1),
        lit(""),
    )
    digest_matches = (declared_digest == col("payload.payload_digest")).alias(
        "digest_matches"
    )
    return non_revisits.unionByName(resolved_revisits).select(
        "page_id",
        "record_id",
        "record_type",
        "target_uri",
        "payload.*",
        digest_matches,
        "archive",
    )


def _uuid_urn(name: Column) -> Column:
    """Return a name-based (version 3) UUID URN in WARC record id format."""
    return regexp_replace(
        md5(name), "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    file_bytes: int,
    date: str,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Stream chunk rows into files of about ``file_bytes``. Each record's chunks must be contiguous and in order."""
    rows = (
        row
        for batch in batches
        for offset in range(0, len(batch), 64)
        for row in batch.slice(offset, 64).to_pylist()
    )
    file_system, path = warc_format.resolve_uri(folder)
    for first_row in rows:
        file_name = f"pages-{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{file_name}.open", compression=None, buffer_size=MEGABYTE
        ) as out:
            for record in chain([first_row], rows):
                record_rows = chain([record], islice(rows, record["chunks"] - 1))
                warc_format.write_record(
                    out, record, (row["chunk"] for row in record_rows), date, level
                )
                record_count += 1
                if (bytes_written := out.tell()) >= file_bytes:
                    break
        file_system.move(f"{path}/{file_name}.open", f"{path}/{file_name}")
        yield pa.record_batch(
            [[posixpath.join(folder, file_name)], [record_count], [bytes_written]],
            schema=MANIFEST_SCHEMA,
        )


def _iter_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row["chunk"]) + HEADER_BYTES_PER_ROW
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, CHUNK_SCHEMA)
            buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, CHUNK_SCHEMA)
