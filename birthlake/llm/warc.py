"""Write WARC archives, make whole-file gzip archives splittable, and read records through an index.

An archive stored as one gzip stream can only be read sequentially, by a single task. `normalize` decompresses it once
and rewrites each record as a separate gzip member, with an offset index alongside. Any subset of records can then be
read in parallel. Tasks access the files through PyArrow, so the files must be on shared storage.
"""

import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from birthlake.llm.arrays import iter_chunk_slices
from birthlake.llm.warc_records import (
    MalformedRecordError,
    format_record,
    open_file,
    publish_file,
    split_header_and_body,
    stream_records,
)
from birthlake.operators.lookup import Lookup
from birthlake.storage import make_folder, materialize, materialized, qualify_path

INDEX_SUFFIX = ".idx"

_GZIP_WBITS = 31
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Size of the archive split that a task reads sequentially, and target size of each output batch.
_SPLIT_BYTES = 4 << 20
_BATCH_BYTES = 8 << 20

_WRITE_RESULT_SCHEMA = "path string, records long"
_NORMALIZE_RESULT_SCHEMA = "source string, path string, records long, error string"
_INDEX_SCHEMA = "filename string, offset long, length long, record_type string, record_id string, url string"
_RECORD_SCHEMA = "path string, offset long, fields map<string, string>, http_fields map<string, string>, payload binary"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, following the WARC convention."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `write_archives`, or return null if there is none."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+):", 1).try_cast("long")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    gzip_level: int = 1,
) -> DataFrame:
    """Write `(page_id, url, html)` rows as whole-file gzip archives and return a `(path, records)` manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id gets a response
    record and the others get revisit records referring to it. Use only the files in the manifest, since a lost task
    may leave orphan files.

    Null html becomes an empty payload, a null URL is omitted, and control characters and spaces in URLs are escaped.
    Revisits never refer to a page with a null id. Duplicate rows each get a record, other columns are ignored, and
    empty input produces no archive.
    """
    output_dir, date = (
        qualify_path(pages.sparkSession, output_dir),
        f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = pages.select(
        "page_id", F.make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    payloads = payloads.withColumn("digest", payload_digest(F.col("payload")))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_chunks = (
            batch[chunk].to_pylist()
            for batch in batches
            for chunk in iter_chunk_slices(batch["payload"])
        )
        records = (
            _format_page_record(date=date, **row)
            for row in chain.from_iterable(row_chunks)
        )
        for first_record in records:
            path = f"{output_dir}/pages-{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            with publish_file(path) as file, gzip.GzipFile(
                "", "wb", gzip_level, file, mtime=0
            ) as stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    record_count += 1
                    if stream.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path], "records": [record_count]})

    candidates = payloads.where(F.length("payload") >= min_revisit_bytes)
    originals = candidates.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    with materialized(
        originals.where("copies > 1").drop("copies")
    ) as duplicate_digests:
        with_originals = Lookup.measured(duplicate_digests, "digest").attach(
            payloads, "digest", original="original"
        )
        return materialize(
            with_originals.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
        )


def normalize(archives: DataFrame, output_dir: str, gzip_level: int = 1) -> DataFrame:
    """Rewrite each archive in the `path` column to `output_dir`, with one gzip member per record and a sidecar index.

    Returns `(source, path, records, error)`. For a corrupt archive, records before the corruption are kept and `error`
    is set. Null paths are ignored and duplicate paths are processed once. Reruns write identical files.
    """
    spark = archives.sparkSession
    output_dir = qualify_path(spark, output_dir)
    make_folder(spark, output_dir)
    sources = archives.select("path").dropna().distinct()
    arrow_schema = to_arrow_schema(StructType.fromDDL(_NORMALIZE_RESULT_SCHEMA))

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _normalize_archive(source, output_dir, gzip_level)
                for source in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return materialize(
        sources.repartitionByRange(max(1, sources.count()), "path").mapInArrow(
            normalize_partition, _NORMALIZE_RESULT_SCHEMA
        )
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the indexes of normalized archives as `path`, `offset`, `length`, `record_type`, `record_id` and `url`."""
    entries = spark.read.json(
        archive_dir, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return entries.withColumn(
        "path", F.concat(F.lit(f"{qualify_path(spark, archive_dir)}/"), "filename")
    ).drop("filename")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records for the given index rows as `path`, `offset`, `fields`, `http_fields` and `payload`.

    Field names are lowercased. The payload is the content block without any HTTP header, and is not decoded.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for path, entries in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("path"),
        ):
            with open_file(path) as archive:
                for entry in entries:
                    record = zlib.decompress(
                        archive.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                    )
                    records.append(entry | _parse_record(record))
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    split_id = F.floor(F.col("offset") / _SPLIT_BYTES)
    # Index rows are much smaller than the records they point to, so base the partition count on archive splits.
    num_splits = index.select("path", split_id).distinct().count()
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    partitioned = index.select("path", "offset", "length").repartition(
        max(2 * parallelism, num_splits // 32), "path", split_id
    )
    return partitioned.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _format_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
    date: str,
) -> bytes:
    is_revisit = original not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub("[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<urn:page:{original}:{digest}>" if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _normalize_archive(source: str, output_dir: str, gzip_level: int) -> dict:
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    filename = (
        f"{stem.lstrip('._')}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    )
    path = f"{output_dir}/{filename}"
    record_count = 0
    error = None
    # Publish the archive before its index, so the index never points to a missing file.
    with open_file(source) as file, publish_file(
        path + INDEX_SUFFIX
    ) as index, publish_file(path) as archive:
        try:
            for fields, chunks in stream_records(
                gzip.GzipFile(fileobj=file, mode="rb")
            ):
                compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
                member = b"".join(
                    [*map(compressor.compress, chunks), compressor.flush()]
                )
                entry = {
                    "filename": filename,
                    "offset": archive.tell(),
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                record_count += 1
        except (MalformedRecordError, gzip.BadGzipFile, zlib.error, EOFError) as exc:
            error = str(exc)
    return {"source": source, "path": path, "records": record_count, "error": error}


def _parse_record(record: bytes) -> dict:
    fields, body = split_header_and_body(record)
    block = body[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_fields, payload = split_header_and_body(block) if is_http else ({}, block)
    return {"fields": fields, "http_fields": http_fields, "payload": payload}
