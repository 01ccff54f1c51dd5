"""Read and write WARC archives as DataFrames with one row per record.

Each row has the ``WARC_HEADER_FIELDS`` columns, ``http_head`` if the content block is an HTTP message,
and the rest of the block as ``payload``. All file I/O goes through Spark, so any storage that Spark
supports works, and failed tasks leave no partial output.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    split,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from sectorwatch.filesystem import HadoopPath
from sectorwatch.llm.expressions import bind_once, null_to_empty
from sectorwatch.llm.shipping import ship_package
from sectorwatch.session import run_concurrently

WARC_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "X-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to_record": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
TARGET_FILE_BYTES = 32 * 1024 * 1024
# Spark limits output files by row count, so records are bundled into rows of a fixed fraction of the file size.
_BUNDLES_PER_FILE = 32
_BATCH_BYTES = 8 * 1024 * 1024
_HEADER_TERMINATOR = b"\r\n\r\n"
_PARSED_SCHEMA = pa.schema(
    dict.fromkeys(WARC_HEADER_FIELDS, pa.string())
    | {"http_head": pa.binary(), "payload": pa.binary()}
)
_PARSED_SCHEMA_DDL = ", ".join(f"{field.name} {field.type}" for field in _PARSED_SCHEMA)


class CorruptArchiveError(ValueError):
    """Raised when a file is not a complete sequence of WARC records."""


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in the conventional WARC format: ``sha1:`` followed by upper-case Base32."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return translate(
            concat(*chunks),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return concat(lit("sha1:"), bind_once(sha1(payload), hex_to_base32))


def record_id(*key_columns: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that record IDs are stable across task retries."""
    digest = md5(to_json(struct(*key_columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_response_records(pages: DataFrame, date: str) -> DataFrame:
    """Build a response record for each row of ``pages`` (``page_id``, ``url``, ``html``), captured at ``date``.

    The payload is the full HTML in UTF-8, or empty if ``html`` is null. A null URL becomes ``about:blank``,
    and control characters and spaces in URLs are percent-encoded. A null ``page_id`` is omitted from the
    header. Duplicate rows produce identical records. Other columns are dropped.
    """
    payload = null_to_empty("html").cast("binary")
    http_head = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n",
        F.length(payload),
    )
    header_values = {
        "record_type": lit("response"),
        "record_id": record_id("page_id", "url", lit(date), xxhash64(payload)),
        "date": lit(date),
        "url": _escape_url_for_header(coalesce("url", lit("about:blank"))),
        "page_id": col("page_id").cast("bigint"),
        "payload_digest": payload_digest(payload),
        "content_type": lit("application/http; msgtype=response"),
    }
    header_columns = (
        header_values.get(name, lit(None).cast("string")).alias(name)
        for name in WARC_HEADER_FIELDS
    )
    return pages.select(
        *header_columns,
        http_head.cast("binary").alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    records: DataFrame, folder: str, max_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write ``records`` to a new ``folder`` as ``*.warc.gz`` files, with one gzip member per record.

    Headers are regenerated from the columns, and ``Content-Length`` is recomputed from the written block.
    Files are limited to ``max_file_bytes``, which bounds the memory of a reading task. Records are never
    split, so one that is larger than a bundle (1 MiB compressed, by default) can push its file over the limit.
    """
    ship_package(records.sparkSession)
    block = concat(*(coalesce(part, lit(b"")) for part in ("http_head", "payload")))
    fields = [
        concat(lit(f"{header}: "), col(name).cast("string"))
        for name, header in WARC_HEADER_FIELDS.items()
    ]
    header = concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        *fields,
        format_string("Content-Length: %s", F.length(block)),
    )
    record = concat(
        header.cast("binary"), lit(_HEADER_TERMINATOR), block, lit(_HEADER_TERMINATOR)
    )
    compress = partial(
        _compress_records, bundle_bytes=max_file_bytes // _BUNDLES_PER_FILE
    )
    bundles = records.select(record.alias("record")).mapInArrow(
        compress, "bundle binary"
    )

    # Spark's text writer writes bytes unchanged, and the NUL line separator restores each bundle's stripped zero byte.
    writer = bundles.select(col("bundle").cast("string")).write.option(
        "maxRecordsPerFile", _BUNDLES_PER_FILE
    )
    writer.text(folder, compression="none", lineSep="\0")
    output_dir = HadoopPath(records.sparkSession, folder)
    stems = [
        part.name.removesuffix(".txt") for part in output_dir.entries("part-*.txt")
    ]
    renames = (
        partial((output_dir / f"{stem}.txt").move_to, output_dir / f"{stem}.warc.gz")
        for stem in stems
    )
    run_concurrently(records.sparkSession, *renames)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all ``*.warc`` and ``*.warc.gz`` files in ``folder``. Each task reads one file at a time.

    Header fields not in ``WARC_HEADER_FIELDS`` are dropped. A corrupt file raises ``CorruptArchiveError``.
    """
    ship_package(spark)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    contents = reader.load(HadoopPath(spark, folder).pattern).select("path", "content")
    return contents.mapInArrow(_parse_files, _PARSED_SCHEMA_DDL).withColumn(
        "page_id", col("page_id").try_cast("bigint")
    )


def _escape_url_for_header(url: Column) -> Column:
    def escape(character: Column) -> Column:
        return when(character <= " ", concat(lit("%"), F.hex(character))).otherwise(
            character
        )

    return when(
        url.rlike(r"[\x00-\x20]"), concat_ws("", transform(split(url, ""), escape))
    ).otherwise(url)


def _compress_records(
    batches: Iterable[pa.RecordBatch], bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Compress each record as a gzip member, and pack as many members per row as fit in ``bundle_bytes``."""
    bundle = bytearray()
    for batch in batches:
        for record in batch["record"]:
            member = gzip.compress(record.as_buffer(), compresslevel=3, mtime=0)
            if bundle and len(bundle) + len(member) > bundle_bytes:
                yield _strip_trailing_zero_byte(bundle)
                bundle.clear()
            bundle += member
    if bundle:
        yield _strip_trailing_zero_byte(bundle)


def _strip_trailing_zero_byte(bundle: bytearray) -> pa.RecordBatch:
    """Return the bundle as a single-row batch without its trailing zero byte.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is nonzero for
    records of 16 MiB or more, in which case an empty member is appended to supply the zero.
    """
    zero_terminated = bundle + gzip.compress(b"", mtime=0) if bundle[-1] else bundle
    return pa.record_batch({"bundle": [bytes(zero_terminated[:-1])]})


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(*batch.columns):
            for record in _parse_file(path.as_py(), content.as_py()):
                records.append(record)
                buffered_bytes += len(record["payload"]) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _PARSED_SCHEMA)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, _PARSED_SCHEMA)


def _parse_file(path: str, content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError(f"a record cannot start with {line[:40]!r}")
    except (ValueError, EOFError, gzip.BadGzipFile) as error:
        raise CorruptArchiveError(f"{path}: {error}") from error


def _parse_record(stream: BinaryIO) -> dict:
    """Parse one record from a stream positioned just after the record's version line."""
    header, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            header[name] += " " + line.strip(" \t")
        else:
            field_name, _, value = line.partition(":")
            header[name := field_name.lower()] = value.strip(" \t")
    length = int(header.get("content-length", "missing"))
    block = stream.read(length)
    if len(block) != length:
        raise ValueError("the last record is cut short")
    http_head = b""
    if header.get("content-type", "").startswith("application/http"):
        lines, blank_line, block = block.partition(_HEADER_TERMINATOR)
        http_head = lines + blank_line
    return {
        name: header.get(field_name.lower())
        for name, field_name in WARC_HEADER_FIELDS.items()
    } | {"http_head": http_head, "payload": block}
