"""Tests for WARC reading and writing. All pages and archives are synthetic."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, md5

from sectorwatch.llm.queries import archived_pages
from sectorwatch.llm.warc.files import (
    read_archives,
    build_response_records,
    write_archives,
)
from sectorwatch.llm.warc.revisits import (
    deduplicate,
    resolve_revisits,
    restore_payloads,
)
from sectorwatch.statements import statement
from tests.llm.corpus import collect_by_id
from tests.support import assert_matches_sql

DATE = "2021-02-08T00:00:00Z"
SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
EDGE_CASE_PAYLOAD = "é😀\x00\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
PAGES = [
    *((number, f"http://a.org/{number}", "<p>common</p>") for number in range(12)),
    (20, None, None),
    (21, "http://a.org/\r\nWARC-Type: forged", ""),
    (-3, "http://a.org/é", EDGE_CASE_PAYLOAD),
    (-4, "", EDGE_CASE_PAYLOAD),
    (30, "http://a.org/long", "x" * 17_000_000),
]


def table(pages: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, page)) for page in pages], SCHEMA
    )


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("pages")
    pq.write_table(table(PAGES), data_dir / "pages.parquet")
    return data_dir, archived_pages(spark, str(data_dir), str(data_dir / "archives"))


def members(archive_dir: Path) -> list[bytes]:
    decompressed = []
    for file in archive_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            decompressed.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return list(filter(None, decompressed))


def test_archived_pages_match_reference_sql(archived):
    data_dir, records_df = archived
    assert_matches_sql(records_df, str(data_dir), statement("archived_pages"))


def test_every_record_is_a_well_formed_gzip_member(archived):
    headers = []
    for record in members(archived[0] / "archives"):
        raw_header, _, body = record.partition(b"\r\n\r\n")
        version, *lines = raw_header.decode().split("\r\n")
        headers.append(header := dict(line.split(": ", 1) for line in lines))
        assert (
            version == "WARC/1.1"
            and body[int(header["Content-Length"]) :] == b"\r\n\r\n"
        )
        payload = body[:-4].partition(b"\r\n\r\n")[2]
        if header["WARC-Type"] == "response":
            assert (
                header["WARC-Payload-Digest"]
                == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
            )
        else:
            assert (header["WARC-Type"], payload) == ("revisit", b"")
    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    assert len(headers_by_id) == len(PAGES)
    for header in (header for header in headers if header["WARC-Type"] == "revisit"):
        assert (
            headers_by_id[header["WARC-Refers-To"]]["WARC-Target-URI"]
            == header["WARC-Refers-To-Target-URI"]
        )


def test_payloads_round_trip(spark, archived):
    restored_df = restore_payloads(read_archives(spark, str(archived[0] / "archives")))
    checksums = dict(restored_df.select("page_id", md5("payload")).collect())
    assert checksums == {
        page_id: hashlib.md5((html or "").encode()).hexdigest()
        for page_id, _, html in PAGES
    }


def test_archives_are_split_by_file_size_with_mixed_page_sizes(spark, tmp_path):
    rng = random.Random(1)
    archive_dir = tmp_path / "archives"
    max_bytes = 200_000
    pages = [
        (page_id, "u", rng.randbytes(rng.choice((10, 5000))).hex())
        for page_id in range(400)
    ]
    write_archives(
        build_response_records(spark.createDataFrame(table(pages)).coalesce(1), DATE),
        str(archive_dir),
        max_bytes,
    )
    sizes = [file.stat().st_size for file in archive_dir.glob("*.warc.gz")]
    assert len(sizes) > 1 and max_bytes / 2 < max(sizes) <= max_bytes
    actual_df = read_archives(spark, str(archive_dir)).select(
        "page_id", "url", col("payload").cast("string")
    )
    assert sorted(map(tuple, actual_df.collect())) == pages


def test_deduplicate_repoints_existing_revisits_to_newer_response(spark, archived):
    newer_df = build_response_records(
        spark.createDataFrame(table([(99, "http://b.org/", "<p>common</p>")])), DATE
    )
    merged_df = deduplicate(
        read_archives(spark, str(archived[0] / "archives")).unionByName(newer_df)
    )
    rows = collect_by_id(merged_df.drop("payload"), "page_id")
    assert {rows[page_id].refers_to_record for page_id in range(12)} == {
        rows[99].record_id
    }


def test_handles_duplicate_and_null_ids_small_payloads_and_orphan_revisits(spark):
    pages = [
        (1, "u", "long enough"),
        (1, "u", "long enough"),
        (None, "u", "long enough"),
        (2, "u", "s"),
        (3, "u", "s"),
    ]
    name_collision_df = spark.createDataFrame(table(pages)).withColumns(
        {"payload": lit(1), "date": lit(2)}
    )
    records_df = deduplicate(
        build_response_records(name_collision_df, DATE), min_payload_bytes=2
    )
    columns = ("page_id", "record_type", "payload_bytes", "refers_to")
    assert Counter(
        map(tuple, resolve_revisits(records_df).select(*columns).collect())
    ) == {
        (1, "response", 11, None): 2,
        (None, "revisit", 11, 1): 1,
        (2, "response", 1, None): 1,
        (3, "response", 1, None): 1,
    }
    orphan = (
        resolve_revisits(records_df.filter("record_type = 'revisit'"))
        .select(*columns)
        .first()
    )
    assert tuple(orphan) == (None, "revisit", None, None)


def test_reads_third_party_archive_and_rejects_truncated_archive(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Type: text/plain;\r\n a=b\r\n"
    record += b"Content-Length: 4\r\n\r\ninfo\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record * 2)
    rows = (
        read_archives(spark, str(tmp_path))
        .select("record_type", "content_type", "payload")
        .collect()
    )
    assert list(map(tuple, rows)) == [("warcinfo", "text/plain; a=b", b"info")] * 2
    (tmp_path / "cut.warc").write_bytes(record[:-6])
    with pytest.raises(PythonException, match="cut.warc: the last record is cut short"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    pq.write_table(table([]), tmp_path / "pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0


def test_write_fails_if_output_directory_exists(spark, archived):
    with pytest.raises(Exception, match="already exists"):
        write_archives(
            build_response_records(spark.createDataFrame(table([])), DATE),
            str(archived[0] / "archives"),
        )
