"""Executor-side access to report files: listing feed directories, finding headers and reading blocks of lines.

Tasks use PyArrow filesystems because Spark's built-in file sources are unsuitable here. They cannot
stop reading at the header, they skip empty files and files whose names start with ``_``, and on
local filesystems they fail on names that contain ``:``.
"""

from __future__ import annotations

import codecs
import io
import sys
import time
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "tech": pa.string(),
        "size": pa.int64(),
        "modified_ms": pa.int64(),
    }
)
_HEADER_FIELDS = {"header_line": pa.string(), "header_no": pa.int64()}
FILES_SCHEMA = pa.schema(
    [*LISTING_SCHEMA, *_HEADER_FIELDS.items(), ("data_start", pa.int64())]
)
BLOCKS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "tech": pa.string(),
        **_HEADER_FIELDS,
        "block": pa.int64(),
        "lines": pa.list_(pa.string()),
    }
)

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class ReportStore:
    """Lists and reads report files in the import folder at ``uri``, which must be absolute and percent-encoded."""

    def __init__(self, uri: str) -> None:
        self.uri = uri
        self._connection: tuple[fs.FileSystem, str] | None = None

    def list_feed(self, tech: str) -> pa.RecordBatch:
        """List a feed's report files as a record batch with ``LISTING_SCHEMA``."""
        filesystem, root = self._connect()
        is_dir = (
            filesystem.get_file_info(f"{root}/{tech}").type == fs.FileType.Directory
        )
        entries = (
            filesystem.get_file_info(fs.FileSelector(f"{root}/{tech}"))
            if is_dir
            else []
        )
        rows = [
            (f"{tech}/{entry.base_name}", tech, entry.size, entry.mtime_ns // 1_000_000)
            for entry in entries
            if entry.is_file
            and entry.base_name.endswith(".csv")
            and not entry.base_name.startswith(".")
        ]
        return pa.RecordBatch.from_pylist(
            [dict(zip(LISTING_SCHEMA.names, row)) for row in rows], LISTING_SCHEMA
        )

    def find_headers(
        self, listing: Iterable[pa.RecordBatch], title_lines: int
    ) -> Iterator[pa.RecordBatch]:
        """Add the header fields of ``FILES_SCHEMA`` to a listing, reading each file only up to its header."""
        for batch in listing:
            files = [
                file | self._head(file["path"], title_lines)
                for file in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(files, FILES_SCHEMA)

    def read_blocks(
        self, batches: Iterable[pa.RecordBatch], block_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        """For each ``FILES_SCHEMA`` row, read the ``lines`` that start within ``block_bytes`` of offset ``block``."""
        for batch in batches:
            for row in batch.to_pylist():
                lines = self._lines(
                    row["path"],
                    row["block"],
                    min(row["block"] + block_bytes, row["size"]),
                )
                metadata = [[row[name]] for name in BLOCKS_SCHEMA.names[:-1]]
                yield pa.record_batch(
                    [*metadata, pa.ListArray.from_arrays([0, len(lines)], lines)],
                    schema=BLOCKS_SCHEMA,
                )

    def _connect(self) -> tuple[fs.FileSystem, str]:
        """Return the filesystem and the import folder's path within it."""
        scheme, authority, path, *_ = urlsplit(self.uri)
        if scheme == "file":
            return fs.LocalFileSystem(), unquote(path)
        if self._connection is None:
            arrow_uri = (
                f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path, '/%')}"
            )
            self._connection = fs.FileSystem.from_uri(arrow_uri)
        return self._connection

    def _open(self, path: str) -> io.BufferedReader:
        filesystem, root = self._connect()
        return io.BufferedReader(filesystem.open_input_file(f"{root}/{path}"))

    def _head(self, path: str, title_lines: int) -> dict:
        """Return the first non-empty line after the title lines, its line number and the next line's byte offset."""
        with self._open(path) as file:
            for line_no, line in enumerate(file, 1):
                stripped_line = line.rstrip(b"\r\n").removeprefix(
                    codecs.BOM_UTF8 if line_no == 1 else b""
                )
                if stripped_line and line_no > title_lines:
                    header = stripped_line.decode(errors="replace")
                    return {
                        "header_line": header,
                        "header_no": line_no,
                        "data_start": file.tell(),
                    }
        return {}

    def _lines(self, path: str, start: int, end: int) -> pa.Array:
        with self._open(path) as file:
            file.seek(start - 1)
            file.readline()
            data = file.read(max(end - file.tell(), 0))
            if not data:
                return pa.array([], pa.string())
            if not data.endswith(b"\n"):
                data += file.readline()
        lines = pc.split_pattern(pa.array([data.removesuffix(b"\n")]), b"\n").values
        # A view skips UTF-8 validation, so a line with invalid bytes does not fail the job.
        return pc.ascii_rtrim(lines.view(pa.string()), "\r")


class _ListingReader(DataSourceStreamReader):
    """Stream reader that uses the current time as its offset, so every trigger lists the folder again."""

    def __init__(self, store: ReportStore, techs: list[str]) -> None:
        self.store = store
        self.techs = techs

    def initialOffset(self) -> dict:
        return {"time_ns": 0}

    def latestOffset(self) -> dict:
        return {"time_ns": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(tech) for tech in self.techs]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield self.store.list_feed(partition.value)


class ListingSource(DataSource):
    """Streaming source of file listings. Options: ``uri`` (the import folder) and ``techs`` (``/``-separated)."""

    @classmethod
    def name(cls) -> str:
        return "report_listing"

    def schema(self) -> StructType:
        return from_arrow_schema(LISTING_SCHEMA)

    def streamReader(self, schema: StructType) -> _ListingReader:
        return _ListingReader(
            ReportStore(self.options["uri"]), self.options["techs"].split("/")
        )
