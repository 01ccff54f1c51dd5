"""Reader for the import folder, which has one subdirectory of report files per technology feed."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, explode, lit, sequence, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.filesystem import HadoopPath
from sectorwatch.session import checkpoint
from sectorwatch.sources.file_access import (
    BLOCKS_SCHEMA,
    FILES_SCHEMA,
    LISTING_SCHEMA,
    ListingSource,
    ReportStore,
)

MAX_BLOCK_BYTES = 4 * 1024 * 1024


class ImportFolder:
    """Lists and reads the report files under ``path``. All listing and reading runs on executors.

    A report file is a ``*.csv`` file directly in a feed's directory whose name has no leading dot.
    Other entries are ignored, as are feeds whose directory is missing or empty. The folder is
    listed once, on first use, unless ``listing`` specifies the files to read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings = DEFAULTS,
        listing: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, path)
        self.settings = settings
        self._store = ReportStore(self.root.uri)
        self._listing = listing

    @cached_property
    def files(self) -> DataFrame:
        """One row per report file, including empty files: ``path``, ``tech``, ``size`` and ``modified_ms``.

        Files with a header also have ``header_line``, its line number ``header_no``, and ``data_start``,
        the byte offset of the first line after the header.
        """
        listing_df = (
            self._list()
            if self._listing is None
            else self._listing.select(LISTING_SCHEMA.names)
        )
        find_headers = partial(
            self._store.find_headers, title_lines=self.settings.title_lines
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        return checkpoint(
            listing_df.repartition(parallelism).mapInArrow(
                find_headers, from_arrow_schema(FILES_SCHEMA)
            )
        )

    @property
    def techs(self) -> list[str]:
        """The feeds that have at least one report file."""
        return [tech for tech in self.settings.techs if tech in self._feeds]

    @property
    def size(self) -> int:
        """The total size of all report files, in bytes."""
        return sum(stats.size for stats in self._feeds.values())

    def only(self, *techs: str) -> ImportFolder:
        """Return a view of this folder filtered to ``techs``, reusing the existing listing."""
        subset = ImportFolder(self.spark, self.root.path, self.settings.only(*techs))
        subset.files = self.files.where(col("tech").isin(*techs))
        subset._feeds = {
            tech: stats for tech, stats in self._feeds.items() if tech in techs
        }
        return subset

    def fingerprints(self) -> dict[str, str]:
        """Return a hash per feed of its file paths, sizes, modification times and settings."""
        states = {
            tech: (self._feeds[tech].digest, self.settings.only(tech))
            for tech in self.techs
        }
        return {
            tech: hashlib.sha256(repr(state).encode()).hexdigest()
            for tech, state in states.items()
        }

    def blocks(self) -> DataFrame:
        """Read the ``lines`` after each header, without line endings, as one row per block of a few megabytes.

        ``block`` is the block's byte offset in its file. Large files are split across tasks, each of
        which reads about ``spark.sql.files.maxPartitionBytes``.
        """
        max_partition_bytes = (
            self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        block_bytes = min(max_partition_bytes, MAX_BLOCK_BYTES)
        num_partitions = math.ceil(self.size / max_partition_bytes)
        offsets = explode(sequence("data_start", col("size") - 1, lit(block_bytes)))
        return (
            self.files.where(col("data_start") < col("size"))
            .withColumn("block", offsets)
            .repartition(
                max(num_partitions, self.spark.sparkContext.defaultParallelism)
            )
            .mapInArrow(
                partial(self._store.read_blocks, block_bytes=block_bytes),
                from_arrow_schema(BLOCKS_SCHEMA),
            )
        )

    def follow(self) -> DataFrame:
        """Return a streaming DataFrame in which each micro-batch is a fresh listing of the folder."""
        self.spark.dataSource.register(ListingSource)
        options = {"uri": self._store.uri, "techs": "/".join(self.settings.techs)}
        return (
            self.spark.readStream.format(ListingSource.name()).options(**options).load()
        )

    @cached_property
    def _feeds(self) -> dict[str, Row]:
        digest = bit_xor(xxhash64("path", "size", "modified_ms")).alias("digest")
        feed_stats_df = self.files.groupBy("tech").agg(
            F.sum("size").alias("size"), digest
        )
        return {row.tech: row for row in feed_stats_df.collect()}

    def _list(self) -> DataFrame:
        store, techs = self._store, self.settings.techs

        def list_feeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                store.list_feed(techs[index])
                for batch in batches
                for index in batch["id"].to_pylist()
            )

        feed_ids_df = self.spark.range(0, len(techs), numPartitions=max(len(techs), 1))
        return feed_ids_df.mapInArrow(list_feeds, from_arrow_schema(LISTING_SCHEMA))
