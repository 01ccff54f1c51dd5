"""Base class for streaming jobs, providing the default source and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.filesystem import HadoopPath
from sectorwatch.session import scratch_space
from sectorwatch.sources.tables import CELL_REPORTS_SCHEMA, create_file_stream_reader


class StreamingJob(ABC):
    """Processes new files in ``source_dir`` and maintains its tables in ``state_dir``.

    By default, the source consists of Parquet files of raw report lines.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        state_dir: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.source = HadoopPath(spark, source_dir)
        self.state = HadoopPath(spark, state_dir)
        self.settings = settings

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the job.

        With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise
        it processes all available files and terminates.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream(files_per_batch)
            .writeStream.foreachBatch(self._take_and_clear_up)
            .outputMode(self.output_mode)
            .option("checkpointLocation", (self.state / "_checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process all available files, blocking until complete."""
        self.start(files_per_batch=files_per_batch).awaitTermination()

    def stream(self, files_per_batch: int | None) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``take_batch``."""
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            CELL_REPORTS_SCHEMA
        )
        return reader.parquet(self.source.pattern, recursiveFileLookup=True)

    @abstractmethod
    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since Spark can replay the last batch on restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def _take_and_clear_up(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_space():
            self.take_batch(batch, batch_id)
