"""Spark session setup and helpers for storing intermediate results in the checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sectorwatch.filesystem import HadoopPath, ManagedDirectory

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A batch run or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_tables: ContextVar[list[ManagedDirectory]] = ContextVar("scratch_tables")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the project defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName("sectorwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_checkpoint_folder(spark: SparkSession) -> HadoopPath:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="sectorwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return HadoopPath(spark, path)


def resolve_output_folder(
    spark: SparkSession, output_path: str | None = None
) -> HadoopPath:
    """Return ``output_path`` if given, otherwise a unique path under the checkpoint directory."""
    if output_path:
        return HadoopPath(spark, output_path)
    return get_checkpoint_folder(spark) / f"output-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, using a reliable checkpoint that survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    Unlike ``checkpoint``, this gives later reads column pruning and size statistics. The table is
    deleted when the enclosing ``scratch_space`` exits or, if there is none, when the application ends.
    """
    spark = df.sparkSession
    table_dir = get_checkpoint_folder(spark).make_temporary_folder("intermediate")
    _scratch_tables.get([]).append(table_dir)
    df.write.mode("append").parquet(table_dir.path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(table_dir.pattern)


@contextmanager
def scratch_space() -> Iterator[list[ManagedDirectory]]:
    """Track the tables this thread materializes inside the ``with`` block and delete them on exit."""
    tables: list[ManagedDirectory] = []
    token = _scratch_tables.set(tables)
    try:
        yield tables
    finally:
        _scratch_tables.reset(token)
        for table in tables:
            table.remove()


def materialize_result(job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job``, then delete the intermediate tables it created."""
    outer_tables = _scratch_tables.get([])
    with scratch_space() as tables:
        result_df = materialize(job())
        outer_tables.append(tables.pop())
    return result_df


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], T]) -> Iterator[Future[T]]:
    """Run a Spark action in a background thread and yield a future for its result."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(action))
