"""Staged writes that leave the previous output intact if a job fails mid-write."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from sectorwatch.filesystem import HadoopPath


def new_staging_path(base_dir: HadoopPath) -> HadoopPath:
    """Return a unique staging path under ``base_dir`` that is hidden from readers of that directory."""
    return (base_dir / "_drafts").make_temporary_folder("write") / "draft"


def publish(staging_path: HadoopPath, target: HadoopPath) -> None:
    """Rename ``staging_path`` to ``target``, archiving any existing output under ``_superseded``."""
    if target.exists():
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        target.move_to(target.parent / "_superseded" / f"{timestamp}-{target.name}")
    staging_path.move_to(target)


@contextmanager
def replacing(target: HadoopPath) -> Iterator[HadoopPath]:
    """Yield a staging path to write to, and publish it as ``target`` if the block succeeds."""
    staging_path = new_staging_path(target.parent)
    yield staging_path
    publish(staging_path, target)


def write_table(
    df: DataFrame, target: HadoopPath, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the Parquet table at ``target`` with ``df`` and read it back."""
    with replacing(target) as staging_path:
        df.write.parquet(staging_path.path, partitionBy=list(partition_by))
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(target.pattern)
        .select(*df.columns)
    )
