"""Distribute the package's Python code to the executors."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from sectorwatch.session import get_checkpoint_folder

_shipping_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors, even where it is not installed.

    The package is zipped to the shared checkpoint folder and registered with ``addPyFile`` once per
    SparkContext. A package imported from an archive is assumed to be distributed already and is skipped.
    """
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _shipping_lock:
        if context in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = (
            get_checkpoint_folder(spark).make_temporary_folder("package")
            / f"{package_dir.name}.zip"
        )
        zip_path.write_bytes(zip_buffer.getvalue())
        context.addPyFile(zip_path.uri)
        _shipped_contexts.add(context)
