"""Registry of the jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from sectorwatch.streaming.arrivals import ArrivalMonitor
from sectorwatch.streaming.base import StreamingJob
from sectorwatch.streaming.landing import CellWeekStream, ReportFileStream
from sectorwatch.streaming.sectors import SectorTotalsStream, WorklistStream

PACKAGES = (
    "plans",
    "quality",
    "tuning",
    "diagnosis",
    "reporting",
    "models",
    "incremental",
)

STREAMING_JOBS: dict[str, type[StreamingJob]] = {
    "report-files": ReportFileStream,
    "cell-weeks": CellWeekStream,
    "sector-totals": SectorTotalsStream,
    "worklist": WorklistStream,
    "arrivals": ArrivalMonitor,
}


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in each package's ``queries`` module by name. Each takes ``(spark, data_dir, settings)``."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job) and job.__module__ == module.__name__
    }
