"""Detect mobile-network sectors that look healthy but have lost most of their load."""

from sectorwatch.config import (
    DEFAULTS,
    AlertRule,
    Exclusion,
    Feed,
    NumberFormat,
    Settings,
)
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.plans.weekly import run_weekly
from sectorwatch.session import build_session

__all__ = [
    "DEFAULTS",
    "AlertRule",
    "Exclusion",
    "Feed",
    "NumberFormat",
    "SectorAnalysis",
    "Settings",
    "build_session",
    "run_weekly",
]
