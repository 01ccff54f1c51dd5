"""Analysis settings: feeds, report format and alert rule."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any, Literal

# Maps each physical sector to the possible last characters of its cell names.
SECTOR_SUFFIXES = {
    "0": "0W",
    "1": "1AEIMQX",
    "2": "2BFJNRUY",
    "3": "3CGKPSVZ",
    "4": "DHLT",
}

# Report field values that are parsed as null.
NULL_MARKERS = ("", "NA", "N/A", "#N/A", "NULL", "null", "NaN", "nan")

# Maps weekly report headers to internal column names. Applies to all feeds.
REPORT_HEADERS = {
    "Regional": "region",
    "ANF": "area_code",
    "Município": "municipality",
    "Classificação Pop Urbana Anatel": "urban_class",
    "Semana do Ano": "week_label",
    "Station ID": "station_id",
    "RAN Node": "node",
    "Tecnologia": "radio",
    "Banda": "band",
    "Célula": "cell",
    "Métrica": "metric",
    "DISP_COUNTER_TOTAL 2G (com filtro OPER)": "availability",
    "VOLUME_DADOS_DLUL_ALLOP 2G": "volume",
    "TRAFEGO_VOZ_ALLOP 2G": "traffic",
    "DISP_COUNTER_TOTAL 3G (com filtro OPER)": "availability",
    "VOLUME_DADOS_DLUL_ALLOP 3G - Mbyte": "volume",
    "TRAFEGO_VOZ_OP 3G": "traffic",
    "DISP_COUNTER_TOTAL 4G (com filtro OPER)": "availability",
    "VOLUME_DADOS_DLUL_OP 4G - Gbyte": "volume",
    "TRAFEGO_VOZ_OP 4G": "traffic",
    "DISP_COMB_TOTAL 5G (com filtro OPER)": "availability",
    "VOLUME_TOTAL_DLUL_OP 5G - Gbyte": "volume",
}

# Maps the 1-based position of a blank header to its column name.
BLANK_HEADERS = {4: "municipality_code"}


@dataclass(frozen=True)
class Feed:
    """The weekly report feed for one radio technology.

    Attributes:
        tech: Technology name, also used as its subdirectory in the import folder.
        units_per_gb: Number of the feed's volume units per gigabyte.
        carries_voice: Whether the feed reports voice traffic. If not, missing traffic defaults to 0.
        inspected: Whether the feed's alerts are included in the worklist.
    """

    tech: str
    units_per_gb: int = 1
    carries_voice: bool = True
    inspected: bool = True


@dataclass(frozen=True)
class NumberFormat:
    """Decimal and grouping separators used in reports. The defaults match ``1.000,5``."""

    decimal: str = ","
    grouping: str = "."

    def __post_init__(self) -> None:
        if not self.decimal or self.decimal == self.grouping:
            raise ValueError(
                "the decimal separator must be set and differ from the grouping one"
            )


@dataclass(frozen=True)
class Exclusion:
    """Cells to exclude from the worklist. ``None`` matches any value; the week range is inclusive."""

    tech: str | None = None
    area_code: str | None = None
    band: str | None = None
    first_week: str | None = None
    last_week: str | None = None


@dataclass(frozen=True)
class AlertRule:
    """Criteria for flagging a weekly load drop that downtime does not explain.

    Attributes:
        max_delta: Relative change from the baseline at or below which a measure counts as dropped.
        min_availability: Mean availability at or above which a drop is not attributed to downtime.
        weighting: ``"cell"`` weights each history week by its cell row count; ``"week"`` weights them equally.
        lookback_weeks: Length of the lookback window in calendar weeks; ``None`` uses the full history.
        min_history_weeks: Minimum number of reported history weeks required for a baseline.
    """

    max_delta: float = -0.6
    min_availability: float = 0.98
    weighting: Literal["cell", "week"] = "cell"
    lookback_weeks: int | None = None
    min_history_weeks: int = 1

    def __post_init__(self) -> None:
        if self.max_delta >= 0:
            raise ValueError("max_delta describes a fall, so it must be below 0")
        if self.weighting not in ("cell", "week"):
            raise ValueError(
                f"weighting must be 'cell' or 'week', not {self.weighting!r}"
            )
        if (
            self.lookback_weeks is not None
            and self.lookback_weeks < self.min_history_weeks
        ):
            raise ValueError(
                "lookback_weeks is too short to ever hold min_history_weeks"
            )


@dataclass(frozen=True)
class Settings:
    """Options that a network operator can configure without changing job code.

    With ``strict``, an unparseable number or week fails the job. Otherwise invalid numbers become null
    and rows without a valid week are dropped. With ``keep_unknown_columns``, the weekly run exports each
    unknown report column separately instead of packing them all into ``extras``.
    """

    feeds: tuple[Feed, ...] = (
        Feed("2G", units_per_gb=1024 * 1024, inspected=False),
        Feed("3G", units_per_gb=1024),
        Feed("4G"),
        Feed("5G", carries_voice=False),
    )
    rule: AlertRule = AlertRule()
    exclusions: tuple[Exclusion, ...] = (
        Exclusion(tech="5G", area_code="11", band="700"),
    )
    number_format: NumberFormat = NumberFormat()
    title_lines: int = 2
    headers: Mapping[str, str] = field(default_factory=REPORT_HEADERS.copy, hash=False)
    blank_headers: Mapping[int, str] = field(
        default_factory=BLANK_HEADERS.copy, hash=False
    )
    missing_marks: tuple[str, ...] = NULL_MARKERS
    sector_endings: Mapping[str, str] = field(
        default_factory=SECTOR_SUFFIXES.copy, hash=False
    )
    strict: bool = False
    keep_unknown_columns: bool = False

    @property
    def techs(self) -> list[str]:
        """The technology names, in feed order."""
        return [feed.tech for feed in self.feeds]

    def only(self, *techs: str) -> Settings:
        """Return a copy restricted to the feeds of the given technologies."""
        return replace(
            self, feeds=tuple(feed for feed in self.feeds if feed.tech in techs)
        )

    def with_rule(self, **overrides: Any) -> Settings:
        """Return a copy with the given alert rule attributes overridden."""
        return replace(self, rule=replace(self.rule, **overrides))

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, using defaults for missing keys."""
        converters = {
            "feeds": lambda items: tuple(Feed(**item) for item in items),
            "rule": lambda item: AlertRule(**item),
            "exclusions": lambda items: tuple(Exclusion(**item) for item in items),
            "number_format": lambda item: NumberFormat(**item),
            "blank_headers": lambda items: {
                int(position): name for position, name in items.items()
            },
            "missing_marks": tuple,
        }
        converted = {
            name: converters[name](values[name])
            for name in converters
            if name in values
        }
        return cls(**{**values, **converted})


DEFAULTS = Settings()
