"""Column groups and export header mappings shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

# Node and cell names are not unique across technologies, so every key starts with the technology.
SECTOR_KEYS = ("tech", "sector_key")
SECTOR_WEEK_KEYS = (*SECTOR_KEYS, "year_week")
FEED_WEEK_KEYS = ("tech", "year_week")
CELL_KEYS = ("tech", "node", "cell")
CELL_WEEK_KEYS = (*CELL_KEYS, "year_week")

LINE_KEYS = ("delivery_id", "line_no")
ARRIVAL_ORDER_COLUMNS = ("received_at", *LINE_KEYS)

LOCATION_COLUMNS = (
    "region",
    "area_code",
    "municipality",
    "municipality_code",
    "urban_class",
)
MEASURE_COLUMNS = ("availability", "volume", "traffic")
TOTAL_COLUMNS = ("volume_sum", "traffic_sum", "availability_mean")
BASELINE_COLUMNS = ("volume_baseline", "traffic_baseline", "availability_baseline")
DELTA_COLUMNS = ("volume_delta", "traffic_delta")
NUMERIC_COLUMNS = (*MEASURE_COLUMNS, *TOTAL_COLUMNS, *BASELINE_COLUMNS, *DELTA_COLUMNS)
ANALYSIS_COLUMNS = (*TOTAL_COLUMNS, *BASELINE_COLUMNS, *DELTA_COLUMNS, "alert")

REPORT_FIELDS = (
    *LOCATION_COLUMNS,
    "week_label",
    "station_id",
    "node",
    "radio",
    "band",
    "cell",
    "metric",
    *MEASURE_COLUMNS,
)
RAW_ROW_COLUMNS = ("tech", *REPORT_FIELDS, "extras")
CELL_ROW_COLUMNS = (
    "tech",
    *LOCATION_COLUMNS,
    "year_week",
    "station_id",
    "node",
    "band",
    "cell",
    "extras",
    *MEASURE_COLUMNS,
    "excluded",
)
TOTALS_ROW_COLUMNS = (*SECTOR_WEEK_KEYS, "node", "sector", "cell_rows", *TOTAL_COLUMNS)
DETAIL_ROW_COLUMNS = (*CELL_ROW_COLUMNS, "sector_key", *ANALYSIS_COLUMNS)
WORKLIST_ROW_COLUMNS = (
    *LOCATION_COLUMNS,
    "year_week",
    "station_id",
    "node",
    *SECTOR_KEYS,
    *ANALYSIS_COLUMNS,
)

# Maps internal column names to the headers that consumers of the exported reports expect.
EXPORT_HEADERS = {
    "region": "Regional",
    "area_code": "ANF",
    "municipality": "Municipio",
    "municipality_code": "IBGE",
    "urban_class": "Classificacao",
    "year_week": "YearWeek",
    "station_id": "Station ID",
    "node": "RAN Node",
    "band": "Banda",
    "cell": "Celula",
    "extras": "extras",
    "availability": "DISP",
    "volume": "VOLUME",
    "traffic": "TRAFEGO",
    "tech": "TEC",
    "excluded": "DropAnalise",
    "sector_key": "ref2",
    "volume_sum": "VOLUME(sum)",
    "traffic_sum": "TRAFEGO(sum)",
    "availability_mean": "DISP(mean)",
    "volume_baseline": "VOLUME(median)",
    "traffic_baseline": "TRAFEGO(median)",
    "availability_baseline": "DISP(median)",
    "volume_delta": "VOLUME%",
    "traffic_delta": "TRAFEGO%",
    "alert": "VERIFICAR",
}

# Labels that identify which measure triggered an alert.
ALERT_LABELS = {"volume": "VOLUME", "traffic": "TRAFEGO"}

_NAMES_BY_HEADER = {header: name for name, header in EXPORT_HEADERS.items()}
_UNKNOWN_PREFIX = "unknown_"
_COLLISION_SUFFIX = " (extra)"


def encode_unknown_header(header: str) -> str:
    """Return the column name for an unknown header, hex-encoded because Spark is case-insensitive."""
    return _UNKNOWN_PREFIX + header.encode().hex()


def unknown_headers(names: Iterable[str]) -> dict[str, str]:
    """Map each name produced by ``encode_unknown_header`` to its original header, sorted by header."""
    encoded_names = sorted(name for name in names if name.startswith(_UNKNOWN_PREFIX))
    return {
        name: bytes.fromhex(name.removeprefix(_UNKNOWN_PREFIX)).decode()
        for name in encoded_names
    }


def export_header(name: str) -> str:
    """Return a column's export header. Unknown columns keep their original header, suffixed on collision."""
    if not name.startswith(_UNKNOWN_PREFIX):
        return EXPORT_HEADERS.get(name, name)
    header = unknown_headers([name])[name]
    return header + _COLLISION_SUFFIX if _is_reserved_header(header) else header


def get_column_for_export_header(header: str) -> str:
    """Return the internal column name for an export header."""
    if header in _NAMES_BY_HEADER:
        return _NAMES_BY_HEADER[header]
    return encode_unknown_header(
        header.removesuffix(_COLLISION_SUFFIX)
        if _is_reserved_header(header)
        else header
    )


def _is_reserved_header(header: str) -> bool:
    base_header = header.removesuffix(_COLLISION_SUFFIX)
    return header in _NAMES_BY_HEADER or (
        base_header != header and _is_reserved_header(base_header)
    )
