"""Test data for a small network, covering report edge cases and data quality issues.

All names and values are synthetic, and the malformed fields are intentional.
"""

from __future__ import annotations

import random
import shutil
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sectorwatch.config import NULL_MARKERS
from tests.support import (
    INSPECTIONS_SCHEMA,
    LANDED_SCHEMA,
    make_landed_table,
    line,
    series,
    week_label,
)

# Covers 2020W50 through 2021W13, the last week in the sample tables.
WEEKS = 17

_NODES = ("X1", "X2", "x2", "X3_KX", "X4 ", "_AB", "X5🗼", "X6_🗼🗼", "X7")
_EDGE_CASE_VALUES = {
    "region": ["r1", "R1 "],
    "area_code": ["11", "011", "24"],
    "municipality": [
        "São Brás",
        "São Brás",
        'Vila "Velha"; Sul',
        "Two\nLines",
        "￮",
        "🗼",
    ],
    "municipality_code": ["9000002"],
    "urban_class": ["C5"],
    "station_id": ["1", "0001"],
    "node": ["X1", "X7"],
    "radio": ["NR"],
    "band": ["700 MHz", "2600"],
    "cell": ["SHARED1", "X1O", "X1a", "X1A ", "X1🗼"],
    "metric": ["x"],
    "week_label": [
        "W4/2021",
        "W53/2021",
        "w02/2021",
        "Total",
        "W00/2021",
        "W04-2021",
        "W04 de 2021",
    ],
    "availability": ["(99,6%)", "97,5%", "98,5", "114%", "-1%", "%", "∞", " 99% "],
    "volume": [
        "1.000,5",
        "1,2000E+05",
        " 3,5 ",
        "-7,25",
        "0",
        "-0",
        "#DIV/0!",
        "12 GB",
        "1e999",
        "12d",
        " ",
    ],
    "traffic": [
        "0,005",
        "0,015",
        "1,23456789",
        "2,675",
        "-3",
        "Infinity",
        "1,2,3",
        ",5",
        "5,",
        "0x1p3",
    ],
    "extras": ["Nota=a;b", "Nota=" + "long " * 2000],
}


def generate_messy_lines() -> list[dict]:
    """Generate the network's landed lines, including late arrivals, resends, restatements and retries."""
    rng = random.Random(11)
    lines = []
    for week, row in _generate_clean_lines(rng):
        for column, edge_values in _EDGE_CASE_VALUES.items():
            if rng.random() < 0.03:
                row[column] = rng.choice([*edge_values, None, rng.choice(NULL_MARKERS)])
        versions = [row]
        if rng.random() < 0.1:
            versions.append(
                row
                | rng.choice(
                    [{}, {"volume": "500"}, {"traffic": None}, {"metric": "again"}]
                )
            )
        for version in versions:
            arrival_week = week + rng.choice([0] * 9 + [1, 6])
            received_at = datetime(2020, 12, 14) + timedelta(
                weeks=min(arrival_week, WEEKS - 1)
            )
            delivery = {
                "delivery_id": 900_000 + arrival_week,
                "line_no": len(lines),
                "received_at": received_at,
            }
            lines += [version | delivery] * rng.choice([1] * 19 + [2])
    edge_case_metadata = [
        {"delivery_id": 999_999, "line_no": i * 20_000} for i in range(-2, 200)
    ]
    return lines + [
        row | delivery for row, delivery in zip(_edge_case_lines(), edge_case_metadata)
    ]


def write_messy_tables(sample_dir: Path, output_dir: Path) -> None:
    """Copy the tables in ``sample_dir`` to ``output_dir``, appending this network's rows."""
    rng = random.Random(12)
    inspections = [
        {
            "inspection_id": -i,
            "tech": rng.choice(["3G", "4G", "4G", "5G", "6G", None]),
            "node": rng.choice([*_NODES[:3], None]),
            "sector": rng.choice(["1", "2", "3", None]),
            "year_week": rng.choice(
                ["2020W50", "2020W53", "2021W02", "2021W05", "2021W13", None]
            ),
            "fault_found": rng.choice([True, True, False, None]),
        }
        for i in range(1, 400)
    ]
    for name, schema, generated in (
        ("cell_reports", LANDED_SCHEMA, make_landed_table(generate_messy_lines())),
        (
            "inspections",
            INSPECTIONS_SCHEMA,
            pa.Table.from_pylist(inspections, INSPECTIONS_SCHEMA),
        ),
    ):
        sample = pq.read_table(sample_dir / f"{name}.parquet", schema=schema)
        pq.write_table(
            pa.concat_tables([sample, generated]), output_dir / f"{name}.parquet"
        )
    shutil.copyfile(
        sample_dir / "exclusion_rules.parquet", output_dir / "exclusion_rules.parquet"
    )


def _generate_clean_lines(rng: random.Random) -> Iterator[tuple[int, dict]]:
    for tech, units_per_gb, num_weeks in (
        ("2G", 1024**2, WEEKS),
        ("3G", 1024, WEEKS - 1),
        ("4G", 1, WEEKS),
        ("5G", 1, WEEKS),
    ):
        for i, node in enumerate(_NODES):
            location = {
                "station_id": f"S{i // 2}",
                "area_code": ("11", "24", "52")[i % 3],
            }
            for suffix, band in (
                ("A", "700"),
                ("E", "2600"),
                ("B", "700"),
                ("3", "850"),
            ):
                base_volume = rng.choice([0, 1, 10, 10, 80])
                for week in range(rng.choice([0, 0, 0, 12, num_weeks - 1]), num_weeks):
                    if rng.random() < 0.1:
                        continue
                    multiplier = rng.choice(
                        [1, 1, 1, 1.1, 0.9, 0.4, 0.1, 0, 2] if week > 4 else [1, 1.1]
                    )
                    measures = {
                        "availability": rng.choice(
                            ["100%"] * 6 + ["98%", "97%", "40%"]
                        ),
                        "volume": f"{base_volume * multiplier * units_per_gb:.2f}".replace(
                            ".", ","
                        ),
                        "traffic": f"{base_volume * multiplier / 8:.3f}".replace(
                            ".", ","
                        ),
                    }
                    cell = {
                        "tech": tech,
                        "node": node,
                        "cell": node + suffix,
                        "band": band,
                    }
                    yield week, line(
                        week_label=week_label(week), **cell, **location, **measures
                    )


def _edge_case_lines() -> list[dict]:
    history_weeks = WEEKS - 1
    return [
        *series("SWAP", [100] * history_weeks + [20], cell="SWAPA"),
        *series("SWAP", [20] * history_weeks + [130], cell="SWAPB"),
        *series("HUGE", [12_345_678_901.23] * history_weeks + [1]),
        *series("NEGATIVE", [-10] * history_weeks + [5]),
        *series("NAMELESS", [500] * history_weeks + [1], cell="Z", station_id=None),
        line(node="POINT", volume="12.5", traffic="1.2345"),
        *series("FEED", [1, 2], tech="6G"),
        *series("FEED", [1, 2], tech="4g"),
        line(week_label="W37/2020"),
    ]
