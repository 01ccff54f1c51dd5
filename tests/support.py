"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from sectorwatch.columns import RAW_ROW_COLUMNS
from sectorwatch.filesystem import HadoopPath
from sectorwatch.statements import statement

LANDED_SCHEMA = pa.schema(
    {
        "delivery_id": pa.int64(),
        "line_no": pa.int64(),
        "received_at": pa.timestamp("us"),
    }
    | dict.fromkeys(RAW_ROW_COLUMNS, pa.string())
)
INSPECTIONS_SCHEMA = pa.schema(
    {"inspection_id": pa.int64()}
    | dict.fromkeys(("tech", "node", "sector", "year_week"), pa.string())
    | {"visited_at": pa.timestamp("us"), "fault_found": pa.bool_()}
)

DESCRIPTIVE_HEADERS = (
    "Regional;ANF;Município;;Classificação Pop Urbana Anatel;Semana do Ano;Station ID;RAN Node;"
    "Tecnologia;Banda;Célula;Métrica"
)
HEADERS = {
    "2G": f"{DESCRIPTIVE_HEADERS};DISP_COUNTER_TOTAL 2G (com filtro OPER);"
    "VOLUME_DADOS_DLUL_ALLOP 2G;TRAFEGO_VOZ_ALLOP 2G",
    "3G": f"{DESCRIPTIVE_HEADERS};DISP_COUNTER_TOTAL 3G (com filtro OPER);"
    "VOLUME_DADOS_DLUL_ALLOP 3G - Mbyte;TRAFEGO_VOZ_OP 3G",
    "4G": f"{DESCRIPTIVE_HEADERS};DISP_COUNTER_TOTAL 4G (com filtro OPER);"
    "VOLUME_DADOS_DLUL_OP 4G - Gbyte;TRAFEGO_VOZ_OP 4G",
    "5G": f"{DESCRIPTIVE_HEADERS};DISP_COMB_TOTAL 5G (com filtro OPER);VOLUME_TOTAL_DLUL_OP 5G - Gbyte",
}

_DEFAULT_LINE = {
    "delivery_id": 1,
    "received_at": datetime(2021, 2, 1),
    "tech": "4G",
    "region": "R1",
    "area_code": "21",
    "municipality": "Vila Nova",
    "municipality_code": "9000001",
    "urban_class": "C1",
    "week_label": "W01/2021",
    "station_id": "001",
    "node": "N1",
    "radio": "LTE",
    "band": "700",
    "cell": "N1A",
    "availability": "100%",
    "volume": "100",
    "traffic": "10",
}


def line(**overrides: object) -> dict:
    """Return the default landed line with ``overrides`` applied."""
    return _DEFAULT_LINE | overrides


def week_label(offset: int) -> str:
    """Return the label of the ISO week ``offset`` weeks after 2020W50. Note that 2020 has 53 weeks."""
    return f"{date.fromisocalendar(2020, 50, 1) + timedelta(weeks=offset):W%V/%G}"


def series(
    node: str, volumes: Iterable[float | None], **overrides: object
) -> list[dict]:
    """Build weekly lines for one cell starting at 2020W50, skipping weeks whose volume is ``None``."""
    cell = {"node": node, "cell": f"{node}A"} | overrides
    return [
        line(
            week_label=week_label(offset), volume=str(volume).replace(".", ","), **cell
        )
        for offset, volume in enumerate(volumes)
        if volume is not None
    ]


def make_landed_table(lines: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the landed schema. ``line_no`` defaults to the 1-based row position."""
    return pa.Table.from_pylist(
        [{"line_no": line_no} | row for line_no, row in enumerate(lines, 1)],
        LANDED_SCHEMA,
    )


def landed(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_landed_table(lines))


def format_data_line(**overrides: object) -> str:
    """Format ``line(**overrides)`` as a CSV record matching its feed's standard header."""
    row = line(**overrides)
    columns = RAW_ROW_COLUMNS[1 : 2 + HEADERS[row["tech"]].count(";")]
    return ";".join(row.get(column) or "" for column in columns)


def write_file(
    path: Path, lines: Iterable[str], ending: str = "\n", modified: str | None = None
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(text + ending for text in lines).encode())
    if modified:
        mtime = datetime.fromisoformat(modified).replace(tzinfo=UTC).timestamp()
        os.utime(path, (mtime, mtime))


def write_reports(
    import_dir: Path, lines: Sequence[dict], name: str = "report.csv", **options: str
) -> None:
    """Write one report file in the standard format for each feed in ``lines``."""
    for tech in {row["tech"] for row in lines}:
        data_lines = [format_data_line(**row) for row in lines if row["tech"] == tech]
        write_file(
            import_dir / tech / name,
            ["Weekly cells", "Exported", HEADERS[tech], *data_lines],
            **options,
        )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Sequence[object]
) -> list:
    """Evaluate ``expression`` with ``values`` as column ``x`` and return the results in input order."""
    table = pa.table({"order": range(len(values)), "x": values})
    # Force a shuffle so Spark uses codegen, as in a real job, instead of interpreted evaluation.
    results = (
        spark.createDataFrame(table)
        .repartition(1)
        .select("order", expression)
        .collect()
    )
    return [result for _, result in sorted(results, key=lambda row: row[0])]


@contextmanager
def spark_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_marking(table_name: str, marks: str = "_complete") -> Iterator[None]:
    """Simulate a job failure between writing a load to ``table_name`` and writing its commit marker."""
    original_write_text = HadoopPath.write_text

    def fail_on_marker_write(location: HadoopPath, text: str) -> None:
        if f"/{table_name}/{marks}/" in location.path:
            raise InterruptedError
        original_write_text(location, text)

    with mock.patch.object(HadoopPath, "write_text", fail_on_marker_write):
        yield


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle records written by its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by its jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [store.lastStageAttempt(stage) for stage in stage_ids]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_sql_statement(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL statement in DuckDB and return its rows as dicts."""
    result = connect_duckdb(data_dir).execute(statement(name))
    columns = [column[0] for column in result.description]
    return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    result = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in result.description]
    expected = result.fetchall()
    assert expected, "a comparison of two empty results proves nothing"
    assert_same_rows(collect_rows(df), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _sort_key(row: tuple) -> list:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
