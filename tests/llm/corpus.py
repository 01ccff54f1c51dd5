"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64()}
    | dict.fromkeys(("text", "lang", "source"), pa.string())
    | {"n_chars": pa.int64()}
)
_SYLLABLES = ("ba", "ko", "mi", "tur", "sel", "no", "vé", "ra", "dul", "fi", "gä", "os")


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate lines of random sentences with negligible overlap between seeds."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, num_words + 1):
        separator = (
            ".\n"
            if position % 30 == 0
            else ". " if position % 10 == 0 or position == num_words else " "
        )
        parts.append("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + separator)
    return "".join(parts).rstrip()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[str | dict | None]) -> DataFrame:
    """Build a documents DataFrame from texts or partial records. `doc_id` defaults to the zero-based row index."""
    records = [
        {"doc_id": index, "lang": "en", "source": "web"}
        | (row if isinstance(row, dict) else {"text": row})
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(df))
