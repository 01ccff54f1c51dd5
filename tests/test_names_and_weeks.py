from __future__ import annotations

import csv
import io
import string
from datetime import date, timedelta

from pyspark.sql.functions import col, struct

from sectorwatch.config import NULL_MARKERS
from sectorwatch.functions.sectors import is_partner_site, sector_key, get_cell_sector
from sectorwatch.functions.text import (
    count_fields,
    null_if_missing,
    quote_if_needed,
    split_fields,
)
from sectorwatch.functions.weeks import (
    is_iso_week,
    parse_week,
    week_from_index,
    week_end_date,
    week_index,
)
from tests.support import evaluate_expression


def test_cell_suffix_maps_to_sector(spark):
    suffixes = string.digits + string.ascii_uppercase
    sectors = evaluate_expression(
        spark, get_cell_sector(col("x")), [f"N1{suffix}" for suffix in suffixes]
    )
    assert (
        "".join(sector or "-" for sector in sectors)
        == "0123------" + "12341234123412-31234230123"
    )


def test_invalid_cell_suffix_has_null_sector(spark):
    assert set(
        evaluate_expression(
            spark, get_cell_sector(col("x")), ["N1a", "N1A ", "N1Á", "N1🗼", "", None]
        )
    ) == {None}


def test_sector_key_is_never_null(spark):
    key = sector_key(col("x")[0], col("x")[1])
    parts = [["N1", "2"], ["N1", None], [None, "2"], [None, None]]
    assert evaluate_expression(spark, key, parts) == ["N12", "N1nan", "nan2", "nannan"]


def test_partner_nodes_have_underscore_as_third_last_character(spark):
    partners = ["N6_KX", "_KX", "N_🗼🗼", "N___"]
    non_partners = ["N6_K", "N6_KXY", "_K", "_", "", None]
    assert (
        evaluate_expression(spark, is_partner_site(col("x")), partners + non_partners)
        == [True] * 4 + [False] * 6
    )


def test_parse_week_normalizes_labels_with_any_separator(spark):
    labels = ["W52/2020", "W53-2020", "W01 de 2021", "W022021"]
    assert evaluate_expression(spark, parse_week(col("x")), labels) == [
        "2020W52",
        "2020W53",
        "2021W01",
        "2021W02",
    ]


def test_parse_week_returns_null_for_invalid_labels(spark):
    labels = [
        "W4/2021",
        "W53/2021",
        "W54/2020",
        "W00/2021",
        "w02/2021",
        "W02/21",
        "2021-W03",
        "Total",
        "",
        None,
    ]
    assert set(
        evaluate_expression(
            spark, parse_week(col("x")), [*labels, "W01/0000", "W02/2021 "]
        )
    ) == {None}


def test_week_53_is_valid_only_in_iso_long_years(spark):
    years = range(1, 10000)
    expected = [date(year, 12, 28).isocalendar().week == 53 for year in years]
    assert (
        evaluate_expression(
            spark, is_iso_week(col("x")), [f"{year:04d}W53" for year in years]
        )
        == expected
    )


def test_week_arithmetic_matches_iso_calendar(spark):
    sundays = {
        index: date(1970, 1, 4) + timedelta(weeks=index) for index in range(-200, 3200)
    }
    weeks = [f"{sunday:%GW%V}" for sunday in sundays.values()]
    week = col("x")
    results = evaluate_expression(
        spark,
        struct(
            week_index(week), week_end_date(week), week_from_index(week_index(week))
        ),
        weeks,
    )
    assert [tuple(result) for result in results] == list(
        zip(sundays, sundays.values(), weeks)
    )


def test_null_markers_require_exact_match(spark):
    non_markers = [" ", "na", "NA ", "Null", "None", "nanx"]
    cleaned = evaluate_expression(
        spark, null_if_missing(col("x"), NULL_MARKERS), [*NULL_MARKERS, *non_markers]
    )
    assert cleaned == [None] * len(NULL_MARKERS) + non_markers


def test_split_fields_follows_csv_quoting_rules(spark):
    records = [
        ["a", " b ", ""],
        ["", "", ""],
        ["x;y", 'say "hi"', '"', ';";'],
        ["\\", "#"],
        ['";' * 20_000, "z"],
    ]
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, delimiter=";", quoting=quoting).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate_expression(spark, split_fields(col("x")), lines) == records * 2
    assert evaluate_expression(spark, count_fields(col("x")), lines) == [
        len(record) for record in records * 2
    ]


def test_unmatched_quote_is_treated_as_literal(spark):
    assert evaluate_expression(spark, split_fields(col("x")), ['"a;b', 'a"b;c']) == [
        ['"a', "b"],
        ['a"b', "c"],
    ]


def test_fields_are_quoted_only_when_needed(spark):
    cases = {
        " a ": " a ",
        "#a": "#a",
        "a;b": '"a;b"',
        'a"b': '"a""b"',
        "a\nb": '"a\nb"',
        None: None,
    }
    assert evaluate_expression(spark, quote_if_needed(col("x")), list(cases)) == list(
        cases.values()
    )
