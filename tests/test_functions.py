"""Test column functions and line pricing against hand-calculated values and exact Python arithmetic."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from billrelay.functions.ids import derived_id
from billrelay.functions.text import parse_count
from billrelay.functions.times import parse_audit_timestamp, standard_time
from billrelay.parameters import DayWindow
from billrelay.plans.queries import priced_outpatient_lines


def evaluate_expression(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


def test_source_timestamp_parsing_is_strict(spark):
    expected = {
        "2025030902:30:00": "2025-03-09 02:30:00",
        "2024022923:59:59  ": "2024-02-29 23:59:59",
        "20250101 ": "2025-01-01 00:00:00",
        "00010101": "0001-01-01 00:00:00",
        "15821010": "1582-10-10 00:00:00",
        **dict.fromkeys(
            [
                None,
                "",
                " 20250101",
                "20250229",
                "19000229",
                "00000101",
                "20251301",
                "2025010124:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2025010110:00:60",
                "2025010110:00",
                "20250101\n",
                "2025-01-01",
                "２０２５０１０１",
            ]
        ),
    }
    assert evaluate_expression(spark, standard_time("text"), expected) == expected


def test_parse_audit_timestamp_accepts_two_formats(spark):
    expected = {
        "2025-03-09 02:30:00": "2025-03-09 02:30:00",
        "2025/3/9 2:30:00": "2025-03-09 02:30:00",
        "2025/03/09 12:30:00": "2025-03-09 12:30:00",
        **dict.fromkeys(
            [
                "2025-3-9 2:30:00",
                "2025/2/30 2:30:00",
                "2025/3/9 2:3:00",
                "2025-03-09 02:30:00 ",
                "",
            ]
        ),
    }
    assert (
        evaluate_expression(
            spark, parse_audit_timestamp("text").cast("string"), expected
        )
        == expected
    )


def test_parse_count_handles_valid_blank_and_malformed_input(spark):
    expected = {
        None: 0,
        " ": 0,
        "038": 38,
        "999999999": 999999999,
        "1234567890": None,
        "38+2": None,
        "3 ": None,
    }
    assert evaluate_expression(spark, parse_count("text"), expected) == expected


def test_derived_ids_depend_only_on_kind_and_key_columns(spark):
    def collect_ids(kind, num_partitions):
        df = spark.range(0, 2000, 1, num_partitions).selectExpr(
            "id div 20 AS a", "id % 20 AS b"
        )
        return [row[0] for row in df.select(derived_id(kind, "a", "b")).collect()]

    assert collect_ids("fee", 1) == collect_ids("fee", 7)
    assert len({*collect_ids("fee", 1), *collect_ids("visit", 1)}) == 4000


def test_day_window_includes_entire_first_and_last_day(spark):
    window = DayWindow(date(2025, 10, 1), date(2025, 10, 1))
    expected = {
        "2025093023:59:59": False,
        "20251001": True,
        "2025100123:59:59": True,
        "2025100200:00:00": False,
    }
    assert (
        evaluate_expression(spark, window.holds_source_time("text"), expected)
        == expected
    )


def test_day_window_splits_without_gaps_or_overlaps():
    parts = DayWindow(date(2025, 1, 1), date(2025, 1, 25)).split(10)
    assert [(part.first_day.day, part.last_day.day) for part in parts] == [
        (1, 10),
        (11, 20),
        (21, 25),
    ]
    with pytest.raises(ValueError, match="after the last day"):
        DayWindow(date(2025, 2, 1), date(2025, 1, 1))


def round_to_cents(value: Fraction, integer_digits: int) -> Decimal | None:
    cents = int(abs(value) * 100 + Fraction(1, 2)) * (-1 if value < 0 else 1)
    return Decimal(cents) / 100 if abs(cents) < 10 ** (integer_digits + 2) else None
