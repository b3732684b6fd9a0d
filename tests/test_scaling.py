"""Test that read and shuffle volumes scale with the size of a run or micro-batch, not with historical data."""

from datetime import date

import pytest
from pyspark.sql.functions import col, format_string

from billrelay.defaults import INSTITUTION
from billrelay.parameters import DayWindow
from billrelay.sources.monthly import MonthlyTable, WriterPartition
from tests.support import counted_rows

HISTORY, BATCH = 50_000, 5


def test_single_day_read_avoids_full_month_scan(spark, tmp_path):
    table = MonthlyTable(WriterPartition(spark, str(tmp_path)), "table", "id bigint")
    table.append(
        spark.range(310_000).withColumn(
            "bill_day", format_string("2025-03-%02d", col("id") % 31 + 1)
        )
    )
    with counted_rows(spark, tmp_path / "events") as row_counts:
        assert (
            len(table.read(DayWindow(date(2025, 3, 12), date(2025, 3, 12))).collect())
            == 10_000
        )
    assert row_counts["read"] < 31_000
