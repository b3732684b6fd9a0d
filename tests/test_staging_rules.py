"""Test the staging rules on hand-written bills with manually computed expected records."""

from datetime import date

import pytest

from billrelay.defaults import INSTITUTION
from billrelay.parameters import DayWindow
from billrelay.plans import queries

MARCH = DayWindow(date(2025, 3, 1), date(2025, 3, 31))


def test_date_and_status_filters_are_pushed_down(spark, data_dir, capsys):
    queries.discover_outpatient_bills(spark, str(data_dir / "sf0.001"), MARCH).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    for pushed_filter in (
        "GreaterThanOrEqual(sfrq,20250301)",
        "LessThan(sfrq,20250401)",
        "(ybjszt,2)",
    ):
        assert pushed_filter in plan
