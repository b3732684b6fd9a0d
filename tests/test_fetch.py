"""Fetching by key returns everything staging needs, and reads scale with bill count rather than history size."""

from datetime import date
from functools import partial

import pytest

from billrelay.defaults import INSTITUTION, RUN_TIME
from billrelay.jobs.fetch import fetch_sources, store_extracts
from billrelay.jobs.generate import generate
from billrelay.parameters import DayWindow, Scope
from billrelay.plans import narrowing
from billrelay.runtime import run_in_parallel
from billrelay.sources.stores import StagingStore
from tests.history import ExtendedHistoryExtracts
from tests.support import collect_row_multisets, counted_rows

DAY = DayWindow(date(2025, 3, 12), date(2025, 3, 12))


@pytest.fixture(scope="module")
def histories(spark, data_dir, tmp_path_factory):
    """Store the sample extracts sorted by key, with 1x and 10x the history."""
    root = tmp_path_factory.mktemp("histories")
    sources = {
        scale: ExtendedHistoryExtracts(spark, str(data_dir / "sf0.1"), scale)
        for scale in (1, 10)
    }
    return run_in_parallel(
        spark,
        [
            partial(store_extracts, source, f"{root}/{scale}")
            for scale, source in sources.items()
        ],
    )


def test_10x_history_reads_less_than_2x_rows_for_same_day(
    spark, histories, tmp_path, monkeypatch
):
    def run_staging(name, extracts):
        staging = StagingStore.create(spark, f"{tmp_path}/{name}")
        with counted_rows(spark, tmp_path / f"{name}-events") as metrics:
            run = generate(
                extracts,
                staging,
                Scope.ALL,
                DAY,
                INSTITUTION,
                self_funded=True,
                run_time=RUN_TIME,
            )
        assert run.bills() > 100
        return metrics, collect_row_multisets(
            {
                "rejects": staging.rejects(),
                **{table: staging.read(table) for table in staging.layouts},
            }
        )

    short_metrics, short_output = run_staging("short", histories[0])
    long_metrics, long_output = run_staging("long", histories[1])
    monkeypatch.setattr(narrowing, "LONGEST_NARROW_WINDOW_DAYS", 0)
    full_scan_metrics, expected = run_staging("whole", histories[0])
    _, fetched_output = run_staging(
        "fetched", fetch_sources(histories[1], DAY, f"{tmp_path}/sources")
    )

    assert short_output == long_output == fetched_output == expected
    assert (
        long_metrics["read"] < 2 * short_metrics["read"] < full_scan_metrics["read"] / 3
    )
    assert long_metrics["shuffled"] < full_scan_metrics["shuffled"] / 10
