"""Helpers for replaying a folder's tables through a streaming job and returning its output."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billrelay.defaults import CATCH_UP_DATES, DELIVERY_DATES, INSTITUTION, RUN_TIME
from billrelay.functions.times import day_of
from billrelay.reports.tallies import sum_columns, with_counts_and_totals
from billrelay.runtime import new_scratch_path
from billrelay.sources.extracts import Extracts, StagingDump
from billrelay.sources.staging_layouts import BILL_DAY, SOURCE_KEY
from billrelay.sources.stores import ExchangeStore, StagingStore
from billrelay.streaming.invoices import match_invoices, read_matches
from billrelay.streaming.totals import (
    daily_totals_table,
    start_daily_totals_stream,
    start_period_totals_stream,
    period_totals_table,
)

_SETTLEMENT_TABLES = ("outpatient_settlements", "inpatient_settlements")


def _tables(extracts: Extracts, *table_names: str) -> dict[str, DataFrame]:
    return {name: extracts[name] for name in table_names}


def _create_scratch_stores(spark: SparkSession) -> tuple[StagingStore, ExchangeStore]:
    staging = StagingStore.create(spark, new_scratch_path(spark, "staging"))
    return staging, ExchangeStore.create(spark, new_scratch_path(spark, "exchange"))
