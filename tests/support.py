"""Test helpers for building small extract directories and comparing results."""

import json
import shutil
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from billrelay.defaults import INSTITUTION
from billrelay.runtime import run_in_parallel
from billrelay.sources.extracts import Extracts
from billrelay.sources.hospital_layouts import HOSPITAL_LAYOUTS
from billrelay.sources.monthly import MonthlyTable


def _typed(value, field: pa.Field):
    return (
        Decimal(value)
        if value is not None and pa.types.is_decimal(field.type)
        else value
    )


def run_sql(directory: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on a directory's Parquet tables and return the column names and rows."""
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    result = connection.execute(sql)
    return [column[0] for column in result.description], result.fetchall()


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset for order-independent comparison, optionally selecting columns first."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def collect_row_multisets(tables: Mapping[str, DataFrame]) -> dict[str, Counter]:
    """Collect each table as a multiset of JSON rows, keyed by table name."""
    spark = next(iter(tables.values())).sparkSession
    tasks = [
        partial(bag, df.selectExpr("to_json(struct(*))")) for df in tables.values()
    ]
    return dict(zip(tables, run_in_parallel(spark, tasks), strict=True))


def collect_extract_rows(spark, directory: str) -> dict[str, Counter]:
    """Collect the rows of all ten extracts in a directory."""
    extracts = Extracts(spark, directory)
    return collect_row_multisets({table: extracts[table] for table in HOSPITAL_LAYOUTS})


def assert_matches_sql(rows: DataFrame, directory: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names and rows as the DuckDB query result."""
    columns, expected = run_sql(directory, sql)
    assert rows.columns == columns
    assert bag(rows) == Counter(expected), f"on the tables in {directory}"


def get_physical_plan(rows: DataFrame) -> str:
    """Return the current physical plan. After an action, it reflects adaptive query execution."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counted_rows(spark, log_dir: Path) -> Iterator[Counter]:
    """Yield a counter of the block's task metrics, populated on exit from an event log in a new directory.

    The keys are 'read' and 'shuffled' (row counts), 'tasks' and 'shuffled bytes'.
    """
    log_dir.mkdir()
    sc = spark._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as events:
        for line in events:
            if line.startswith('{"Event":"SparkListenerTaskEnd"') and (
                metrics := json.loads(line).get("Task Metrics")
            ):
                totals["read"] += metrics["Input Metrics"]["Records Read"]
                totals["shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals["shuffled bytes"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                totals["tasks"] += 1


@contextmanager
def started_together(spark) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits checks to a thread pool. Small Spark jobs mostly wait, so they run concurrently."""
    pool = ThreadPoolExecutor(6)
    try:
        yield lambda check, *args: pool.submit(
            inheritable_thread_target(spark)(check), *args
        )
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_param_values(request, param_name: str) -> list:
    """Return a parameter's values across the tests selected to run in the requesting module."""
    items = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return [
        item.callspec.params[param_name]
        for item in items
        if param_name in item.callspec.params
    ]


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopped_while_writing(table):
    """Simulate a crash after about half of the rows have been appended to the table."""
    original_append = MonthlyTable.append

    def failing_append(self, rows, *revision):
        if self.path.endswith(f"/{table}"):
            original_append(self, rows.sample(0.5, seed=1), *revision)
            raise SimulatedCrash
        original_append(self, rows, *revision)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(MonthlyTable, "append", failing_append)
        yield
