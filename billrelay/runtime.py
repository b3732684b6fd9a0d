"""Spark runtime utilities: session setup, shared scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

T = TypeVar("T")

#: Maximum number of key rows to broadcast (tens of megabytes).
MAX_BROADCAST_KEYS = 500_000

_WORKSPACE_KEY = "billrelay.workspace"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the full plan description after every stage, by default in its most verbose format.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables compress about 8x. Without this factor, Spark would broadcast oversized join inputs.
    "spark.sql.sources.fileCompressionFactor": "8",
    # A job generates a few hundred classes, which are reused by every date window and micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams never drop late rows, so their state keeps growing and should be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_OVERRIDDEN_SETTINGS = (
    "spark.sql.sources.fileCompressionFactor",
    "spark.sql.ui.explainMode",
)
# Reference-counts config overrides, with one (session, setting) entry per override in each active context.
_active_overrides: list[tuple[SparkSession, str]] = []
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("billrelay").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def sparing_driver(spark: SparkSession) -> Iterator[None]:
    """Temporarily base broadcast decisions on in-memory rather than on-disk size, and use simple explain mode.

    Intended for sessions not created by :func:`build_session`. Explicitly configured values are preserved; unset
    ones use the library defaults until the session's last active context exits.
    """
    with _overrides_lock:
        override_keys = [
            name
            for name in _OVERRIDDEN_SETTINGS
            if (spark, name) in _active_overrides or spark.conf.get(name, None) is None
        ]
        for name in override_keys:
            spark.conf.set(name, SESSION_SETTINGS[name])
            _active_overrides.append((spark, name))
    try:
        yield
    finally:
        with _overrides_lock:
            for name in override_keys:
                _active_overrides.remove((spark, name))
                if (spark, name) not in _active_overrides:
                    spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that large tables do not block small ones.

    Each action is submitted as soon as ``actions`` yields it. All finish before this returns or raises.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_file_system(spark: SparkSession, folder: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents on the path's file system."""
    fs, path = get_file_system(spark, folder)
    if not fs.mkdirs(path):
        raise OSError(f"cannot create {folder}")


def move_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Rename a folder within the same file system. ``target`` must not already exist."""
    fs, path = get_file_system(spark, folder)
    if not fs.rename(path, get_file_system(spark, target)[1]):
        raise OSError(f"cannot move {folder} to {target}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, path = get_file_system(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def count_paths(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, path = get_file_system(spark, pattern)
    return len(fs.globStatus(path) or [])


def get_modification_times(spark: SparkSession, pattern: str) -> dict[str, float]:
    """Map the base name of each path matching a glob pattern to its modification time in epoch seconds."""
    fs, path = get_file_system(spark, pattern)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in fs.globStatus(path) or []
    }


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch folder for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="billrelay-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names, inside any open :func:`workspace`."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    scratch_root = sc.getLocalProperty(_WORKSPACE_KEY) or scratch_root
    if not scratch_root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_root = _get_local_temp_dir().name
    return f"{scratch_root.rstrip('/')}/billrelay-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Place all scratch files created in this context in a new shared folder, and delete it on exit.

    A returned DataFrame may be backed by a scratch table, which must outlive the call that created it.
    Write or show such results inside a workspace to avoid leaking scratch files.
    """
    sc = spark.sparkContext
    workspace_path = new_scratch_path(spark, "workspace")
    previous_workspace = sc.getLocalProperty(_WORKSPACE_KEY)
    sc.setLocalProperty(_WORKSPACE_KEY, workspace_path)
    try:
        yield
    finally:
        sc.setLocalProperty(_WORKSPACE_KEY, previous_workspace)
        fs, path = get_file_system(spark, workspace_path)
        fs.delete(path, True)


def materialize(
    rows: DataFrame, path: str | None = None, read_session: SparkSession | None = None
) -> DataFrame:
    """Write rows as Parquet to a new shared folder and read them back, by default in the same session.

    This truncates lineage, so the result survives executor loss. It also gives the optimizer accurate size
    statistics and enables column pruning.
    """
    spark = read_session or rows.sparkSession
    path = path or new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Context manager that stores each intermediate table in a new shared folder and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own_folders: dict[str, DataFrame | None] = {}

    def keep(self, rows: DataFrame, instead_of: DataFrame | None = None) -> DataFrame:
        """:func:`materialize` rows, then release ``instead_of`` if this scratch space owns it."""
        folder = new_scratch_path(self._spark, "step")
        self._own_folders[folder] = None
        table = self._own_folders[folder] = materialize(rows, folder, self._spark)
        if instead_of is not None:
            self.release(instead_of)
        return table

    def release(self, table: DataFrame) -> None:
        """Delete a table returned by :meth:`keep`. Does nothing for any other table."""
        for folder, tracked_table in list(self._own_folders.items()):
            if tracked_table is table:
                self._remove(folder)

    def hand_over(self, table: DataFrame) -> DataFrame:
        """Exclude a table from cleanup, so that results backed by it stay readable after the context exits."""
        self._own_folders = {
            folder: tracked_table
            for folder, tracked_table in self._own_folders.items()
            if tracked_table is not table
        }
        return table

    def _remove(self, folder: str) -> None:
        del self._own_folders[folder]
        fs, path = get_file_system(self._spark, folder)
        fs.delete(path, True)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        for folder in list(self._own_folders):
            self._remove(folder)


@contextmanager
def materialized(
    rows: DataFrame, read_session: SparkSession | None = None
) -> Iterator[DataFrame]:
    """:func:`materialize` rows for the duration of the context, and delete the scratch folder on exit."""
    with ScratchSpace(read_session or rows.sparkSession) as scratch:
        yield scratch.keep(rows)


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``row_count``, an upper bound, is within the broadcast limit."""
    return broadcast(keys) if row_count <= MAX_BROADCAST_KEYS else keys
