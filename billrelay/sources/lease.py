"""A heartbeat-based lease that enforces a single writer per folder.

Each writer periodically renews its own heartbeat file under ``_writers`` and deletes it on exit. A new writer
starts its heartbeat and then polls the other files. If one is being renewed, its writer is active and
acquisition fails. If one is stale, its job is presumed dead: the new writer creates a revocation marker under
``_ousted`` and proceeds. If that job was only paused, it detects the marker before its next write and aborts.

A lease can be scoped to one partition of the folder, in which case writers of other partitions are ignored.

The protocol requires neither atomic renames nor synchronized clocks.
"""

from __future__ import annotations

import time
import uuid
from threading import Event, Thread

from pyspark.sql import SparkSession

from billrelay.runtime import (
    get_file_system,
    make_folder,
    glob_paths,
    get_modification_times,
)

RENEWAL_SECONDS = 2.0
STALE_SECONDS = 60.0


class WriterConflict(RuntimeError):
    """Raised when another job is, or may be, writing to the same folder."""


class Lease:
    """Context manager that holds an exclusive write lease on ``folder``, or on its partition ``part``."""

    def __init__(self, spark: SparkSession, folder: str, part: str = "") -> None:
        self._spark = spark
        self._folder = folder
        self._part = part.encode().hex()
        self._name = f"{uuid.uuid4().hex}-{self._part}"
        self._file_system, self._own_file = get_file_system(
            spark, f"{folder}/_writers/{self._name}"
        )
        self._ended = Event()
        self._renewer = Thread(target=self._keep_fresh, daemon=True)

    def check(self) -> None:
        """Raise ``WriterConflict`` if the lease has been released or revoked."""
        if self._ended.is_set() or glob_paths(
            self._spark, f"{self._folder}/_ousted/{self._name}"
        ):
            raise WriterConflict(
                f"this job no longer has the right to write to {self._folder}"
            )

    def __enter__(self) -> Lease:
        self._renew()
        self._renewer.start()
        try:
            self._outwait_killed_writers()
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *_) -> None:
        self._ended.set()
        self._renewer.join()
        self._file_system.delete(self._own_file, False)

    def _renew(self) -> None:
        self._file_system.create(self._own_file, True).close()

    def _keep_fresh(self) -> None:
        while not self._ended.wait(RENEWAL_SECONDS):
            self._renew()

    def _is_rival(self, writer_name: str) -> bool:
        return writer_name != self._name and (
            not self._part or writer_name.partition("-")[2] in ("", self._part)
        )

    def _outwait_killed_writers(self) -> None:
        previous_others = None
        while True:
            heartbeats = get_modification_times(
                self._spark, f"{self._folder}/_writers/*"
            )
            now, others = heartbeats[self._name], {
                name: heartbeats[name] for name in filter(self._is_rival, heartbeats)
            }
            if all(now - renewed_at >= STALE_SECONDS for renewed_at in others.values()):
                break
            if (
                previous_others is not None
                and not others.items() <= previous_others.items()
            ):
                raise WriterConflict(f"another job is writing to {self._folder}")
            previous_others = others
            time.sleep(RENEWAL_SECONDS / 2)
        for name in others:
            make_folder(self._spark, f"{self._folder}/_ousted/{name}")
