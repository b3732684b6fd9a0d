"""The run summary returned by a job."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from billrelay.parameters import Scope


@dataclass(frozen=True)
class Run:
    """A single job run, identified in its ledger entries by ``id``.

    ``found`` holds its bill counts by visit type, self-funded flag and state at the start of the run.
    """

    id: str
    found: Mapping[tuple[str, str, str], int]

    @classmethod
    def over(cls, worklist: DataFrame) -> Run:
        """Create a run from a worklist. Only a few aggregated counts are collected to the driver."""
        counts = (
            worklist.groupBy("mdtrt_type", "self_funded_flag", "upload_stas")
            .count()
            .collect()
        )
        return cls(uuid.uuid4().hex, {row[:3]: row["count"] for row in counts})

    def bills(self, scope: Scope = Scope.ALL, state: str | None = None) -> int:
        """Count the run's bills in a scope, optionally filtered by their initial ``state``."""
        return sum(
            bill_count
            for (visit_type, _, initial_state), bill_count in self.found.items()
            if visit_type in scope.visit_types and state in (None, initial_state)
        )

    @property
    def classes(self) -> set[tuple[str, str]]:
        """The distinct (visit type, self-funded flag) pairs among the run's bills."""
        return {
            (visit_type, self_funded_flag)
            for visit_type, self_funded_flag, _ in self.found
        }

    @property
    def had_work(self) -> bool:
        """Whether the run had any bills to process."""
        return bool(self.found)
