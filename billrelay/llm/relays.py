"""Multi-hop all-to-all shuffle between groups that avoids creating a Spark row for every pair of groups.

Group ids start at 0. Each hop replaces one more digit of a row's sender id with the corresponding digit of its
receiver id. Rows that take the same hop are packed into one bundle. Each group therefore sends a bounded number
of bundles per hop, and the number of hops is logarithmic in the number of groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from billrelay.llm.arrays import run_start_mask


@dataclass(frozen=True)
class ShuffleRoute:
    """Routing plan for rows with schema ``ddl``, from the group in column ``sender`` to the group in ``receiver``."""

    ddl: str
    sender: str
    receiver: str
    base: int
    hops: int

    @classmethod
    def between(
        cls, n_groups: int, max_fanout: int, ddl: str, sender: str, receiver: str
    ) -> ShuffleRoute:
        """Build the route with the fewest hops in which each group sends at most ``max_fanout`` bundles per hop."""
        hops = next(hops for hops in count(1) if max_fanout**hops >= n_groups)
        return cls(
            ddl,
            sender,
            receiver,
            next(base for base in count(1) if base**hops >= n_groups),
            hops,
        )

    @property
    def schema(self) -> str:
        """The DDL schema of the bundles."""
        return f"stop long, rows array<struct<{self.ddl}>>"

    def bundle(self, rows: pa.Table, hop: int = 1) -> pa.Table:
        """Pack a group's rows into one bundle per destination for the given hop."""
        stride = self.base ** (self.hops - hop)
        senders = rows[self.sender].to_numpy()
        receivers = rows[self.receiver].to_numpy()
        destinations = receivers - receivers % stride + senders % stride
        order = np.argsort(destinations, kind="stable")
        starts = np.flatnonzero(run_start_mask(destinations[order]))
        columns = [column.combine_chunks() for column in rows.take(order).columns]
        offsets = pa.array(np.append(starts, len(order)), pa.int32())
        bundles = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, rows.column_names)
        )
        return pa.table({"stop": destinations[order[starts]], "rows": bundles})

    def deliver(self, bundles: DataFrame) -> GroupedData:
        """Forward first-hop bundles through the remaining hops and group them by receiver."""
        for hop in range(2, self.hops + 1):
            bundles = self._relay(bundles, hop)
        return bundles.groupBy("stop")

    def _relay(self, bundles: DataFrame, hop: int) -> DataFrame:
        def rebundle(incoming: pa.Table) -> pa.Table:
            return self.bundle(deserialize_bundles(incoming), hop)

        return bundles.groupBy("stop").applyInArrow(rebundle, self.schema)


def deserialize_bundles(bundles: pa.Table) -> pa.Table:
    """Flatten bundles into a table of their rows."""
    rows = bundles["rows"].combine_chunks().flatten()
    return pa.table(rows.flatten(), names=[field.name for field in rows.type])
