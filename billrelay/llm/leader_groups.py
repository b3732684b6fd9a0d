"""Partition ordered sets into bounded-size blocks so that similarity join candidates reach the same task.

The *leader* of a prefix token is the smallest node that contains it, and each node is assigned to the leaders of
its prefix tokens. Two linked nodes are joined only in the leader group of their first common token.
Near-duplicates share most leaders, so a set is shuffled a few times rather than once per token.

Each leader group is split into blocks, and a task joins two blocks using a ``prefix_tree``. It returns one row per
node, with a node that it is connected to and its link count. Pairs are never materialized.

*Passive* members of a group need not be compared with each other, which avoids quadratic cost in two skewed cases:

- Many texts share a passage but have too much unique content to be similar. The passage starts so late in their
  token order that it could only link them to smaller sets, so they are passive.
- Many texts are near-duplicates. If link counts are not needed, a few joins along a tree of the blocks connect most
  of them. Those are then marked passive, and every other member is still compared with all of them.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from billrelay.llm.arrays import unpack
from billrelay.llm.prefix_tree import SetJoin
from billrelay.operators.graphs import connected_components
from billrelay.operators.keyed import splittable_join
from billrelay.operators.rows import union_by_name
from billrelay.runtime import ScratchSpace

# Fixed overhead added to each set's token count, so that the number of sets per block is also bounded.
_SET_OVERHEAD_TOKENS = 512
# Up to this many active blocks, joining them all at once is cheaper than a second pass.
_FEW_BLOCKS = 4
_CHILDREN_PER_BLOCK = 16


class LeaderGroups:
    """Similarity self-join of ``node_sets``.

    The input is the output of ``shingles.build_ordered_shingle_sets`` with a ``node`` ID and a ``copies`` count.
    """

    def __init__(
        self,
        node_sets: DataFrame,
        threshold: Fraction,
        block_tokens: int,
        scratch: ScratchSpace,
    ) -> None:
        self._sets = node_sets.select("node", "copies", "tokens")
        self._threshold = threshold
        self._block_tokens = block_tokens
        self._scratch = scratch
        self._members = self._in_blocks(scratch.keep(_assign_leader_groups(node_sets)))

    def components_and_links(self) -> DataFrame:
        """Return each linked ``node``, its number of linked copies (``links``) and ``component`` (null for roots)."""
        edges = self._join(self._members, _all_partner_blocks())
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        return link_counts.join(
            connected_components(edges, "node", "root"), "node", "left"
        )

    def components(self) -> DataFrame:
        """Return ``node`` and ``component`` only, skipping comparisons between nodes known to be connected."""
        is_large_group = col("active_blocks") > _FEW_BLOCKS
        edges = self._join(
            self._members,
            when(is_large_group, _tree_partner_blocks()).otherwise(
                _all_partner_blocks()
            ),
        )
        initial_components = connected_components(edges, "node", "root")
        large_groups = self._members.filter(is_large_group)
        if large_groups.isEmpty():
            return initial_components
        remaining_edges = self._join(
            self._in_blocks(
                self._scratch.keep(
                    _mark_heaviest_component_passive(large_groups, initial_components)
                )
            ),
            _all_partner_blocks(),
        )
        if remaining_edges.isEmpty():
            return initial_components
        return connected_components(
            union_by_name([initial_components.toDF("node", "root"), remaining_edges]),
            "node",
            "root",
        )

    def _in_blocks(self, memberships: DataFrame) -> DataFrame:
        """Add each member's ``block`` and its group's ``blocks`` and ``active_blocks`` counts.

        Active blocks are numbered first. Passive members that would not fill a block are treated as active.
        Groups with no active members are dropped.
        """

        def count_blocks(condition: Column) -> Column:
            return least(
                ceil(_weight(condition) / self._block_tokens), count_if(condition)
            )

        is_passive = col("passive")
        node_hash = xxhash64("node")
        split_passive = _weight(is_passive) > self._block_tokens
        active_blocks = when(split_passive, count_blocks(~is_passive)).otherwise(
            count_blocks(lit(True))
        )
        layouts = memberships.groupBy("leader").agg(
            active_blocks.alias("active_blocks"),
            (
                active_blocks
                + when(split_passive, count_blocks(is_passive)).otherwise(0)
            ).alias("blocks"),
            bool_or(~is_passive).alias("has_work"),
        )
        passive_offset = col("active_blocks")
        passive_blocks = col("blocks") - col("active_blocks")
        passive_block_id = when(
            is_passive & (passive_blocks > 0),
            passive_offset + pmod(node_hash, passive_blocks),
        )
        members = splittable_join(
            memberships, layouts.filter("has_work").drop("has_work"), "leader"
        )
        return members.withColumn(
            "block", passive_block_id.otherwise(pmod(node_hash, "active_blocks"))
        )

    def _join(self, members: DataFrame, partner_blocks: Column) -> DataFrame:
        """Join each block with its partners, returning ``node``, a connected ``root`` and a partial ``links`` count."""
        threshold = self._threshold

        def join_block_pair(block_pair: pa.Table) -> pa.Table:
            return _join_blocks(block_pair, threshold)

        return self._scratch.keep(
            members.join(self._sets, "node")
            .withColumn("other_block", explode(partner_blocks))
            .withColumns(
                {
                    "low": least("block", "other_block"),
                    "high": greatest("block", "other_block"),
                }
            )
            .select(
                "leader",
                "low",
                "high",
                "block",
                "node",
                "copies",
                "tokens",
                "led_tokens",
            )
            .groupBy("leader", "low", "high")
            .applyInArrow(join_block_pair, "node long, root long, links long")
        )


def _assign_leader_groups(node_sets: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``leader``, with the node's prefix tokens that map to that leader.

    The first common token of a linked pair is always early in the smaller set. A token that is never early therefore
    needs no leader, and a member is ``passive`` if none of its tokens in the group is early.
    """
    postings = node_sets.select(
        "node", "size", "n_early", posexplode("prefix").alias("place", "token")
    ).select("node", "size", "token", (col("place") >= col("n_early")).alias("late"))
    leaders = (
        postings.groupBy("token")
        .agg(
            F.min("node").alias("leader"),
            ((count("*") > 1) & ~bool_and("late")).alias("may_link"),
        )
        .filter("may_link")
        .select("token", "leader")
    )
    return (
        splittable_join(postings, leaders, "token")
        .groupBy("leader", "node", "size")
        .agg(
            collect_list("token").alias("led_tokens"), bool_and("late").alias("passive")
        )
    )


def _mark_heaviest_component_passive(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Make each group's heaviest component its passive set, unless the current passive set has a higher weight."""
    labeled_members = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    heaviest = F.max(struct("weight", "component"))
    selected_components = (
        labeled_members.groupBy("leader", "component")
        .agg(
            _weight(lit(True)).alias("weight"),
            _weight(col("passive")).alias("passive_weight"),
        )
        .groupBy("leader")
        .agg(
            when(
                heaviest["weight"] >= F.sum("passive_weight"), heaviest["component"]
            ).alias("chosen")
        )
    )
    is_passive = coalesce(col("component") == col("chosen"), "passive").alias("passive")
    return splittable_join(labeled_members, selected_components, "leader").select(
        "leader", "node", "size", "led_tokens", is_passive
    )


def _weight(condition: Column) -> Column:
    return F.sum(when(condition, col("size") + _SET_OVERHEAD_TOKENS).otherwise(0))


def _all_partner_blocks() -> Column:
    """Pair an active block with every block in its group, and a passive block with the active blocks only."""
    num_partners = when(col("block") < col("active_blocks"), col("blocks")).otherwise(
        col("active_blocks")
    )
    return sequence(lit(0), num_partners - 1)


def _tree_partner_blocks() -> Column:
    """Pair a block with its parent and children in a shallow tree of its group's blocks."""
    block = col("block")
    children = sequence(
        block * _CHILDREN_PER_BLOCK + 1, (block + 1) * _CHILDREN_PER_BLOCK
    )
    adjacent_blocks = array_append(children, floor((block - 1) / _CHILDREN_PER_BLOCK))
    return F.filter(
        adjacent_blocks, lambda block_id: block_id.between(0, col("blocks") - 1)
    )


def _join_blocks(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Index the higher-numbered block in a prefix tree and probe it with the lower one, or self-join a single block."""
    node, copies, block, low, high = (
        members[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
    )
    probes = None if low[0] == high[0] else np.flatnonzero(block == low)
    leader_tokens = members["led_tokens"].combine_chunks().flatten().to_numpy()
    set_join = SetJoin(*unpack(members["tokens"], np.int64), threshold)

    root = node.copy()
    link_counts = np.zeros(len(node), np.int64)
    for member, matches in set_join.links(
        np.flatnonzero(block == high), probes, leader_tokens
    ):
        link_counts[member] += copies[matches].sum()
        link_counts[matches] += copies[member]
        roots = np.append(root[matches], root[member])
        if roots.min() < roots.max():
            root[np.isin(root, roots[roots > roots.min()])] = roots.min()
    return pa.table(
        {
            "node": node[link_counts > 0],
            "root": root[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )
