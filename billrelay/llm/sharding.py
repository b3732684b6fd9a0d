"""Assign documents to balanced shards, co-locating linked documents with balanced label propagation.

Linked documents are first grouped by their lowest-id neighbour, and whole groups are assigned to shards in
descending order of size. In each round, a document then proposes a move to the shard that holds most of its
neighbours. Moves are accepted in descending order of gain, up to a quota for each pair of shards. The quota covers
pairwise swaps, moves into spare capacity and cycles of moves among full shards, so no shard exceeds its capacity.
Unlinked documents have no gain in any shard; they skip the rounds and fill the remaining capacity afterwards.
Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).

Only ids are shuffled, no Python runs on the executors, and only counts are collected to the driver.
"""

import json
from collections import Counter
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    desc,
    expr,
    from_json,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from billrelay.functions.money import or_zero
from billrelay.llm.rings import find_cycles
from billrelay.operators.keyed import splittable_join
from billrelay.operators.ordered import add_running_totals, add_range_partitioned_totals
from billrelay.operators.rows import union_by_name
from billrelay.runtime import ScratchSpace, materialize

#: Limited because tables with one or two rows per shard are broadcast.
MAX_SHARDS = 100_000

# Rows are ranked in blocks, so that no window partition holds a whole shard.
_ROWS_PER_BLOCK = 200_000
_MIN_BLOCKS = 64
_GROUP_SORT_COLUMNS = ("rank", "node")
# Maximum shard pairs searched for cycles per round, most pending moves first. Covers all pairs for up to 316 shards.
_PAIRS_PER_ROUND = 100_000


def find_duplicate_links(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return links (``left``, ``right``) from the lowest-id document of each text to its exact duplicates.

    Texts are compared in full by SHA-256, regardless of length. Null texts produce no links.
    """
    digests = materialize(
        docs.select(
            col(id_col).alias("right"), unhex(sha2(text_col, 256)).alias("digest")
        ).dropna()
    )
    groups = digests.groupBy("digest").agg(
        F.min("right").alias("left"), F.max("right").alias("last")
    )
    duplicate_groups = groups.filter(col("left") < col("last"))
    return (
        splittable_join(digests, duplicate_groups, "digest")
        .filter(col("left") != col("right"))
        .select("left", "right")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    *,
    id_col: str = "doc_id",
    max_rounds: int = 6,
) -> DataFrame:
    """Return ``doc_id``, ``shard`` (zero-based) and ``slot`` (consecutive from 0 per shard) for every document.

    Shard sizes differ by at most one document, after any number of rounds. ``links`` has the columns ``left``
    and ``right``. A group larger than a shard fills one and overflows into others. Slots are ordered by a hash
    of the id, so the order within a shard is pseudorandom. The result does not depend on input partitioning.

    Rows with the same id count as one document, as do all rows with a null id. Links are deduplicated, and
    self-links and links with a null or unknown endpoint are dropped. Other columns are ignored, so a document has
    the same weight whether its text is null, empty or very long. Empty input produces an empty result.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        nodes = scratch.keep(docs.select(col(id_col).alias("node")).distinct())
        edges = scratch.keep(_build_bidirectional_edges(links, nodes))
        num_nodes = nodes.count()
        num_blocks = max(_MIN_BLOCKS, num_nodes // _ROWS_PER_BLOCK)
        capacities = spark.range(shards, numPartitions=1).select(
            col("id").cast("int").alias("shard"),
            (num_nodes // shards + (col("id") < num_nodes % shards).cast("long")).alias(
                "capacity"
            ),
        )

        assignments = _seeds(
            edges, capacities, shards, num_nodes // shards + 1, scratch
        )
        for follow_lower_ids in islice(cycle((None, True, None, False)), max_rounds):
            proposals, is_unrestricted = (
                scratch.keep(_propose_moves(edges, assignments, follow_lower_ids)),
                follow_lower_ids is None,
            )
            if proposals.filter("could_gain").isEmpty():
                break
            assignments = scratch.keep(
                _apply_moves(
                    proposals,
                    _compute_remaining_capacity(assignments, capacities),
                    num_blocks,
                    is_unrestricted,
                ),
                instead_of=assignments,
            )
            scratch.release(proposals)
            if is_unrestricted and assignments.filter("moved").isEmpty():
                break

        unlinked = _add_row_numbers(
            nodes.join(assignments, "node", "left_anti"), [], num_blocks
        )
        unlinked_assignments = _fill_shards(
            unlinked,
            _compute_remaining_capacity(assignments, capacities),
            largest_room=num_nodes // shards + 1,
        )
        all_assignments = materialize(
            union_by_name([assignments.select("node", "shard"), unlinked_assignments])
        )
    with_slots = _add_row_numbers(all_assignments, ["shard"], num_blocks)
    return with_slots.select(
        col("node").alias("doc_id"), "shard", col("number").alias("slot")
    )


def find_cross_shard_links(links: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the links whose endpoints :func:`assign_shards` assigned to different shards."""
    edges = links.select("left", "right")
    for endpoint in ("left", "right"):
        endpoint_shards = assignments.select(
            col("doc_id").alias(endpoint), col("shard").alias(f"{endpoint}_shard")
        )
        edges = splittable_join(
            edges.withColumn(
                endpoint, col(endpoint).cast(assignments.schema[0].dataType)
            ),
            endpoint_shards,
            endpoint,
        )
    return edges.filter(col("left_shard") != col("right_shard"))


def write_shards(
    docs: DataFrame, assignments: DataFrame, path: str, id_col: str = "doc_id"
) -> None:
    """Write every row to its partition ``path/shard=N`` in slot order, replacing any shard or slot column."""
    rows = docs.drop("shard", "slot").alias("rows")
    shard_slots = assignments.alias("places")
    (
        rows.join(shard_slots, col(f"rows.{id_col}").eqNullSafe(col("places.doc_id")))
        .select("rows.*", "places.shard", "places.slot")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _build_bidirectional_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each distinct link between two known documents in both directions, as ``node`` and ``neighbour``."""
    left, right = (
        col(endpoint).cast(nodes.schema["node"].dataType)
        for endpoint in ("left", "right")
    )
    pairs = links.filter(left != right).select(
        least(left, right).alias("low"), greatest(left, right).alias("high")
    )
    for endpoint in ("low", "high"):
        pairs = splittable_join(pairs, nodes.toDF(endpoint), endpoint, "left_semi")
    return pairs.distinct().selectExpr(
        "stack(2, low, high, high, low) AS (node, neighbour)"
    )


def _add_row_numbers(
    df: DataFrame, keys: Sequence[str], num_blocks: int, first_by: Column | None = None
) -> DataFrame:
    """Add a zero-based row ``number`` per group of ``keys``, ordered by ``first_by`` and then by a hash of the node."""
    node_hash = xxhash64("node", *keys)
    block = pmod(node_hash, lit(num_blocks)) + (
        0 if first_by is None else first_by * num_blocks
    )
    numbered = add_running_totals(
        df.withColumn("one", lit(1)),
        keys,
        [node_hash, "node"],
        block,
        {"number": "one"},
    )
    return numbered.withColumn("number", col("number") - 1).drop("one")


def _seeds(
    edges: DataFrame,
    capacities: DataFrame,
    shards: int,
    largest_room: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return a materialized table with the initial ``shard`` of every linked ``node``.

    Groups are assigned in snake order by descending size, so shard loads differ by at most the largest group. A
    shard's overflow (its smallest groups, or the rest of an oversized one) is moved to shards with spare capacity.
    """
    members = scratch.keep(
        edges.groupBy("node").agg(least("node", F.min("neighbour")).alias("leader"))
    )
    groups = members.groupBy("leader").agg(
        (-F.count("*")).alias("largest_first"), lit(1).alias("one")
    )
    ranked = add_range_partitioned_totals(
        groups, [], ["largest_first", "leader"], {"rank": "one"}, scratch
    )
    snake_index = (col("rank") - 1) % (2 * shards)
    group_shards = ranked.select(
        "leader",
        "rank",
        "one",
        least(snake_index, 2 * shards - 1 - snake_index).cast("int").alias("shard"),
    )
    with_load = add_range_partitioned_totals(
        splittable_join(members, group_shards, "leader"),
        ["shard"],
        _GROUP_SORT_COLUMNS,
        {"load": "one"},
        scratch,
    )
    with_load = scratch.keep(with_load.join(broadcast(capacities), "shard"))
    overflow = with_load.filter("load > capacity").select(*_GROUP_SORT_COLUMNS, "one")
    if overflow.isEmpty():
        return with_load.select("node", "shard")
    numbered = add_range_partitioned_totals(
        overflow, [], _GROUP_SORT_COLUMNS, {"number": "one"}, scratch
    )
    reassigned = _fill_shards(
        numbered.selectExpr("node", "number - 1 AS number"),
        _compute_remaining_capacity(with_load, capacities),
        largest_room,
    )
    return scratch.keep(
        union_by_name(
            [with_load.filter("load <= capacity").select("node", "shard"), reassigned]
        )
    )


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, follow_lower_ids: bool | None
) -> DataFrame:
    """Return every assigned node with its ``shard``, and the ``target`` and ``gain`` of its proposed move, if any.

    Two neighbours that each moved to the other's shard would oscillate indefinitely. To break the symmetry, some
    rounds only allow moves to a shard with a lower-id neighbour, and others only to a shard without one. The rounds
    in between are unrestricted, because a full shard only accepts a node through a swap, and the two moves of a swap
    may go in opposite id directions.
    """
    neighbour_shards = splittable_join(
        edges, assignments.select(col("node").alias("neighbour"), "shard"), "neighbour"
    )
    neighbour_counts = (
        union_by_name([neighbour_shards, assignments.select("node", "shard")])
        .groupBy("node", "shard")
        .agg(
            F.count("neighbour").alias("neighbours"),
            bool_or(col("neighbour").isNull()).alias("own"),
            bool_or(col("neighbour") < col("node")).alias("has_lower_id"),
        )
    )
    is_eligible = ~col("own") & (
        follow_lower_ids is None or col("has_lower_id") == follow_lower_ids
    )
    candidate = struct("neighbours", xxhash64("node", "shard").alias("lot"), "shard")
    best_candidates = neighbour_counts.groupBy("node").agg(
        F.max(when(col("own"), col("shard"))).alias("shard"),
        F.max(when(col("own"), col("neighbours"))).alias("at_home"),
        F.max("neighbours").alias("at_most"),
        F.max(when(is_eligible, candidate)).alias("best"),
    )
    gain = col("best.neighbours") - col("at_home")
    return best_candidates.select(
        "node",
        "shard",
        when(gain > 0, col("best.shard")).alias("target"),
        gain.alias("gain"),
        (col("at_most") > col("at_home")).alias("could_gain"),
    )


def _compute_remaining_capacity(
    assignments: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Return the remaining document capacity of each ``shard`` as ``room``."""
    loads = broadcast(assignments.groupBy("shard").count())
    return capacities.join(loads, "shard", "left").select(
        "shard", (col("capacity") - or_zero("count")).alias("room")
    )


def _compute_move_quotas(moves: DataFrame, remaining_capacity: DataFrame) -> DataFrame:
    """Return the move ``quota`` per ``shard`` and ``target``: swaps plus a share of the target's spare capacity."""
    pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    preceding_sources = (
        Window.partitionBy("target")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unmatched_moves = col("count") - col("swaps")
    available_capacity = greatest(
        col("room") - or_zero(F.sum(unmatched_moves).over(preceding_sources)), lit(0)
    )
    return (
        moves.groupBy("shard", "target")
        .count()
        .withColumn(
            "swaps", F.sum("count").over(pair_window) - F.max("count").over(pair_window)
        )
        .join(
            broadcast(remaining_capacity.withColumnRenamed("shard", "target")), "target"
        )
        .select(
            "shard",
            "target",
            "count",
            (col("swaps") + least(unmatched_moves, available_capacity)).alias("quota"),
        )
    )


def _compute_move_limits(quotas: DataFrame, divisor: int) -> DataFrame:
    """Add the moves ``allowed`` per ``shard`` and ``target``: the quota plus cyclic moves, divided by ``divisor``.

    Counts are rounded up per cycle, so that inflow still equals outflow for every shard in the cycle.
    """
    over_quota = quotas.selectExpr(
        "shard", "target", "count - quota AS waiting"
    ).filter("waiting > 0")
    top_pairs = over_quota.orderBy(desc("waiting"), "shard", "target").take(
        _PAIRS_PER_ROUND
    )
    cycle_moves = Counter()
    for cycle_edges, count in find_cycles(
        {(shard, target): pending for shard, target, pending in top_pairs}
    ):
        cycle_moves.update(dict.fromkeys(cycle_edges, -(-count // divisor)))
    cycle_moves_json = json.dumps(
        [
            {"shard": shard, "target": target, "turns": n}
            for (shard, target), n in cycle_moves.items()
        ]
    )
    cycle_moves_df = quotas.sparkSession.range(1, numPartitions=1).select(
        inline(
            from_json(
                lit(cycle_moves_json),
                "array<struct<shard int, target int, turns long>>",
            )
        )
    )
    allowed = ceil(col("quota") / divisor) + or_zero("turns")
    return quotas.join(
        broadcast(cycle_moves_df), ["shard", "target"], "left"
    ).withColumn("allowed", allowed)


def _apply_moves(
    proposals: DataFrame,
    remaining_capacity: DataFrame,
    num_blocks: int,
    is_unrestricted: bool,
) -> DataFrame:
    """Return every node with its ``shard`` after the round, and whether it ``moved``.

    An unrestricted round uses half of each quota, highest gain first; otherwise two halves of a group would just swap.
    """
    moves = proposals.filter(col("target").isNotNull())
    ranked_moves = _add_row_numbers(
        moves, ["shard", "target"], num_blocks, first_by=-col("gain")
    )
    is_accepted = col("number") < col("allowed")
    resolved = ranked_moves.join(
        _compute_move_limits(
            _compute_move_quotas(moves, remaining_capacity), 2 if is_unrestricted else 1
        ),
        ["shard", "target"],
    ).select(
        "node",
        when(is_accepted, col("target")).otherwise(col("shard")).alias("shard"),
        is_accepted.alias("moved"),
    )
    unchanged = proposals.filter(col("target").isNull()).select(
        "node", "shard", lit(False).alias("moved")
    )
    return union_by_name([resolved, unchanged])


def _fill_shards(
    numbered_nodes: DataFrame, remaining_capacity: DataFrame, largest_room: int
) -> DataFrame:
    """Assign the numbered nodes to shards, up to each shard's remaining capacity.

    A shard's range of row numbers spans at most two bins of size ``largest_room``, so this is an equi-join on the bin.
    """
    shard_ranges = (
        remaining_capacity.filter(col("room") > 0)
        .withColumn(
            "stop", F.sum("room").over(Window.partitionBy(lit(0)).orderBy("shard"))
        )
        .withColumn("start", col("stop") - col("room"))
        .withColumn(
            "cell",
            expr(
                f"explode(sequence(start DIV {largest_room}, (stop - 1) DIV {largest_room}))"
            ),
        )
    )
    binned_nodes = numbered_nodes.withColumn("cell", expr(f"number DIV {largest_room}"))
    return (
        binned_nodes.join(broadcast(shard_ranges), "cell")
        .filter("start <= number AND number < stop")
        .select("node", "shard")
    )
