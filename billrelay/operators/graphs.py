"""Graph traversal to any depth in a logarithmic number of iterations.

Each iteration is a join whose result is checkpointed to the shared scratch folder to truncate the lineage, and
deleted once superseded. Neighbours are never collected into a list, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from billrelay.functions.money import or_zero
from billrelay.operators.keyed import KEY, lookup
from billrelay.operators.rows import union_by_name
from billrelay.runtime import ScratchSpace


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for edges from ``node`` to ``parent``, at most one per node.

    A root is a parent with no edge of its own. Root and depth are null for nodes whose path leads into
    a cycle. Uses pointer jumping: each iteration doubles the distance covered by the unresolved nodes.
    """
    initial_paths_df = edges_df.select(
        "node",
        col("parent").alias("root"),
        lit(1).cast("bigint").alias("depth"),
        lit(False).alias("done"),
    )
    with ScratchSpace(edges_df.sparkSession) as scratch:
        paths_df = scratch.keep(initial_paths_df)
        prev_pending_count, pending_count = 0, paths_df.count()
        # A path to a root has a node at every depth, so if an iteration resolves nothing, only cycles remain.
        while pending_count not in (0, prev_pending_count):
            paths_df = scratch.keep(
                union_by_name([paths_df.filter("done"), _jump_pointers(paths_df)]),
                instead_of=paths_df,
            )
            prev_pending_count, pending_count = (
                pending_count,
                paths_df.filter("NOT done").count(),
            )
        result_cols = [
            when(col("done"), col(name)).alias(name) for name in ("root", "depth")
        ]
        return scratch.hand_over(paths_df).select("node", *result_cols)


def _jump_pointers(paths_df: DataFrame) -> DataFrame:
    next_hop_df = paths_df.select(struct("*").alias("ahead"))
    return (
        paths_df.filter("NOT done")
        .join(next_hop_df, col("root") == col("ahead.node"), "left")
        .select(
            "node",
            coalesce("ahead.root", "root").alias("root"),
            (col("depth") + or_zero("ahead.depth")).alias("depth"),
            coalesce("ahead.done", lit(True)).alias("done"),
        )
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    directions = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in (("high", "low"), ("low", "high"))
    ]
    return edges_df.select(inline(array(*directions)))


def _with_smallest_neighbour(directed_df: DataFrame) -> DataFrame:
    min_neighbour_df = directed_df.groupBy(col("node").alias(KEY)).agg(
        F.min("other").alias("node")
    )
    joined_df = lookup(
        directed_df, "node", min_neighbour_df, into="neighbour", spread_by="other"
    )
    return joined_df.select(
        "node", "other", least("node", "neighbour.node").alias("smallest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    directed_df = _with_smallest_neighbour(_symmetrize_edges(edges_df)).filter(
        col("other") > col("node")
    )
    return directed_df.select(col("other").alias("high"), col("smallest").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    directed_df = _with_smallest_neighbour(
        edges_df.select(col("high").alias("node"), col("low").alias("other"))
    )
    relinked_node = when(col("other") == col("smallest"), col("node")).otherwise(
        col("other")
    )
    return directed_df.select(
        relinked_node.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return nodes_df.filter(
        (col("degree") > 1) & (col("smallest") < col("node"))
    ).isEmpty()


def connected_components(pairs_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable node. Those smallest nodes are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until every component is a star around its smallest node.
    """
    with ScratchSpace(pairs_df.sparkSession) as scratch:
        edges_df = scratch.keep(
            pairs_df.filter(col(src_col) != col(dst_col))
            .select(
                greatest(src_col, dst_col).alias("high"),
                least(src_col, dst_col).alias("low"),
            )
            .distinct()
        )
        while not _is_star_forest(edges_df):
            edges_df = scratch.keep(
                _small_star(_large_star(edges_df)), instead_of=edges_df
            )
        return scratch.hand_over(edges_df).select(
            col("high").alias("node"), col("low").alias("component")
        )
