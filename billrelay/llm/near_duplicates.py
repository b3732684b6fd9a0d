"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. ``shingles`` sorts every set by a global token order and filters to the few candidates that could match.
2. Documents whose sets differ only in shingles unique to them collapse into one *node*, so any number of copies, or
   of pages from one template, costs the same as one.
3. ``leader_groups`` blocks nodes by shared prefix token and joins them using prefix trees.
4. The connected components of the resulting links are the groups.

Candidates are never capped or sampled. The only approximation is that shingles are compared by 56-bit hashes.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
)

from billrelay.functions.money import or_zero
from billrelay.llm.leader_groups import LeaderGroups
from billrelay.llm.shingles import build_ordered_shingle_sets, text_key
from billrelay.operators.keyed import splittable_join
from billrelay.operators.rows import union_by_name
from billrelay.runtime import ScratchSpace, broadcast_if_small, materialize


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = True,
    chunk_bytes: int = 8 << 20,
    block_tokens: int = 1 << 19,
) -> DataFrame:
    """Return one row per document with its near-duplicate group.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets, computed over the full
    texts, is at least ``threshold``. The output columns are ``doc_id``; ``n_shingles``; ``component_id``, the smallest
    id in the connected component; ``n_links``, the number of linked documents; and ``is_first``, true for one
    document per group. ``text_key`` and ``rows`` identify and count the input rows that the document represents.
    Disabling ``count_links`` omits ``n_links``; the groups are the same, but large ones are much cheaper to compute.

    Null, empty or blank texts have no shingles and no links. Rows with the same id and text count as one document.
    Rows that share only an id, or have none, are separate documents; ``component_id`` is null only if every id in
    the group is null. Extra columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        col(text_col).cast("string").alias("text"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sets = build_ordered_shingle_sets(texts, width, ratio, chunk_bytes)
        sets = scratch.keep(sets.withColumn("node", monotonically_increasing_id()))
        # A digest's minimum node id belongs to its first row in some chunk, which is a row that carries the tokens.
        sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
        nodes = scratch.keep(
            sets.filter(col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.min("node").alias("node"),
                count("*").alias("copies"),
                F.min(sort_key).alias("first"),
            )
        )
        node_sets = sets.filter(col("digest").isNotNull()).join(
            nodes.select("node", "copies"), "node"
        )
        join = LeaderGroups(node_sets, ratio, block_tokens, scratch)
        components = (
            join.components_and_links()
            if count_links
            else join.components().withColumn("links", lit(0))
        )
        groups = scratch.keep(_assign_duplicate_groups(nodes, components))

        documents = sets.select("doc_id", "text_key", "rows", "size", "digest")
        singletons = documents.filter(col("digest").isNull()).withColumns(
            {"first": sort_key, "n_links": lit(0)}
        )
        grouped = splittable_join(documents, groups, "digest")
        return materialize(
            union_by_name([grouped, singletons]).select(
                "doc_id",
                col("size").alias("n_shingles"),
                col("first.doc_id").alias("component_id"),
                *(["n_links"] if count_links else []),
                col("first").eqNullSafe(sort_key).alias("is_first"),
                "text_key",
                "rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`group_near_duplicates` group, preserving all columns.

    Documents without words are all kept. Rows with the same id and text are deduplicated to one.
    """
    groups = group_near_duplicates(
        docs, threshold, width, id_col=id_col, text_col=text_col, count_links=False
    )
    keyed = docs.select(
        struct("*").alias("row"),
        col(id_col).alias("id"),
        text_key(text_col).alias("key"),
    )
    same_document = col("id").eqNullSafe(col("doc_id")) & (
        col("key") == col("text_key")
    )

    duplicates = groups.filter(~col("is_first") | (col("rows") > 1))
    n_duplicates, n_exact = duplicates.agg(count("*"), count_if("is_first")).first()
    result = keyed.join(
        broadcast_if_small(duplicates, n_duplicates), same_document, "left_anti"
    )
    if n_exact:
        exact = keyed.join(
            broadcast_if_small(duplicates.filter("is_first"), n_exact),
            same_document,
            "left_semi",
        )
        result = union_by_name(
            [
                result,
                exact.groupBy("id", "key").agg(
                    min_by("row", to_json("row")).alias("row")
                ),
            ]
        )
    return result.select("row.*")


def _assign_duplicate_groups(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``digest`` to its group's representative document, ``first``, and its per-document ``n_links``."""
    assigned = nodes.join(components, "node", "left").withColumns(
        {
            "component": coalesce("component", "node"),
            "n_links": or_zero("links") + col("copies") - 1,
        }
    )
    representatives = assigned.groupBy("component").agg(F.min("first").alias("first"))
    return splittable_join(assigned.drop("first"), representatives, "component").select(
        "digest", "first", "n_links"
    )
