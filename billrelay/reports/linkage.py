"""Transitive record linkage: receipt chains and patient identity resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    isnull,
    lit,
    rtrim,
    struct,
    translate,
    when,
)

from billrelay.functions.money import total
from billrelay.operators.graphs import connected_components, find_roots
from billrelay.operators.keyed import KEY, lookup
from billrelay.runtime import materialize


def resolve_receipt_chains(settlements: DataFrame) -> DataFrame:
    """Resolve each outpatient receipt to the root of its chain of refunds and rebilled charges.

    ``chain_net`` is the net amount charged across the chain. A receipt whose path leads to a cycle is
    flagged ``looped`` and has no chain. Only receipts with a parent are included in the iterative traversal.
    """
    receipts = settlements.selectExpr(
        "rtrim(sjh) AS sjh", "rtrim(tsjh) AS parent", "zje"
    )
    edges = receipts.filter("parent != ''").join(
        receipts.selectExpr("sjh AS parent"), "parent", "left_semi"
    )
    roots = find_roots(edges.selectExpr("sjh AS node", "parent"))

    is_root = isnull("node")
    with_root = receipts.join(roots, col("sjh") == col("node"), "left").select(
        "sjh",
        when(is_root, col("sjh")).otherwise(col("root")).alias("root_sjh"),
        when(is_root, 0).otherwise(col("depth")).cast("int").alias("depth"),
        "zje",
    )
    chain_totals = with_root.groupBy(col("root_sjh").alias(KEY)).agg(
        count("*").alias("chain_receipts"), total("zje").alias("chain_net")
    )
    return lookup(
        with_root, "root_sjh", chain_totals, into="chain", spread_by="sjh"
    ).select("sjh", "root_sjh", "depth", "chain.*", isnull("root_sjh").alias("looped"))


def _normalize_identity_number() -> Column:
    identity_number = translate(rtrim("sfzh"), "x", "X")
    return when(identity_number.rlike("[^0]"), identity_number)


def resolve_identity_groups(encounters: DataFrame) -> DataFrame:
    """Assign each encounter to a group transitively linked by patient cards and identity numbers.

    To avoid a pairwise self-join of encounters, each card is mapped to its smallest identity number.
    The graph then has an edge only where one card was used with several numbers, which is rare.
    """
    identities = encounters.select(
        "mdtrt_type", "xh", "patid", _normalize_identity_number().alias("number")
    )
    cards = identities.groupBy(col("patid").alias(KEY)).agg(
        F.min("number").alias("number")
    )
    with_card = lookup(identities, "patid", cards, into="card", spread_by="xh")
    identities = materialize(
        with_card.withColumn("card_number", col("card.number")).drop("card")
    )

    components = connected_components(
        identities, "number", "card_number"
    ).withColumnRenamed("node", KEY)
    group_label = coalesce(
        concat(lit("number "), coalesce("linked.component", "number", "card_number")),
        concat(lit("card "), "patid"),
        concat_ws(" ", lit("alone"), "xh", "mdtrt_type"),
    )
    with_component = lookup(
        identities,
        "coalesce(number, card_number)",
        components,
        into="linked",
        spread_by="xh",
    )
    with_label = with_component.withColumn("label", group_label)
    group_stats = with_label.groupBy(col("label").alias(KEY)).agg(
        F.min(struct("mdtrt_type", "xh")).alias("first"),
        count("*").alias("size"),
        count_distinct("patid").alias("cards"),
        count_distinct("number").alias("numbers"),
    )
    return lookup(
        with_label, "label", group_stats, into="members", spread_by="xh"
    ).selectExpr(
        "mdtrt_type",
        "xh",
        "members.first.mdtrt_type AS group_mdtrt_type",
        "members.first.xh AS group_xh",
        "members.size AS group_size",
        "members.cards AS group_cards",
        "members.numbers AS group_numbers",
    )
