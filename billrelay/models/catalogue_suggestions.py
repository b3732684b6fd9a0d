"""Insurance catalogue suggestions for charged items that have no valid mapping."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from billrelay.functions.text import rtrim_to_null
from billrelay.operators.keyed import KEY, lookup
from billrelay.operators.rows import union_by_name
from billrelay.operators.similarity import find_similar_texts
from billrelay.plans.catalogue import get_catalogue_entries, with_catalogue_entry
from billrelay.runtime import materialize
from billrelay.sources.extracts import Extracts


def count_item_usage(extracts: Extracts) -> DataFrame:
    """Count inpatient and outpatient lines by ``item_code``, ``name`` and submitted catalogue code (``sent_as``)."""
    outpatient = extracts["outpatient_lines"].selectExpr(
        "xmdm AS item_code", "xmmc AS name"
    )
    inpatient = extracts["inpatient_fees"].selectExpr(
        "ypdm AS item_code", "ypmc AS name", "dydm AS sent_as"
    )
    return (
        union_by_name([inpatient, outpatient])
        .groupBy(*(rtrim_to_null(name).alias(name) for name in inpatient.columns))
        .agg(count("*").alias("lines"))
        .filter(isnotnull("item_code"))
    )


def _top_n_per_group(
    df: DataFrame, group_col: str, order_by: list[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group. Spark applies the limit per task before the shuffle, which avoids skew."""
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= n)


def suggest_entries(
    extracts: Extracts, max_suggestions: int = 3, min_score: float = 0.5
) -> DataFrame:
    """Return up to ``max_suggestions`` catalogue entries for each unmapped charged item, with their ``rank``.

    ``score`` ranges from ``min_score`` to 1, and ``basis`` indicates how it was computed:

    * 'sent_code': the fraction of the item's submitted inpatient lines sent to the insurer under that entry;
    * 'catalogue_name': the similarity between the item name and the entry name;
    * 'mapped_item': the similarity between the item name and that of another item mapped to the entry.

    Items with no candidate reaching ``min_score`` get one row with a null entry, so every unmapped item is listed.
    """
    usage = materialize(count_item_usage(extracts))
    catalogue = get_catalogue_entries(extracts)
    items = usage.groupBy("item_code").agg(
        min_by("name", struct(isnull("name"), -col("lines"), "name")).alias(
            "item_name"
        ),
        F.sum("lines").alias("charged_lines"),
        F.sum(when(isnotnull("sent_as"), col("lines"))).alias("sent_lines"),
    )
    items = materialize(
        with_catalogue_entry(extracts, items, "item_code", spread_by="item_name")
    )
    unmapped = items.filter(isnull("entry"))

    code_matches = usage.join(unmapped, "item_code").groupBy(
        "item_code", col("sent_as").alias("code")
    )
    code_matches = code_matches.agg(
        lit("sent_code").alias("basis"),
        (F.sum("lines") / F.max("sent_lines")).alias("score"),
    )

    known_names = union_by_name(
        [
            catalogue.selectExpr(
                "name AS known_name", "code", "'catalogue_name' AS basis"
            ),
            items.selectExpr(
                "item_name AS known_name",
                "entry.catalogue_code AS code",
                "'mapped_item' AS basis",
            ),
        ]
    )
    known_names = (
        known_names.dropna()
        .groupBy("known_name", "code")
        .agg(F.min("basis").alias("basis"))
    )
    # Entries with the same name get the same score, so only the first max_suggestions of them can be suggested.
    known_names = materialize(
        _top_n_per_group(known_names, "known_name", ["code"], max_suggestions)
    )
    name_matches = (
        find_similar_texts(
            unmapped.select("item_name"), known_names.select("known_name"), min_score
        )
        .join(known_names, "known_name")
        .join(unmapped, "item_name")
        .selectExpr("item_code", "code", "basis", "similarity AS score")
    )

    candidates = (
        union_by_name([code_matches.filter(col("score") >= min_score), name_matches])
        .groupBy("item_code", "code")
        .agg(F.max(struct("score", "basis")).alias("evidence"))
    )
    enriched = lookup(
        candidates,
        "code",
        catalogue.toDF(KEY, "name"),
        into="listed",
        spread_by="item_code",
    )
    order_by = [desc("evidence.score"), col("evidence.basis") != "sent_code", "code"]
    top_matches = _top_n_per_group(
        enriched.filter(isnotnull("listed")), "item_code", order_by, max_suggestions
    )
    return unmapped.join(top_matches, "item_code", "left").selectExpr(
        "item_code",
        "item_name",
        "charged_lines",
        "rank",
        "code AS medlist_codg",
        "listed.name AS medlist_name",
        "evidence.*",
    )
