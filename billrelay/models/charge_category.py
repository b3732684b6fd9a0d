"""Charge category classification from item names.

Item names indicate the dosage form or service type in one or two characters, with no word delimiters. Naive
Bayes over character n-grams learns these in a single pass. The model is a table of count-based weights applied
with a join, so it scales to any number of categories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    log,
    log1p,
    min_by,
    rtrim,
    struct,
)

from billrelay.functions.text import rtrim_to_null, is_blank, null_to_empty
from billrelay.operators.keyed import splittable_join
from billrelay.operators.similarity import character_ngrams
from billrelay.runtime import materialize

_GRAM_LENGTHS = (1, 2, 3)
# Additive smoothing: the assumed vocabulary size, and the pseudocount added to each n-gram in every category.
_POSSIBLE_GRAMS, _SMOOTHING = 2**15, 0.3


def get_charged_items(fees: DataFrame) -> DataFrame:
    """Return one row per inpatient ``item_code``, with its name and most frequent category."""
    category_counts = (
        fees.filter(~is_blank("ypdm"))
        .groupBy(
            rtrim("ypdm").alias("item_code"),
            rtrim_to_null("med_chrgitm_type").alias("category"),
            "ypmc",
        )
        .count()
        .groupBy("item_code", "category")
        .agg(F.sum("count").alias("lines"), F.min("ypmc").alias("name"))
    )
    frequency_order = struct(isnull("category"), -col("lines"), "category")
    return category_counts.groupBy("item_code").agg(
        null_to_empty(F.min("name")).alias("item_name"),
        min_by("category", frequency_order).alias("known_category"),
    )


def _extract_ngrams() -> Column:
    """Return the distinct n-grams of ``item_name``, with an end marker since the suffix usually gives the item type."""
    name = concat("item_name", lit("$"))
    return array_remove(
        array_distinct(
            concat(*(character_ngrams(name, size) for size in _GRAM_LENGTHS))
        ),
        "$",
    )


@dataclass(frozen=True)
class ChargeCategoryModel:
    """Predicts one of the categories seen in training from ``item_name`` alone.

    ``weights`` has one row per observed ``gram`` and ``category`` pair. ``prior`` is the category's log prior,
    ``unseen`` is the log likelihood of an n-gram not seen in it, and ``adds`` is this n-gram's gain over ``unseen``.
    """

    weights: DataFrame
    commonest: str | None

    @classmethod
    def fit(cls, items: DataFrame) -> ChargeCategoryModel:
        """Train on the rows from :func:`get_charged_items` that have a ``known_category``."""
        labelled = items.select(
            col("known_category").alias("category"), _extract_ngrams().alias("grams")
        ).dropna()
        categories = labelled.groupBy("category").agg(
            log(count("*")).alias("prior"),
            log(
                _SMOOTHING / (F.sum(F.size("grams")) + _SMOOTHING * _POSSIBLE_GRAMS)
            ).alias("unseen"),
        )
        pairs = labelled.select("category", explode("grams").alias("gram")).groupBy(
            "category", "gram"
        )
        weights = splittable_join(
            pairs.agg(log1p(count("*") / _SMOOTHING).alias("adds")),
            categories,
            "category",
        )
        majority_class = categories.orderBy(desc("prior"), "category").first()
        return cls(materialize(weights), majority_class and majority_class.category)

    def predict(self, items: DataFrame) -> DataFrame:
        """Add ``predicted_category``: the most likely category that shares an n-gram with the item name.

        Falls back to the majority class. The prediction is null only if there was no labelled training data.
        """
        names = (
            items.select("item_name").distinct().withColumn("grams", _extract_ngrams())
        )
        ngrams = names.select(
            "item_name", F.size("grams").alias("size"), explode("grams").alias("gram")
        )
        # Sum as decimals so that row order cannot affect tie-breaking.
        score = F.sum(col("adds").cast("decimal(18,12)")) + F.max(
            expr("prior + size * unseen")
        )
        predictions = (
            splittable_join(ngrams, self.weights, "gram")
            .groupBy("item_name", "category")
            .agg(score.alias("score"))
            .groupBy("item_name")
            .agg(
                min_by("category", struct(-col("score"), "category")).alias(
                    "predicted_category"
                )
            )
        )
        predicted = coalesce("predicted_category", lit(self.commonest))
        return splittable_join(items, predictions, "item_name", "left").withColumn(
            "predicted_category", predicted
        )
