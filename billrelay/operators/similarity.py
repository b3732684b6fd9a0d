"""Text similarity join that avoids an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_prepend,
    array_union,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from billrelay.operators.keyed import KEY, lookup, splittable_join
from billrelay.operators.rows import union_by_name
from billrelay.runtime import materialize

_MAX_PAIRED_LENGTH = 64
_ROUNDING_TOLERANCE = 1e-9


def character_ngrams(text: Column, n: int) -> Column:
    """Return all character n-grams of ``text``. A text shorter than ``n`` is its own only n-gram."""
    starts = sequence(lit(1), greatest(length(text) - (n - 1), lit(1)))
    return transform(starts, lambda start: text.substr(start, lit(n)))


def _bigrams(text_col: str) -> Column:
    """Return the distinct alphanumeric character bigrams, ignoring case and punctuation."""
    normalized = lower(regexp_replace(text_col, r"[^\p{L}\p{N}]", ""))
    return array_distinct(regexp_extract_all(normalized, lit(r"(?=(\P{Cs}{2}|\A.\z))")))


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return all left/right text pairs with a bigram Jaccard ``similarity`` of at least ``threshold``.

    Each input has a single text column and is deduplicated first. With bigrams sorted by ascending frequency,
    the first two bigrams shared by similar texts fall within a short prefix of each. Pairs of prefix bigrams are
    used as the join key because they are far more selective than single bigrams. Both texts must also have enough
    bigrams remaining to reach the threshold (the prefix, length and positional filters of Xiao et al., 2008).
    Each remaining candidate pair is scored once. The filters produce no false negatives.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    texts = union_by_name(
        df.toDF("text").withColumn("side", lit(side))
        for side, df in enumerate((left, right))
    )
    bigrams = texts.distinct().withColumn("bigram", explode(_bigrams("text")))
    frequencies = bigrams.groupBy(col("bigram").alias(KEY)).count()
    sorted_bigrams = materialize(
        lookup(bigrams, "bigram", frequencies, into="seen", spread_by="text")
        .groupBy("side", "text")
        .agg(
            sort_array(collect_list(struct("seen", "bigram")))["bigram"].alias(
                "bigrams"
            )
        )
    )
    left_bigrams, right_bigrams = (
        sorted_bigrams.filter(col("side") == side).select("text", "bigrams")
        for side in (0, 1)
    )

    min_overlap = (
        threshold / (1 + threshold) * (col("left_size") + col("right_size"))
        - _ROUNDING_TOLERANCE
    )
    pairs = (
        _build_signatures(left_bigrams, threshold)
        .toDF("signature", left_col, "left_size", "left_reach")
        .join(
            _build_signatures(right_bigrams, threshold).toDF(
                "signature", right_col, "right_size", "right_reach"
            ),
            "signature",
        )
        .filter(least("left_reach", "right_reach") >= min_overlap)
        .select(left_col, right_col)
        .distinct()
    )
    pairs = splittable_join(
        pairs, left_bigrams.toDF(left_col, "left_bigrams"), left_col
    )
    pairs = splittable_join(
        pairs, right_bigrams.toDF(right_col, "right_bigrams"), right_col
    )
    bigram_cols = ("left_bigrams", "right_bigrams")
    similarity = F.size(array_intersect(*bigram_cols)) / F.size(
        array_union(*bigram_cols)
    )
    return pairs.select(left_col, right_col, similarity.alias("similarity")).filter(
        col("similarity") >= threshold
    )


def _build_signatures(texts: DataFrame, threshold: float) -> DataFrame:
    """Return each text's signatures, its bigram count and its maximum overlap if the signature is the first match.

    Signatures are normally bigram pairs. Very long texts would generate too many pairs, so they use single bigrams
    only. Texts that could match a very long text, or are short enough to match on one bigram, emit both kinds.
    """
    size = F.size("bigrams")
    first_pos = col("first")
    second_pos = col("second")
    min_overlap = greatest(
        ceil(size * threshold - _ROUNDING_TOLERANCE).cast("int"), lit(1)
    )
    max_unmatched = size - min_overlap
    emits_single_bigrams = (min_overlap == 1) | (size >= _MAX_PAIRED_LENGTH * threshold)
    second_bigrams = F.slice(
        "bigrams",
        first_pos + 2,
        when(size <= _MAX_PAIRED_LENGTH, max_unmatched - first_pos + 1).otherwise(0),
    )
    return (
        texts.select(
            "*",
            posexplode(F.slice("bigrams", 1, max_unmatched + 1)).alias("first", "lead"),
        )
        .select(
            "*",
            posexplode(array_prepend(second_bigrams, "")).alias("second", "follower"),
        )
        .filter((second_pos > 0) | emits_single_bigrams)
        .select(
            concat_ws(" ", "lead", "follower"),
            "text",
            size,
            size - first_pos - greatest(second_pos - 1, lit(0)),
        )
    )
