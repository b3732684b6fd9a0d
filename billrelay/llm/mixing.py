"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's *virtual finish time* is the cumulative
size of its queue up to and including it, divided by the source's target. All queues are merged in finish time
order and truncated at the budget. Every source reaches its target at time 1, and any contiguous slice of the mix
has roughly the overall source proportions. Based on Demers, Keshav and Shenker, "Analysis and Simulation of a
Fair Queueing Algorithm" (1989).

Both running totals are range partitioned, so no task holds an entire source. Sources are also kept in a DataFrame
and may be as numerous as the documents. Texts are read once to compute their sizes and are not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    replace,
    sequence,
    split,
    struct,
    xxhash64,
)

from billrelay.functions.money import or_zero
from billrelay.llm.batches import as_column
from billrelay.operators.keyed import splittable_join
from billrelay.operators.ordered import add_range_partitioned_totals
from billrelay.runtime import ScratchSpace, broadcast_if_small, materialize

# Non-null string key that preserves the source sort order, with nulls last.
_SOURCE_QUEUE_KEY = "coalesce('0' || source, '1')"


def count_words(text: Column | str) -> Column:
    """Count words delimited by space, tab, line feed, vertical tab, form feed or carriage return."""
    normalized = coalesce(as_column(text), lit(""))
    for whitespace_char in "\t\n\v\f\r":
        normalized = replace(normalized, lit(whitespace_char), lit(" "))
    return F.size(array_remove(split(normalized, " "), "")).cast("long")


def measure_documents(
    docs: DataFrame,
    size: Column | str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` for reuse across mixes.

    Size defaults to the word count. Pass ``size`` to use another metric, such as a token count; null or negative
    sizes become 0. ``text_key`` is a hash of the text, and ``row`` is a unique id that distinguishes duplicate rows.
    """
    size = (
        count_words(text_col)
        if size is None
        else greatest(as_column(size).cast("long"), lit(0))
    )
    return materialize(
        docs.select(
            col(id_col).alias("doc_id"),
            col(source_col).cast("string").alias("source"),
            size.alias("size"),
            xxhash64(text_col).alias("text_key"),
            monotonically_increasing_id().alias("row"),
        )
    )


def assign_cyclic_weights(measured: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    with ScratchSpace(measured.sparkSession) as scratch:
        sources = measured.selectExpr(
            "source", f"{_SOURCE_QUEUE_KEY} AS queue", "1 AS one"
        ).distinct()
        ranked = add_range_partitioned_totals(
            sources, [], ["queue"], {"place": "one"}, scratch
        )
        weight = lit([float(weight) for weight in cycle])[
            ((col("place") - 1) % len(cycle)).cast("int")
        ]
        return materialize(ranked.select("source", weight.alias("weight")))


@dataclass(frozen=True)
class Mix:
    """A weighted mix of the ``measured`` documents.

    ``sources`` has one row per ``source`` with its ``source_size``, ``weight`` and ``target``. ``schedule`` has one
    row per sampled copy of a document: the columns of ``measured``, ``epoch`` (the zero-based pass over its source),
    and ``start``, the cumulative size of all preceding rows in the mix.
    """

    measured: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def per_document(self) -> DataFrame:
        """Return each measured row with its source stats, its ``copies`` in the mix and their total size, ``taken``."""
        copies = self.schedule.groupBy("row").agg(count("*").alias("copies"))
        counted = self.measured.join(copies, "row", "left").withColumn(
            "copies", or_zero("copies")
        )
        return (
            _with_source(counted, self.sources)
            .withColumn("taken", col("copies") * col("size"))
            .drop("queue")
        )

    def documents(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the mix, globally sorted by ``start``, with ``doc_id``, ``source``, ``epoch`` and ``text``.

        The join key is the id and text hash, so rows that share an id keep their own text. Deduplication and the
        join share one shuffle of the texts; the sort is the only other.
        """
        schedule = self.schedule.withColumn("key", struct("doc_id", "text_key"))
        join_key = struct(id_col, xxhash64(text_col)).cast(
            schedule.schema["key"].dataType
        )
        texts = docs.select(
            join_key.alias("key"), col(text_col).alias("text")
        ).dropDuplicates(["key"])
        return (
            schedule.join(texts, "key")
            .select("start", "doc_id", "source", "epoch", "text")
            .orderBy("start")
        )


def mix_sources(
    measured: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget: int | None = None,
    *,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Sample the output of :func:`measure_documents` by source ``weights``, up to ``budget`` (default: total size).

    A source's target is its weighted share, capped at ``max_epochs`` times its size; any shortfall is redistributed
    to the other sources by weight. Documents are never split, and copy counts within a source differ by at most one.
    The mix never exceeds the budget, and a source falls short of its target by less than its longest document.
    The result is deterministic for a given seed, regardless of partitioning.

    ``weights`` is a mapping or a DataFrame of ``source`` and ``weight``. Null is a valid source. Sources without a
    positive, finite weight are excluded, and duplicate entries use the largest weight. Null or empty texts have
    size 0 and are never sampled; the mix ends at the first text that exceeds the remaining budget. Duplicate rows
    and rows with a null id count as separate documents. Finish time ties are broken by the shuffle hash. Empty input
    produces an empty mix, and extra columns are ignored.
    """
    if max_epochs < 1 or (budget is not None and budget < 0):
        raise ValueError("max_epochs must be at least 1, and the budget not negative")
    spark = measured.sparkSession
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = spark.createDataFrame(weight_rows, "source string, weight double")
    with ScratchSpace(spark) as scratch:
        source_sizes = scratch.keep(_aggregate_source_sizes(measured, weights))
        budget = (
            (source_sizes.agg(F.sum("source_size")).first()[0] or 0)
            if budget is None
            else budget
        )
        sources = materialize(_with_targets(source_sizes, budget, max_epochs, scratch))

        queued = (
            _with_source(
                measured.filter("size > 0"),
                sources.filter("target > 0").select("source", "target"),
            )
            .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
            .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id", "text_key"))
        )
        sort_cols = ["draw", "doc_id", "size", "row"]
        totals = add_range_partitioned_totals(
            queued, ["queue"], ["epoch", *sort_cols], {"served": "size"}, scratch
        )
        timed = totals.select(
            *measured.columns,
            "epoch",
            "draw",
            (col("served") / col("target")).alias("finish"),
        )
        merged = add_range_partitioned_totals(
            timed, [], ["finish", "draw", "source", "row"], {"end": "size"}, scratch
        )
        schedule = merged.filter(col("end") <= budget).withColumn(
            "start", col("end") - col("size")
        )
        return Mix(
            measured,
            sources,
            materialize(schedule.select(*measured.columns, "epoch", "start")),
        )


def _aggregate_source_sizes(measured: DataFrame, weights: DataFrame) -> DataFrame:
    """Return ``source_size`` and ``weight`` per document ``source``. Missing or invalid weights become 0."""
    weight = col("weight").cast("double")
    valid = weights.filter((weight > 0) & (weight < float("inf")))
    max_weights = valid.groupBy(col("source").cast("string").alias("listed")).agg(
        F.max(weight).alias("weight")
    )
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    joined = sizes.join(max_weights, col("source").eqNullSafe(col("listed")), "left")
    return joined.select("source", "source_size", or_zero("weight").alias("weight"))


def _with_targets(
    source_sizes: DataFrame, budget: int, max_epochs: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``target`` by water-filling: ``min(limit, weight * level)``, at the level that exhausts the budget.

    Sources saturate in order of limit / weight. Assuming that all sources before a given one are saturated yields
    a lower bound on the level, and that bound is exact for the first unsaturated source.
    """
    limits = source_sizes.withColumns(
        {"limit": col("source_size") * max_epochs, "queue": expr(_SOURCE_QUEUE_KEY)}
    )
    active = limits.filter("weight > 0").withColumn(
        "headroom", -col("limit") / col("weight")
    )
    suffix_sum_cols = {"later_limits": "limit", "later_weights": "weight"}
    totals = scratch.keep(
        add_range_partitioned_totals(
            active, [], ["headroom", "queue"], suffix_sum_cols, scratch
        )
    )
    earlier_limits = totals.agg(F.sum("limit")).scalar() - col("later_limits")
    level = totals.select(
        ((budget - earlier_limits) / col("later_weights")).alias("level")
    ).agg(F.max("level"))
    target = least(col("limit").cast("double"), col("weight") * or_zero(level.scalar()))
    return limits.select(*source_sizes.columns, target.alias("target"))


def _with_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Inner join ``df`` to ``sources``, adding the source columns and the null-safe join key ``queue``."""
    lookup = broadcast_if_small(
        sources.withColumn("queue", expr(_SOURCE_QUEUE_KEY)).drop("source"),
        sources.count(),
    )
    return splittable_join(
        df.withColumn("queue", expr(_SOURCE_QUEUE_KEY)), lookup, "queue"
    )
