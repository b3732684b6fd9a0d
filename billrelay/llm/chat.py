"""Render conversations with a chat template after minimum-cost role repair (see ``role_repair``).

A conversation within the size limits is collected into a single row and repaired there. An oversized one is
split into parts instead. Each part computes its minimum cost between every pair of states, the same dynamic
program runs over those costs to choose the boundary states, and the parts are rendered in parallel. A message
that crosses a boundary is completed in the part where it starts, so every part is well formed. Concatenating
the parts in order gives the same text as rendering the whole conversation.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from billrelay.llm.batches import sanitize_text
from billrelay.llm.role_repair import (
    START,
    Transition,
    TurnRules,
    find_min_cost_path,
    compose_transitions,
)
from billrelay.operators.ordered import add_range_partitioned_totals
from billrelay.operators.rows import union_by_name
from billrelay.runtime import ScratchSpace, broadcast_if_small, materialize

_RENDERED_TYPE = (
    "struct<text: string, n_turns: int, roles: array<string>, cost: long, "
    "repairs: array<struct<turn: long, action: string, role: string>>, "
    "reply_spans: array<struct<start: int, end: int>>, continued: boolean>"
)
_SHORTCUTS_TYPE = "array<struct<entry: string, target: string, cost: long>>"
_PART_COLUMNS = ("turns", "entry", "exit")


@dataclass(frozen=True)
class ChatTemplate:
    """Message prefix and suffix, ChatML by default. ``markers`` are special tokens to escape in message text."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    markers: Sequence[str] = ("<|im_start|>", "<|im_end|>")
    reply_role: str = "assistant"

    def defused(self, text: str) -> str:
        """Escape each marker by inserting a space after its first character, to prevent turn injection."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_conversations(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Repair and render the conversations in a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation and zero-based ``part``, with the rendered ``text``; the input turn count
    ``n_turns``; the message ``roles``; the ``repairs`` (``merge``, ``relabel`` or ``insert``, at or before ``turn``,
    which is null for trailing inserts) and their ``cost``; and ``reply_spans``, the code point ranges of the
    assistant turns to train on. Inserted messages are empty and have no span. Merged turns are joined by a blank line.

    A part ends with the first message that reaches ``part_turns`` turns or ``part_bytes`` bytes, and contains only
    complete, closed messages. A message longer than an entire part is ``continued`` as a new one with the same role.

    Turns are ordered by ``turn``, nulls last, with ties broken by a hash of role and text. Rows are deduplicated on
    all four columns. Null text is treated as empty, null or unknown roles are relabeled, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input gives an empty result.
    """
    if min(part_turns, part_bytes) < 1 or set(rules.endings()) != set(rules.follows):
        raise ValueError(
            "the sizes of a part must be positive, and the rules must let every conversation end"
        )
    turns_df = turns.select(
        "conv_id",
        col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    ).withColumns({"no_turn": col("turn").isNull(), "tie": xxhash64("role", "text")})
    turns_agg = sort_array(
        collect_set(struct("no_turn", "turn", "tie", "role", "text"))
    ).alias("turns")
    formatter = _Formatter(rules, template)

    sizes_df = turns_df.groupBy(col("conv_id").alias("long_id")).agg(
        count("*"), F.sum(octet_length("text"))
    )
    oversized_df = sizes_df.toDF("long_id", "turns", "bytes").where(
        f"turns > {part_turns} OR bytes > {part_bytes}"
    )
    long_ids_df = materialize(oversized_df.select("long_id"))
    n_long = long_ids_df.count()
    long_ids_df = broadcast_if_small(long_ids_df, n_long)
    join_cond = col("conv_id").eqNullSafe(col("long_id"))
    short_df = (
        turns_df.join(long_ids_df, join_cond, "left_anti")
        .groupBy("conv_id")
        .agg(turns_agg)
    )
    parts_df = short_df.withColumns(
        {"part": lit(0), "entry": lit(START), "exit": lit(None).cast("string")}
    )
    parts_df = parts_df.withColumn(
        "following", when(lit(False), struct(*_PART_COLUMNS))
    )
    if n_long:
        split_df = _split_into_parts(
            turns_df.join(long_ids_df, join_cond, "left_semi"),
            n_long,
            part_turns,
            part_bytes,
            turns_agg,
        )
        parts_df = union_by_name(
            [parts_df, _with_next_part(_with_states(split_df, formatter))]
        )
    rendered = _map_values(
        struct(*_PART_COLUMNS, "following"), formatter.render, _RENDERED_TYPE
    )
    return parts_df.select("conv_id", "part", rendered.alias("rendered")).select(
        "conv_id", "part", "rendered.*"
    )


def _split_into_parts(
    df: DataFrame,
    n_conversations: int,
    part_turns: int,
    part_bytes: int,
    turns_agg: Column,
) -> DataFrame:
    """Return ``conv_id``, ``turns`` and ``place`` per part. ``place`` increases regardless of turn numbering."""
    df = df.distinct().withColumns({"one": lit(1), "bytes": octet_length("text")})
    with ScratchSpace(df.sparkSession) as scratch:
        order_cols = ["conv_id", "no_turn", "turn", "tie"]
        sum_cols = {"number": "one", "through": "bytes"}
        totals_df = add_range_partitioned_totals(
            df, [], order_cols, sum_cols, scratch
        ).withColumn("offset", expr("through - bytes"))
        starts_df = (
            totals_df.groupBy("conv_id")
            .agg(F.min("number"), F.min("offset"))
            .toDF("first_id", "first", "origin")
        )
        part_key = expr(
            f"(number - first) DIV {part_turns} + (offset - origin) DIV {part_bytes}"
        )
        return materialize(
            totals_df.join(
                broadcast_if_small(starts_df, n_conversations),
                col("conv_id").eqNullSafe(col("first_id")),
            )
            .groupBy("conv_id", part_key.alias("place"))
            .agg(turns_agg)
        )


def _with_states(parts_df: DataFrame, formatter: "_Formatter") -> DataFrame:
    """Add the ``part`` index and the ``entry`` and ``exit`` states. The last exit is null, meaning lowest cost."""
    transitions_df = parts_df.select(
        "conv_id",
        "place",
        _map_values(col("turns.role"), formatter.report, _SHORTCUTS_TYPE),
    )
    sorted_transitions = sort_array(collect_list(struct("place", "ways"))).alias("all")
    paths_df = (
        transitions_df.toDF("id", "place", "ways").groupBy("id").agg(sorted_transitions)
    )
    states = _map_values(
        col("all.ways"), formatter.chain, "array<struct<entry: string, exit: string>>"
    )
    paths_df = paths_df.select(
        "id", col("all.place").alias("at"), states.alias("state")
    )
    states_df = paths_df.select(
        "id", posexplode(arrays_zip("at", "state")).alias("part", "own")
    )
    join_cond = col("conv_id").eqNullSafe(col("id")) & (col("place") == col("own.at"))
    return parts_df.join(states_df, join_cond).select(
        "conv_id", "part", "turns", "own.state.*"
    )


def _with_next_part(parts_df: DataFrame) -> DataFrame:
    """Add the next part as ``following``, since a part's last message may extend into it."""
    part_struct = struct(*_PART_COLUMNS)
    exploded_df = parts_df.select(
        "conv_id",
        part_struct.alias("own"),
        explode(array("part", col("part") - 1)).alias("to"),
        "part",
    )
    paired_df = (
        exploded_df.where("`to` >= 0")
        .groupBy("conv_id", "to")
        .agg(
            *(
                any_value(when(col("part") == col("to") + offset, col("own")), True)
                for offset in (0, 1)
            )
        )
    )
    return paired_df.toDF("conv_id", "part", "own", "following").select(
        "conv_id", "part", "own.*", "following"
    )


def _map_values(column: Column, function: Callable, result_type: str) -> Column:
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(values: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in values], arrow_type)

    return arrow_udf(map_batch, spark_type)(column)


class _Formatter:
    def __init__(self, rules: TurnRules, template: ChatTemplate) -> None:
        self._rules, self._template = rules, template
        self._choices = {
            role: rules.choices(role)
            for role in (None, *rules.follows)
            if role != START
        }
        self._endings = rules.endings()
        self._final_costs = {
            state: rules.insert * len(roles) for state, roles in self._endings.items()
        }

    def _steps(self, roles: Sequence[str]) -> list:
        return [self._choices[self._rules.known_role(role)] for role in roles]

    def report(self, roles: list[str]) -> list[tuple[str, str, int]]:
        transitions = compose_transitions(self._steps(roles))
        return [
            (entry, edge.target, edge.cost)
            for entry, edges in transitions.items()
            for edge in edges
        ]

    def chain(self, part_transitions: list[list[dict]]) -> list[tuple[str, str | None]]:
        steps: list[dict] = [{} for _ in part_transitions]
        for choices, edges in zip(steps, part_transitions):
            for edge in edges:
                choices.setdefault(edge["entry"], []).append(
                    Transition(edge["target"], edge["cost"])
                )
        boundary_states = [
            edge.target
            for edge in find_min_cost_path(steps, START, self._final_costs)[:-1]
        ]
        return list(zip([START, *boundary_states], [*boundary_states, None]))

    def _repaired(self, part: dict) -> tuple[list[tuple[dict, Transition]], int]:
        """Return (turn, transition) pairs and the number of leading turns merged into the previous part (0 if all)."""
        final_costs = self._final_costs if part["exit"] is None else {part["exit"]: 0}
        path = find_min_cost_path(
            self._steps([turn["role"] for turn in part["turns"]]),
            part["entry"],
            final_costs,
        )
        return list(zip(part["turns"], path)), next(
            (i for i, edge in enumerate(path) if not edge.merged), 0
        )

    def render(self, part: dict) -> dict:
        current_turns, n_to_previous = self._repaired(part)
        next_turns, n_from_next = (
            self._repaired(part["following"]) if part["following"] else ([], 0)
        )
        turns, transitions = zip(
            *current_turns[n_to_previous:], *next_turns[:n_from_next]
        )
        trailing_roles, template = (
            self._endings[transitions[-1].target] if part["exit"] is None else ()
        ), self._template

        fragments, roles, spans, length = [], [], [], 0

        def write(fragment: str) -> None:
            nonlocal length
            fragments.append(fragment)
            length += len(fragment)

        def open_messages(*new_roles: str) -> None:
            for role in new_roles:
                write(template.closing if roles else "")
                write(template.opening.format(role=role))
                roles.append(role)

        for turn, transition in zip(turns, transitions):
            text = template.defused(turn["text"])
            if transition.merged and roles:
                write("\n\n" if text else "")
            else:
                open_messages(*transition.inserted, transition.target)
            if text and transition.target == template.reply_role:
                spans.append((length, length + len(text)))
            write(text)
        open_messages(*trailing_roles)
        write(template.closing)
        return {
            "text": "".join(fragments),
            "n_turns": len(turns),
            "roles": roles,
            "cost": sum(transition.cost for transition in transitions)
            + self._rules.insert * len(trailing_roles),
            "repairs": [
                *self._repairs(turns, transitions),
                *((None, "insert", role) for role in trailing_roles),
            ],
            "reply_spans": spans,
            "continued": transitions[0].merged,
        }

    def _repairs(
        self, turns: Sequence[dict], transitions: Sequence[Transition]
    ) -> Iterator[tuple[int | None, str, str]]:
        for turn, transition in zip(turns, transitions):
            yield from ((turn["turn"], "insert", role) for role in transition.inserted)
            if transition.target != self._rules.known_role(turn["role"]):
                yield turn["turn"], "relabel", transition.target
            if transition.merged:
                yield turn["turn"], "merge", transition.target
