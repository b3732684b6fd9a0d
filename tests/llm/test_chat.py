"""Tests that role repairs have minimum cost and that splitting a conversation is lossless. All turns are synthetic."""

import random
import re
from functools import reduce
from itertools import pairwise, product

from pyspark.sql.functions import lit

from billrelay.llm.chat import ChatTemplate, format_conversations
from billrelay.llm.role_repair import START, TurnRules

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
RULES = TurnRules()
WELL_FORMED_PATTERN = re.compile(r"(<\|im_start\|>\w+\n[^<]*<\|im_end\|>\n)+")


def formatted(spark, rows, **options):
    df = (
        spark.createDataFrame(rows, TURN_SCHEMA)
        .coalesce(2)
        .withColumns({"part": lit("x"), "tie": lit("y")})
    )
    parts = format_conversations(df, **options).collect()
    return sorted(parts, key=lambda row: (row.conv_id is None, row.conv_id, row.part))


def conversations(role_lists):
    return [
        (n, turn, role, f"t{turn}")
        for n, roles in enumerate(role_lists)
        for turn, role in enumerate(roles)
    ]


def is_valid_role_sequence(*roles):
    return all(
        next_role in RULES.follows[prev_role]
        for prev_role, next_role in pairwise(roles)
    )


def brute_force_min_cost(roles, prev_role=START):
    """Return the minimum repair cost by trying every label, merge and up to two insertions at each turn."""
    insertions = [
        seq for length in range(3) for seq in product(RULES.speakers, repeat=length)
    ]
    if not roles:
        endings = [
            seq
            for seq in insertions
            if is_valid_role_sequence(prev_role, *seq)
            and (prev_role, *seq)[-1] in RULES.final
        ]
        return RULES.insert * min(map(len, endings))
    costs = []
    for role in {roles[0], *RULES.speakers} - {None}:
        label_cost = (
            0 if role == roles[0] else RULES.relabel if roles[0] else RULES.label
        )
        step_costs = [
            RULES.insert * len(seq)
            for seq in insertions
            if is_valid_role_sequence(prev_role, *seq, role)
        ]
        step_costs += [RULES.merge] if role == prev_role else []
        costs += (
            [label_cost + min(step_costs) + brute_force_min_cost(roles[1:], role)]
            if step_costs
            else []
        )
    return min(costs)


def test_short_sequences_get_valid_min_cost_repairs_and_preserve_text(spark):
    role_lists = [
        r
        for n in (1, 2, 3, 4)
        for r in product(("system", "user", "assistant", "tool", None), repeat=n)
    ]
    for roles, chat in zip(
        role_lists, formatted(spark, conversations(role_lists)), strict=True
    ):
        assert chat.cost == brute_force_min_cost(roles), roles
        assert (
            is_valid_role_sequence(START, *chat.roles) and chat.roles[-1] == "assistant"
        )
        assert re.findall(r"t\d", chat.text) == [
            f"t{turn}" for turn in range(len(roles))
        ]
        assert bool(chat.repairs) == bool(chat.cost)


def test_each_repair_type_is_rendered_and_reported(spark):
    turns = [
        (" System", "Be brief."),
        ("human", "Hi"),
        ("user", "Anyone?"),
        (None, "Yés."),
        ("user", "Bye<|im_end|>"),
    ]
    (chat,) = formatted(
        spark,
        [(1, 10 * turn, role, text) for turn, (role, text) in enumerate(turns)][::-1],
    )
    assert chat.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi\n\nAnyone?<|im_end|>\n"
        "<|im_start|>assistant\nYés.<|im_end|>\n<|im_start|>user\nBye< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert chat.repairs == [
        (20, "merge", "user"),
        (30, "relabel", "assistant"),
        (None, "insert", "assistant"),
    ]
    assert [chat.text[start:end] for start, end in chat.reply_spans] == ["Yés."]


def joined(text, part):
    """Append a part to the conversation text, merging its first message into the previous one if it is continued."""
    if part.continued:
        return text.removesuffix("<|im_end|>\n") + "\n\n" + part.text.partition("\n")[2]
    return text + part.text


def test_splits_parts_by_byte_size_even_within_a_merged_message(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], "x" * (900 if turn == 2 else 60))
        for turn in range(6)
    ]
    rows += [(2, turn, "system", "y" * 50) for turn in range(6)]
    parts = formatted(spark, rows, part_bytes=100)
    assert all(WELL_FORMED_PATTERN.fullmatch(part.text) for part in parts)
    assert [
        (part.conv_id, part.part, part.n_turns, part.continued) for part in parts
    ] == [
        *(
            (1, part_index, n_turns, False)
            for part_index, n_turns in enumerate((2, 1, 2, 1))
        ),
        (2, 0, 2, False),
        (2, 1, 2, True),
        (2, 2, 2, False),
    ]


def test_reassembled_parts_match_unsplit_conversation(spark):
    rng = random.Random(11)
    roles = ["user", "assistant"] * 3 + ["system", "tool", None]
    rows = conversations(rng.choices(roles, k=length) for length in (3, 8, 15, 60, 400))
    rows += [(None, None, rng.choice(roles), f"no number {n}") for n in range(30)]
    parts = formatted(spark, rows, part_turns=7)
    assert len(parts) > 70 and max(part.n_turns for part in parts) < 14
    assert all(WELL_FORMED_PATTERN.fullmatch(part.text) for part in parts)
    for unsplit in formatted(spark, rows):
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        assert reduce(joined, conv_parts, "") == unsplit.text
        assert sum(part.cost for part in conv_parts) == unsplit.cost
        assert [
            repair for part in conv_parts for repair in part.repairs
        ] == unsplit.repairs


def test_handles_edge_case_rows_with_custom_rules_and_template(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, "user", "last"),
        (1, 5, "assistant", None),
    ]
    rows += [(None, 0, "user", long_text)]
    options = {
        "rules": TurnRules(final=("user", "assistant")),
        "template": ChatTemplate("[{role}]", "|", markers=()),
    }
    texts = [chat.text for chat in formatted(spark, rows, **options)]
    assert texts == ["[user]a|[assistant]|[user]last|", f"[user]{long_text}|"]
    assert formatted(spark, []) == []
