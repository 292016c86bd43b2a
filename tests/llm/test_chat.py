"""All conversations in these tests are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from clicktide.llm import chat
from clicktide.llm.queries import chat_audit
from tests.llm.corpus import uses_python_udf
from tests.support import row_multiset, create_df, get_physical_plan

TURN = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "<|br|>",
    "\n",
    "$1",
    "🌱",
    "ok",
]


def test_each_reply_is_the_only_target_of_its_own_example(spark):
    turns = [
        (1, 3, "assistant", "d"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "b<|"),
        (1, 2, "user", "c"),
    ]
    examples = chat.expand_replies(
        create_df(spark, [*turns, (1, 4, "user", "e"), (2, 0, "user", "f")], TURN)
    )
    first = "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<\\|<|im_end|>\n"
    second = (
        f"{first}<|im_start|>user\nc<|im_end|>\n<|im_start|>assistant\nd<|im_end|>\n"
    )
    assert row_multiset(examples) == row_multiset(
        [(1, 0, False, first, 51, 4), (1, 1, True, second, len(first) + 51, 1)]
    )
    assert not uses_python_udf(get_physical_plan(examples))


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(1)

    def make_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    rows = [
        (
            conv_id,
            rng.choice([None, *range(length)]),
            rng.choice([None, make_text(), *["assistant"] * 3]),
            make_text(),
        )
        for conv_id, length in [
            (None, 3),
            (0, 200),
            *((i, i % 6 + 1) for i in range(1, 40)),
        ]
        for _ in range(length)
    ]
    rows += [
        rows[5],
        (50, 0, "assistant", None),
        (51, 0, "user", "unanswered"),
        (52, 0, "assistant", "<\\" * 200_000),
    ]

    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = [row for row in rows if row[0] == conv_id]
        ordered = sorted(
            (turn is None, turn, role or "", text or "")
            for _, turn, role, text in conv_rows
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in ordered)
        loss_text = "".join(text for *_, role, text in ordered if role == "assistant")
        digests = [sha256(part.encode()).hexdigest() for part in (full_text, loss_text)]
        expected.append((conv_id, len(ordered), digests[0], len(loss_text), digests[1]))
    audit = chat_audit(
        create_df(spark, rows, TURN).selectExpr("*", "1 AS end", "2 AS masks")
    )
    assert row_multiset(audit.drop("formatted_chars", "n_examples")) == row_multiset(
        expected
    )


def test_splitting_conversation_across_tasks_preserves_examples(spark):
    rows = [
        (size, turn, ["user", "assistant"][turn % 2], f"t{turn}")
        for size in range(1, 12)
        for turn in range(size)
    ]
    turns = create_df(spark, rows, TURN)
    split_df, unsplit_df = (
        chat.expand_replies(turns, keep_unanswered=True, replies_per_task=size)
        for size in (2, 32)
    )
    assert (
        row_multiset(split_df) == row_multiset(unsplit_df) and unsplit_df.count() == 36
    )


def test_audit_reshuffles_only_long_conversations(spark):
    turns = spark.range(200, numPartitions=4).selectExpr(
        "id % 50 conv_id", "id turn", "'assistant' role", "'a' text"
    )
    short_conv_plan, long_conv_plan = re.split(
        r"\n   \+- ", get_physical_plan(chat_audit(turns))
    )
    assert (short_conv_plan.count("Exchange"), long_conv_plan.count("Exchange")) == (
        1,
        3,
    )


def test_empty_input_returns_no_examples(spark):
    assert chat.expand_replies(create_df(spark, [], TURN)).isEmpty()
