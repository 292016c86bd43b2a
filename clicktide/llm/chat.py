"""Chat formatting by prefix-target expansion: one training example for every assistant turn."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    lead,
    left,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# A turn's header ends at the first newline, so newlines inside a role are replaced with this marker.
ROLE_SEPARATOR = "<|br|>"


def escape(text: Column | str) -> Column:
    r"""Escape special tokens: ``<|`` becomes ``<\|`` and ``<\|`` becomes ``<\\|``. Other text is unchanged."""
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column | str) -> Column:
    return regexp_replace(text, r"<\\(\\*\|)", r"<$1")


def expand_replies(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    replies_per_task: int = 32,
    per_conversation: Callable[[DataFrame], DataFrame] = lambda examples: examples,
) -> DataFrame:
    """Build one example per ``target_role`` turn, with all earlier turns as context and loss on that reply only.

    Returns ``conv_id``, ``example`` (0-based), ``is_last``, the formatted ``text``, and the loss mask as ``loss_start``
    (0-based) and ``loss_length`` in code points. With ``keep_unanswered``, a conversation that does not end in a reply
    also gets a final example with an empty mask, so that every turn appears in the output.

    The last example contains the whole conversation, which must therefore fit in one row. Output size is quadratic in
    conversation length, so long conversations are distributed across tasks in batches of ``replies_per_task``.

    ``per_conversation`` is an optional transform of the examples that processes each conversation independently, such
    as grouping by ``conv_id``. Passing it here reshuffles only long conversations, as short ones are still co-located.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows count as separate turns. Rows with a null conversation id form one conversation. Other columns are
    ignored, and empty input produces no examples.
    """
    cleaned = (
        turns.select(conversation_column, order_column, role_column, text_column)
        .toDF("conv_id", "turn", "role", "text")
        .fillna("", ["role", "text"])
    )
    reply_count = count_if(col("role") == target_role)
    conversation_window = _turn_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = cleaned.withColumn(
        "is_long", reply_count.over(conversation_window) > replies_per_task
    )
    short_transcripts = _build_transcripts(
        flagged.where(~col("is_long")), target_role, keep_unanswered
    )
    long_transcripts = _build_transcripts(
        flagged.where("is_long"), target_role, keep_unanswered
    )
    short_examples = _explode_examples(
        short_transcripts.withColumns({"first": lit(0), "examples": F.size("masks")})
    )
    long_examples = _explode_examples(
        _batches(long_transcripts, replies_per_task).repartition("conv_id", "first")
    )
    return per_conversation(short_examples).unionByName(per_conversation(long_examples))


def _turn_order_window() -> WindowSpec:
    return Window.partitionBy("conv_id").orderBy(
        col("turn").asc_nulls_last(), "role", "text"
    )


def _batches(transcripts: DataFrame, size: int) -> DataFrame:
    """Split masks into batches of ``size``, each with its start index (``first``) and the text prefix it needs."""
    batch = F.slice("masks", col("first") + 1, size)
    return transcripts.withColumn(
        "first", explode(sequence(lit(0), F.size("masks") - 1, lit(size)))
    ).select(
        "conv_id",
        "first",
        F.size("masks").alias("examples"),
        batch.alias("masks"),
        left("text", element_at(batch, -1)["end"]).alias("text"),
    )


def _explode_examples(batches: DataFrame) -> DataFrame:
    example_index = col("first") + col("index")
    return batches.select("*", posexplode("masks").alias("index", "mask")).select(
        "conv_id",
        example_index.alias("example"),
        (example_index == col("examples") - 1).alias("is_last"),
        left("text", col("mask.end")).alias("text"),
        "mask.loss_start",
        "mask.loss_length",
    )


def _build_transcripts(
    turns: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation once and collect each example's loss mask and end offset in ``masks``."""
    header = concat(
        lit(TURN_START),
        replace(escape("role"), lit("\n"), lit(ROLE_SEPARATOR)),
        lit("\n"),
    )
    formatted = concat(header, escape("text"), lit(TURN_END))
    turn_window = _turn_order_window()
    with_offsets = turns.withColumns(
        {
            "end": F.sum(F.length(formatted)).over(
                turn_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "is_final": lead("role").over(turn_window).isNull(),
        }
    )
    is_reply = col("role") == target_role
    length = when(is_reply, F.length(escape("text"))).otherwise(0).cast("long")
    mask = struct(
        "end",
        (col("end") - len(TURN_END) - length).alias("loss_start"),
        length.alias("loss_length"),
    )
    ends_example = is_reply | (col("is_final") & lit(keep_unanswered))
    return with_offsets.groupBy("conv_id").agg(
        concat_ws(
            "", sort_array(collect_list(struct("end", formatted.alias("turn"))))["turn"]
        ).alias("text"),
        sort_array(collect_list(when(ends_example, mask))).alias("masks"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted transcript back into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substring(turn, len(TURN_START) + 1, F.length(turn)), "\n", 2)
        role = replace(parts[0], lit(ROLE_SEPARATOR), lit("\n"))
        return struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_target_text() -> Column:
    """Return the original, unescaped text covered by an example's loss mask."""
    return unescape(substring("text", col("loss_start") + 1, col("loss_length")))
