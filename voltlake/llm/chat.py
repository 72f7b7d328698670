"""Chat formatting by perspective rotation: each participant is rendered as the assistant once."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import (
    evaluate_once,
    null_safe_join_condition,
    integer_divide,
)
from voltlake.llm.frames import broadcast_if_small
from voltlake.llm.text import text_or_empty
from voltlake.operators.ranking import with_running_total
from voltlake.sources.scratch import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
_TIE_BREAKS = 2**24


@dataclass(frozen=True)
class ChatTemplate:
    """Message headers and delimiters, ChatML by default. ``{name}`` is replaced by the speaker.

    ``reserved`` lists the special tokens that mark message boundaries. If one appears in message
    text, it is escaped with a space after its first character to prevent turn injection.
    """

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name={name}\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: Column) -> Column:
        for token in self.reserved:
            text = F.replace(text, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))
        return text

    def header(self, speaker: Column, assistant: Column) -> Column:
        name = F.regexp_replace(speaker, r"[\s<>|]", "_")
        return (
            F.when(speaker == SYSTEM, self.system)
            .when(speaker == assistant, self.assistant)
            .otherwise(F.replace(F.lit(self.user), F.lit("{name}"), name))
        )


def _left_join(left_df: DataFrame, right_df: DataFrame, *join_keys: str) -> DataFrame:
    lookup_df = broadcast_if_small(materialize(right_df)).alias("lookup")
    joined_df = left_df.alias("rows").join(
        lookup_df, null_safe_join_condition("rows", "lookup", join_keys), "left"
    )
    return joined_df.select(
        "rows.*", *(name for name in right_df.columns if name not in join_keys)
    )


def _rank_turns(messages_df: DataFrame) -> DataFrame:
    """Count the rows in each turn and the rows that precede it in its conversation."""
    turn_counts_df = messages_df.groupBy("conv_id", "turn").agg(
        F.count("*").alias("tied")
    )
    order_by = ["conv_id", F.asc_nulls_last("turn")]
    cumulative_df = with_running_total(
        turn_counts_df, order_by, F.col("tied"), "through"
    )
    preceding_rows = F.col("through") - F.col("tied")
    offsets_df = cumulative_df.groupBy("conv_id").agg(
        F.min(preceding_rows).alias("origin")
    )
    return _left_join(cumulative_df, offsets_df, "conv_id").select(
        "conv_id", "turn", "tied", (preceding_rows - F.col("origin")).alias("before")
    )


def _collect_messages(messages_df: DataFrame, part: Column) -> DataFrame:
    sortable_message = F.struct(
        F.isnull("turn").alias("is_last"), "turn", "tie_break", "speaker", "text"
    )
    return messages_df.groupBy("conv_id", part.cast("long").alias("part")).agg(
        F.sort_array(F.collect_set(sortable_message)).alias("messages")
    )


def _build_perspectives(messages_df: DataFrame, part_messages: int) -> DataFrame:
    """Return one row per conversation part and participant, with that part's messages."""
    speakers = F.array_remove(F.array_distinct("messages.speaker"), SYSTEM)
    lengths_df = messages_df.groupBy("conv_id").agg(F.count("*").alias("length"))
    oversized_df = lengths_df.filter(F.col("length") > part_messages)
    if oversized_df.isEmpty():
        return _collect_messages(messages_df, F.lit(0)).withColumn(
            "assistant", F.explode_outer(speakers)
        )

    # Compute the splits of long conversations from key columns only, to avoid shuffling text.
    keys_df = messages_df.select("conv_id", "turn", "speaker")
    oversized_keys_df = _left_join(keys_df, oversized_df, "conv_id").filter(
        F.isnotnull("length")
    )
    position = F.col("before") + integer_divide(
        F.col("tied") * F.col("tie_break"), _TIE_BREAKS
    )
    parts_df = _collect_messages(
        _left_join(messages_df, _rank_turns(oversized_keys_df), "conv_id", "turn"),
        F.coalesce(integer_divide(position, part_messages), F.lit(0)),
    )
    participants_df = (
        oversized_keys_df.filter(F.col("speaker") != SYSTEM)
        .select("conv_id", "speaker")
        .distinct()
    )
    assistants = F.when(F.isnull("speaker"), speakers).otherwise(F.array("speaker"))
    return _left_join(parts_df, participants_df, "conv_id").withColumn(
        "assistant", F.explode_outer(assistants)
    )


def _render(template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        header = template.header(message.speaker, F.col("assistant"))
        return F.concat(header, message.text, F.lit(template.end + template.separator))

    return F.array_join(F.transform("messages", render_message), "")


def _build_loss_mask(template: ChatTemplate) -> Column:
    def accumulate_spans(state: Column, message: Column) -> Column:
        start = state.offset + F.length(
            template.header(message.speaker, F.col("assistant"))
        )
        end = start + F.length(message.text) + len(template.end)
        is_assistant = message.speaker == F.col("assistant")
        return evaluate_once(
            F.struct(start.alias("start"), end.alias("end")),
            lambda span: F.struct(
                (span.end + len(template.separator)).alias("offset"),
                F.when(is_assistant, F.array_append(state.spans, span))
                .otherwise(state.spans)
                .alias("spans"),
            ),
        )

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<offset: long, spans: array<struct<start: long, end: long>>>"
    )
    return F.aggregate(
        "messages", initial_state, accumulate_spans, lambda state: state.spans
    )


def rotate_perspectives(
    turns_df: DataFrame,
    *,
    speaker: str = "speaker",
    template: ChatTemplate = ChatTemplate(),
    part_messages: int = 512,
) -> DataFrame:
    """Render each conversation once per participant as the assistant, with others as named users.

    ``turns_df`` needs ``conv_id``, ``turn``, ``text`` and the ``speaker`` column; other columns
    are ignored. The result has ``conv_id``, ``assistant``, ``part``, ``n_messages``, ``text`` and
    ``loss_mask``. The mask lists the spans of ``text`` (code point offsets, end exclusive) that
    cover the assistant's message text and end tokens.

    A conversation with more than ``part_messages`` rows is split into parts of about that size, so
    no task has to hold all of it. Every part is rendered for every participant, and concatenating
    a participant's texts in ``part`` order gives the full conversation.

    Null turns sort last, ties are broken deterministically by content, and exact duplicate rows
    are deduplicated. Null IDs form one conversation, a null speaker becomes ``unknown`` and null
    text is treated as empty. Messages from ``system`` remain system messages. A conversation with
    no participants is rendered once, with a null ``assistant`` and an empty mask.
    """
    messages_df = turns_df.select(
        "conv_id",
        "turn",
        F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        template.defused(text_or_empty("text")).alias("text"),
    ).withColumn("tie_break", F.pmod(F.xxhash64("speaker", "text"), _TIE_BREAKS))
    return _build_perspectives(messages_df, part_messages).select(
        "conv_id",
        "assistant",
        "part",
        F.size("messages").alias("n_messages"),
        _render(template).alias("text"),
        _build_loss_mask(template).alias("loss_mask"),
    )
