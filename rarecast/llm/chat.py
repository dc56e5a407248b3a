"""Build chat training examples from multi-party conversations, one per participant."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.llm.columns import named, text_or_empty
from rarecast.llm.joins import Lookup
from rarecast.operators.ordering import with_exclusive_cumsum

UNKNOWN_SPEAKER = "unknown"

_TURN_ORDER = ("is_unnumbered", "turn", "speaker", "content")


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``{begin}{role}[{name_prefix}{name}]\\n{content}{end}\\n``."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    name_prefix: str = " name="

    def header(self, message: Column) -> Column:
        name = F.regexp_replace(self._defused(message["name"]), r"\s", "_")
        label = F.concat_ws(self.name_prefix, message["role"], name)
        return F.concat(F.lit(self.begin), label, F.lit("\n"))

    def body(self, message: Column) -> Column:
        return F.concat(self._defused(message["content"]), F.lit(self.end))

    def _defused(self, text: Column) -> Column:
        """Escape special tokens by inserting a space, so input cannot open or close a message."""
        for token in filter(None, (self.begin, self.end)):
            text = F.replace(text, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))
        return text


def expand_by_participant(
    turns_df: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system_speaker: str = "system",
    max_turns: int = 512,
) -> DataFrame:
    """Return one row per conversation and participant, with ``messages`` from their perspective.

    The ``participant`` gets the ``assistant`` role; other speakers are users identified by
    ``name``. System turns keep their role and are not participants, so a system-only conversation
    produces no rows. Conversations longer than ``max_turns`` are split into parts, numbered by
    ``part``, with one row for each participant who speaks in that part.

    Turns are ordered by number (nulls last), then by speaker and text. Duplicate rows are dropped.
    Null speakers become ``unknown``, null texts become empty strings, and turns with a null id form
    one conversation. Empty input produces empty output.
    """
    if max_turns < 1:
        raise ValueError("a part needs at least one turn")
    normalized_df = turns_df.select(
        named(id_col).alias("id"),
        named(turn_col).isNull().alias("is_unnumbered"),
        named(turn_col).alias("turn"),
        F.coalesce(named(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        text_or_empty(text_col).alias("content"),
    )

    def to_message(turn: Column) -> Column:
        is_assistant = turn.speaker == F.col("participant")
        is_system = turn.speaker == system_speaker
        return F.struct(
            F.when(is_assistant, "assistant")
            .when(is_system, "system")
            .otherwise("user")
            .alias("role"),
            F.when(~is_assistant & ~is_system, turn.speaker).alias("name"),
            turn.content.alias("content"),
        )

    participants = F.array_remove(F.array_distinct("turns.speaker"), system_speaker)
    return (
        _split_long_conversations(normalized_df, max_turns)
        .groupBy("id", "part")
        .agg(F.sort_array(F.collect_set(F.struct(*_TURN_ORDER))).alias("turns"))
        .withColumn("participant", F.explode(participants))
        .withColumn("messages", F.transform("turns", to_message))
        .select(F.col("id").alias(id_col), "part", "participant", "messages")
    )


def apply_chat_template(
    examples_df: DataFrame,
    messages_col: str = "messages",
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Add the rendered ``text``, a per-message ``loss_mask`` and ``loss_spans``.

    Spans are ``[start, end)`` code point offsets into the text. They cover assistant content and
    its end token, but never a header. Null messages produce nulls.
    """
    messages = named(messages_col)

    def is_assistant(message: Column) -> Column:
        return message["role"] == "assistant"

    def render_message(message: Column) -> Column:
        return F.concat(template.header(message), template.body(message), F.lit("\n"))

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.length + F.length(template.header(message))
        end = start + F.length(template.body(message))
        extended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(is_assistant(message), extended).otherwise(acc.spans)
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_acc = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return examples_df.withColumns(
        {
            "text": F.array_join(F.transform(messages, render_message), ""),
            "loss_mask": F.transform(messages, is_assistant),
            "loss_spans": F.aggregate(messages, initial_acc, accumulate_spans).spans,
        }
    )


def _split_long_conversations(df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part``. Only long conversations are ranked, and each is distributed across tasks."""
    keyed_df = df.withColumn("conversation", F.xxhash64("id"))
    counts_df = keyed_df.groupBy("conversation").count()
    long_keys = Lookup.of(
        counts_df.filter(F.col("count") > max_turns).select("conversation")
    )
    if long_keys.is_empty:
        return df.withColumn("part", F.lit(0))
    short_df = long_keys.join(keyed_df, "left_anti").select(
        *df.columns, F.lit(0).alias("part")
    )
    long_df = (
        long_keys.join(keyed_df, "left_semi").distinct().withColumn("turns", F.lit(1))
    )
    ranked_df = with_exclusive_cumsum(long_df, ["id"], _TURN_ORDER, "turns")
    return short_df.union(
        ranked_df.selectExpr(*df.columns, f"int(turns_before DIV {max_turns})")
    )
