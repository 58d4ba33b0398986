"""Chat formatting that generates a training example from each participant's perspective.

For each participant, the dialogue is rendered with that speaker as the assistant and all others as named users,
and the loss mask covers only that speaker's messages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.llm.rows import text_or_empty
from weekglass.operators.running import with_running_totals
from weekglass.sources.scratch import materialise_as_parquet

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a message as a header line (`opening`, role, user name if any), the content, `closing` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape template markers in `text` by inserting a space, so content cannot forge another speaker's turn."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def header(self, message: Column) -> Column:
        name = F.concat(
            F.lit("name="),
            self.defused(F.regexp_replace(message["name"], r"(?U)\s+", "_")),
        )
        return F.concat(
            F.lit(self.opening), F.concat_ws(" ", message["role"], name), F.lit("\n")
        )

    def rendered(self, message: Column) -> Column:
        return F.concat(
            self.header(message), message["content"], F.lit(f"{self.closing}\n")
        )


def rotate_perspectives(
    turns: DataFrame,
    speaker_column: str = "role",
    system_speaker: str = "system",
    max_turns: int = 256,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Build one training example per conversation and participant from `turns` (conv_id, turn, text and speaker).

    Returns conv_id, part, perspective (the speaker rendered as the assistant), messages (turn, role, name,
    content), text, loss_spans (start and exclusive end as code point offsets into text; each covers the content
    and closing marker of one assistant message) and n_loss_chars.

    Conversations longer than `max_turns` are split into parts, each with one example per speaker in that part.
    This bounds the turns per row, and every non-system turn is a training target exactly once. A part with
    only system turns produces one row, with a null perspective and no spans.

    Null text is treated as empty and a null speaker as 'unknown'. Null turn numbers sort last, ties are broken
    deterministically, and duplicate rows are dropped. Rows with a null conv_id form one conversation. Other
    columns are ignored, and empty input returns no rows.
    """
    speaker = F.coalesce(F.col(speaker_column), F.lit(UNKNOWN_SPEAKER))
    text = text_or_empty()
    sort_key = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.xxhash64(speaker, text).alias("tie"),
    )
    keyed_turns = turns.select(F.struct("conv_id"), sort_key, speaker, text).toDF(
        "talk", "place", "speaker", "text"
    )
    parts = (
        keyed_turns.join(
            _assign_overflow_parts(keyed_turns, max_turns), ["talk", "place"], "left"
        )
        .groupBy("talk.conv_id", F.zeroifnull("part").alias("part"))
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "speaker", "text"))).alias(
                "turns"
            )
        )
    )

    def build_message(turn: Column) -> Column:
        is_assistant = turn["speaker"] == F.col("perspective")
        is_system = turn["speaker"] == system_speaker
        return F.struct(
            turn["place"]["turn"].alias("turn"),
            F.when(is_system, "system")
            .when(is_assistant, "assistant")
            .otherwise("user")
            .alias("role"),
            F.when(~is_system & ~is_assistant, turn["speaker"]).alias("name"),
            template.defused(turn["text"]).alias("content"),
        )

    participants = F.array_remove(F.array_distinct("turns.speaker"), system_speaker)
    num_loss_chars = F.aggregate(
        "loss_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        parts.withColumn("perspective", F.explode_outer(participants))
        .select(
            "conv_id",
            "part",
            "perspective",
            F.transform("turns", build_message).alias("messages"),
        )
        .withColumn(
            "text",
            F.array_join(
                F.transform("messages", lambda message: template.rendered(message)), ""
            ),
        )
        .withColumn("loss_spans", _compute_loss_spans(F.col("messages"), template))
        .withColumn("n_loss_chars", num_loss_chars)
    )


def _assign_overflow_parts(keyed_turns: DataFrame, max_turns: int) -> DataFrame:
    """Return (talk, place, part) for turns beyond a conversation's first part, without shuffling any text."""
    long_conversations = materialise_as_parquet(
        keyed_turns.groupBy("talk").count().filter(F.col("count") > max_turns),
        "long-talks",
    )
    turn_keys = (
        keyed_turns.join(long_conversations, "talk", "left_semi")
        .select("talk", "place")
        .distinct()
    )
    numbered = with_running_totals(
        turn_keys, {"number": F.lit(1)}, ["place"], within=["talk"]
    )
    parts = numbered.selectExpr(
        "talk", "place", f"(number - 1) DIV {max_turns} AS part"
    )
    return materialise_as_parquet(parts.filter("part > 0"), "parts")


def _compute_loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(template.header(message))
        end = start + F.length(message["content"]) + len(template.closing)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == "assistant", extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial = F.expr(
        "struct(0L AS length, CAST(array() AS array<struct<start: bigint, end: bigint>>) AS spans)"
    )
    return F.aggregate(messages, initial, accumulate_spans)["spans"]
