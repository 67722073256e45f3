"""Build chat training examples from multi-speaker dialogues, one per participant's perspective."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.joins import semi_join_ids, anti_join_ids
from tillhouse.llm.prefix_sums import with_prefix_sums
from tillhouse.operators.skew import broadcast_or_salted_join
from tillhouse.session import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
DEFAULT_PART_CHARACTERS = 200_000

# Estimated template characters per turn, excluding the speaker name and text.
_TURN_OVERHEAD = 40
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format: ``start``, a header, a newline, the text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defuse(self, text: Column) -> Column:
        """Escape template markers in ``text`` with a space to prevent message injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_characters: int = DEFAULT_PART_CHARACTERS,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant.

    Other participants become named users, as in ``user name=Ann``. The ``system`` speaker keeps its
    role and is not a participant. Returns the dialogue id, ``part``, ``perspective`` (the
    participant), ``text``, ``message_mask`` (which messages are trained on) and ``loss_spans``
    (the ``start`` and exclusive ``end``, in code points, of each assistant text and end marker).

    Dialogues longer than ``part_characters`` are split at turn boundaries into parts of about that
    length, numbered in ascending order, so that no task has to hold an entire long dialogue. Each
    part is rendered for every participant, with no loss spans if they have no turns in it, so each
    participant's parts cover the full dialogue. Turns are never split or dropped, however long.

    Turns are ordered by turn number (nulls last), then speaker and text. Duplicate rows are kept.
    Null text is treated as empty. A turn with no speaker is attributed to a user named ``unknown``
    and excluded from the loss. Rows with a null id form a single dialogue. Empty input and
    dialogues with no participants produce no rows. Other columns are ignored.
    """
    normalized_df = turns.select(
        F.struct(F.col(id_column).alias("id")).alias("dialogue"),
        F.col(turn_column).isNull().alias("unnumbered"),
        F.col(turn_column).alias("turn"),
        F.nullif(F.col(speaker_column).cast("string"), F.lit("")).alias("speaker"),
        sanitize_text(text_column).alias("text"),
    )
    rendered_df = _explode_parts_by_participant(
        normalized_df, part_characters
    ).withColumn(
        "messages", F.transform("turns", lambda turn: _render_message(turn, template))
    )
    message_texts = F.transform(
        "messages", lambda msg: F.concat(msg["head"], msg["body"], F.lit("\n"))
    )
    return rendered_df.select(
        F.col("dialogue.id").alias(id_column),
        "part",
        "perspective",
        F.array_join(message_texts, "").alias("text"),
        F.col("messages.learned").alias("message_mask"),
        _loss_spans(F.col("messages")).alias("loss_spans"),
    )


def _explode_parts_by_participant(turns: DataFrame, part_characters: int) -> DataFrame:
    """Return one row of ``turns`` per dialogue, ``part`` and ``perspective``.

    A turn's part is its offset within the dialogue, integer-divided by ``part_characters``. This is
    always zero for short dialogues, so only long dialogues need to be sorted.
    """
    turn_length = (
        F.length("text") + F.coalesce(F.length("speaker"), F.lit(0)) + _TURN_OVERHEAD
    )
    lengths_df = turns.groupBy("dialogue").agg(F.sum(turn_length).alias("length"))
    long_ids_df = materialize(
        lengths_df.filter(F.col("length") > part_characters).select("dialogue")
    )
    if long_ids_df.isEmpty():
        return _explode_dialogues_by_participant(turns)

    long_dialogues_df = semi_join_ids(turns, "dialogue", long_ids_df)
    offsets_df, _ = with_prefix_sums(
        long_dialogues_df, ["dialogue", *_TURN_SORT_COLUMNS], {"before": turn_length}
    )
    offsets_df = materialize(offsets_df)
    start_offsets_df = offsets_df.groupBy("dialogue").agg(
        F.min("before").alias("opening")
    )
    split_df = broadcast_or_salted_join(
        offsets_df, start_offsets_df, "dialogue", "before"
    ).selectExpr(*turns.columns, f"(before - opening) DIV {part_characters} AS part")
    speakers_df = offsets_df.select("dialogue", F.col("speaker").alias("perspective"))
    participants_df = speakers_df.filter(
        _is_participant(F.col("perspective"))
    ).distinct()
    parts_df = broadcast_or_salted_join(
        _group_turns_by_part(split_df), participants_df, "dialogue", "part"
    )
    return _explode_dialogues_by_participant(
        anti_join_ids(turns, "dialogue", long_ids_df)
    ).unionByName(parts_df)


def _explode_dialogues_by_participant(turns: DataFrame) -> DataFrame:
    """Explode single-part dialogues by participant. Each has all its speakers, avoiding a join."""
    parts_df = _group_turns_by_part(turns.withColumn("part", F.lit(0).cast("long")))
    participants = F.array_distinct(F.filter("turns.speaker", _is_participant))
    return parts_df.withColumn("perspective", F.explode(participants))


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS)))
    return turns.groupBy("dialogue", "part").agg(sorted_turns.alias("turns"))


def _is_participant(speaker: Column) -> Column:
    return speaker.isNotNull() & (speaker != SYSTEM)


def _render_message(turn: Column, template: ChatTemplate) -> Column:
    """Render a turn as a (``head``, ``body``, ``learned``) struct for the row's ``perspective``."""
    speaker = turn["speaker"]
    is_assistant = speaker.eqNullSafe(F.col("perspective"))
    name = F.regexp_replace(F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)), r"\s+", "_")
    header = (
        F.when(is_assistant, "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit("user name="), template.defuse(name)))
    )
    return F.struct(
        F.concat(F.lit(template.start), header, F.lit("\n")).alias("head"),
        F.concat(template.defuse(turn["text"]), F.lit(template.end)).alias("body"),
        is_assistant.alias("learned"),
    )


def _loss_spans(messages: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, message: Column) -> Column:
        start = acc["position"] + F.length(message["head"])
        end = start + F.length(message["body"])
        new_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return make_state(
            end + 1, F.when(message["learned"], new_spans).otherwise(acc["spans"])
        )

    initial_state = make_state(
        F.lit(0), F.array().cast("array<struct<start: int, end: int>>")
    )
    return F.aggregate(messages, initial_state, update_state)["spans"]
