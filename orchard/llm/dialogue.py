"""Multi-party dialogues rendered once from every speaker's point of view.

A dialogue with the speakers ann, bob and eve gives three training texts: in
each, one speaker takes the assistant's part and is trained on, and the others
appear as named users. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_OPEN = "<|im_start|>"
TURN_CLOSE = "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                        speaker: str = "role", content: str = "text",
                        context_speakers: tuple[str, ...] = ("system",),
                        turns_per_part: int = 128) -> DataFrame:
    """One row per (dialogue, speaker, part): the dialogue as that speaker sees it.

    Columns: ``conv_id``, ``speaker``, ``part``, ``n_turns``, ``n_trained``;
    ``messages``, an array of (turn, role, name, content, mask), where role is
    assistant with mask 1 for the speaker's own turns and user with mask 0 and
    the speaker's name for all others; ``text``, the messages as marked-up
    text; and ``trained_spans``, the (start, end) code points of the speaker's
    own contents in that text, end exclusive.

    Speakers in ``context_speakers`` keep their role, are never trained on and
    get no view of their own. A part holds the turns numbered from
    ``turns_per_part`` × part on, so a dialogue of any length is spread over
    many rows and tasks; a speaker's view has every part, also those in which
    the speaker is silent.

    Defined results: rows without a dialogue id belong to no dialogue and are
    left out; exact repeats of a turn are kept once; turns with the same number
    are ordered by speaker, then content; a missing turn number counts as −1; a
    missing text is empty; a turn without a speaker is a user without a name.
    Other columns of the input are ignored, whatever their names.
    """
    t = turns.select(
        F.col(conversation).alias("conv_id"),
        F.coalesce(F.col(order).cast("long"), F.lit(-1).cast("long")).alias("turn"),
        F.col(speaker).cast("string").alias("name"),
        F.coalesce(F.col(content), F.lit("")).alias("content"),
    ).where(F.col("conv_id").isNotNull())
    parts = (t.withColumn("part", F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0)).cast("long"))
             .groupBy("conv_id", "part")
             .agg(F.sort_array(F.collect_set(F.struct("turn", "name", "content"))).alias("said")))
    speakers = (t.where(F.col("name").isNotNull() & ~F.col("name").isin(*context_speakers))
                .select("conv_id", F.col("name").alias("speaker")).distinct())
    views = parts.join(speakers, "conv_id")
    messages = F.transform("said", lambda m: F.struct(
        m["turn"].alias("turn"),
        F.when(m["name"] == F.col("speaker"), "assistant")
         .when(m["name"].isin(*context_speakers), m["name"]).otherwise("user").alias("role"),
        m["name"].alias("name"),
        m["content"].alias("content"),
        F.when(m["name"] == F.col("speaker"), 1).otherwise(0).alias("mask")))
    views = views.withColumn("messages", messages)
    return views.select(
        "conv_id", "speaker", "part",
        F.size("messages").alias("n_turns"),
        F.size(F.filter("messages", lambda m: m["mask"] == 1)).alias("n_trained"),
        "messages",
        F.array_join(F.transform("messages", lambda m: F.concat(_head(m), m["content"], F.lit(TURN_CLOSE))), "")
         .alias("text"),
        _trained_spans(F.col("messages")).alias("trained_spans"))


def _head(m: Column) -> Column:
    """What precedes a turn's content: its role and, for users, the name."""
    named = (m["role"] == "user") & m["name"].isNotNull()
    return F.concat(F.lit(TURN_OPEN), m["role"],
                    F.when(named, F.concat(F.lit(" name="), m["name"])).otherwise(F.lit("")), F.lit("\n"))


def _trained_spans(messages: Column) -> Column:
    """Running text position over the messages, keeping the trained contents."""
    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(_head(m))
        end = start + F.length(m["content"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + len(TURN_CLOSE)).alias("at"),
                        F.when(m["mask"] == 1, F.concat(state["spans"], F.array(span)))
                         .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(messages, F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                       lambda state: state["spans"])
