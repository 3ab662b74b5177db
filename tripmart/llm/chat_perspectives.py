"""Dialogues from the side of each speaker, as training texts with loss masks.

A dialogue of several speakers gives one text for each of them: that speaker's turns are
the assistant's, all others speak as named users, and only the assistant's words (with the
mark that ends them) are to be learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Turns in one text; a longer dialogue goes on in further segments, each after the same opening.
SEGMENT_TURNS = 256
#: Speakers who set the scene and are nobody's counterpart.
NARRATORS = ("system",)


def _plain(text: Column) -> Column:
    """A text in which the marks of the format are ordinary text; empty for null."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def _rendered(turn: Column, speaker: Column) -> Column:
    """``head, body``: what stands before the words of a turn, and the words with their end."""
    name = F.regexp_replace(_plain(F.coalesce(turn["speaker"], F.lit("unknown"))), r"\s+", " ")
    head = (
        F.when(turn["speaker"] == speaker, F.lit("assistant"))
        .when(turn["speaker"].isin(*NARRATORS), name)
        .otherwise(F.concat(F.lit("user name="), name))
    )
    return F.struct(
        F.concat(F.lit(START), head, F.lit("\n")).alias("head"),
        F.concat(turn["text"], F.lit(END + "\n")).alias("body"),
        F.coalesce(turn["speaker"] == speaker, F.lit(False)).alias("learnt"),
    )


def _masks(parts: Column) -> Column:
    """``start, length`` in characters of each run of text to be learnt."""
    none = F.array().cast("array<struct<start:int,length:int>>")

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["head"])
        span = F.struct(begin.alias("start"), F.length(part["body"]).alias("length"))
        spans = F.when(part["learnt"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((begin + F.length(part["body"])).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(parts, start, add, lambda state: state["spans"])


def _opening(turns: Column) -> Column:
    """The narrators' turns before anyone else speaks."""
    others = F.transform(turns, lambda t: ~F.coalesce(t["speaker"].isin(*NARRATORS), F.lit(False)))
    first = F.array_position(others, True).cast("int")
    return F.when(first > 0, F.slice(turns, F.lit(1), first - 1)).otherwise(turns)


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """``conv_id, speaker, segment, text, masks``: each dialogue once for each speaker.

    Segment ``k`` holds the turns numbered from ``k * segment_turns`` on, so a dialogue of any
    length is never gathered whole. What narrators say before anyone else speaks, such as a system
    prompt, is repeated at the head of every later segment. ``masks`` lists the character ranges to be learnt; it is
    empty in a segment where the speaker is silent. A turn told twice counts once; turns with
    the same number follow each other by speaker and text. Turns without a number open the
    dialogue, in a segment of their own (-1). A turn without a speaker is a user named
    ``unknown``, who gets no text; one without a text is empty. Rows without a conversation
    belong to no dialogue and are left out. A dialogue with narrators alone has no result,
    nor has an empty table; other columns are ignored, whatever their names.
    """
    told = turns.filter(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).cast("long").alias("turn"),
        F.col(speaker).alias("speaker"),
        _plain(F.col(text)).alias("text"),
    )
    told = told.distinct().withColumn("segment", F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(-1)))
    segments = told.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")
    )
    first = segments.groupBy("conv_id").agg(F.min("segment").alias("first"), F.min_by("turns", "segment").alias("opening"))
    first = first.withColumn("opening", _opening(F.col("opening")))
    speakers = told.filter(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*NARRATORS))
    speakers = speakers.select("conv_id", "speaker").distinct().join(first, "conv_id")
    told_here = F.when(F.col("segment") > F.col("first"), F.concat("opening", "turns")).otherwise(F.col("turns"))
    parts = F.transform(told_here, lambda t: _rendered(t, F.col("speaker")))
    return (
        segments.join(speakers, "conv_id")
        .withColumn("parts", parts)
        .select(
            "conv_id",
            "speaker",
            "segment",
            F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
            _masks(F.col("parts")).alias("masks"),
        )
    )
