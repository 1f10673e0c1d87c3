"""Chat formatting of preference pairs, with Spark's own functions only.

The turns that a chosen and a rejected conversation have in common from the start are
the prompt, rendered once. What follows is a completion for each, with a mask of the
parts to learn from: the assistant's words, not the markers around them and not what
others say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) of (conv_id, turn, role, text), in order of ``turn``.

    Repeated rows count once; turns of equal number follow in order of role and text,
    turns without a number come first. Rows without a conv_id belong to no
    conversation and are left out.
    """
    turn = F.struct("turn", "role", "text")
    return (
        conversations.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_set(turn)).alias("turns"))
        .withColumn(
            "turns",
            F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))),
        )
    )


def _segments(turns: Column) -> Column:
    """(text, learned) of each turn: opening marker, words, closing marker."""

    def parts(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit("user"))
        words = F.coalesce(turn["text"], F.lit(""))
        learned = role == "assistant"
        return F.array(
            F.struct(F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("text"), F.lit(False).alias("learned")),
            F.struct(words.alias("text"), learned.alias("learned")),
            # the assistant also learns to end its turn
            F.struct(F.lit("<|end|>\n").alias("text"), learned.alias("learned")),
        )

    return F.flatten(F.transform(turns, parts))


def _text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def _mask(segments: Column) -> Column:
    """(length, learned) of the segments, in characters, that aren't empty."""
    lengths = F.transform(
        segments,
        lambda s: F.struct(F.length(s["text"]).alias("length"), s["learned"].alias("learned")),
    )
    return F.filter(lengths, lambda s: s["length"] > 0)


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Format ``pairs`` (pair_id, chosen, rejected), both arrays of (role, text).

    Returns pair_id, prompt_turns, prompt, chosen, rejected and a mask for each
    completion: runs of (length in characters, learned) that cover it. Null
    conversations are empty ones, a null role is the user's, a null text is empty.
    Equal conversations leave both completions empty; nothing in common leaves the
    prompt empty. Repeated pairs are kept, other columns are ignored, and an empty
    table gives an empty result.
    """
    turns = pairs.select(
        "pair_id",
        *(F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS)).alias(c) for c in ("chosen", "rejected")),
    )
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    first_other = F.array_position(same, False)
    common = F.when(first_other > 0, first_other - 1).otherwise(F.size("chosen"))
    split = turns.withColumn("prompt_turns", common.cast("int"))
    rest = {
        side: _segments(F.slice(side, F.col("prompt_turns") + 1, F.size(side)))
        for side in ("chosen", "rejected")
    }
    return split.select(
        "pair_id",
        "prompt_turns",
        _text(_segments(F.slice("chosen", F.lit(1), F.col("prompt_turns")))).alias("prompt"),
        _text(rest["chosen"]).alias("chosen"),
        _mask(rest["chosen"]).alias("chosen_mask"),
        _text(rest["rejected"]).alias("rejected"),
        _mask(rest["rejected"]).alias("rejected_mask"),
    )
