"""Format preference pairs: one shared prompt and two completions with loss masks.

A pair holds a chosen and a rejected conversation. The turns both begin with become the prompt;
what follows becomes the completions, cut into segments of which only the assistant's own words
and end marks are learnt. DataFrame functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``conv_id, turn, role, text``: ``conv_id, turns`` in turn order.

    Repeated rows stay; turns with the same number are ordered by role and text, NULLs first. Nothing tells
    which turns without a conversation id belong together, so each is a conversation of its own.
    """
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    talk = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    rows = turns.select("conv_id", "turn", "role", "text", F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("lone"))
    return rows.groupBy("conv_id", "lone").agg(talk.alias("turns")).drop("lone")


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def _segments(turns: Column) -> Column:
    """Header and body of every turn; only an assistant's body is learnt."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(_header(t).alias("text"), F.lit(False).alias("learn")),
                F.struct(_body(t).alias("text"), t["role"].eqNullSafe(F.lit("assistant")).alias("learn")),
            ),
        )
    )


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render ``pair_id, chosen, rejected`` (arrays of ``role, text``) for preference training.

    Returns ``pair_id, prompt_turns, prompt, chosen, rejected``, the last two as arrays of ``text, learn``.
    A NULL conversation counts as empty, a NULL text too; turns are equal when role and text are, NULLs
    included. If one conversation begins the other, or both are equal, its completion is empty.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    rows = pairs.select("pair_id", F.coalesce("chosen", empty).alias("chosen"), F.coalesce("rejected", empty).alias("rejected"))
    parting = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False)
    rows = rows.withColumn("prompt_turns", F.when(parting > 0, parting - 1).otherwise(F.size("chosen")).cast("int"))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_header(t), _body(t))), "")
    return rows.select("pair_id", "prompt_turns", prompt.alias("prompt"), _segments(rest("chosen")).alias("chosen"), _segments(rest("rejected")).alias("rejected"))
