"""Preference pairs for training: one shared prompt, and a chosen and a rejected completion with loss masks.

Everything is SQL functions over arrays of turns, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "<|{role}|>\n{text}\n"


def _same(a: Column, b: Column) -> Column:
    return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])


def _render(turn: Column) -> Column:
    before, between, after = TURN.replace("{role}", "\0").replace("{text}", "\0").split("\0")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(between), F.coalesce(turn["text"], F.lit("")), F.lit(after))


def _segments(turns: Column) -> Column:
    """Each turn as it is rendered, and whether the model learns from it: only from the assistant's turns."""
    return F.transform(turns, lambda t: F.struct(_render(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learned")))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace two conversations by their common prompt and two masked completions.

    ``chosen`` and ``rejected`` are arrays of structs with ``role`` and ``text``, in order. The
    longest run of equal first turns becomes ``prompt``, one rendered string. ``chosen`` and
    ``rejected`` become arrays of ``{text, learned}`` for the turns after it, where ``learned`` masks
    the loss. NULL roles and texts render as empty; a NULL conversation counts as one without
    turns; equal conversations leave two empty completions. ``prompt_turns`` counts the turns of the prompt. Other
    columns stay, but for those named ``prompt`` and ``prompt_turns``, which are replaced.
    """
    pairs = pairs.drop("prompt", "prompt_turns")
    none = F.expr("cast(array() as array<struct<role:string,text:string>>)")
    left, right = (F.coalesce(F.col(c), none) for c in (chosen, rejected))
    differs = F.zip_with(left, right, lambda a, b: a.isNull() | b.isNull() | ~_same(a, b))
    first_difference = F.array_position(differs, F.lit(True)).cast("int")
    common = F.when(first_difference > 0, first_difference - 1).otherwise(F.size(left))
    rest = lambda turns: _segments(F.slice(turns, F.col("__common") + 1, F.size(turns) + 1))
    return (
        pairs.withColumn("__common", common)
        .withColumn("prompt", F.array_join(F.transform(F.slice(left, F.lit(1), F.col("__common")), _render), ""))
        .withColumns({chosen: rest(left), rejected: rest(right)})
        .withColumnRenamed("__common", "prompt_turns")
    )
