"""Format preference pairs for training: one prompt and two masked completions.

The turns that the chosen and the rejected conversation share from the start are the
prompt and are rendered once. What follows is rendered for each side, and only the
assistant's turns there are to be learnt from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEMPLATE = "<|im_start|>{role}\n{text}<|im_end|>\n"


def turn_order() -> Column:
    """What the turns of a conversation are ordered by: their number, those without one last."""
    return F.struct(F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("turn"))


def format_preferences(chosen: DataFrame, rejected: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render pairs of conversations, given as rows (``pair_id``, ``turn``, ``role``, ``text``).

    Returns one row per rendered turn: ``pair_id``, ``part`` (``prompt``, ``chosen`` or
    ``rejected``), ``turn``, ``rendered`` and ``learnt``. Read in the order of ``turn``,
    the prompt and one part are one training text.

    A pair without differences is all prompt; one that lacks a side has no prompt. Null
    roles and texts are rendered as empty. Rows with a null ``turn`` come after all others.
    Rows that share a turn are all rendered and read in the order of ``rendered``; if one
    of them differs between the sides, none of that turn is prompt. Equal rows of a turn
    count once, and rows with a null ``pair_id`` are left out. Conversations are never
    gathered, so they may be of any length.
    """
    told = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda df, name: df.select("pair_id", "turn", F.lit(name).alias("side"), told.alias("told"))
    held = lambda name: F.max(F.col("side") == name).alias(name)
    turns = (
        side(chosen, "chosen")
        .union(side(rejected, "rejected"))
        .where("pair_id is not null")
        .groupBy("pair_id", "turn", "told")
        .agg(held("chosen"), held("rejected"))
    )
    splits = turns.where("chosen != rejected").groupBy("pair_id").agg(F.min(turn_order()).alias("split"))
    shared = F.col("split").isNull() | (turn_order() < F.col("split"))
    parts = F.when(shared, F.array(F.lit("prompt"))).otherwise(
        F.array(F.when(F.col("chosen"), "chosen"), F.when(F.col("rejected"), "rejected"))
    )
    before, between, after = template.replace("{text}", "{role}").split("{role}")
    return (
        turns.join(splits, "pair_id", "left")
        .select("pair_id", "turn", "told", F.explode(parts).alias("part"))
        .where("part is not null")
        .select(
            "pair_id",
            "part",
            "turn",
            F.concat(F.lit(before), "told.role", F.lit(between), "told.text", F.lit(after)).alias("rendered"),
            ((F.col("part") != "prompt") & (F.col("told.role") == "assistant")).alias("learnt"),
        )
    )
