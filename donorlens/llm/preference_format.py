"""Preference examples: one prompt with a chosen and a rejected completion.

Both conversations of a pair usually begin with the same turns. Their longest
common prefix becomes the prompt, written once; the turns after it are the
completions. Each completion comes with the spans that training should learn:
what the assistant says, not what others say in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
OPENING, CLOSING = "<|{}|>\n", "<|end|>\n"


def _opening(turn: Column) -> Column:
    before, after = OPENING.split("{}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))


def _said(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(CLOSING))


def render(turns: Column) -> Column:
    """The turns (array of structs with role and text) as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _said(t))), "")


def learned_spans(turns: Column) -> Column:
    """Start and end, in code points of ``render(turns)``, of each learned turn's text and closing mark."""

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.char_length(_opening(turn))
        end = start + F.char_length(_said(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(F.coalesce(turn["role"] == LEARNED_ROLE, F.lit(False)), F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, begin, step, lambda state: state["spans"])


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """pair_id, shared_turns, prompt, chosen, rejected, chosen_spans and rejected_spans.

    Both tables have pair_id, turn, role and text; other columns are ignored.
    Each side's turns are compared in order, whatever their numbers. Turns are
    equal if role and text are, nulls included. Rows without pair_id
    or turn are left out. Where a turn is repeated, its first row by role and
    text counts. A side without turns, or equal to the prompt, has an empty
    completion. One pair's turns are gathered in one row, as its example is.
    """
    said = F.struct(F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    sides = [df.select("pair_id", "turn", said.alias("said"), F.lit(side).alias("side")) for side, df in enumerate((chosen, rejected))]
    rows = sides[0].unionAll(sides[1]).where("pair_id is not null and turn is not null")
    single = rows.groupBy("pair_id", "turn", "side").agg(F.min("said").alias("said"))
    in_order = [F.array_sort(F.collect_list(F.when(F.col("side") == side, F.struct("turn", "said")))).alias(name) for side, name in enumerate("cr")]
    pairs = single.groupBy("pair_id").agg(*in_order).select("pair_id", *[F.transform(name, lambda t: t["said"]).alias(name) for name in "cr"])
    # the shorter side is filled up with nulls, which no turn equals
    first = F.array_position(F.zip_with("c", "r", lambda c, r: ~c.eqNullSafe(r)), True)
    shared = F.when(first > 0, first - 1).otherwise(F.size("c")).cast("int")
    rest = [F.slice(side, F.col("shared_turns") + 1, F.size(side)).alias(side) for side in "cr"]
    split = pairs.withColumn("shared_turns", shared).select("pair_id", "shared_turns", F.slice("c", 1, F.col("shared_turns")).alias("prompt"), *rest)
    return split.select(
        "pair_id",
        "shared_turns",
        render(F.col("prompt")).alias("prompt"),
        render(F.col("c")).alias("chosen"),
        render(F.col("r")).alias("rejected"),
        learned_spans(F.col("c")).alias("chosen_spans"),
        learned_spans(F.col("r")).alias("rejected_spans"),
    )
