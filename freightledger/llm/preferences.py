"""Chat preference pairs as one prompt and two masked completions.

The chosen and the rejected conversation of a pair share their first turns. These
are rendered once as the prompt. Each side's remaining turns follow as its
completion, with the spans that a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEMPLATE = ("<|{role}|>\n", "<|end|>\n")    # what stands before and after each turn's text


def _turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation and turn number; of repeated turns, the smallest by role and text."""
    return (conversations.where("conv_id IS NOT NULL AND turn IS NOT NULL").groupBy("conv_id", "turn")
            .agg(F.min(F.struct("role", "text")).alias("said")))


def _rendered(side: str) -> Column:
    """The turns of a side in order, as structs of head, text and tail."""
    turns = F.array_sort(F.collect_list(F.when(F.col(side).isNotNull(), F.struct("turn", F.col(side).alias("said")))))
    before, after = (F.lit(part) for part in TEMPLATE)
    return F.transform(turns, lambda t: F.struct(
        t["turn"].alias("turn"), F.coalesce(t["said"]["role"], F.lit("unknown")).alias("role"),
        F.replace(before, F.lit("{role}"), F.coalesce(t["said"]["role"], F.lit("unknown"))).alias("head"),
        F.concat(F.coalesce(t["said"]["text"], F.lit("")), after).alias("body")))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"])), "")


def _trained(turns: Column) -> Column:
    """Start and end, in characters, of what assistants say in the rendered turns, ends included."""
    def step(done: Column, turn: Column) -> Column:
        start = done["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("length"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, start, step, lambda done: done["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``conv_id, shared_turns, prompt, chosen, rejected, chosen_spans, rejected_spans``.

    Both inputs hold ``conv_id, turn, role, text``; a pair is what they have under
    one ``conv_id``. The prompt is the longest run of turns, from the first on,
    that are equal on both sides. Spans mark what the assistant says in a
    completion, with the end mark; all else is masked. Pairs without a difference
    have empty completions. A null text is an empty turn, a null role is
    ``unknown``. Turns without a number or conversation, conversations on one side
    only and other columns are left out. Repeated turns count once.
    """
    pairs = (_turns(chosen).withColumnRenamed("said", "yes")
             .join(_turns(rejected).withColumnRenamed("said", "no"), ["conv_id", "turn"], "full"))
    sides = pairs.groupBy("conv_id").agg(
        F.min(F.when(~F.col("yes").eqNullSafe(F.col("no")), F.col("turn"))).alias("parting"),
        F.count("yes").alias("yes_turns"), F.count("no").alias("no_turns"),
        _rendered("yes").alias("yes"), _rendered("no").alias("no")).where("yes_turns > 0 AND no_turns > 0")
    shared = F.filter("yes", lambda t: F.col("parting").isNull() | (t["turn"] < F.col("parting")))
    own = {side: F.filter(side, lambda t: t["turn"] >= F.col("parting")) for side in ("yes", "no")}
    return (sides.withColumn("shared", shared).withColumn("yes", own["yes"]).withColumn("no", own["no"])
            .select("conv_id", F.size("shared").alias("shared_turns"), _text(F.col("shared")).alias("prompt"),
                    _text(F.col("yes")).alias("chosen"), _text(F.col("no")).alias("rejected"),
                    _trained(F.col("yes")).alias("chosen_spans"), _trained(F.col("no")).alias("rejected_spans")))
