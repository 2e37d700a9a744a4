"""Formatting preference pairs for training.

The chosen and the rejected conversation of a pair mostly begin alike. Their longest common run of
first turns is rendered once as the prompt. What follows are the two completions, each with a mask
that covers what the assistant wrote, the only part that a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What surrounds a turn, by the common chat markup.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def turns(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """One row per conversation with ``turns``, its ``role`` and ``text`` in the order of turns.

    Repeated messages count once; null roles are users and null texts empty. Messages without a
    conversation or a turn are left out.
    """
    said = messages.filter(F.col(conversation).isNotNull() & F.col(turn).isNotNull()).select(
        conversation, F.struct(F.col(turn).alias("turn"), F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said")
    )
    ordered = F.array_sort(F.collect_set("said"))
    return said.groupBy(conversation).agg(F.transform(ordered, lambda s: F.struct(s["role"], s["text"])).alias("turns"))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"), turn["text"], F.lit(CLOSE))


def _completion(rest: Column) -> tuple[Column, Column]:
    """The text of the turns and the parts of it, in code points, that are trained on."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.char_length(F.concat(F.lit(OPEN), turn["role"], F.lit("\n")))
        # The closing mark is trained on as well, or the model would never stop.
        end = begin + F.char_length(turn["text"]) + len(CLOSE.rstrip())
        own = F.when(turn["role"] == TRAINED_ROLE, F.array(F.struct(begin.alias("start"), end.alias("end")))).otherwise(F.array().cast("array<struct<start:int,end:int>>"))
        return F.struct((end + len(CLOSE) - len(CLOSE.rstrip())).alias("at"), F.concat(state["mask"], own).alias("mask"))

    return F.array_join(F.transform(rest, _rendered), ""), F.aggregate(rest, start, add, lambda s: s["mask"])


def format_pairs(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with the two arrays of turns replaced by ``prompt``, ``chosen``, ``rejected`` and
    ``chosen_mask``, ``rejected_mask`` (arrays of ``start, end`` in code points), and
    ``prompt_turns``, the length of the common prefix.

    Null conversations count as empty. Equal conversations leave empty completions. If one ends
    where the other goes on, its completion is empty.
    """
    nothing = F.array().cast(pairs.schema[chosen].dataType)
    one, other = F.coalesce(chosen, nothing), F.coalesce(rejected, nothing)
    same = F.zip_with(one, other, lambda a, b: F.coalesce(a.eqNullSafe(b) & a.isNotNull(), F.lit(False)))
    first_difference = F.array_position(same, F.lit(False))
    common = F.when(first_difference > 0, first_difference - 1).otherwise(F.size(same)).cast("int")
    rest = pairs.withColumns({"_one": one, "_other": other, "prompt_turns": common})
    (chosen_text, chosen_mask), (rejected_text, rejected_mask) = (_completion(F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c), F.lit(1)))) for c in ("_one", "_other"))
    prompt = F.array_join(F.transform(F.slice("_one", 1, F.col("prompt_turns")), _rendered), "")
    others = [c for c in pairs.columns if c not in (chosen, rejected, "prompt", "prompt_turns", "chosen_mask", "rejected_mask")]
    return rest.select(
        *others, "prompt_turns", prompt.alias("prompt"), chosen_text.alias("chosen"), rejected_text.alias("rejected"), chosen_mask.alias("chosen_mask"), rejected_mask.alias("rejected_mask")
    )
