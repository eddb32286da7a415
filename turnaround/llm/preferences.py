"""Format preference pairs for training: one prompt, two masked completions.

A pair is a chosen and a rejected conversation. The turns that both begin with
are rendered once, as the prompt; what follows is rendered as one completion
each. Only what the assistant says in a completion is to be learned, so each
comes with the character spans of these parts. Everything is built from SQL
functions and works within a row: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnaround.llm.common import let

#: Marks before and after a turn.
OPEN, MIDDLE, CLOSE = "<|", "|>\n", "<|end|>\n"


def common_prefix(one: Column, other: Column) -> Column:
    """The number of turns that two conversations begin with alike."""
    alike = F.zip_with(one, other, lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(alike, False)
    shorter = F.least(F.size(one), F.size(other))
    return F.least(F.when(differs == 0, F.size(alike)).otherwise(differs - 1), shorter).cast("int")


def _plain(text: Column) -> Column:
    """``text`` with a blank inside of what would begin a mark, so that no text can
    end its turn or begin another one."""
    return F.replace(text, F.lit(OPEN), F.lit(" ".join(OPEN)))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), _plain(F.coalesce(turn["role"], F.lit("user"))), F.lit(MIDDLE))


def _body(turn: Column) -> Column:
    return F.concat(_plain(F.coalesce(turn["text"], F.lit(""))), F.lit(CLOSE))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def learned_spans(turns: Column) -> Column:
    """Start and end (exclusive), in code points of the rendered turns, of what
    the assistant says, with the mark that ends its turn."""
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.char_length(_head(turn))
        end = start + F.char_length(_body(turn))
        span = F.array(F.struct(start.cast("long").alias("start"), end.cast("long").alias("end")))
        return F.struct(end.cast("long").alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, empty, add)["spans"]


def preference_examples(pairs: DataFrame) -> DataFrame:
    """``pairs`` has the columns chosen and rejected, both arrays of turns (role,
    text). They become prompt, n_prompt_turns, chosen, rejected, chosen_spans
    and rejected_spans; other columns stay, unless named like these.

    A null conversation has no turns, a null text is empty and a null role a
    user's. Equal conversations give a prompt and two empty completions."""
    turns = "array<struct<role:string,text:string>>"
    made = ["prompt", "n_prompt_turns", "chosen", "rejected", "chosen_spans", "rejected_spans"]
    sides = {side: F.filter(F.coalesce(F.col(side).cast(turns), F.array().cast(turns)), lambda t: t.isNotNull()) for side in ("chosen", "rejected")}

    def example(both: Column) -> Column:
        return let(common_prefix(both["chosen"], both["rejected"]), lambda n: let(F.struct(*[
            F.slice(both[side], n + 1, F.size(both[side])).alias(side) for side in sides]), lambda rest: F.struct(
                rendered(F.slice(both["chosen"], F.lit(1), n)).alias("prompt"), n.alias("n_prompt_turns"),
                *[rendered(rest[side]).alias(side) for side in sides],
                *[learned_spans(rest[side]).alias(f"{side}_spans") for side in sides])))

    found = let(F.struct(*[turn.alias(side) for side, turn in sides.items()]), example)
    own = [c for c in pairs.columns if c not in made]
    return pairs.select(*own, found.alias("_example")).select(*own, *[F.col(f"_example.{c}").alias(c) for c in made])
