"""Training rows for preference tuning from pairs of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _clean(text: Column) -> Column:
    """Text that cannot close or open a turn itself."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|", "< |")


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("user")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(_clean(turn["text"]), F.lit("<|end|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def _completion(turns: Column) -> Column:
    """Pieces of text in order; only what an assistant says is trained on."""
    pieces = F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t).alias("text"), (F.coalesce(t["role"], F.lit("user")) == "assistant").alias("trained"))))
    return F.flatten(pieces)


def preference_rows(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the conversations of two tables (conv_id, turn, role, text).

    The longest run of first turns that both sides share, in role and text, is
    rendered once as ``prompt``. What follows becomes ``chosen`` and
    ``rejected``: lists of (text, trained), in which only assistant turns are
    trained on. ``shared_turns`` counts the turns of the prompt.

    Turns are ordered by turn, role and text, nulls first; exact repeats of a
    turn count once. A null text is empty, a null role is the user's. Turn
    marks inside texts are broken up. A conversation that only one table has
    gets an empty list for the other side, as do equal conversations for both.
    Rows without a conv_id form one conversation.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("conv_id", F.lit(name).alias("side"), F.struct("turn", "role", "text").alias("said"))

    said = side(chosen, "chosen").union(side(rejected, "rejected"))
    # One list per conversation; it ends up in one row in any case.
    both = said.groupBy("conv_id").agg(*[
        F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("said")))).alias(name)
        for name in ("chosen", "rejected")])
    spoken = [F.transform(name, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
              for name in ("chosen", "rejected")]
    same = F.zip_with(*spoken, lambda a, b: F.coalesce(a.eqNullSafe(b), F.lit(False)))
    first = F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1
    both = both.withColumn("shared_turns", first.cast("int"))

    def rest(name: str) -> Column:
        return F.slice(name, F.col("shared_turns") + 1, F.size(name))

    return both.select(
        "conv_id", "shared_turns", _rendered(F.slice("chosen", 1, F.col("shared_turns"))).alias("prompt"),
        _completion(rest("chosen")).alias("chosen"), _completion(rest("rejected")).alias("rejected"))
