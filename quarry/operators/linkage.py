"""Pairs of records that share or nearly share a value, without comparing all
records with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Members of a group are paired in blocks of about this many.
BLOCK = 1000


def plain_text(text: Column) -> Column:
    """Lower-cased text with single spaces inside and none around it; null if
    nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), F.lit(""))


def one_edit_pairs(values: DataFrame) -> DataFrame:
    """Pairs of distinct texts that one inserted, deleted or replaced
    character turns into each other, as (group_1, group_2) with the lesser
    text first. ``values`` has the column ``group``.

    Such texts have a shortened form in common: each text is indexed by
    itself and by all forms that lack one character, and only texts that meet
    there are compared.
    """
    text, size = F.col("group"), F.length("group")
    shortened = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(
        F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, size))))
    index = (values.where(size > 0).select("group").distinct()
             .select("group", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(text)), shortened))).alias("form")))
    left, right = (index.withColumnRenamed("group", f"group_{i}") for i in (1, 2))
    met = left.join(right, "form").where("group_1 < group_2").select("group_1", "group_2").distinct()
    return met.where(F.levenshtein("group_1", "group_2", 1) == 1)


def member_pairs(members: DataFrame, linked: DataFrame, group: list[str], id_column: str = "id",
                 block: int = BLOCK) -> DataFrame:
    """Every pair of members of linked groups, as (group columns of the first,
    id_1, id_2) with id_1 < id_2.

    ``linked`` names the groups as ``<column>_1`` and ``<column>_2``; a group
    linked with itself pairs its own members. Members are dealt into blocks and
    paired block by block, so that a group of any size is spread over tasks.
    """
    sizes = members.groupBy(*group).agg(F.ceil(F.count("*") / block).alias("parts"))
    dealt = members.join(sizes, group).withColumn("part", F.pmod(F.xxhash64(id_column), "parts")).drop("parts")

    def named(df: DataFrame, side: int) -> DataFrame:
        return df.withColumnsRenamed({c: f"{c}_{side}" for c in df.columns if c != id_column}).withColumnRenamed(
            id_column, f"id_{side}")

    keys = [[f"{c}_{side}" for c in group] for side in (1, 2)]
    blocks = linked
    for side in (1, 2):
        blocks = blocks.join(named(sizes, side), keys[side - 1]).withColumn(
            f"part_{side}", F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"parts_{side}") - 1))).drop(f"parts_{side}")
    left = blocks.join(named(dealt, 1), [*keys[0], "part_1"])
    right = blocks.join(named(dealt, 2), [*keys[1], "part_2"])
    pairs = left.join(right, blocks.columns)
    same = F.lit(True)
    for a, b in zip(*keys):
        same = same & (F.col(a) == F.col(b))
    return (pairs.where((F.col("id_1") < F.col("id_2")) | ((F.col("id_1") > F.col("id_2")) & ~same))
            .select(*[F.col(a).alias(c) for a, c in zip(keys[0], group)],
                    F.least("id_1", "id_2").alias("id_1"), F.greatest("id_1", "id_2").alias("id_2")))
