"""Find nearly identical names without comparing every pair.

A name of length ``n`` is cut into one piece more than the edits allowed. Whatever the edits, one
piece stays whole, and lies at most that many places further left or right in the other name. So
names meet only if they share a piece near its place; the true distance decides then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcast.functions.text import WHITESPACE


def single_spaced(name: Column) -> Column:
    """``name`` with every run of white space as one space."""
    return F.regexp_replace(name, f"[{WHITESPACE}]+", " ")


def _cut(length: str, pieces: int, at: str) -> str:
    return f"cast(floor({at} * {length} / {pieces}) as int)"


def _own_pieces(edits: int) -> Column:
    """The pieces of ``_known``: its length, the piece's number and its text."""
    n = edits + 1
    start, end = _cut("length(_known)", n, "i"), _cut("length(_known)", n, "(i + 1)")
    return F.expr(f"transform(sequence(0, {edits}), i -> struct(length(_known) as size, i as piece, "
                  f"substring(_known, {start} + 1, {end} - {start}) as text))")


def _possible_pieces(edits: int) -> Column:
    """What the pieces of a name within ``edits`` edits of ``_wanted`` can be."""
    n = edits + 1
    start, end = _cut("size", n, "i"), _cut("size", n, "(i + 1)")
    return F.expr(f"""array_distinct(flatten(transform(sequence(greatest(length(_wanted) - {edits}, 0), length(_wanted) + {edits}), size ->
        flatten(transform(sequence(0, {edits}), i -> transform(filter(sequence(-{edits}, {edits}),
            s -> {start} + s >= 0 and {end} + s <= length(_wanted)),
            s -> struct(size, i as piece, substring(_wanted, {start} + s + 1, {end} - {start}) as text)))))))""")


def closest_names(wanted: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """``wanted`` (``item_name`` and other columns) with the nearest of the ``known`` names.

    Adds ``suggested_name`` and ``distance``, the least number of characters to insert, delete or
    replace, with runs of white space counted as one space. One row per nearest name at up to
    ``edits`` edits, so ties give several rows and names without such a neighbour none. Neither
    side needs distinct names; null names never match. ``known`` has a column ``item_name``.
    """
    left = wanted.where("item_name is not null").withColumn("_wanted", single_spaced(F.col("item_name")))
    left = left.withColumn("_piece", F.explode(_possible_pieces(edits)))
    right = known.where("item_name is not null").select(F.col("item_name").alias("suggested_name")).distinct().withColumn(
        "_known", single_spaced(F.col("suggested_name"))).withColumn("_own", F.explode(_own_pieces(edits)))
    distance = F.levenshtein("_wanted", "_known", edits)
    near = left.join(right, F.col("_piece") == F.col("_own")).withColumn("distance", distance).where("distance >= 0").select(
        *wanted.columns, "suggested_name", "distance").distinct()
    nearest = F.rank().over(Window.partitionBy("item_name").orderBy("distance"))
    return near.withColumn("_rank", nearest).where("_rank = 1").drop("_rank")
