"""Running totals within groups of any size.

A window over a whole group would put the group in one task.  Here a group is cut
into pieces along its order; a small table of piece totals says what comes before
each piece, and only pieces are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PIECE = 2_000


def pieces_for(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_PIECE))


def running_total(rows: DataFrame, group: list[str], place: str, order: list[str], amount: Column | int, n_pieces: int) -> DataFrame:
    """Add ``before`` (sum of ``amount`` over earlier rows of the group) and ``total`` (of the whole group).

    ``place`` is a column from 0 to below 1 that agrees with ``order`` and spreads
    a group's rows evenly; ``order`` settles ties.  Group columns must not be null.
    """
    amount = F.lit(amount) if isinstance(amount, int) else amount
    cut = rows.withColumn("_piece", F.floor(F.col(place) * n_pieces)).withColumn("_amount", amount.cast("long"))
    along = Window.partitionBy(*group).orderBy("_piece") if group else Window.orderBy("_piece")
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    sums = cut.groupBy(*group, "_piece").agg(F.sum("_amount").alias("_sum"))
    ahead = sums.select(
        *group,
        "_piece",
        (F.sum("_sum").over(along) - F.col("_sum")).alias("_ahead"),
        F.sum("_sum").over(whole).alias("total"),
    )
    within = Window.partitionBy(*group, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = cut.withColumn("_within", F.sum("_amount").over(within) - F.col("_amount"))
    return counted.join(ahead, [*group, "_piece"]).withColumn("before", F.col("_ahead") + F.col("_within")).drop("_piece", "_amount", "_within", "_ahead")


def draw(seed: int | Column, *columns: str | Column) -> Column:
    """A pseudo-random number from 0 to below 1 that depends on the seed and the columns only."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(seed, *columns), 11) / float(1 << 53)
