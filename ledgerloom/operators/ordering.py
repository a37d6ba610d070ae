"""Distributed, gap-free numbering of rows in a total order.

A plain ``row_number()`` over an un-partitioned window pulls every row into one task.
Here the rows are sorted once, and each gets its partition and its place in it in the
same pass. That result is materialised before anything is counted, so places and counts
come from one and the same sort. Only one count per partition reaches the table of
offsets, which is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize

# monotonically_increasing_id() holds the partition above these bits and the place below.
_PLACE_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n following ``order``. Rows that tie are numbered in some order."""
    placed = materialize(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    partition = F.shiftright("_place", _PLACE_BITS)
    place = F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)
    counts = placed.groupBy(partition.alias("_partition")).agg(F.count(F.lit(1)).alias("_count"))
    earlier = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_partition", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_offset"))
    return (
        placed.join(F.broadcast(offsets), partition == F.col("_partition"))
        .withColumn(name, F.col("_offset") + place + 1)
        .drop("_place", "_partition", "_offset")
    )
