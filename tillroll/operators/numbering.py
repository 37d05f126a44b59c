"""Consecutive row numbers in a global sort order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranges import PLACE, in_ranges, position_of_place, range_of_place


def number_rows(df: DataFrame, order: list[str], name: str, rows_per_range: int = 1_000_000) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ascending ``order`` (non-null keys, no ties expected).

    A row's number is its position in its range plus the rows of all earlier ranges.
    """
    ranged = in_ranges(df, order, rows_per_range).withColumn("_range", range_of_place())
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    number = (F.col("_offset") + position_of_place() + 1).cast("int")
    return ranged.join(F.broadcast(offsets), "_range").withColumn(name, number).drop("_range", "_offset", PLACE)
