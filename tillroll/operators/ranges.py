"""Tables dealt into ranges of consecutive rows, the basis of global row numbers and fills.

A window over a whole table moves every row into one task. Here Spark deals the rows by
range of their order columns instead, and each row carries its place: the range it is in and
its position there. What a range needs to know of earlier ones comes from a summary with one
row for each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpointed

#: Column that :func:`in_ranges` adds. The range is in its upper bits, the position within the range in the lower 33.
PLACE = "_place"
_POSITION_BITS = 33


def in_ranges(df: DataFrame, order: Sequence[str], rows_per_range: int) -> DataFrame:
    """``df`` with ``_place``, which rises with ``order``, in ranges of about ``rows_per_range`` rows.

    Null comes first. Rows of one order value stay in one range. The rows are written to the
    checkpoint folder before and after they are dealt, so that neither a count nor a lost
    executor computes ``df`` again or deals the rows anew.
    """
    rows = checkpointed(df)
    ranges = max(1, -(-rows.count() // rows_per_range))
    dealt = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    return checkpointed(dealt.withColumn(PLACE, F.monotonically_increasing_id()))


def range_of_place():
    return F.shiftright(PLACE, _POSITION_BITS)


def position_of_place():
    """Position within the range, from 0."""
    return F.col(PLACE).bitwiseAND((1 << _POSITION_BITS) - 1)
