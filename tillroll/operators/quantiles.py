"""Exact and approximate medians that never gather a whole column in one task.

Spark's ``median`` aggregate keeps every distinct value of the column in the
buffer of a single final task. :func:`exact_median` instead guesses the middle
value with a mergeable quantile sketch, counts how many values lie below it, and
narrows the window until the guess has the wanted rank. Only a handful of scalars
reach the driver in each pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ACCURACY = 10_000
_MARGIN = 3.0 / _ACCURACY


def _values(df: DataFrame, column: str) -> DataFrame:
    v = F.col(column).cast("double")
    return df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))


def _value_at(values: DataFrame, n: int, rank: int) -> float:
    """The value at a 0-based ``rank`` among the ``n`` rows of ``values``.

    Each pass guesses the value and a narrow range around it with a quantile sketch and
    counts exactly. The guess is the answer, or it leaves the window with all its
    ties, so the search ends whatever the values are.
    """
    window, below, size = values, 0, n
    while True:
        share = (rank - below + 0.5) / size
        shares = [max(0.0, share - _MARGIN), share, min(1.0, share + _MARGIN)]
        low, guess, high = window.agg(F.percentile_approx("v", shares, _ACCURACY)).first()[0]
        v = F.col("v")
        seen = window.agg(
            F.count_if(v < low).alias("low"),
            F.count_if(v < guess).alias("less"),
            F.count_if(v == guess).alias("same"),
            F.count_if(v <= high).alias("high"),
        ).first()
        place = rank - below
        if seen["less"] <= place < seen["less"] + seen["same"]:
            return guess
        if place < seen["less"]:
            start = seen["low"] if seen["low"] <= place else 0
            window = window.where((v < guess) & (v >= low) if start else v < guess)
            below, size = below + start, seen["less"] - start
        else:
            start = seen["less"] + seen["same"]
            end = seen["high"] if place < seen["high"] else size
            window = window.where((v > guess) & (v <= high) if end < size else v > guess)
            below, size = below + start, end - start


def exact_median(df: DataFrame, column: str) -> float | None:
    """Exact median of the non-null values of a column (mean of the middle two for an even count).

    Runs Spark jobs and returns a Python float, or ``None`` when there is no value.
    """
    values = _values(df, column)
    n = values.count()
    if n == 0:
        return None
    return sum(_value_at(values, n, rank) for rank in ((n - 1) // 2, n // 2)) / 2 if n % 2 == 0 else _value_at(values, n, n // 2)


def rank_cuts(df: DataFrame, column: str, groups: int) -> list[float]:
    """The ``groups - 1`` values that part a column's values into near equal groups by rank.

    A value lies above cut ``i`` (from 1) if at least ``i / groups`` of all values are smaller.
    """
    values = _values(df, column)
    n = values.count()
    return [_value_at(values, n, -(-i * n // groups) - 1) for i in range(1, groups)] if n else []


def approx_median(df: DataFrame, column: str, accuracy: int = _ACCURACY) -> DataFrame:
    """One-row ``median_price`` from a mergeable quantile sketch; rank error about ``1/accuracy``."""
    return _values(df, column).agg(F.percentile_approx("v", 0.5, accuracy).alias("median_price"))
