"""Small table-shaping helpers shared by the report operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_value_rows(
    one_row: DataFrame,
    items: Sequence[tuple[str, Column]],
    key: str,
    value: str,
    order: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn a one-row aggregate into ``(key, value)`` rows, one per item, in item order.

    With ``order`` the position of each item is kept in that column; ``keep``
    names input columns repeated on every output row.
    """
    structs = [
        F.struct(F.lit(label).alias(key), col.alias(value), F.lit(i).alias("_pos"))
        for i, (label, col) in enumerate(items)
    ]
    rows = one_row.select(F.explode(F.array(*structs)).alias("_kv"), *keep).select("_kv.*", *keep)
    return rows.withColumnRenamed("_pos", order) if order else rows.drop("_pos")
