"""Prices far outside the usual range of their category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Quartile distances from the nearer quartile at which a price stands out.
REACH = 1.5
#: Buckets that values are counted in before they are ranked, per factor of e.
_BUCKETS = 512


def exact_quartiles(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``_group``, ``_q1`` and ``_q3``: the exact quartiles of each group, interpolated linearly.

    Values are counted, then ranked inside narrow buckets whose own totals give the ranks
    before them, so that a group with most of the rows is never sorted in one task.
    """
    v = F.col("_value")
    counts = rows.select(F.col(group).alias("_group"), F.col(value).cast("double").alias("_value")).where(v.isNotNull() & ~F.isnan(v)).groupBy("_group", "_value").agg(F.count(F.lit(1)).alias("_n"))
    # Grows with the value, for negative ones too.
    counts = counts.withColumn("_bucket", (F.signum(v) * F.floor(F.log1p(F.abs(v)) * _BUCKETS)).cast("long"))
    totals = counts.groupBy("_group", "_bucket").agg(F.sum("_n").alias("_size"))
    every = Window.partitionBy("_group")
    earlier = every.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col("_group").alias("_g"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"), F.sum("_size").over(every).alias("_all")
    )
    inside = Window.partitionBy("_group", "_bucket").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_up_to", F.sum("_n").over(inside)).join(totals, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_bucket") == F.col("_b")))
    first = F.col("_start") + F.col("_up_to") - F.col("_n")

    def at(place: Column) -> Column:
        return F.max(F.when(first <= place, v))

    quartiles = {}
    for name, times in (("_q1", 1), ("_q3", 3)):
        place = (F.col("_all") - 1) * times
        quartiles |= {f"{name}_low": at(F.floor(place / 4)), f"{name}_high": at(F.ceil(place / 4)), f"{name}_part": F.max(place % 4 / 4)}
    found = ranked.groupBy("_group").agg(*(c.alias(n) for n, c in quartiles.items()))
    return found.select("_group", *((F.col(f"{q}_low") + (F.col(f"{q}_high") - F.col(f"{q}_low")) * F.col(f"{q}_part")).alias(q) for q in ("_q1", "_q3")))


def price_outliers(fact: DataFrame, reach: float = REACH) -> DataFrame:
    """Rows of ``fact`` (with each row's earliest file and row number) whose price lies outside its category's range."""
    rows = fact.select(
        "data_source", F.col("first_drop_file").alias("drop_file"), F.col("first_row_num").alias("row_num"), F.col("category_standard").alias("Category"), "price"
    ).where(F.col("price").isNotNull() & ~F.isnan("price"))
    width = F.col("_q3") - F.col("_q1")
    limits = exact_quartiles(rows, "Category", "price").select("_group", (F.col("_q1") - reach * width).alias("Low"), (F.col("_q3") + reach * width).alias("High"))
    judged = rows.join(limits, F.col("Category").eqNullSafe(F.col("_group"))).drop("_group")
    return judged.where((F.col("price") < F.col("Low")) | (F.col("price") > F.col("High")))
