"""Revenue cut by several dimensions at once: subtotals, trends and successful payments only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index
from tillroll.operators.cleaning import SUCCESSFUL

_MONEY = "decimal(18,2)"
_SUM = "decimal(28,2)"


def _revenue() -> Column:
    return F.sum(F.col("revenue").cast(_MONEY)).cast(_SUM)


def revenue_cube(fact: DataFrame) -> DataFrame:
    """Revenue for every combination of standard category, city and month, with all subtotals.

    ``level`` names the dimensions in use; a missing value of one of them is a group of its
    own. Rows are summed by all three before the subtotals multiply them.
    """
    month = F.struct(F.col("transaction_year").alias("Year"), F.col("transaction_month").alias("Month"))
    cells = fact.groupBy(F.col("category_standard").alias("Category"), F.col("city").alias("City"), month.alias("_month")).agg(_revenue().alias("_rev"))
    cube = cells.cube("Category", "City", "_month").agg(F.sum("_rev").alias("_sum"), F.grouping_id().alias("_gid"))
    used = [F.when(F.col("_gid").bitwiseAND(bit) == 0, F.lit(name)) for name, bit in (("category", 4), ("city", 2), ("month", 1))]
    level = F.when(F.col("_gid") == 7, "total").otherwise(F.concat_ws("+", *used))
    return cube.select(level.alias("level"), "Category", "City", "_month.Year", "_month.Month", F.col("_sum").cast("double").alias("Revenue"))


def revenue_trend_by_segment(fact: DataFrame) -> DataFrame:
    """Monthly revenue, growth on the month before and year-to-date revenue of each category and city.

    Every segment has a row for each month from the first to the last of the whole fact.
    """
    month = month_index(F.col("transaction_year"), F.col("transaction_month"))
    cells = (
        fact.where(F.col("transaction_date_parsed").isNotNull())
        .groupBy("category_standard", "city", month.alias("_idx"))
        .agg(_revenue().alias("_rev"))
    )
    span = cells.agg(F.min("_idx").alias("_from"), F.max("_idx").alias("_to"))
    segment = F.inline(
        F.array(
            F.struct(F.lit("category").alias("Dimension"), F.col("category_standard").alias("Segment")),
            F.struct(F.lit("city").alias("Dimension"), F.col("city").alias("Segment")),
        )
    )
    monthly = cells.select(segment, "_idx", "_rev").groupBy("Dimension", "Segment", "_idx").agg(F.sum("_rev").alias("_rev"))
    # One map entry for each calendar month.
    segments = monthly.groupBy("Dimension", "Segment").agg(F.map_from_entries(F.collect_list(F.struct("_idx", "_rev"))).alias("_by_month"))
    rows = segments.crossJoin(F.broadcast(span)).select("Dimension", "Segment", "_by_month", F.explode(F.sequence("_from", "_to")).alias("_idx"))
    rows = rows.select(
        "Dimension",
        "Segment",
        F.floor(F.col("_idx") / 12).cast("int").alias("Year"),
        (F.col("_idx") % 12 + 1).cast("int").alias("Month"),
        F.try_element_at("_by_month", F.col("_idx")).alias("_rev"),
        F.try_element_at("_by_month", F.col("_idx") - 1).cast("double").alias("_prior"),
    )
    revenue, prior = F.col("_rev").cast("double"), F.col("_prior")
    growth = F.when(prior.isNull() | (prior == 0), 0.0).otherwise((F.coalesce(revenue, F.lit(0.0)) - prior) / prior * 100)
    year = Window.partitionBy("Dimension", "Segment", "Year").orderBy("Month")
    return rows.select(
        "Dimension",
        "Segment",
        "Year",
        "Month",
        revenue.alias("Revenue"),
        growth.alias("Growth_Pct"),
        F.coalesce(F.sum("_rev").over(year).cast("double"), F.lit(0.0)).alias("YTD_Revenue"),
    )


# Report names of the dimensions that successful payments are summed by, in report order.
PAYMENT_DIMENSIONS = {
    "Category": "category",
    "City": "city",
    "Product": "product_name",
    "Payment_Method": "payment_method",
    "Channel": "purchase_location",
}


def successful_payment_kpis(fact: DataFrame) -> DataFrame:
    """Revenue and transactions of successful payments, in total and by each dimension.

    Rows without a city or a date have no group there; elsewhere null is a group. The total
    has a row even where no payment succeeded.
    """
    paid = fact.where(F.col("payment_status") == SUCCESSFUL)
    month = F.format_string("%04d-%02d", "transaction_year", "transaction_month")
    values = {"Total": F.lit(None).cast("string"), **{k: F.col(c) for k, c in PAYMENT_DIMENSIONS.items()}}
    groups = [F.struct(F.lit(k).alias("KPI"), v.alias("Group_Value")) for k, v in values.items() if k != "City"]
    groups += [F.when(v.isNotNull(), F.struct(F.lit(k).alias("KPI"), v.alias("Group_Value"))) for k, v in (("City", F.col("city")),)]
    dated = F.col("transaction_date_parsed").isNotNull()
    groups.append(F.when(dated, F.struct(F.lit("Month").alias("KPI"), month.alias("Group_Value"))))
    rows = paid.select(F.inline(F.filter(F.array(*groups), lambda g: g.isNotNull())), F.col("revenue").cast(_MONEY).alias("revenue"), F.lit(1).alias("n"))
    none = fact.sparkSession.range(1).select(F.lit("Total"), F.lit(None).cast("string"), F.lit(0).cast(_MONEY), F.lit(0))
    return rows.union(none).groupBy("KPI", "Group_Value").agg(
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("Revenue"), F.sum("n").alias("Transactions")
    )
