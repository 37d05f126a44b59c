"""KPI tables over the final fact.

Each table is one hash aggregate (partial per partition, final after a shuffle
on the group key), so a dominant city or product costs one pre-aggregated row
per partition. Sorted tables carry a tie-break on the key so their order is
repeatable. Null keys form their own group except where a table says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import (
    exact_sum,
    exact_mean,
    exact_total,
    format_count,
    format_inr,
    format_plain,
)
from tillroll.operators.tables import key_value_rows


def total_revenue(fact: DataFrame) -> DataFrame:
    """One row: exact sum of revenue over all rows, 0 when empty."""
    return fact.agg(exact_total("revenue").alias("Revenue"))


def _revenue_by(fact: DataFrame, key: str, alias: str, drop_null: bool = False) -> DataFrame:
    rows = fact.where(F.col(key).isNotNull()) if drop_null else fact
    return rows.groupBy(F.col(key).alias(alias)).agg(exact_sum("revenue").alias("Revenue"))


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Revenue per transaction category, largest first; null category is a group."""
    return _revenue_by(fact, "category", "Category").orderBy(F.desc("Revenue"), "Category")


def revenue_by_city(fact: DataFrame) -> DataFrame:
    """Revenue per city as stored, largest first; null cities left out."""
    return _revenue_by(fact, "city", "City", drop_null=True).orderBy(F.desc("Revenue"), "City")


def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month of dated rows, in time order."""
    dated = fact.where(F.col("transaction_date_parsed").isNotNull())
    return (
        dated.groupBy("transaction_year", "transaction_month")
        .agg(F.first("transaction_month_name").alias("transaction_month_name"), exact_sum("revenue").alias("Revenue"))
        .orderBy("transaction_year", "transaction_month")
    )


def revenue_by_product(fact: DataFrame) -> DataFrame:
    """Revenue per standardized product name, all of them, largest first."""
    return _revenue_by(fact, "product_name", "Product").orderBy(F.desc("Revenue"), "Product")


def revenue_by_payment_method(fact: DataFrame) -> DataFrame:
    return _revenue_by(fact, "payment_method", "Payment_Method").orderBy(F.desc("Revenue"), "Payment_Method")


def revenue_by_channel(fact: DataFrame) -> DataFrame:
    return _revenue_by(fact, "purchase_location", "Channel").orderBy("Channel")


def avg_discount_by_category(fact: DataFrame) -> DataFrame:
    """Unweighted mean of non-null discounts per category, and that mean as a percentage."""
    return (
        fact.groupBy(F.col("category").alias("Category"))
        .agg(exact_mean("discount").alias("_avg"))
        .select(
            "Category",
            F.col("_avg").cast("double").alias("Avg_Discount"),
            F.bround(F.col("_avg") * 100, 2).cast("double").alias("Avg_Discount_Pct"),
        )
        .orderBy("Category")
    )


def orders_by_city(fact: DataFrame) -> DataFrame:
    """Rows with a transaction id per non-null city, not distinct, largest first."""
    return (
        fact.where(F.col("city").isNotNull())
        .groupBy(F.col("city").alias("City"))
        .agg(F.count("transaction_id").alias("Total_Orders"))
        .orderBy(F.desc("Total_Orders"), "City")
    )


def kpi_cover(fact: DataFrame) -> DataFrame:
    """Four headline KPIs as display text."""
    totals = fact.agg(
        exact_total("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_name").alias("products"),
        F.count_distinct("city").alias("cities"),
    )
    items = [
        ("Total Revenue", format_inr("revenue")),
        ("Total Transactions", format_count("rows")),
        ("Total Products", format_plain("products")),
        ("Total Cities", format_plain("cities")),
    ]
    return key_value_rows(totals, items, "KPI", "Value")


def top_products(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the most revenue, ranked 1..n; ties broken by name, null last."""
    grouped = _revenue_by(fact, "product_name", "Product")
    top = grouped.orderBy(F.desc("Revenue"), F.asc_nulls_last("Product")).limit(n)
    # The window sees at most n rows: the limit runs first as a top-k.
    order = Window.orderBy(F.desc("Revenue"), F.asc_nulls_last("Product"))
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "Product", "Revenue").orderBy("rank")


def top_city_by_orders(fact: DataFrame) -> DataFrame:
    """The city with the most orders, the smallest name on a tie."""
    return orders_by_city(fact).limit(1)


def peak_revenue_month(fact: DataFrame) -> DataFrame:
    """The month with the most revenue, the earliest on a tie."""
    months = revenue_by_month(fact)
    return (
        months.orderBy(F.desc("Revenue"), "transaction_year", "transaction_month")
        .limit(1)
        .select("transaction_year", "transaction_month_name", "Revenue")
    )


# Dimensions whose top value the dashboard summary reports, in report order.
TOP_DIMENSIONS = ["category_standard", "city", "product_name"]


def top_by_revenue_per_dimension(fact: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Per dimension, the non-null value with the most revenue (smallest value on a tie).

    ``N/A`` with null revenue when a dimension has no non-null value.
    """
    dims = dimensions or TOP_DIMENSIONS
    stacked = fact.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])).alias(
            "d"
        ),
        "revenue",
    ).select("d.dimension", "d.value", "revenue")
    sums = (
        stacked.where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(exact_sum("revenue").alias("Revenue"))
    )
    best = sums.groupBy("dimension").agg(
        F.min_by(F.struct("value", "Revenue"), F.struct(-F.col("Revenue"), F.col("value"))).alias("best")
    )
    names = fact.sparkSession.createDataFrame([(d, i) for i, d in enumerate(dims)], "dimension string, _pos int")
    return (
        names.join(best, "dimension", "left")
        .select(
            "dimension",
            F.coalesce(F.col("best.value"), F.lit("N/A")).alias("top_value"),
            F.col("best.Revenue").alias("Revenue"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )
