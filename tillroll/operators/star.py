"""Star schema for dashboards: a renamed fact, product, date and city dimensions, and KPI text.

Dimension joins are many-to-one on keys that are unique in the dimension, so
they never multiply fact rows. The date dimension is as long as the calendar
span of the data, not its row count; the city dimension has one row per
distinct city and is numbered with :func:`number_rows`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_day_of_week, month_name, quarter_label
from tillroll.functions.money import exact_sum, exact_total, format_count, format_inr
from tillroll.operators.kpi import top_by_revenue_per_dimension
from tillroll.operators.numbering import number_rows
from tillroll.operators.tables import key_value_rows
from tillroll.session import checkpointed

# Fact columns of the dashboard fact table: (source column, published name).
FACT_TRANSACTION_COLUMNS = [
    ("transaction_id", "transaction_id"),
    ("customer_id", "customer_id"),
    ("customer_name", "customer_name"),
    ("product_id", "product_id"),
    ("product_name", "product_name"),
    ("category", "category_txn"),
    ("category_standard", "Category"),
    ("purchase_location", "Channel"),
    ("city", "city"),
    ("transaction_date_parsed", "Date"),
    ("transaction_year", "transaction_year"),
    ("transaction_month", "transaction_month"),
    ("transaction_month_name", "transaction_month_name"),
    ("transaction_quarter", "transaction_quarter"),
    ("quantity", "quantity"),
    ("price", "price"),
    ("standard_price", "standard_price"),
    ("discount", "discount"),
    ("payment_method", "payment_method"),
    ("data_source", "data_source"),
    ("revenue", "revenue"),
]


def fact_transactions(fact: DataFrame, sort: bool = True) -> DataFrame:
    """The 21 dashboard fact columns, renamed; sorted by date with undated rows last.

    Rows of one date follow in the order of a hash, so that many undated rows
    spread over tasks.
    """
    out = fact.select(*[F.col(src).alias(dst) for src, dst in FACT_TRANSACTION_COLUMNS])
    return out.orderBy(F.asc_nulls_last("Date"), F.xxhash64(*out.columns)) if sort else out


def dim_date(fact: DataFrame, date_col: str = "transaction_date_parsed") -> DataFrame:
    """One row per calendar day from the first to the last dated fact row."""
    span = fact.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("Date"))
    d = F.col("Date")
    dow = iso_day_of_week(d)
    return days.select(
        d,
        F.year(d).cast("int").alias("Year"),
        F.month(d).cast("int").alias("Month"),
        month_name(d).alias("Month_Name"),
        quarter_label(d).alias("Quarter"),
        F.weekofyear(d).cast("int").alias("Week_of_Year"),
        dow.alias("Day_of_Week"),
        F.date_format(d, "EEEE").alias("Day_Name"),
        (dow >= 6).alias("Is_Weekend"),
    )


def dim_city(fact: DataFrame) -> DataFrame:
    """Distinct non-null cities as stored, numbered from 1 in code-point order."""
    cities = fact.where(F.col("city").isNotNull()).select(F.col("city").alias("City")).distinct()
    return number_rows(cities, ["City"], "City_ID").select("City_ID", "City")


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Seven dashboard KPIs as display text."""
    totals = fact.agg(
        exact_total("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
    )
    tops = top_by_revenue_per_dimension(fact).groupBy().agg(
        *[F.max(F.when(F.col("dimension") == d, F.col("top_value"))).alias(d) for d in
          ("category_standard", "city", "product_name")]
    )
    per_row = F.when(F.col("rows") > 0, F.col("revenue") / F.col("rows")).otherwise(F.lit(0.0))
    items = [
        ("Total Revenue", format_inr("revenue")),
        ("Total Transactions", format_count("rows")),
        ("Total Unique Customers", format_count("customers")),
        ("Avg Revenue per Transaction", format_inr(per_row)),
        ("Top Category by Revenue", F.col("category_standard")),
        ("Top City by Revenue", F.col("city")),
        ("Top Product by Revenue", F.col("product_name")),
    ]
    return key_value_rows(totals.crossJoin(tops), items, "KPI_Name", "KPI_Value")


@dataclass(frozen=True)
class StarSchema:
    """The dashboard fact and its dimensions, linked many-to-one on ``product_id``, ``Date`` and ``city``.

    ``fact`` has the columns of :func:`fact_transactions`, ``products`` those of
    :func:`~tillroll.operators.products.dim_product` with one row for each id, ``dates`` those of :func:`dim_date` and
    ``cities`` those of :func:`dim_city`.
    """

    fact: DataFrame
    products: DataFrame
    dates: DataFrame
    cities: DataFrame

    def where(self, date: Column | None = None, product: Column | None = None, city: Column | None = None) -> StarSchema:
        """The star with its fact restricted to rows whose dimensions pass the conditions.

        Each condition is over the columns of its dimension, such as ``Is_Weekend``. A fact
        row without a match in a filtered dimension is left out. Only the keys that pass meet
        the fact, so filters never multiply its rows. Dates are matched by year and month too:
        a fact laid out by month is read only for the months that pass.
        """
        fact = self.fact
        if date is not None:
            months = (F.col("Year").alias("transaction_year"), F.col("Month").alias("transaction_month"))
            fact = fact.join(self.dates.where(date).select("Date", *months), ["Date", "transaction_year", "transaction_month"], "left_semi")
        if product is not None:
            fact = fact.join(self.products.where(product).select("product_id"), "product_id", "left_semi")
        if city is not None:
            fact = fact.join(self.cities.where(city).select(F.col("City").alias("city")), "city", "left_semi")
        return replace(self, fact=fact.select(*self.fact.columns))


def build_star(fact: DataFrame, lookup: DataFrame, columns: Sequence[str] = ()) -> StarSchema:
    """The star of a final fact, built once and kept in the checkpoint folder for its dimensions to read.

    ``lookup`` has the product row that each id refers to (``_pid``, ``category_standard``,
    ``standard_price``). With ``columns`` the fact keeps only those beside its links.
    """
    rows = fact_transactions(fact, sort=False)
    if columns:
        links = ("product_id", "city", "Date", "transaction_year", "transaction_month")
        rows = rows.select(*links, *[c for c in columns if c not in links])
    rows = checkpointed(rows)
    products = lookup.select(F.col("_pid").alias("product_id"), F.col("category_standard").alias("category"), F.col("standard_price").alias("Standard_Price"))
    return StarSchema(rows, products, dim_date(rows, "Date"), dim_city(rows))


def sales_by_week_and_category(star: StarSchema) -> DataFrame:
    """Revenue and orders for each week of the date dimension and category of the product dimension."""
    weeks = star.dates.select("Date", "Week_of_Year")
    categories = star.products.select("product_id", F.col("category").alias("Category"))
    rows = star.fact.select("Date", "product_id", "transaction_id", "revenue").join(weeks, "Date").join(categories, "product_id")
    return rows.groupBy("Week_of_Year", "Category").agg(exact_sum("revenue").alias("Revenue"), F.count("transaction_id").alias("Orders"))


def star_joined_fact(star: StarSchema) -> DataFrame:
    """Fact rows joined many-to-one to product, city and date dimensions."""
    rows = star.fact.select("transaction_id", "product_id", "city", "Date", "revenue")
    joined = rows.join(star.products.select("product_id", F.col("category").alias("product_category")), "product_id", "left")
    joined = joined.join(star.cities.withColumnRenamed("City", "city"), "city", "left")
    joined = joined.join(star.dates.select("Date", "Week_of_Year", "Day_Name", "Is_Weekend"), "Date", "left")
    return joined.select(
        "transaction_id", "product_id", "city", "Date", "revenue", "product_category", "City_ID",
        "Week_of_Year", "Day_Name", "Is_Weekend",
    )
