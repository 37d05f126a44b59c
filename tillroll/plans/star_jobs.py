"""Star-schema jobs over a folder of exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import star
from tillroll.operators.products import dim_product as product_dimension
from tillroll.plans.retail import RetailInputs, final_fact
from tillroll.session import checkpointed


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return star.fact_transactions(final_fact(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return product_dimension(RetailInputs.load(spark, folder).clean_products())


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_date(final_fact(spark, folder))


def dim_city(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_city(final_fact(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return star.kpi_summary(final_fact(spark, folder))


def load_star(spark: SparkSession, folder: str, columns: Sequence[str] = ()) -> star.StarSchema:
    """The star schema of a folder of exports; see :func:`tillroll.operators.star.build_star`."""
    inputs = RetailInputs.load(spark, folder)
    lookup = checkpointed(inputs.lookup())
    return star.build_star(inputs.fact(lookup), lookup, columns)


def star_joined_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with product category, city id and calendar attributes from the dimensions."""
    return star.star_joined_fact(load_star(spark, folder, ["transaction_id", "revenue"]))


def weekend_sales_of_premium_products(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales on the weekends of 2025 of products with a standard price of 10,000 or more."""
    whole = load_star(spark, folder, ["transaction_id", "revenue"])
    weekends = F.col("Is_Weekend") & (F.col("Year") == 2025)
    return star.sales_by_week_and_category(whole.where(date=weekends, product=F.col("Standard_Price") >= 10_000))
