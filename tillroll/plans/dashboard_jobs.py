"""Dashboard jobs: measures and the tables behind the report visuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import measures
from tillroll.plans.retail import final_fact
from tillroll.session import checkpointed


def overview_cards(spark: SparkSession, folder: str) -> DataFrame:
    return measures.overview_cards(final_fact(spark, folder))


def revenue_by_standard_category(spark: SparkSession, folder: str) -> DataFrame:
    return measures.revenue_by_standard_category(final_fact(spark, folder))


def revenue_date_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return measures.revenue_date_rollup(final_fact(spark, folder))


def revenue_by_month_name(spark: SparkSession, folder: str) -> DataFrame:
    return measures.revenue_by_month_name(final_fact(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return measures.product_performance(final_fact(spark, folder))


def city_summary(spark: SparkSession, folder: str) -> DataFrame:
    return measures.city_summary(final_fact(spark, folder))


def category_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    return measures.category_month_trend(final_fact(spark, folder))


def category_city_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return measures.category_city_matrix(final_fact(spark, folder))


def filtered_revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per city for 2025, the online channel, Electronics and Furniture."""
    sliced = measures.slice_fact(
        final_fact(spark, folder), years=[2025], channels=["online"], categories=["Electronics", "Furniture"]
    )
    return measures.revenue_orders_by_city(sliced)


def dashboard_measures_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return measures.dashboard_measures_by_month(final_fact(spark, folder))


def channel_revenue_split(spark: SparkSession, folder: str) -> DataFrame:
    return measures.channel_revenue_split(final_fact(spark, folder))


def mom_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return measures.mom_revenue_growth(final_fact(spark, folder))


def top_city_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_city_by_year(final_fact(spark, folder))


def ytd_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return measures.ytd_revenue(final_fact(spark, folder))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return measures.approx_distinct_customers_by_month(final_fact(spark, folder))


def top_city_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The city or cities with the most revenue over the whole fact; ties kept."""
    return measures.top_cities(final_fact(spark, folder))


def channel_measures_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders, order value, customers and the online/offline split per standard category."""
    return measures.channel_measures_by_category(final_fact(spark, folder))


def dashboard_measures_for_slice(spark: SparkSession, folder: str) -> DataFrame:
    """All ten measures for each month of 2025, Electronics only."""
    columns = ["transaction_id", "customer_id", "city", "purchase_location", "category_standard", "revenue"]
    dates = ["transaction_date_parsed", "transaction_year", "transaction_month"]
    fact = checkpointed(final_fact(spark, folder).select(*columns, *dates))
    return measures.measures_by_month(fact, 2025, categories=["Electronics"])
