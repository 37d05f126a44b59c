"""KPI jobs: each builds the final fact of a folder and reports one KPI table over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import kpi
from tillroll.plans.retail import final_fact


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.total_revenue(final_fact(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.revenue_by_category(final_fact(spark, folder))


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.revenue_by_city(final_fact(spark, folder))


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.revenue_by_month(final_fact(spark, folder))


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.revenue_by_product(final_fact(spark, folder))


def revenue_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.revenue_by_payment_method(final_fact(spark, folder))


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.revenue_by_channel(final_fact(spark, folder))


def avg_discount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.avg_discount_by_category(final_fact(spark, folder))


def orders_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.orders_by_city(final_fact(spark, folder))


def kpi_cover(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.kpi_cover(final_fact(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five products with the most revenue."""
    return kpi.top_products(final_fact(spark, folder), 5)


def top10_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the most revenue, for the product bar chart."""
    return kpi.top_products(final_fact(spark, folder), 10)


def top_city_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.top_city_by_orders(final_fact(spark, folder))


def peak_revenue_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.peak_revenue_month(final_fact(spark, folder))


def top_by_revenue_per_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.top_by_revenue_per_dimension(final_fact(spark, folder))
