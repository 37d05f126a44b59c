"""Jobs on customers, segments, payments and prices over a folder of exports, and generic table cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers, outliers, payments, segments, tidy
from tillroll.plans.retail import RetailInputs, final_fact


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm_scores(final_fact(spark, folder))


def repeat_customer_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_customer_rate_by_month(final_fact(spark, folder))


def revenue_cube_by_category_city_month(spark: SparkSession, folder: str) -> DataFrame:
    return segments.revenue_cube(final_fact(spark, folder))


def revenue_trend_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return segments.revenue_trend_by_segment(final_fact(spark, folder))


def successful_payment_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return segments.successful_payment_kpis(final_fact(spark, folder))


def failed_payment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    inputs = RetailInputs.load(spark, folder)
    return payments.failed_payment_analysis(inputs.flagged(), inputs.lookup())


def fact_changes_by_load_day(spark: SparkSession, folder: str) -> DataFrame:
    inputs = RetailInputs.load(spark, folder)
    return payments.fact_changes_by_load_day(inputs.feed_rows, inputs.lookup())


def price_outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.price_outliers(RetailInputs.load(spark, folder).fact(keep_lineage=True))


def clean_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The ``orders`` table cleaned by its column names and types."""
    return tidy.clean_dimension(spark.read.parquet(f"{folder}/orders.parquet"), ["o_orderkey", "o_custkey"], order="o_orderkey")
