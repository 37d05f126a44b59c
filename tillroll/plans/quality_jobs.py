"""Data-quality and profiling jobs over a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import profile, quality
from tillroll.operators.cleaning import drop_exact_duplicates
from tillroll.operators.enrich import join_product_lookup, repaired_price
from tillroll.operators.products import drop_product_repeats
from tillroll.plans.retail import RetailInputs
from tillroll.sources.tables import PRODUCT_TABLE, read_feeds, read_products


def dq_raw_vs_clean(spark: SparkSession, folder: str) -> DataFrame:
    inputs = RetailInputs.load(spark, folder)
    return quality.dq_raw_vs_clean(inputs.feed_rows, drop_exact_duplicates(inputs.feed_rows), inputs.fact())


def dq_category_standardization(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_category_standardization(RetailInputs.load(spark, folder).feed_rows)


def dq_date_parse_summary(spark: SparkSession, folder: str) -> DataFrame:
    inputs = RetailInputs.load(spark, folder)
    return quality.dq_date_parse_summary(inputs.feed_rows, inputs.fact())


def dq_null_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_null_analysis(RetailInputs.load(spark, folder).fact())


def dq_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_cleaning_audit(RetailInputs.load(spark, folder).flagged())


def dq_date_provenance(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_date_provenance(RetailInputs.load(spark, folder).clean_rows())


def dq_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Price repairs per feed and value fixes on the product sheet."""
    inputs = RetailInputs.load(spark, folder)
    lookup = inputs.lookup().withColumn("_matched", F.lit(True))
    joined = join_product_lookup(inputs.clean_rows(), lookup)
    imputed = joined.withColumn("_matched", F.coalesce("_matched", F.lit(False))).withColumn(
        "imputed_price", repaired_price()
    )
    return quality.dq_repair_audit(imputed, drop_product_repeats(inputs.products))


def _inputs_by_name(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {PRODUCT_TABLE: read_products(spark, folder), **read_feeds(spark, folder)}


def profile_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_table_shape(_inputs_by_name(spark, folder))


def profile_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_null_counts(_inputs_by_name(spark, folder))


def profile_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_distinct_values(RetailInputs.load(spark, folder).clean_rows())


