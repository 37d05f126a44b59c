"""Jobs for the cleaning and enrichment steps, each over a folder of exports.

Every function takes ``(spark, folder)`` and returns a lazy DataFrame (the
product median is the one scalar computed while planning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import calendar_columns, parse_mixed_date
from tillroll.functions.masking import hash_email, mask_phone
from tillroll.operators import cleaning
from tillroll.operators.enrich import (
    DATE_COLUMNS,
    impute_transaction_price as impute_price,
    standardize_transactions as standardize,
)
from tillroll.operators.products import clean_product_table as clean_products
from tillroll.operators.products import drop_product_repeats, first_product_per_id as first_products
from tillroll.operators.quantiles import approx_median
from tillroll.plans.retail import RetailInputs
from tillroll.sources.tables import BUSINESS_COLUMNS, read_feeds, read_products
from tillroll.sources.tables import union_feeds as union_all

ROW_KEY = ["data_source", "drop_file", "row_num"]


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds appended with common types and a ``data_source`` tag; NaN quantity becomes null."""
    rows = union_all(read_feeds(spark, folder), keep_nan=False)
    return rows.select("data_source", "drop_file", "row_num", *BUSINESS_COLUMNS, "loaded_at")


def drop_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per group of raw rows equal in all business columns, per feed."""
    return cleaning.drop_exact_duplicates(RetailInputs.load(spark, folder).feed_rows)


def resolve_payment_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving exact-repeat removal and payment-conflict resolution."""
    return cleaning.resolve_payment_conflicts(RetailInputs.load(spark, folder).feed_rows)


def drop_invalid_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed rows with a positive quantity."""
    return cleaning.drop_invalid_quantity(RetailInputs.load(spark, folder).feed_rows)


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Survivors of the three cleaning steps of both feeds."""
    return RetailInputs.load(spark, folder).clean_rows()


def first_product_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest product sheet row of every product id."""
    return first_products(read_products(spark, folder))


def clean_product_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned product sheet, one row per distinct raw row."""
    return clean_products(read_products(spark, folder))


def approx_median_price(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median of the de-duplicated product prices, for very large product tables."""
    return approx_median(drop_product_repeats(read_products(spark, folder)), "price")


def standardize_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with canonical category, product, channel, method and status spellings."""
    return standardize(RetailInputs.load(spark, folder).clean_rows())


def parse_transaction_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed date and calendar attributes of every raw feed row."""
    rows = union_all(read_feeds(spark, folder))
    parsed = rows.select(*ROW_KEY, "transaction_date").withColumn(
        "transaction_date_parsed", parse_mixed_date("transaction_date")
    )
    return parsed.withColumns(calendar_columns("transaction_date_parsed")).select(
        *ROW_KEY, "transaction_date", *DATE_COLUMNS
    )


def mask_customer_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Email digest and masked phone of every raw feed row."""
    rows = union_all(read_feeds(spark, folder))
    return rows.select(
        *ROW_KEY, hash_email("email").alias("email_masked"), mask_phone("phone").alias("phone_masked")
    )


def impute_transaction_price(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired price of every raw feed row from the cleaned product lookup."""
    inputs = RetailInputs.load(spark, folder)
    rows = inputs.feed_rows.select(*ROW_KEY, "product_id", "price")
    return impute_price(rows, inputs.lookup()).select(*ROW_KEY, "product_id", "price", "imputed_price")


def profile_first_rows(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The first ``n`` raw rows of each feed by ``(drop_file, row_num)``."""
    out = None
    for name, df in read_feeds(spark, folder).items():
        rows = union_all({name: df}).orderBy("drop_file", "row_num").limit(n)
        out = rows if out is None else out.unionByName(rows)
    return out.select(*ROW_KEY, *BUSINESS_COLUMNS)



def final_fact_first_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the final fact in feed order, each where its earliest raw copy stands."""
    fact = RetailInputs.load(spark, folder).fact(keep_lineage=True)
    return fact.orderBy("data_source", "first_drop_file", "first_row_num").limit(n).drop("first_drop_file", "first_row_num")
