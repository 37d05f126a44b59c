"""Jobs over undecoded workbook drops (the ``sheet_rows`` table of a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_transactions
from tillroll.operators.enrich import build_final_fact
from tillroll.operators.products import clean_product_table, product_lookup
from tillroll.sources import workbook
from tillroll.sources.tables import SHEET_TABLE, read_table

WORKBOOK_SCOPE = ["workbook"]


def promote_sheet_header(spark: SparkSession, folder: str) -> DataFrame:
    return workbook.promote_sheet_header(read_table(spark, folder, SHEET_TABLE))


def resolve_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    return workbook.resolve_column_roles(read_table(spark, folder, SHEET_TABLE))


def workbook_fact(sheet_rows: DataFrame) -> DataFrame:
    """Each workbook's final fact, built from its own product sheet and retail sheets.

    Cleaning runs per workbook and feed; the product lookup is per workbook.
    Output: ``workbook`` followed by the 25 fact columns.
    """
    feeds = workbook.workbook_feeds(sheet_rows)
    products = workbook.workbook_products(sheet_rows)
    lookup = product_lookup(clean_product_table(products, scope=WORKBOOK_SCOPE), scope=WORKBOOK_SCOPE)
    clean = clean_transactions(feeds, scope=[*WORKBOOK_SCOPE, "data_source"])
    fact = build_final_fact(clean, lookup, extra=WORKBOOK_SCOPE, scope=WORKBOOK_SCOPE)
    return fact.select("workbook", *[c for c in fact.columns if c != "workbook"])


def workbook_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Decode workbook drops and build each workbook's final fact."""
    return workbook_fact(read_table(spark, folder, SHEET_TABLE))
