"""Shared plan pieces: reading a folder of exports and building the final fact.

Every job in :mod:`tillroll.plans` takes ``(spark, folder)`` where ``folder``
holds the Parquet tables ``product_details``, ``retail_data1`` and
``retail_data2`` (and ``sheet_rows`` for workbook drops).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_transactions, flag_transactions
from tillroll.operators.enrich import build_final_fact
from tillroll.operators.products import clean_product_table, product_lookup, product_lookup_from_sheet
from tillroll.sources.tables import BUSINESS_COLUMNS, read_feeds, read_products, union_feeds


@dataclass
class RetailInputs:
    """The raw product sheet and the two feeds conformed and unioned (``data_source`` tags them)."""

    products: DataFrame
    feed_rows: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RetailInputs:
        products = read_products(spark, folder)
        feeds = read_feeds(spark, folder)
        return cls(products=products, feed_rows=union_feeds(feeds))

    def clean_products(self) -> DataFrame:
        return clean_product_table(self.products)

    def lookup(self, clean_products: DataFrame | None = None) -> DataFrame:
        if clean_products is not None:
            return product_lookup(clean_products)
        return product_lookup_from_sheet(self.products)

    def flagged(self) -> DataFrame:
        return flag_transactions(self.feed_rows)

    def clean_rows(self, keep_lineage: bool = False) -> DataFrame:
        return clean_transactions(self.feed_rows, keep_lineage=keep_lineage)

    def fact_from_flagged(self, flagged: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
        """The final fact from already flagged rows (see :meth:`flagged`)."""
        rows = flagged.where("kept").select(*BUSINESS_COLUMNS, "data_source")
        return build_final_fact(rows, lookup if lookup is not None else self.lookup())

    def fact(self, lookup: DataFrame | None = None, keep_lineage: bool = False) -> DataFrame:
        """The final fact; with ``keep_lineage`` also each row's earliest raw copy."""
        extra = ["first_drop_file", "first_row_num"] if keep_lineage else []
        rows = self.clean_rows(keep_lineage=keep_lineage)
        return build_final_fact(rows, lookup if lookup is not None else self.lookup(), extra=extra)


def final_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The 25-column final transaction fact of a folder of exports."""
    return RetailInputs.load(spark, folder).fact()
