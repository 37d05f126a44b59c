"""Builders of small made-up feed and product tables for unit tests."""

from __future__ import annotations

import datetime as dt

from tillroll.sources.tables import BUSINESS_COLUMNS

FEED_DDL = ", ".join(
    ["data_source string"]
    + [f"{c} {'double' if c in ('quantity', 'price', 'discount') else 'string'}" for c in BUSINESS_COLUMNS]
    + ["drop_file string", "loaded_at timestamp", "row_num bigint"]
)

# A made-up sale used as the base of test rows; fields are overridden per row.
BASE_ROW = {
    "data_source": "retail_data1",
    "transaction_id": "1",
    "customer_id": "7",
    "customer_name": "Test Person",
    "product_id": "100",
    "product_name": "laptop",
    "category": "elec",
    "purchase_location": "online",
    "city": "Testpur",
    "transaction_date": "01-02-2025",
    "quantity": 1.0,
    "price": 100.0,
    "discount": 0.0,
    "payment_method": "upi",
    "payment_status": "successful",
    "email": "person@example.test",
    "phone": "9876543210",
    "drop_file": "export_20250102.xlsx",
    "loaded_at": dt.datetime(2025, 1, 2, 3, 0),
    "row_num": 1,
}


def feed_rows(spark, rows: list[dict]):
    """Conformed feed rows: each dict overrides fields of :data:`BASE_ROW`; row numbers follow list order."""
    full = []
    for i, r in enumerate(rows):
        row = {**BASE_ROW, "row_num": i + 1, **r}
        full.append(tuple(row[c] for c in ["data_source", *BUSINESS_COLUMNS, "drop_file", "loaded_at", "row_num"]))
    return spark.createDataFrame(full, FEED_DDL)


def products(spark, rows: list[tuple]):
    """Made-up product sheet rows ``(product_id, product_name, category, price, source_file, row_num)``."""
    return spark.createDataFrame(
        rows, "product_id bigint, product_name string, category string, price double, source_file string, row_num bigint"
    )
