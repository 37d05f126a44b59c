import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import feed_rows, products
from tillroll.operators.products import clean_product_table
from tillroll.plans.workbook_jobs import workbook_fact
from tillroll.sources import workbook

SHEET_DDL = "drop_file string, sheet string, row_index bigint, cells array<string>"


def made_up_workbook(spark):
    """A made-up workbook drop: title rows, headers in a shuffled order, a short row and a blank row."""
    rows = [
        ("w1.xlsx", "PRODUCT DETAILS", 0, []),
        ("w1.xlsx", "PRODUCT DETAILS", 1, ["Product Details - exported"]),
        ("w1.xlsx", "PRODUCT DETAILS", 2, []),
        ("w1.xlsx", "PRODUCT DETAILS", 3, ["Unit Price", "Product ID", "Product Name", "Category"]),
        ("w1.xlsx", "PRODUCT DETAILS", 4, ["500.0", "100", "Laptop 1", " ELEC"]),
        ("w1.xlsx", "RETAIL DATA 1", 0, ["Retail Data 1"]),
        ("w1.xlsx", "RETAIL DATA 1", 1, []),
        ("w1.xlsx", "RETAIL DATA 1", 2, ["TransactionID", "Customer ID", "Qty", "Product_ID", "Price", "payment_status",
                                         "Transaction Date", "Standard Price", None, "Notes"]),
        ("w1.xlsx", "RETAIL DATA 1", 3, ["1", "7", "2", "100", "0", "Successful ", "45997", "1", "x", "n"]),
        ("w1.xlsx", "RETAIL DATA 1", 4, ["2", "8", "1"]),
        ("w1.xlsx", "RETAIL DATA 1", 5, [None, None]),
        ("w1.xlsx", "RETAIL DATA 2", 4, ["transaction_id", "quantity"]),
    ]
    return spark.createDataFrame(rows, SHEET_DDL)


def test_promoted_cells_are_data_rows_times_named_headers(spark):
    sheet = made_up_workbook(spark)
    cells = workbook.promote_sheet_header(sheet)
    assert cells.where(F.col("sheet") == "RETAIL DATA 1").count() == 2 * 9
    short = cells.where((F.col("row_index") == 4) & (F.col("sheet") == "RETAIL DATA 1") & F.col("value").isNull())
    assert short.count() == 6
    assert cells.where(F.col("column_name") == "Notes").count() == 2


def test_roles_take_the_first_matching_column(spark):
    roles = {
        (r["sheet"], r["role"]): (r["column_position"], r["column_name"])
        for r in workbook.resolve_column_roles(made_up_workbook(spark)).collect()
    }
    assert roles[("RETAIL DATA 1", "price")] == (5, "Price")
    assert roles[("RETAIL DATA 1", "quantity")] == (3, "Qty")
    assert roles[("RETAIL DATA 1", "product_id")] == (4, "Product_ID")
    assert ("RETAIL DATA 1", "discount") not in roles
    assert roles[("PRODUCT DETAILS", "price")] == (1, "Unit Price")


def test_workbook_fact_repairs_prices_from_its_own_sheet(spark):
    fact = workbook_fact(made_up_workbook(spark)).collect()
    assert len(fact) == 2
    first = [r for r in fact if r["transaction_id"] == "1"][0]
    assert (first["price"], first["revenue"], first["category_standard"]) == (500.0, 1000.0, "Elec")
    assert first["transaction_date_parsed"] == dt.date(2025, 12, 6)


def test_rows_are_decoded_without_a_row_per_cell(spark):
    sheet = made_up_workbook(spark)
    rows = {r["row_index"]: r for r in workbook.rows_by_role(sheet.where("sheet = 'RETAIL DATA 1'"), ["quantity", "price", "discount"]).collect()}
    assert [(i, r["quantity"], r["price"], r["discount"]) for i, r in sorted(rows.items())] == [(3, "2", "0", None), (4, "1", None, None)]
    plan = workbook.workbook_feeds(sheet)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate" in line]
    assert grouped and not any("row_index" in line for line in grouped)
