"""Row-level standardisation, date parsing, masking, price repair and the final fact.

Everything except the product lookup join is a projection, so Catalyst fuses
it into the stage that reads the cleaned rows. The lookup holds one row per
product id; the planner broadcasts it when its runtime size is under the
broadcast threshold and otherwise shuffles both sides, with adaptive execution
splitting a best-selling product's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_columns, parse_mixed_date
from tillroll.functions.masking import hash_email, mask_phone
from tillroll.functions.money import null_if_nan, revenue
from tillroll.functions.text import (
    key_or_spread,
    normalize_lower,
    normalize_title,
    standardize_category,
    standardize_product,
    strip,
)

DATE_COLUMNS = [
    "transaction_date_parsed",
    "transaction_year",
    "transaction_month",
    "transaction_month_name",
    "transaction_quarter",
]

# Columns of the final transaction fact, in order.
FACT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "customer_name",
    "product_id",
    "product_name",
    "category",
    "purchase_location",
    "city",
    "transaction_date",
    "quantity",
    "price",
    "discount",
    "payment_method",
    "payment_status",
    *DATE_COLUMNS,
    "email_masked",
    "phone_masked",
    "data_source",
    "category_standard",
    "standard_price",
    "revenue",
]


def standardized_columns() -> dict[str, Column]:
    """Canonical spellings of category, product name, channel, payment method and status."""
    return {
        "category": standardize_category("category"),
        "product_name": standardize_product("product_name"),
        "purchase_location": normalize_lower("purchase_location"),
        "payment_method": normalize_title("payment_method"),
        "payment_status": normalize_lower("payment_status"),
    }


def standardize_transactions(rows: DataFrame) -> DataFrame:
    return rows.withColumns(standardized_columns())


def add_parsed_dates(rows: DataFrame, source: str = "transaction_date") -> DataFrame:
    """Add ``transaction_date_parsed`` and its year, month, month name and quarter."""
    parsed = rows.withColumn("transaction_date_parsed", parse_mixed_date(source))
    return parsed.withColumns(calendar_columns("transaction_date_parsed"))


def mask_contacts(rows: DataFrame) -> DataFrame:
    """Replace ``email`` and ``phone`` by ``email_masked`` and ``phone_masked``."""
    masked = rows.withColumns({"email_masked": hash_email("email"), "phone_masked": mask_phone("phone")})
    return masked.drop("email", "phone")


def join_product_lookup(rows: DataFrame, lookup: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Left-join the one-row-per-id lookup on the product id as stripped text.

    ``product_id`` becomes that stripped text; null ids never match and the row
    count is unchanged. ``scope`` names further key columns shared by both sides
    (a workbook, for instance). Rows without an id join on a spread key that
    matches nothing, so they do not gather in one partition.
    """
    keyed = rows.withColumn("product_id", strip("product_id"))
    spread = [F.col(c) for c in ("transaction_id", "customer_id", "transaction_date") if c in rows.columns]
    keyed = keyed.withColumn("_pid_key", key_or_spread(F.col("product_id"), spread or [F.col("product_id")]))
    cond = keyed["_pid_key"] == lookup["_pid"]
    for k in scope or []:
        cond = cond & (keyed[k] == lookup[k])
    joined = keyed.join(lookup, cond, "left").drop("_pid", "_pid_key")
    for k in scope or []:
        joined = joined.drop(lookup[k])
    return joined


def repaired_price() -> Column:
    """A missing, NaN or zero price takes the matched standard price; otherwise it stays.

    A zero price without a match becomes null; negative prices are left alone.
    """
    price = null_if_nan("price")
    needs = price.isNull() | (price == 0)
    return F.when(needs, F.col("standard_price")).otherwise(price)


def impute_transaction_price(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows with ``imputed_price`` beside the original ``price``."""
    return join_product_lookup(rows, lookup).withColumn("imputed_price", repaired_price())


def build_final_fact(
    clean_rows: DataFrame, lookup: DataFrame, extra: list[str] | None = None, scope: list[str] | None = None
) -> DataFrame:
    """The 25-column transaction fact from cleaned feed rows and the product lookup.

    ``clean_rows`` are survivors of :func:`tillroll.operators.cleaning.clean_transactions`.
    ``extra`` names columns (such as lineage) to carry after the fact columns.
    """
    rows = standardize_transactions(clean_rows)
    rows = add_parsed_dates(rows)
    rows = join_product_lookup(rows, lookup, scope)
    rows = rows.withColumn("price", repaired_price())
    rows = rows.withColumn("revenue", revenue("price", "quantity", "discount"))
    rows = mask_contacts(rows)
    return rows.select(*FACT_COLUMNS, *(extra or []))
