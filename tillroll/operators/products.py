"""The product sheet: cleaning, the one-row-per-id lookup and the product dimension.

Sheet order is ``(source_file, row_num)``. Every "first row" below is the
minimum of that pair inside a hash aggregate, so a product id repeated many
times is combined map-side instead of landing in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip, title_case
from tillroll.operators.quantiles import exact_median
from tillroll.sources.tables import PRODUCT_COLUMNS

ORDER_COLUMNS = ["source_file", "row_num"]
UNKNOWN = "Unknown"


def _order_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def first_row_per_key(df: DataFrame, keys: list[str], order: F.Column, columns: list[str]) -> DataFrame:
    """For each key, the values of the row with the smallest ``order``."""
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), order).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def first_product_per_id(products: DataFrame) -> DataFrame:
    """The earliest sheet row of every non-null product id, values unchanged."""
    rest = [c for c in PRODUCT_COLUMNS if c != "product_id"] + ORDER_COLUMNS
    with_id = products.where(F.col("product_id").isNotNull())
    return first_row_per_key(with_id, ["product_id"], _order_struct(), rest).select(
        *PRODUCT_COLUMNS, *ORDER_COLUMNS
    )


def drop_product_repeats(products: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Rows equal in the four product values collapse to the earliest by sheet order.

    NaN prices are read as missing, as the product sheet has no separate notion
    of them. ``scope`` columns (a workbook) keep sheets apart.
    """
    keys = scope or []
    price = F.col("price").cast("double")
    normalized = products.withColumn("price", F.when(~F.isnan(price), price))
    return first_row_per_key(normalized, [*keys, *PRODUCT_COLUMNS], _order_struct(), ORDER_COLUMNS).select(
        *keys, *PRODUCT_COLUMNS, *ORDER_COLUMNS
    )


def clean_product_table(
    products: DataFrame, median_price: float | None = None, scope: list[str] | None = None
) -> DataFrame:
    """Clean the product sheet.

    (1) collapse exact repeats; (2) strip text, title-case name and category;
    (3) fill a missing price with the exact median of the prices after (1);
    (4) fill missing name or category with ``Unknown``; (5) make negative
    prices positive. The product id is never changed. The median is computed
    with :func:`exact_median` unless given.

    With ``scope`` (for example a workbook column) every scope is a separate
    sheet with its own median. That median is Spark's ``median`` per group,
    whose buffer holds one sheet's prices; a spreadsheet sheet is capped at
    about a million rows, which bounds it.
    """
    keys = scope or []
    deduped = drop_product_repeats(products, keys)
    if keys:
        medians = deduped.groupBy(*keys).agg(F.median("price").alias("_median"))
        deduped = deduped.join(medians, keys, "left")
        fill = F.col("_median")
    else:
        if median_price is None:
            median_price = exact_median(deduped, "price")
        fill = F.lit(median_price).cast("double")
    price = F.coalesce(F.col("price"), fill)
    return deduped.select(
        *keys,
        "product_id",
        F.coalesce(title_case(strip("product_name")), F.lit(UNKNOWN)).alias("product_name"),
        F.coalesce(title_case(strip("category")), F.lit(UNKNOWN)).alias("category"),
        F.abs(price).alias("price"),
        *ORDER_COLUMNS,
    )


def product_lookup(clean_products: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """One row per product id from the cleaned sheet, keyed by the id as text.

    Columns ``_pid`` (decimal text), ``category_standard`` and ``standard_price``,
    after any ``scope`` columns.
    """
    keys = scope or []
    first = first_row_per_key(
        clean_products.where(F.col("product_id").isNotNull()),
        [*keys, "product_id"],
        _order_struct(),
        ["category", "price"],
    )
    return first.select(
        *keys,
        F.col("product_id").cast("string").alias("_pid"),
        F.col("category").alias("category_standard"),
        F.col("price").alias("standard_price"),
    )


def product_lookup_from_sheet(products: DataFrame, median_price: float | None = None) -> DataFrame:
    """The same lookup as ``product_lookup(clean_product_table(products))`` in one aggregation.

    The earliest row of an id is always the kept copy of its group of exact
    repeats, and the remaining cleaning steps work row by row, so the first raw
    row per id can be taken first and cleaned after. Only the median needs the
    collapsed sheet; it is computed from it unless given.
    """
    if median_price is None:
        median_price = exact_median(drop_product_repeats(products), "price")
    price = F.col("price").cast("double")
    first = first_row_per_key(
        products.where(F.col("product_id").isNotNull()).withColumn("price", F.when(~F.isnan(price), price)),
        ["product_id"],
        _order_struct(),
        ["category", "price"],
    )
    return first.select(
        F.col("product_id").cast("string").alias("_pid"),
        F.coalesce(title_case(strip("category")), F.lit(UNKNOWN)).alias("category_standard"),
        F.abs(F.coalesce(F.col("price"), F.lit(median_price).cast("double"))).alias("standard_price"),
    )


def dim_product(clean_products: DataFrame) -> DataFrame:
    """Distinct ``(product_id, product_name, category, Standard_Price)`` of the cleaned sheet."""
    return clean_products.select(
        "product_id", "product_name", "category", F.col("price").alias("Standard_Price")
    ).distinct()
