"""Readers for the raw retail exports and the conforming step that aligns the two feeds.

A folder holds one Parquet dataset per table: ``product_details``,
``retail_data1``, ``retail_data2`` and ``sheet_rows``. The feeds share sixteen
business columns but not their types: one types ids and quantity as numbers,
the other as text and double. :func:`conform_feed` projects any feed onto one
schema so that both can be unioned, cleaned and joined the same way.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRODUCT_TABLE = "product_details"
FEED_TABLES = ("retail_data1", "retail_data2")
SHEET_TABLE = "sheet_rows"

ID_COLUMNS = ("transaction_id", "customer_id", "product_id")

# The sixteen business columns of a transaction feed, in export order.
BUSINESS_COLUMNS = [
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
    "email",
    "phone",
]

# Types of the conformed business columns.
BUSINESS_TYPES: dict[str, T.DataType] = {
    c: T.StringType() for c in BUSINESS_COLUMNS
} | {"quantity": T.DoubleType(), "price": T.DoubleType(), "discount": T.DoubleType()}

# Arrival columns every feed row carries beside the business columns.
ARRIVAL_COLUMNS = ["drop_file", "loaded_at", "row_num"]

PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder; fail with ``FileNotFoundError`` when it is absent."""
    path = table_path(folder, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"input table {name!r} not found at {path}") from error
        raise


def read_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in FEED_TABLES}


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCT_TABLE)


def id_text(c: Column, dtype: T.DataType) -> Column:
    """Render an identifier as text: integers as plain digits, whole doubles without ``.0``."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        whole = (c == F.floor(c)) & ~F.isnan(c)
        return F.when(whole, c.cast("decimal(38,0)").cast("string")).otherwise(c.cast("string"))
    if isinstance(dtype, T.DecimalType) and dtype.scale > 0:
        return F.when(c == F.floor(c), F.floor(c).cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def conform_feed(df: DataFrame, source: str, keep_nan: bool = True) -> DataFrame:
    """Project a raw feed onto the common schema and tag it with ``data_source``.

    Ids become text, quantity, price and discount become double; missing business
    columns come back as nulls. With ``keep_nan=False`` a NaN quantity becomes null.
    Arrival columns present in the input are kept.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = [F.lit(source).alias("data_source")]
    for name in BUSINESS_COLUMNS:
        target = BUSINESS_TYPES[name]
        if name not in types:
            cols.append(F.lit(None).cast(target).alias(name))
            continue
        c = F.col(name)
        if name in ID_COLUMNS:
            c = id_text(c, types[name])
        elif isinstance(target, T.DoubleType):
            c = c.try_cast("double") if isinstance(types[name], T.StringType) else c.cast("double")
            if name == "quantity" and not keep_nan:
                c = F.when(~F.isnan(c), c)
        elif not isinstance(types[name], T.StringType):
            c = c.cast("string")
        cols.append(c.alias(name))
    cols += [F.col(c) for c in ARRIVAL_COLUMNS if c in types]
    return df.select(*cols)


def union_feeds(feeds: Mapping[str, DataFrame], keep_nan: bool = True) -> DataFrame:
    """Conform each feed, tag it with its name and append them by column name; repeats are kept."""
    out: DataFrame | None = None
    for name, df in feeds.items():
        part = conform_feed(df, name, keep_nan=keep_nan)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise ValueError("no feeds given")
    return out
