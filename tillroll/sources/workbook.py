"""Decoding workbook drops held as undecoded sheet rows.

Input rows are ``(drop_file, sheet, row_index, cells)``: one row per spreadsheet
row, cells as text. Each sheet has title and blank rows above a header row at a
fixed position. Decoding promotes that header to column names, finds which
column plays each canonical role by keyword, and turns each retail sheet into a
feed and the product sheet into a product table, so the ordinary cleaning and
fact-building operators run on them unchanged.

Headers are small (one short array per sheet), so they are joined to the data
rows by ``(drop_file, sheet)`` and index the cells in the same task; no
step gathers a workbook into one task beyond what that join's partition holds,
and adaptive execution splits an oversized sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip
from tillroll.sources.tables import BUSINESS_COLUMNS, ID_COLUMNS

PRODUCT_SHEET = "PRODUCT DETAILS"

# 0-based header row of each sheet.
HEADER_ROWS = {"PRODUCT DETAILS": 3, "RETAIL DATA 1": 2, "RETAIL DATA 2": 4}

# The feed each retail sheet carries.
SHEET_FEEDS = {"RETAIL DATA 1": "retail_data1", "RETAIL DATA 2": "retail_data2"}


def _header_row(sheet: Column, header_rows: dict[str, int]) -> Column:
    lookup = F.create_map(*[F.lit(x) for kv in header_rows.items() for x in kv])
    return F.try_element_at(lookup, sheet)


def sheet_headers(sheet_rows: DataFrame, header_rows: dict[str, int] = HEADER_ROWS) -> DataFrame:
    """Header cells per sheet: ``drop_file, sheet, column_position`` (1-based), ``column_name`` (stripped)."""
    headers = sheet_rows.where(F.col("row_index") == _header_row(F.col("sheet"), header_rows))
    cells = headers.select("drop_file", "sheet", F.posexplode("cells").alias("_pos", "_name"))
    return cells.where(F.col("_name").isNotNull()).select(
        "drop_file", "sheet", (F.col("_pos") + 1).cast("int").alias("column_position"), strip("_name").alias("column_name")
    )


def data_rows(sheet_rows: DataFrame, header_rows: dict[str, int] = HEADER_ROWS) -> DataFrame:
    """Rows below their sheet's header that have at least one non-null cell."""
    header_at = _header_row(F.col("sheet"), header_rows)
    return sheet_rows.where((F.col("row_index") > header_at) & F.exists("cells", lambda c: c.isNotNull()))


def promote_sheet_header(sheet_rows: DataFrame, header_rows: dict[str, int] = HEADER_ROWS) -> DataFrame:
    """Every data cell under its column name, one row per data row and named header position.

    Cells past the header's length are dropped and missing cells are null.
    """
    names = sheet_headers(sheet_rows, header_rows).groupBy("drop_file", "sheet").agg(
        F.collect_list(F.struct("column_position", "column_name")).alias("_header")
    )
    joined = data_rows(sheet_rows, header_rows).join(names, ["drop_file", "sheet"])
    exploded = joined.select("drop_file", "sheet", "row_index", "cells", F.explode("_header").alias("_h"))
    return exploded.select(
        "drop_file",
        "sheet",
        "row_index",
        F.col("_h.column_position").alias("column_position"),
        F.col("_h.column_name").alias("column_name"),
        F.try_element_at("cells", F.col("_h.column_position")).alias("value"),
    )


def _has_all(name: Column, *words: str) -> Column:
    cond = F.lit(True)
    for w in words:
        cond = cond & name.contains(w)
    return cond


def role_rules(name: Column, customer_roles: bool = False) -> list[tuple[str, int, Column]]:
    """``(role, priority, condition)`` on a lower-cased, stripped header name.

    A role takes the first column (left to right) matching its best priority.
    ``customer_roles`` adds the customer id and name, which decoding needs to
    fill every business column.
    """
    customer = [
        ("customer_id", 0, _has_all(name, "customer", "id")),
        ("customer_name", 0, _has_all(name, "customer", "name")),
    ]
    return (customer if customer_roles else []) + [
        ("transaction_id", 0, _has_all(name, "transaction", "id")),
        ("transaction_date", 0, _has_all(name, "transaction", "date")),
        ("payment_status", 0, _has_all(name, "payment", "status")),
        ("payment_method", 0, _has_all(name, "payment", "method")),
        ("quantity", 0, name.contains("quantity") | name.contains("qty") | name.contains("units")),
        ("product_id", 0, _has_all(name, "product", "id")),
        ("product_name", 0, _has_all(name, "product", "name")),
        ("product_name", 1, name.contains("product")),
        ("price", 0, name.contains("price") & ~name.contains("standard")),
        ("purchase_location", 0, name.contains("location")),
        ("purchase_location", 1, name.contains("channel")),
        ("category", 0, name.contains("category")),
        ("city", 0, name.contains("city")),
        ("discount", 0, name.contains("discount")),
        ("email", 0, name.contains("email")),
        ("phone", 0, name.contains("phone")),
    ]


def resolve_column_roles(
    sheet_rows: DataFrame, header_rows: dict[str, int] = HEADER_ROWS, customer_roles: bool = False
) -> DataFrame:
    """Per sheet and role, the header column that plays it; roles without a match have no row."""
    headers = sheet_headers(sheet_rows, header_rows)
    key = F.lower(F.col("column_name"))
    rules = role_rules(key, customer_roles)
    matches = F.array(
        *[F.when(cond, F.struct(F.lit(role).alias("role"), F.lit(p).alias("priority"))) for role, p, cond in rules]
    )
    candidates = headers.select(
        "drop_file", "sheet", "column_position", "column_name", F.explode(F.filter(matches, lambda m: m.isNotNull())).alias("m")
    )
    best = candidates.groupBy("drop_file", "sheet", F.col("m.role").alias("role")).agg(
        F.min_by(F.struct("column_position", "column_name"), F.struct(F.col("m.priority"), F.col("column_position"))).alias(
            "c"
        )
    )
    return best.select(
        "drop_file", "sheet", "role", F.col("c.column_position").alias("column_position"), F.col("c.column_name").alias("column_name")
    )


def rows_by_role(sheet_rows: DataFrame, wanted: list[str], header_rows: dict[str, int] = HEADER_ROWS, customer_roles: bool = False) -> DataFrame:
    """Data rows with one text column per role in ``wanted``: ``drop_file, sheet, row_index`` and the roles.

    Each sheet has a small map from role to column position, which picks the
    values straight out of ``cells``; a row stays one row. A role that the sheet
    lacks is null, and so is a cell past the end of a short row.
    """
    roles = resolve_column_roles(sheet_rows, header_rows, customer_roles)
    places = roles.groupBy("drop_file", "sheet").agg(
        F.map_from_entries(F.collect_list(F.struct("role", "column_position"))).alias("_places")
    )
    placed = data_rows(sheet_rows, header_rows).join(places, ["drop_file", "sheet"])
    values = [F.try_element_at("cells", F.try_element_at("_places", F.lit(r))).alias(r) for r in wanted]
    return placed.select("drop_file", "sheet", "row_index", *values)


def _whole_number_text(c: Column) -> Column:
    """``101.0`` becomes ``101``; other text is only stripped."""
    t = strip(c)
    return F.when(t.rlike(r"^-?[0-9]+\.0+$"), F.regexp_extract(t, r"^(-?[0-9]+)\.", 1)).otherwise(t)


def workbook_feeds(sheet_rows: DataFrame, header_rows: dict[str, int] = HEADER_ROWS) -> DataFrame:
    """Retail sheets as feed rows: ``workbook``, ``data_source``, the business columns as text
    (numbers parsed), and ``drop_file``/``row_num`` for sheet order."""
    retail = sheet_rows.where(F.col("sheet").isin(list(SHEET_FEEDS)))
    wide = rows_by_role(retail, BUSINESS_COLUMNS, header_rows, customer_roles=True)
    feed = F.try_element_at(F.create_map(*[F.lit(x) for kv in SHEET_FEEDS.items() for x in kv]), F.col("sheet"))
    cols = [F.col("drop_file").alias("workbook"), feed.alias("data_source")]
    for name in BUSINESS_COLUMNS:
        c = F.col(name)
        if name in ID_COLUMNS:
            c = _whole_number_text(c)
        elif name in ("quantity", "price", "discount"):
            c = strip(c).try_cast("double")
        cols.append(c.alias(name))
    cols += [F.col("drop_file"), F.col("row_index").alias("row_num")]
    return wide.select(*cols)


def workbook_products(sheet_rows: DataFrame, header_rows: dict[str, int] = HEADER_ROWS) -> DataFrame:
    """Product sheets as product rows: ``workbook``, ``product_id``, name, category, price, sheet order."""
    sheet = sheet_rows.where(F.col("sheet") == PRODUCT_SHEET)
    wide = rows_by_role(sheet, ["product_id", "product_name", "category", "price"], header_rows)
    return wide.select(
        F.col("drop_file").alias("workbook"),
        _whole_number_text(F.col("product_id")).try_cast("bigint").alias("product_id"),
        "product_name",
        "category",
        strip("price").try_cast("double").alias("price"),
        F.col("drop_file").alias("source_file"),
        F.col("row_index").alias("row_num"),
    )
