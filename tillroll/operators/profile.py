"""Profiles of input tables: shape, null counts and distinct standardized values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.enrich import standardized_columns
from tillroll.operators.quality import null_counts

# Standardized text columns whose distinct values the profile lists.
PROFILED_COLUMNS = ["category", "product_name", "purchase_location", "payment_method", "payment_status"]


def profile_table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: the SQL type name, the table's row count and column count."""
    out = None
    for name, df in tables.items():
        fields = [(i, f.name, f.dataType.simpleString().lower().replace("timestamp_ntz", "timestamp")) for i, f in enumerate(df.schema.fields)]
        columns = df.sparkSession.createDataFrame(fields, "_pos int, column_name string, data_type string")
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        shaped = columns.crossJoin(rows).select(
            F.lit(name).alias("table_name"),
            "column_name",
            "data_type",
            "rows",
            F.lit(len(fields)).cast("int").alias("columns"),
            "_pos",
        )
        out = shaped if out is None else out.unionByName(shaped)
    return out.orderBy("table_name", "_pos").drop("_pos")


def profile_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows where the column is null (NaN counts as null)."""
    out = None
    for name, df in tables.items():
        counts = null_counts(df).select(F.lit(name).alias("table_name"), "column_name", "nulls", "_pos")
        out = counts if out is None else out.unionByName(counts)
    return out.orderBy("table_name", "_pos").drop("_pos")


def profile_distinct_values(clean_rows: DataFrame) -> DataFrame:
    """Distinct non-null values of the raw category and of the standardized text columns."""
    std = standardized_columns()
    pairs = [F.struct(F.lit("category_raw").alias("column_name"), F.col("category").alias("value"))]
    pairs += [F.struct(F.lit(c).alias("column_name"), std[c].alias("value")) for c in PROFILED_COLUMNS]
    values = clean_rows.select(F.explode(F.array(*pairs)).alias("p")).select("p.column_name", "p.value")
    return values.where(F.col("value").isNotNull()).distinct().orderBy("column_name", "value")
