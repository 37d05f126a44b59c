"""Writers for the fact and the named report tables.

Each report table becomes its own dataset under ``<folder>/<name>``, written
in overwrite mode so a re-run replaces the previous output. Writes are done
by the executors, one file per partition; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# CSV options that keep text values exactly: quotes escaped by doubling, empty
# strings distinct from nulls, and no trimming of leading or trailing spaces.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Tables are written once and read many times, and half of a fact row is a digest in hexadecimal digits.
PARQUET_OPTIONS = {"compression": "zstd"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as gzip-compressed CSV with a header row, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, compression="gzip").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a table written by :func:`write_csv` with its schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def write_bundle(
    tables: Mapping[str, DataFrame], folder: str, fmt: str = "parquet", partitioned: Mapping[str, Sequence[str]] | None = None
) -> dict[str, str]:
    """Write each table to ``folder/<name>`` in ``fmt``, replacing earlier output; return the paths.

    ``partitioned`` names the columns by which a table is laid out, so that readers who
    filter by them open only the files that hold such rows.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*(partitioned or {}).get(name, ()))
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(path)
        else:
            writer.format(fmt).options(**(PARQUET_OPTIONS if fmt == "parquet" else {})).save(path)
        paths[name] = path
    return paths


def bundle_row_counts(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet") -> DataFrame:
    """``(table_name, row_count)`` of written tables, counted from what was written."""
    counts = [(name, spark.read.format(fmt).load(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
