"""The daily batch run and the report bundles it writes.

:func:`retail_etl_run` is the whole flow: snapshot the raw feeds, clean the
product sheet once, build the fact, write it as CSV (and Parquet for reuse),
then write the KPI, star-schema and data-quality tables by name. All outputs of a
run become current together when it ends (:mod:`tillroll.sources.runs`). Intermediate
results that several reports read are written once and read back, which
cuts their lineage: a lost executor re-reads a file instead of re-running the
cleaning plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import kpi, quality, star
from tillroll.operators.cleaning import drop_exact_duplicates
from tillroll.operators.enrich import FACT_COLUMNS, build_final_fact as build_fact_rows
from tillroll.operators.products import dim_product
from tillroll.plans.retail import RetailInputs
from tillroll.session import folder_tag, job_dir
from tillroll.sources.runs import new_outputs, scratch_table
from tillroll.sources.sinks import PARQUET_OPTIONS, bundle_row_counts, write_bundle, write_csv
from tillroll.sources.tables import read_feeds

# KPI report tables and the operator computing each from the fact.
KPI_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "Summary": kpi.kpi_cover,
    "Revenue_by_Category": kpi.revenue_by_category,
    "Revenue_by_City": kpi.revenue_by_city,
    "Revenue_by_Month": kpi.revenue_by_month,
    "Top_Products_by_Revenue": kpi.revenue_by_product,
    "Revenue_by_Payment_Method": kpi.revenue_by_payment_method,
    "Revenue_by_Channel": kpi.revenue_by_channel,
    "Avg_Discount_by_Category": kpi.avg_discount_by_category,
    "Total_Orders_by_City": kpi.orders_by_city,
}


# Columns by which star tables are laid out: a slice of one month reads one month.
STAR_LAYOUT = {"Fact_Transactions": ["transaction_year", "transaction_month"]}


def kpi_tables(fact: DataFrame) -> dict[str, DataFrame]:
    return {name: op(fact) for name, op in KPI_TABLES.items()}


def star_tables(fact: DataFrame, clean_products: DataFrame) -> dict[str, DataFrame]:
    return {
        "Fact_Transactions": star.fact_transactions(fact),
        "Dim_Product": dim_product(clean_products),
        "Dim_Date": star.dim_date(fact),
        "Dim_City": star.dim_city(fact),
        "KPI_Summary": star.kpi_summary(fact),
    }


def quality_tables(feed_rows: DataFrame, fact: DataFrame, collapsed: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four quality tables; ``collapsed`` (one row per group of exact repeats) is reused when given."""
    groups = collapsed if collapsed is not None else drop_exact_duplicates(feed_rows)
    return {
        "Raw_vs_Clean": quality.dq_raw_vs_clean(feed_rows, groups, fact),
        "Category_Standardization": quality.dq_category_standardization(feed_rows),
        "Date_Parse_Summary": quality.dq_date_parse_summary(feed_rows, fact),
        "Null_Analysis": quality.dq_null_analysis(fact),
    }


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (replacing it) and return the written table."""
    df.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.parquet(path)


def _staged_fact(
    spark: SparkSession, folder: str, work: str, columns: Sequence[str] = FACT_COLUMNS
) -> tuple[RetailInputs, DataFrame, DataFrame]:
    """The inputs, the cleaned product sheet and the final fact with ``columns``, the last two kept under ``work``."""
    inputs = RetailInputs.load(spark, folder)
    clean_products = materialize(spark, inputs.clean_products(), f"{work}/clean_products")
    fact = materialize(spark, inputs.fact(inputs.lookup(clean_products)).select(*columns), f"{work}/fact")
    return inputs, clean_products, fact


def kpi_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the nine KPI tables by name; return their row counts."""
    with new_outputs(spark, out_dir or job_dir(spark, "kpi_report", folder_tag(folder))) as out:
        _, _, fact = _staged_fact(spark, folder, f"{out}/_staging")
        return bundle_row_counts(spark, write_bundle(kpi_tables(fact), out))


def star_schema_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the five star-schema tables by name, the fact laid out by month; return their row counts."""
    with new_outputs(spark, out_dir or job_dir(spark, "star_schema_export", folder_tag(folder))) as out:
        columns = [c for c, _ in star.FACT_TRANSACTION_COLUMNS]
        _, clean_products, fact = _staged_fact(spark, folder, f"{out}/_staging", columns)
        return bundle_row_counts(spark, write_bundle(star_tables(fact, clean_products), out, partitioned=STAR_LAYOUT))


def data_quality_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the four data-quality tables by name; return their row counts."""
    with new_outputs(spark, out_dir or job_dir(spark, "data_quality_report", folder_tag(folder))) as out:
        inputs = RetailInputs.load(spark, folder)
        clean_products = materialize(spark, inputs.clean_products(), f"{out}/_staging/clean_products")
        # Rows that cleaning removes are staged too, so that exact repeats are collapsed only once.
        collapsed = build_fact_rows(inputs.flagged(), inputs.lookup(clean_products), extra=["kept"])
        collapsed = materialize(spark, collapsed, f"{out}/_staging/collapsed")
        fact = collapsed.where("kept").drop("kept")
        return bundle_row_counts(spark, write_bundle(quality_tables(inputs.feed_rows, fact, collapsed), out))


def build_final_fact(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the final fact, write it as gzip-compressed CSV with a header and return it."""
    with new_outputs(spark, out_dir or job_dir(spark, "build_final_fact", folder_tag(folder))) as out:
        _, _, fact = _staged_fact(spark, folder, f"{out}/_staging")
        write_csv(fact, f"{out}/final_fact_csv")
        return fact


def retail_etl_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole daily run; returns the final fact as written.

    Fails with ``FileNotFoundError`` before writing anything when an input
    table is missing. :func:`~tillroll.sources.runs.current_outputs` of ``out_dir`` gives the
    folder of the newest finished run. It holds ``raw/<feed>`` (both feeds exactly as read, for
    the audit; the only output with raw contacts), ``final_fact_csv``, ``final_fact`` (Parquet),
    ``kpi/<table>``, ``star/<table>`` and ``quality/<table>``, plus the intermediate
    ``clean_products``. A run that stops halfway leaves the outputs of the one before in place.
    """
    inputs = RetailInputs.load(spark, folder)
    with new_outputs(spark, out_dir or job_dir(spark, "retail_etl_run", folder_tag(folder))) as out:
        for feed, rows in read_feeds(spark, folder).items():
            materialize(spark, rows, f"{out}/raw/{feed}")
        clean_products = materialize(spark, inputs.clean_products(), f"{out}/clean_products")
        # Collapsed and flagged rows feed both the fact and the quality report. They hold raw
        # contacts, so they are gone when the run ends.
        with scratch_table(inputs.flagged().drop("first_drop_file", "first_row_num", "copies")) as flagged:
            fact = materialize(spark, inputs.fact_from_flagged(flagged, inputs.lookup(clean_products)), f"{out}/final_fact")
            write_csv(fact, f"{out}/final_fact_csv")
            write_bundle(kpi_tables(fact), f"{out}/kpi")
            write_bundle(star_tables(fact, clean_products), f"{out}/star", partitioned=STAR_LAYOUT)
            write_bundle(quality_tables(inputs.feed_rows, fact, collapsed=flagged), f"{out}/quality")
        return fact
