"""The daily run: every table it writes, and runs that stop halfway."""

import glob
import os

import pytest
from tests.helpers import feed_rows, products
from tillroll.plans import pipeline
from tillroll.plans import reference_sql as sql
from tillroll.sources.sinks import read_csv, write_bundle, write_csv

REPORTS = {
    "kpi/Summary": sql.KPI_COVER_SQL,
    "kpi/Revenue_by_Category": sql.REVENUE_BY_CATEGORY_SQL,
    "kpi/Revenue_by_City": sql.REVENUE_BY_CITY_SQL,
    "kpi/Revenue_by_Month": sql.REVENUE_BY_MONTH_SQL,
    "kpi/Top_Products_by_Revenue": sql.REVENUE_BY_PRODUCT_SQL,
    "kpi/Revenue_by_Payment_Method": sql.REVENUE_BY_PAYMENT_METHOD_SQL,
    "kpi/Revenue_by_Channel": sql.REVENUE_BY_CHANNEL_SQL,
    "kpi/Avg_Discount_by_Category": sql.AVG_DISCOUNT_BY_CATEGORY_SQL,
    "kpi/Total_Orders_by_City": sql.ORDERS_BY_CITY_SQL,
    "star/Fact_Transactions": sql.FACT_TRANSACTIONS_SQL,
    "star/Dim_Product": sql.DIM_PRODUCT_SQL,
    "star/Dim_Date": sql.DIM_DATE_SQL,
    "star/Dim_City": sql.DIM_CITY_SQL,
    "star/KPI_Summary": sql.KPI_SUMMARY_SQL,
    "quality/Raw_vs_Clean": sql.DQ_RAW_VS_CLEAN_SQL,
    "quality/Category_Standardization": sql.DQ_CATEGORY_STANDARDIZATION_SQL,
    "quality/Date_Parse_Summary": sql.DQ_DATE_PARSE_SUMMARY_SQL,
    "quality/Null_Analysis": sql.DQ_NULL_ANALYSIS_SQL,
}


@pytest.fixture(scope="module")
def daily_run(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("daily"))
    return out, pipeline.retail_etl_run(spark, sf001, out_dir=out)


def test_raw_contacts_stay_in_the_raw_feeds(spark, daily_run):
    shared = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert not glob.glob(f"{os.path.dirname(shared)}/**/scratch-*", recursive=True)
    for path in {os.path.dirname(p) for p in glob.glob(f"{daily_run[0]}/**/*.parquet", recursive=True)}:
        if "/raw/" not in path:
            assert not {"email", "phone"} & set(spark.read.parquet(path).columns), path


def test_written_tables_are_compressed(spark, tmp_path):
    rows = spark.range(3).selectExpr("sha2(cast(id as string), 256) AS digest")
    write_csv(rows, str(tmp_path / "csv"))
    write_bundle({"digests": rows}, str(tmp_path))
    assert list((tmp_path / "csv").glob("*.csv.gz")) and list((tmp_path / "digests").glob("*.zstd.parquet"))
    assert read_csv(spark, str(tmp_path / "csv"), "digest string").count() == 3


@pytest.fixture
def small_exports(spark, tmp_path):
    """Made-up exports: a repeated row, a failed payment that succeeded later and a row without a quantity."""
    first = [
        {"transaction_id": "1", "row_num": 1},
        {"transaction_id": "1", "row_num": 2},
        {"transaction_id": "2", "payment_status": "failed"},
        {"transaction_id": "2"},
        {"transaction_id": "3", "quantity": 0.0},
    ]
    for name, rows in {"retail_data1": first, "retail_data2": [{"transaction_id": "4"}]}.items():
        feed_rows(spark, rows).drop("data_source").write.parquet(f"{tmp_path}/{name}.parquet")
    products(spark, [(100, "a", "b", 100.0, "f", 1)]).write.parquet(f"{tmp_path}/product_details.parquet")
    return str(tmp_path)
