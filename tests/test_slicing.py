"""Slices of the star schema through its dimensions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, same_rows
from tillroll.operators.star import StarSchema, dim_city, dim_date
from tillroll.plans import cleaning_jobs, dashboard_jobs, star_jobs
from tillroll.plans import slicing_sql as sql


def test_weekend_sales_match_reference_sql(spark, sf001):
    same_rows(star_jobs.weekend_sales_of_premium_products(spark, sf001), duck(sf001, sql.WEEKEND_SALES_OF_PREMIUM_PRODUCTS_SQL))


def test_measures_of_a_slice_match_reference_sql(spark, sf001):
    found = dashboard_jobs.dashboard_measures_for_slice(spark, sf001)
    cities = F.array_join(F.transform("Top_Cities", lambda c: F.coalesce(c, F.lit("-"))), "|").alias("Top_Cities")
    same_rows(found.select(*[cities if c == "Top_Cities" else c for c in found.columns]), duck(sf001, sql.DASHBOARD_MEASURES_FOR_SLICE_SQL))


def test_first_rows_of_the_fact_match_reference_sql(spark, sf001):
    first = cleaning_jobs.final_fact_first_rows(spark, sf001)
    assert first.count() == 5
    same_rows(first, duck(sf001, sql.FINAL_FACT_FIRST_ROWS_SQL))


@pytest.fixture(scope="module")
def small_star(spark, tmp_path_factory):
    """A made-up star of a sale a day over a year, its fact laid out by month."""
    start = dt.date(2025, 1, 1)
    rows = [(str(i), str(i % 7), ["A", "b", None][i % 3], start + dt.timedelta(days=i), float(i)) for i in range(365)]
    fact = spark.createDataFrame([*rows, ("x", "1", "A", None, 5.0)], "transaction_id string, product_id string, city string, Date date, revenue double")
    fact = fact.withColumns({"transaction_year": F.year("Date"), "transaction_month": F.month("Date")})
    path = str(tmp_path_factory.mktemp("star") / "fact")
    fact.write.partitionBy("transaction_year", "transaction_month").parquet(path)
    products = spark.createDataFrame([(str(i), "c", 100.0 * i) for i in range(6)], "product_id string, category string, Standard_Price double")
    return StarSchema(spark.read.parquet(path), products, dim_date(fact, "Date"), dim_city(fact))


def test_dimension_filters_restrict_the_fact_and_never_multiply_it(small_star):
    weekends = small_star.where(date=F.col("Is_Weekend")).fact
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(365)]
    assert sorted(r["Date"] for r in weekends.collect()) == [d for d in days if d.isoweekday() >= 6]
    both = small_star.where(date=F.col("Week_of_Year") == 10, product=F.col("Standard_Price") > 200, city=F.col("City") == "b")
    assert both.fact.columns == small_star.fact.columns
    expected = [i for i, d in enumerate(days) if d.isocalendar()[1] == 10 and i % 7 in (3, 4, 5) and i % 3 == 1]
    assert sorted(int(r["transaction_id"]) for r in both.fact.collect()) == expected


def test_a_date_slice_reads_only_months_that_pass(spark, small_star):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        slices = [small_star.where(date=condition).fact for condition in (F.col("Month") == 3, F.col("Week_of_Year") == 10)]
        assert [s.count() for s in slices] == [31, 7]
        scans = [next(line for line in s._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in line) for s in slices]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = [scan.split("PartitionFilters: [")[1].split("PushedFilters")[0] for scan in scans]
    assert "= 3)" in filters[0] and "dynamicpruning" in filters[1]
