"""Reports on customers, segments, payments and prices, and generic table cleaning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, same_rows
from tillroll.operators import tidy
from tillroll.operators.cleaning import clean_transactions
from tillroll.operators.customers import customer_rfm_scores, repeat_customer_rate_by_month
from tillroll.operators.enrich import build_final_fact
from tillroll.operators.outliers import exact_quartiles
from tillroll.operators.payments import fact_changes_by_load_day
from tillroll.operators.segments import successful_payment_kpis
from tillroll.plans import insight_jobs as jobs
from tillroll.plans import insight_sql as sql
from tillroll.plans.retail import RetailInputs

CASES = {
    "customer_rfm_scores": (jobs.customer_rfm_scores, sql.CUSTOMER_RFM_SCORES_SQL),
    "repeat_customer_rate": (jobs.repeat_customer_rate_by_month, sql.REPEAT_CUSTOMER_RATE_BY_MONTH_SQL),
    "revenue_cube": (jobs.revenue_cube_by_category_city_month, sql.REVENUE_CUBE_BY_CATEGORY_CITY_MONTH_SQL),
    "revenue_trend": (jobs.revenue_trend_by_segment, sql.REVENUE_TREND_BY_SEGMENT_SQL),
    "successful_payments": (jobs.successful_payment_kpis, sql.SUCCESSFUL_PAYMENT_KPIS_SQL),
    "failed_payments": (jobs.failed_payment_analysis, sql.FAILED_PAYMENT_ANALYSIS_SQL),
    "price_outliers": (jobs.price_outlier_report, sql.PRICE_OUTLIER_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, statement = CASES[name]
    same_rows(job(spark, sf001), duck(sf001, statement))


def test_load_days_change_the_fact_as_building_it_anew_would(spark, sf001):
    inputs = RetailInputs.load(spark, sf001)
    lookup = inputs.lookup().cache()
    # Rows are dealt to three made-up load days.
    rows = inputs.feed_rows.withColumn("loaded_at", F.date_add(F.lit(dt.date(2025, 1, 1)), F.pmod(F.xxhash64("transaction_id", "payment_status", "row_num"), F.lit(3)).cast("int"))).cache()
    changes = fact_changes_by_load_day(rows, lookup).toPandas()
    before = None
    for day in (dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)):
        fact = build_final_fact(clean_transactions(rows.where(F.col("loaded_at") <= F.lit(day))), lookup).cache()
        added = fact if before is None else fact.exceptAll(before)
        removed = fact.limit(0) if before is None else before.exceptAll(fact)
        own = changes[changes["load_date"] == day]
        assert (own["Rows_Added"].sum(), own["Rows_Removed"].sum()) == (added.count(), removed.count())
        money = [x.agg(F.coalesce(F.sum("revenue"), F.lit(0.0))).first()[0] for x in (added, removed)]
        assert own["Revenue_Change"].sum() == pytest.approx(money[0] - money[1])
        before = fact
    assert changes["Rows_Removed"].sum() > 0


def test_equal_values_share_a_score(spark):
    day = dt.date(2025, 1, 1)
    rows = [("a", "1", day, 10.0), ("b", "2", None, 20.0), ("c", "3", day, 20.0), ("d", "4", day, 40.0), (None, "5", day, 99.0)]
    fact = spark.createDataFrame(rows, "customer_id string, transaction_id string, transaction_date_parsed date, revenue double")
    got = {r["customer_id"]: (r["Recency_Score"], r["Monetary_Score"]) for r in customer_rfm_scores(fact).collect()}
    assert got == {"a": (1, 1), "b": (None, 2), "c": (1, 2), "d": (1, 4)}
    assert customer_rfm_scores(fact.limit(0)).count() == 0


def test_two_purchases_in_a_month_make_no_repeat_customer(spark):
    rows = [("a", dt.date(2025, 1, 5)), ("a", dt.date(2025, 3, 1)), ("b", dt.date(2025, 3, 1)), ("b", dt.date(2025, 3, 9))]
    fact = spark.createDataFrame(rows, "customer_id string, transaction_date_parsed date")
    fact = fact.selectExpr("*", "year(transaction_date_parsed) transaction_year", "month(transaction_date_parsed) transaction_month")
    assert sorted(map(tuple, repeat_customer_rate_by_month(fact).collect())) == [(2025, 1, 1, 0, 0.0), (2025, 3, 2, 1, 0.5)]


def test_total_of_no_successful_payment_is_zero(spark, sf001):
    none = RetailInputs.load(spark, sf001).fact().limit(0)
    assert [tuple(r) for r in successful_payment_kpis(none).collect()] == [("Total", None, 0.0, 0)]


def test_quartiles_with_ties_and_negative_values(spark):
    rows = [("a", float(v)) for v in (1, 2, 3, 4, 100)] + [(None, v) for v in (-5.0, -5.0, 0.0, 2.5)] + [("a", None), ("a", float("nan"))]
    got = {r["_group"]: (r["_q1"], r["_q3"]) for r in exact_quartiles(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    assert got == {"a": (2.0, 4.0), None: (-5.0, 0.625)}


def test_typed_dates_are_filled_in_key_order(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [(1, None, " ok ", -5.0), (2, day, None, float("nan")), (3, None, "DONE", 7.0), (3, None, "DONE", 7.0)]
    table = spark.createDataFrame(rows, "id long, placed timestamp_ntz, status string, price double")
    got = sorted(map(tuple, tidy.clean_dimension(table, ["id"], order="id").collect()))
    assert got == [(1, None, "Ok", 5.0), (2, day, "Unknown", 1.0), (3, day, "Done", 7.0)]


def test_orders_are_cleaned_once_per_key(spark, sf001):
    out = jobs.clean_dimension(spark, sf001)
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    assert out.columns == orders.columns and out.count() == orders.distinct().count()
    assert out.where("o_totalprice < 0 or o_totalprice is null or o_orderstatus is null").count() == 0
