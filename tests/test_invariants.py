from pyspark.sql import functions as F

from tillroll.operators import kpi
from tillroll.plans.retail import RetailInputs


def test_revenue_tables_sum_to_the_total(spark, sf001):
    fact = RetailInputs.load(spark, sf001).fact()
    total = kpi.total_revenue(fact).first()[0]
    for table in (kpi.revenue_by_category, kpi.revenue_by_payment_method, kpi.revenue_by_channel):
        parts = table(fact).agg(F.sum(F.col("Revenue").cast("decimal(20,2)"))).first()[0]
        assert float(parts) == total


def test_fact_rows_equal_cleaned_rows_and_hold_no_contacts(spark, sf001):
    inputs = RetailInputs.load(spark, sf001)
    fact = inputs.fact()
    assert fact.count() == inputs.clean_rows().count()
    raw = inputs.feed_rows.select("email", "phone")
    emails = {r[0] for r in raw.collect() if r[0]}
    phones = {r[1] for r in raw.collect() if r[1]}
    for row in fact.collect():
        values = set(map(str, row))
        assert not values & emails
        assert not values & (phones - {"1234"})


def test_results_do_not_depend_on_partitioning(spark, sf001):
    def snapshot():
        fact = RetailInputs.load(spark, sf001).fact()
        return sorted(map(tuple, kpi.revenue_by_city(fact).collect()))

    before = snapshot()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_missing_input_fails_before_anything_is_written(spark, tmp_path):
    from tillroll.plans.pipeline import retail_etl_run

    out = tmp_path / "out"
    try:
        retail_etl_run(spark, str(tmp_path / "no-such-folder"), out_dir=str(out))
    except FileNotFoundError:
        pass
    else:
        raise AssertionError("expected a missing input to fail")
    assert not out.exists()
