"""Profiles of small made-up tables, worked out by hand."""

from tillroll.operators.profile import profile_distinct_values, profile_null_counts, profile_table_shape
from tillroll.operators.quantiles import approx_median

from tests.helpers import feed_rows


def test_shape_and_nulls_of_each_table(spark):
    a = spark.createDataFrame([(1, None), (2, float("nan")), (None, 1.5)], "id bigint, x double")
    b = spark.createDataFrame([], "name string")
    shape = [tuple(r) for r in profile_table_shape({"b": b, "a": a}).collect()]
    assert shape == [("a", "id", "bigint", 3, 2), ("a", "x", "double", 3, 2), ("b", "name", "string", 0, 1)]
    nulls = [tuple(r) for r in profile_null_counts({"b": b, "a": a}).collect()]
    assert nulls == [("a", "id", 1), ("a", "x", 2), ("b", "name", 0)]


def test_distinct_values_after_standardizing(spark):
    rows = [{"category": " ELEC"}, {"category": "elec"}, {"category": None, "payment_status": None}]
    got = {}
    for r in profile_distinct_values(feed_rows(spark, rows)).collect():
        got.setdefault(r["column_name"], []).append(r["value"])
    assert got["category_raw"] == [" ELEC", "elec"] and got["category"] == ["Electronics"]
    assert got["product_name"] == ["Laptop"] and got["payment_status"] == ["successful"]


def test_sketch_median_is_near_the_middle(spark):
    prices = spark.range(10_001).selectExpr("cast(id as double) as price")
    assert abs(approx_median(prices, "price").collect()[0][0] - 5000) <= 100
