import random
import statistics

from tillroll.operators.numbering import number_rows
from tillroll.operators.quantiles import exact_median


def test_exact_median_small_table(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (float("nan"),)], "price double")
    assert exact_median(df, "price") == 1.5
    assert exact_median(spark.createDataFrame([], "price double"), "price") is None


def test_exact_median_matches_statistics_with_heavy_ties(spark):
    rng = random.Random(5)
    values = [round(rng.uniform(-50, 5000), 2) for _ in range(20001)] + [42.0] * 3000
    df = spark.createDataFrame([(v,) for v in values], "price double").repartition(7)
    assert exact_median(df, "price") == statistics.median(values)
    even = values[:-1]
    df2 = spark.createDataFrame([(v,) for v in even], "price double").repartition(5)
    assert exact_median(df2, "price") == statistics.median(even)


def test_number_rows_across_ranges_is_consecutive(spark):
    names = [f"city{i:05d}" for i in range(3000)]
    random.Random(1).shuffle(names)
    df = spark.createDataFrame([(n,) for n in names], "City string").repartition(6)
    numbered = number_rows(df, ["City"], "City_ID", rows_per_range=250)
    got = sorted((r["City_ID"], r["City"]) for r in numbered.collect())
    assert got == list(enumerate(sorted(names), start=1))
