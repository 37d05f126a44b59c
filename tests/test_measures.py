import datetime as dt

from tillroll.operators import measures, star


def monthly_fact(spark, months: dict[tuple[int, int], float]):
    """A made-up fact with one dated row per (year, month) and the given revenue."""
    rows = [(dt.date(y, m, 15), y, m, r) for (y, m), r in months.items()]
    return spark.createDataFrame(
        rows, "transaction_date_parsed date, transaction_year int, transaction_month int, revenue double"
    )


def test_month_over_month_growth_on_the_calendar_spine(spark):
    fact = monthly_fact(spark, {(2025, 1): 100.0, (2025, 2): 150.0, (2025, 4): 50.0})
    got = [(r["Month"], r["Revenue"], r["Growth_Pct"]) for r in measures.mom_revenue_growth(fact).collect()]
    assert got == [(1, 100.0, 0.0), (2, 150.0, 50.0), (3, None, -100.0), (4, 50.0, 0.0)]


def test_year_to_date_restarts_each_year(spark):
    fact = monthly_fact(spark, {(2024, 12): 100.0, (2025, 1): 30.0, (2025, 2): 20.0})
    got = [(r["Year"], r["Month"], r["YTD_Revenue"]) for r in measures.ytd_revenue(fact).collect()]
    assert got == [(2024, 12, 100.0), (2025, 1, 30.0), (2025, 2, 50.0)]


def test_date_dimension_iso_week_and_weekend(spark):
    fact = spark.createDataFrame([(dt.date(2026, 12, 30),), (dt.date(2027, 1, 1),)], "transaction_date_parsed date")
    rows = {r["Date"]: r for r in star.dim_date(fact).collect()}
    assert len(rows) == 3
    jan1 = rows[dt.date(2027, 1, 1)]
    assert (jan1["Year"], jan1["Week_of_Year"], jan1["Day_of_Week"], jan1["Day_Name"], jan1["Is_Weekend"]) == (
        2027,
        53,
        5,
        "Friday",
        False,
    )


def test_slicer_ors_within_and_ands_across_fields(spark):
    fact = spark.createDataFrame(
        [(2025, "online", "Electronics"), (2025, "offline", "Electronics"), (2024, "online", "Furniture"),
         (2025, "online", None), (2025, "online", "Furniture")],
        "transaction_year int, purchase_location string, category_standard string",
    )
    sliced = measures.slice_fact(fact, years=[2025], channels=["online"], categories=["Electronics", "Furniture"])
    assert sliced.count() == 2


def test_exact_small_month_customer_counts(spark):
    rows = [(dt.date(2025, 1, 1), 2025, 1, str(i % 37)) for i in range(500)]
    fact = spark.createDataFrame(rows, "transaction_date_parsed date, transaction_year int, transaction_month int, customer_id string")
    got = measures.approx_distinct_customers_by_month(fact).collect()
    assert [(r["Year"], r["Month"], r["Customers"]) for r in got] == [(2025, 1, 37)]


def test_measures_under_filters_keep_channel_measures_unfiltered(spark):
    rows = [
        (2025, "online", "Electronics", "1", "c1", 100.0),
        (2025, "offline", "Electronics", "2", "c2", 50.0),
        (2025, "offline", "Furniture", "3", None, 25.0),
        (2024, "online", "Electronics", "4", "c1", 10.0),
    ]
    fact = spark.createDataFrame(
        rows,
        "transaction_year int, purchase_location string, category_standard string, transaction_id string, "
        "customer_id string, revenue double",
    )
    out = measures.evaluate_measures(
        fact,
        ["Total_Revenue", "Total_Orders", "Total_Customers", "Revenue_Online", "Online_Revenue_Pct"],
        by=["category_standard"],
        years=[2025],
        channels=["offline"],
    )
    got = {r["category_standard"]: tuple(r)[1:] for r in out.collect()}
    assert got["Electronics"] == (50.0, 1, 1, 100.0, 200.0)
    assert got["Furniture"] == (25.0, 1, 1, None, None)


def test_category_city_matrix_takes_any_city_name(spark):
    # Made-up cities that differ only in case or hold a backtick and a dot.
    rows = [("Toys", "Delhi", 1.0), ("Toys", "delhi", 2.0), ("Toys", "a`b.c", 3.0), (None, "Delhi", 4.5), ("Toys", None, 9.0), ("Toys", "Delhi", 0.25)]
    out = measures.category_city_matrix(spark.createDataFrame(rows, "category_standard string, city string, revenue double"))
    assert out.columns == ["Category", "Delhi", "a`b.c", "delhi"]
    assert [tuple(r) for r in out.collect()] == [(None, 4.5, None, None), ("Toys", 1.25, 3.0, 2.0)]
