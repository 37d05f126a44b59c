"""Dashboard measures and the tables behind the report visuals.

Measures are aggregates evaluated per group of a slice of the fact. Month-on-month
and year-to-date measures are computed on a month spine (every calendar month
between the first and last dated month) whose length is bounded by the
calendar, not by the data; the previous month is found with an equi-join on a
month index instead of a global window.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index, month_name_of
from tillroll.functions.money import exact_sum, exact_total

_MONEY = "decimal(18,2)"


def _orders() -> Column:
    return F.count("transaction_id")


def slice_fact(
    fact: DataFrame,
    years: Iterable[int] | None = None,
    quarters: Iterable[str] | None = None,
    month_names: Iterable[str] | None = None,
    categories: Iterable[str] | None = None,
    cities: Iterable[str] | None = None,
    channels: Iterable[str] | None = None,
    payment_methods: Iterable[str] | None = None,
) -> DataFrame:
    """Dashboard slicers: values OR-ed within a field, fields AND-ed; null fails a filter."""
    fields = {
        "transaction_year": years,
        "transaction_quarter": quarters,
        "transaction_month_name": month_names,
        "category_standard": categories,
        "city": cities,
        "purchase_location": channels,
        "payment_method": payment_methods,
    }
    out = fact
    for column, values in fields.items():
        if values is not None:
            out = out.where(F.coalesce(F.col(column).isin(list(values)), F.lit(False)))
    return out


def overview_cards(fact: DataFrame) -> DataFrame:
    """Revenue, orders, average order value, customers, distinct transactions and products sold."""
    customers = F.count_distinct("customer_id") + F.when(F.count_if(F.col("customer_id").isNull()) > 0, 1).otherwise(0)
    cards = fact.agg(
        exact_total("revenue").alias("Total_Revenue"),
        _orders().alias("Total_Orders"),
        customers.cast("bigint").alias("Total_Customers"),
        F.count_distinct("transaction_id").alias("Distinct_Transactions"),
        F.count_distinct("product_id").alias("Products_Sold"),
    )
    aov = F.when(F.col("Total_Orders") > 0, F.col("Total_Revenue") / F.col("Total_Orders"))
    return cards.select(
        "Total_Revenue", "Total_Orders", aov.alias("Avg_Order_Value"), "Total_Customers",
        "Distinct_Transactions", "Products_Sold",
    )


def revenue_by_standard_category(fact: DataFrame) -> DataFrame:
    """Revenue per product-table category; unmatched rows form the null group."""
    return fact.groupBy(F.col("category_standard").alias("Category")).agg(exact_sum("revenue").alias("Revenue"))


# Rollup levels by the grouping id of (year, quarter, month).
_LEVELS = {0: "month", 1: "quarter", 3: "year", 7: "total"}


def revenue_date_rollup(fact: DataFrame) -> DataFrame:
    """Revenue at total, year, quarter and month level; undated rows form a null-year group."""
    rolled = fact.rollup(
        F.col("transaction_year").alias("Year"),
        F.col("transaction_quarter").alias("Quarter"),
        F.col("transaction_month").alias("Month"),
    ).agg(exact_sum("revenue").alias("Revenue"), F.grouping_id().alias("_gid"))
    level = F.element_at(F.create_map(*[F.lit(x) for kv in _LEVELS.items() for x in kv]), F.col("_gid"))
    return rolled.select(level.alias("level"), "Year", "Quarter", "Month", "Revenue")


def revenue_by_month_name(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month with years merged, in calendar order; undated rows as one group."""
    month = F.col("transaction_month")
    grouped = fact.groupBy(month.alias("Month")).agg(exact_sum("revenue").alias("Revenue"))
    return grouped.select("Month", month_name_of(F.col("Month")).alias("Month_Name"), "Revenue").orderBy("Month")


def product_performance(fact: DataFrame) -> DataFrame:
    """Per standardized product: revenue, orders and mean discount."""
    return fact.groupBy("product_name").agg(
        exact_sum("revenue").alias("Revenue"),
        _orders().alias("Orders"),
        F.avg(F.when(~F.isnan("discount"), F.col("discount"))).alias("Avg_Discount"),
    )


def city_summary(fact: DataFrame) -> DataFrame:
    """Per city as stored: revenue, orders and the product with the most revenue there."""
    per_product = fact.groupBy("city", "product_name").agg(
        F.sum(F.col("revenue").cast(_MONEY)).alias("_rev"), _orders().alias("_orders")
    )
    rank_key = F.when(F.col("product_name").isNotNull(), F.struct(-F.col("_rev"), F.col("product_name")))
    return per_product.groupBy("city").agg(
        F.sum("_rev").cast("double").alias("Revenue"),
        F.sum("_orders").cast("bigint").alias("Orders"),
        F.min_by("product_name", rank_key).alias("Top_Product"),
    )


def category_month_trend(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month (years merged) and product-table category."""
    grouped = fact.groupBy(
        F.col("transaction_month").alias("Month"), F.col("category_standard").alias("Category")
    ).agg(exact_sum("revenue").alias("Revenue"))
    return grouped.select("Month", month_name_of(F.col("Month")).alias("Month_Name"), "Category", "Revenue")


def category_city_matrix(fact: DataFrame, cities: list[str] | None = None) -> DataFrame:
    """Revenue cross-tab: a row per product-table category, a column per non-null city.

    The city list, when not given, is read from the data; it is as long as the
    number of distinct cities, which also bounds the width of the result. Cities that
    differ only in case have a column each.
    """
    if cities is None:
        cities = [r[0] for r in fact.where(F.col("city").isNotNull()).select("city").distinct().orderBy("city").collect()]
    money = F.col("revenue").cast(_MONEY)
    wide = fact.groupBy(F.col("category_standard").alias("Category")).pivot("city", cities).agg(F.sum(money))
    # City names may hold any character or differ only in case, so columns go by position.
    numbered = wide.toDF("Category", *[f"city_{i}" for i in range(len(cities))]).orderBy("Category")
    return numbered.select("Category", *[F.col(f"city_{i}").cast("double").alias(c) for i, c in enumerate(cities)])


def revenue_orders_by_city(fact: DataFrame) -> DataFrame:
    """Revenue and orders per city as stored, null city as one group."""
    return fact.groupBy("city").agg(exact_sum("revenue").alias("Revenue"), _orders().alias("Orders"))


def dashboard_measures_by_month(fact: DataFrame) -> DataFrame:
    """Revenue, orders, average order value and customers per (year, month); undated rows as one group."""
    customers = F.count_distinct("customer_id") + F.when(F.count_if(F.col("customer_id").isNull()) > 0, 1).otherwise(0)
    grouped = fact.groupBy(F.col("transaction_year").alias("Year"), F.col("transaction_month").alias("Month")).agg(
        exact_total("revenue").alias("Total_Revenue"),
        _orders().alias("Total_Orders"),
        customers.cast("bigint").alias("Total_Customers"),
    )
    aov = F.when(F.col("Total_Orders") > 0, F.col("Total_Revenue") / F.col("Total_Orders"))
    return grouped.select("Year", "Month", "Total_Revenue", "Total_Orders", aov.alias("Avg_Order_Value"), "Total_Customers")


def channel_revenue_split(fact: DataFrame) -> DataFrame:
    """Online and offline revenue per (year, month) and the online share.

    Channel filters of a caller do not apply here: the measures fix the channel
    themselves, so slice the fact by other fields only.
    """
    channel = F.col("purchase_location")
    grouped = fact.groupBy(F.col("transaction_year").alias("Year"), F.col("transaction_month").alias("Month")).agg(
        exact_sum(F.when(channel == "online", F.col("revenue"))).alias("Revenue_Online"),
        exact_sum(F.when(channel == "offline", F.col("revenue"))).alias("Revenue_Offline"),
        exact_total("revenue").alias("_total"),
    )
    pct = F.when(F.col("Revenue_Online").isNull(), F.lit(None).cast("double")).when(
        F.col("_total") == 0, F.lit(0.0)
    ).otherwise(100 * F.col("Revenue_Online") / F.col("_total"))
    return grouped.select("Year", "Month", "Revenue_Online", "Revenue_Offline", pct.alias("Online_Revenue_Pct"))


def month_spine(fact: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last dated month: ``Year``, ``Month``, ``_idx``."""
    d = F.col("transaction_date_parsed")
    idx = month_index(F.year(d), F.month(d))
    span = fact.agg(F.min(idx).alias("lo"), F.max(idx).alias("hi")).where(F.col("lo").isNotNull())
    months = span.select(F.explode(F.sequence("lo", "hi")).alias("_idx"))
    return months.select(
        (F.floor(F.col("_idx") / 12)).cast("int").alias("Year"), (F.col("_idx") % 12 + 1).cast("int").alias("Month"), "_idx"
    )


def _revenue_by_spine_month(fact: DataFrame) -> DataFrame:
    """``Year, Month, _rev, _prior`` of every calendar month of the fact: its revenue and the month's before.

    The fact is read once: its monthly totals become one map, from which both the
    range of months and their values are taken.
    """
    dated = fact.where(F.col("transaction_date_parsed").isNotNull())
    totals = dated.groupBy(month_index(F.col("transaction_year"), F.col("transaction_month")).alias("_idx")).agg(
        F.sum(F.col("revenue").cast(_MONEY)).alias("_rev")
    )
    by_month = totals.agg(
        F.map_from_entries(F.collect_list(F.struct("_idx", "_rev"))).alias("_by_month"), F.min("_idx").alias("_from"), F.max("_idx").alias("_to")
    ).where(F.col("_from").isNotNull())
    months = by_month.select("_by_month", F.explode(F.sequence("_from", "_to")).alias("_idx"))
    return months.select(
        F.floor(F.col("_idx") / 12).cast("int").alias("Year"),
        (F.col("_idx") % 12 + 1).cast("int").alias("Month"),
        F.try_element_at("_by_month", F.col("_idx")).alias("_rev"),
        F.try_element_at("_by_month", F.col("_idx") - 1).alias("_prior"),
    )


def mom_revenue_growth(fact: DataFrame) -> DataFrame:
    """Revenue per spine month and percent growth on the previous calendar month."""
    rev, prior = F.col("_rev").cast("double"), F.col("_prior").cast("double")
    growth = F.when(prior.isNull() | (prior == 0), F.lit(0.0)).otherwise(
        (F.coalesce(rev, F.lit(0.0)) - prior) / prior * 100
    )
    monthly = _revenue_by_spine_month(fact)
    return monthly.select("Year", "Month", rev.alias("Revenue"), growth.alias("Growth_Pct")).orderBy("Year", "Month")


def ytd_revenue(fact: DataFrame) -> DataFrame:
    """Revenue from January 1 through the end of each spine month, restarting every year."""
    # Partitioned by year: at most twelve rows per window partition.
    running = F.sum(F.coalesce(F.col("_rev"), F.lit(0).cast(_MONEY))).over(
        Window.partitionBy("Year").orderBy("Month").rowsBetween(Window.unboundedPreceding, 0)
    )
    return _revenue_by_spine_month(fact).select("Year", "Month", running.cast("double").alias("YTD_Revenue")).orderBy("Year", "Month")


def top_cities(fact: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Per group of ``by``, every city (null included) whose revenue equals the group's largest.

    Ties are all kept, as a dashboard's top-N card keeps them. Both steps are
    hash aggregates; the join back is on the group keys, null-safe.
    """
    groups = list(by)
    sums = fact.groupBy(*groups, F.col("city").alias("City")).agg(F.sum(F.col("revenue").cast(_MONEY)).alias("_rev"))
    best = sums.groupBy(*groups).agg(F.max("_rev").alias("_best"))
    if groups:
        left, right = sums.alias("_s"), best.alias("_b")
        cond = [F.col(f"_s.{g}").eqNullSafe(F.col(f"_b.{g}")) for g in groups]
        joined = left.join(right, cond).select(*[F.col(f"_s.{g}").alias(g) for g in groups], "City", "_rev", "_best")
    else:
        joined = sums.crossJoin(best)
    return joined.where(F.col("_rev") == F.col("_best")).select(
        *groups, "City", F.col("_rev").cast("double").alias("Revenue")
    )


def top_city_by_year(fact: DataFrame) -> DataFrame:
    """Per year of dated rows, every city (null included) whose revenue equals that year's largest."""
    dated = fact.where(F.col("transaction_date_parsed").isNotNull()).withColumn("Year", F.col("transaction_year"))
    return top_cities(dated, ["Year"])


def approx_distinct_customers_by_month(fact: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct customers per dated month from one mergeable sketch a month.

    A sketch of ``2 ** log_entries`` entries is exact below that many customers and
    within about one per cent above.
    """
    dated = fact.where(F.col("transaction_date_parsed").isNotNull())
    sketch = F.theta_sketch_agg("customer_id", log_entries)
    return dated.groupBy(F.col("transaction_year").alias("Year"), F.col("transaction_month").alias("Month")).agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("Customers")
    )


# Measures a dashboard shows per category, in display order.
CATEGORY_MEASURES = [
    "Total_Revenue",
    "Total_Orders",
    "Avg_Order_Value",
    "Total_Customers",
    "Revenue_Online",
    "Revenue_Offline",
    "Online_Revenue_Pct",
]


def channel_measures_by_category(fact: DataFrame) -> DataFrame:
    """The core and channel measures per product-table category (null category as one group)."""
    with_category = fact.withColumn("Category", F.col("category_standard"))
    return evaluate_measures(with_category, CATEGORY_MEASURES, by=["Category"])


# Dashboard measures as aggregate expressions over fact rows. Measures named in
# CHANNEL_FIXED set the channel themselves and ignore a caller's channel filter.
def _sum(c: Column) -> Column:
    return F.sum(c.cast(_MONEY))


def _measure_columns() -> dict[str, Column]:
    revenue = F.col("revenue")
    channel = F.col("purchase_location")
    total = F.coalesce(_sum(revenue), F.lit(0).cast(_MONEY))
    orders = F.count("transaction_id")
    online = _sum(F.when(channel == "online", revenue))
    return {
        "Total_Revenue": total.cast("double"),
        "Total_Orders": orders,
        "Avg_Order_Value": F.when(orders > 0, total.cast("double") / orders),
        "Total_Customers": (
            F.count_distinct("customer_id") + F.when(F.count_if(F.col("customer_id").isNull()) > 0, 1).otherwise(0)
        ).cast("bigint"),
        "Revenue_Online": online.cast("double"),
        "Revenue_Offline": _sum(F.when(channel == "offline", revenue)).cast("double"),
    }


CHANNEL_FIXED = ("Revenue_Online", "Revenue_Offline")
ONLINE_SHARE = "Online_Revenue_Pct"


def evaluate_measures(fact: DataFrame, names: Iterable[str], by: Iterable[str] = (), **filters) -> DataFrame:
    """Evaluate named measures per group of ``by`` under slicer ``filters`` (see :func:`slice_fact`).

    Channel-fixed measures are computed without the channel filter and joined
    back on the grouping, as a dashboard would show them. The online share divides
    online revenue by the total under all slicers, the channel's included; it is null
    without online revenue and 0 where the total is 0.
    """
    asked = list(names)
    if ONLINE_SHARE in asked:
        parts = [n for n in asked if n != ONLINE_SHARE]
        parts += [n for n in ("Total_Revenue", "Revenue_Online") if n not in parts]
        total, online = F.coalesce("Total_Revenue", F.lit(0.0)), F.col("Revenue_Online")
        share = F.when(online.isNotNull(), F.when(total == 0, 0.0).otherwise(online * 100 / total))
        found = evaluate_measures(fact, parts, by, **filters)
        return found.withColumn(ONLINE_SHARE, share).select(*by, *asked)
    wanted = asked
    groups = list(by)
    exprs = _measure_columns()
    plain = [n for n in wanted if n not in CHANNEL_FIXED]
    fixed = [n for n in wanted if n in CHANNEL_FIXED]
    sliced = slice_fact(fact, **filters)
    result = sliced.groupBy(*groups).agg(*[exprs[n].alias(n) for n in plain]) if plain else None
    if fixed:
        others = {k: v for k, v in filters.items() if k != "channels"}
        channel_free = slice_fact(fact, **others).groupBy(*groups).agg(*[exprs[n].alias(n) for n in fixed])
        if result is None:
            result = channel_free
        elif groups:
            left, right = result.alias("_l"), channel_free.alias("_r")
            cond = [F.col(f"_l.{g}").eqNullSafe(F.col(f"_r.{g}")) for g in groups]
            result = left.join(right, cond, "full").select(
                *[F.coalesce(F.col(f"_l.{g}"), F.col(f"_r.{g}")).alias(g) for g in groups],
                *[F.col(f"_l.{n}") for n in plain],
                *[F.col(f"_r.{n}") for n in fixed],
            )
        else:
            result = result.crossJoin(channel_free)
    return result.select(*groups, *wanted)


def measures_by_month(fact: DataFrame, year: int, **filters) -> DataFrame:
    """All ten dashboard measures for each month of ``year`` under slicer ``filters`` (see :func:`slice_fact`).

    The year only chooses the months shown: growth in January looks at December before, and
    every month of the year that lies between the first and the last month of ``fact`` has a
    row. Channel measures set the channel themselves. Without rows in a month, counts, growth
    and online share are 0 and ``Top_Cities`` is empty; the other measures are null.
    ``Top_Cities`` lists all cities with the month's highest revenue, null first.
    """
    month = month_index(F.col("transaction_year"), F.col("transaction_month"))
    spine = month_spine(fact).where(F.col("Year") == year)
    shown = fact.where(month.between(year * 12 - 1, year * 12 + 11)).withColumn("_idx", month)
    names = ["Total_Revenue", "Total_Orders", "Avg_Order_Value", "Total_Customers", "Revenue_Online", "Revenue_Offline"]
    found = evaluate_measures(shown, names, by=["_idx"], **filters)
    prior = found.select((F.col("_idx") + 1).alias("_idx"), F.col("Total_Revenue").alias("_prior"))
    best = top_cities(slice_fact(shown, **filters), ["_idx"]).groupBy("_idx").agg(
        F.transform(F.array_sort(F.collect_set(F.struct(F.col("City").isNotNull().alias("named"), "City"))), lambda c: c["City"]).alias("Top_Cities")
    )
    rows = spine.join(found, "_idx", "left").join(prior, "_idx", "left").join(best, "_idx", "left")
    revenue, online, prior_revenue = F.coalesce("Total_Revenue", F.lit(0.0)), F.col("Revenue_Online"), F.col("_prior")
    share = F.when(F.col("Total_Revenue").isNull(), 0.0).when(online.isNotNull(), F.when(revenue == 0, 0.0).otherwise(online * 100 / revenue))
    growth = F.when(prior_revenue.isNull() | (prior_revenue == 0), 0.0).otherwise((revenue - prior_revenue) / prior_revenue * 100)
    to_date = F.sum(revenue.cast(_MONEY)).over(Window.partitionBy("Year").orderBy("Month")).cast("double")
    return rows.select(
        "Month",
        "Total_Revenue",
        F.coalesce("Total_Orders", F.lit(0)).alias("Total_Orders"),
        "Avg_Order_Value",
        F.coalesce("Total_Customers", F.lit(0)).alias("Total_Customers"),
        online,
        "Revenue_Offline",
        share.alias("Online_Revenue_Pct"),
        growth.alias("Growth_Pct"),
        F.coalesce("Top_Cities", F.array().cast("array<string>")).alias("Top_Cities"),
        to_date.alias("YTD_Revenue"),
    )
