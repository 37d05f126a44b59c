"""Reference SQL, in DuckDB's dialect, for the jobs that slice the star schema."""

from __future__ import annotations

from tillroll.plans.insight_sql import REVENUE_TREND_BY_SEGMENT_SQL
from tillroll.plans.reference_sql import money_sum, with_fact

WEEKEND_SALES_OF_PREMIUM_PRODUCTS_SQL = with_fact(
    f"""SELECT CAST(weekofyear(transaction_date_parsed) AS INTEGER) AS Week_of_Year, l.category_standard AS Category,
       {money_sum("revenue")} AS Revenue, count(transaction_id) AS Orders
FROM fact JOIN lookup l ON fact.product_id = l.pid
WHERE year(transaction_date_parsed) = 2025 AND isodow(transaction_date_parsed) >= 6 AND l.standard_price >= 10000
GROUP BY ALL"""
)

DASHBOARD_MEASURES_FOR_SLICE_SQL = (
    REVENUE_TREND_BY_SEGMENT_SQL.replace("SELECT Dimension, Segment, CAST(year", ", trend AS (SELECT Dimension, Segment, CAST(year")
    + f"""),
slice AS (SELECT * FROM fact WHERE transaction_year = 2025 AND category_standard = 'Electronics'),
by_city AS (SELECT transaction_month AS m, city, sum(CAST(revenue AS DECIMAL(18,2))) AS r FROM slice GROUP BY ALL),
best AS (SELECT m, list(city ORDER BY city NULLS FIRST) AS cities FROM by_city b
         WHERE r = (SELECT max(r) FROM by_city x WHERE x.m = b.m) GROUP BY m),
core AS (SELECT transaction_month AS m, {money_sum("revenue")} AS r, count(transaction_id) AS o,
                count(DISTINCT customer_id) + CASE WHEN count(*) > count(customer_id) THEN 1 ELSE 0 END AS c,
                {money_sum("CASE WHEN purchase_location = 'online' THEN revenue END")} AS online,
                {money_sum("CASE WHEN purchase_location = 'offline' THEN revenue END")} AS offline FROM slice GROUP BY 1)
SELECT t.Month, c.r AS Total_Revenue, coalesce(o, 0) AS Total_Orders, CASE WHEN o > 0 THEN c.r / o END AS Avg_Order_Value,
       coalesce(c, 0) AS Total_Customers, online AS Revenue_Online, offline AS Revenue_Offline,
       CASE WHEN c.r IS NULL THEN 0 WHEN online IS NULL THEN NULL WHEN c.r = 0 THEN 0 ELSE 100 * online / c.r END AS Online_Revenue_Pct,
       Growth_Pct, array_to_string(list_transform(coalesce(cities, []), lambda x: coalesce(x, '-')), '|') AS Top_Cities, YTD_Revenue
FROM trend t LEFT JOIN core c ON c.m = t.Month LEFT JOIN best ON best.m = t.Month
WHERE Dimension = 'category' AND Segment = 'Electronics' AND Year = 2025"""
)

FINAL_FACT_FIRST_ROWS_SQL = with_fact(
    """SELECT * EXCLUDE (first_drop_file, first_row_num) FROM fact_lineage
ORDER BY data_source, first_drop_file, first_row_num LIMIT 5"""
)
