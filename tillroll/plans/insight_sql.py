"""Reference SQL, in DuckDB's dialect, for the jobs of :mod:`tillroll.plans.insight_jobs`."""

from __future__ import annotations

from tillroll.plans.reference_sql import strip, title, with_fact

_REVENUE = "CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE)"

CUSTOMER_RFM_SCORES_SQL = with_fact(f"""
SELECT customer_id, d AS Last_Purchase, n AS Orders, r AS Revenue,
       CASE WHEN d IS NOT NULL THEN CAST(1 + 5 * (rank() OVER (ORDER BY d NULLS LAST) - 1) // count(d) OVER () AS INTEGER) END AS Recency_Score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER () AS INTEGER) AS Frequency_Score,
       CAST(1 + 5 * (rank() OVER (ORDER BY r) - 1) // count(*) OVER () AS INTEGER) AS Monetary_Score
FROM (SELECT customer_id, max(transaction_date_parsed) AS d, count(transaction_id) AS n, {_REVENUE} AS r
      FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id)""")

REPEAT_CUSTOMER_RATE_BY_MONTH_SQL = with_fact("""
SELECT transaction_year AS Year, transaction_month AS Month, count(DISTINCT customer_id) AS Customers,
       count(DISTINCT CASE WHEN date_trunc('month', transaction_date_parsed) > date_trunc('month', first) THEN customer_id END) AS Repeat_Customers,
       Repeat_Customers / Customers AS Repeat_Rate
FROM (SELECT *, min(transaction_date_parsed) OVER (PARTITION BY customer_id) AS first
      FROM fact WHERE customer_id IS NOT NULL AND transaction_date_parsed IS NOT NULL)
GROUP BY ALL""")

REVENUE_CUBE_BY_CATEGORY_CITY_MONTH_SQL = with_fact(f"""
SELECT CASE g WHEN 15 THEN 'total' ELSE concat_ws('+', CASE WHEN g & 8 = 0 THEN 'category' END,
       CASE WHEN g & 4 = 0 THEN 'city' END, CASE WHEN g & 3 = 0 THEN 'month' END) END AS level, Category, City, Year, Month, Revenue
FROM (SELECT category_standard AS Category, city AS City, transaction_year AS Year, transaction_month AS Month, {_REVENUE} AS Revenue,
             grouping(category_standard, fact.city, transaction_year, transaction_month) AS g
      FROM fact GROUP BY CUBE (category_standard, fact.city, (transaction_year, transaction_month)))""")

REVENUE_TREND_BY_SEGMENT_SQL = with_fact(f"""
, dated AS (SELECT *, date_trunc('month', transaction_date_parsed) AS m FROM fact WHERE transaction_date_parsed IS NOT NULL),
parts AS (SELECT 'category' AS Dimension, category_standard AS Segment, m, revenue FROM dated UNION ALL SELECT 'city', city, m, revenue FROM dated),
sums AS (SELECT Dimension, Segment, m, {_REVENUE} AS r FROM parts GROUP BY ALL),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM dated),
grid AS (SELECT g.Dimension, g.Segment, months.m, s.r FROM (SELECT DISTINCT Dimension, Segment FROM sums) g CROSS JOIN months
  LEFT JOIN sums s ON s.Dimension = g.Dimension AND s.Segment IS NOT DISTINCT FROM g.Segment AND s.m = months.m),
prior AS (SELECT *, lag(r) OVER (PARTITION BY Dimension, Segment ORDER BY m) AS p FROM grid)
SELECT Dimension, Segment, CAST(year(m) AS INTEGER) AS Year, CAST(month(m) AS INTEGER) AS Month, r AS Revenue,
       CASE WHEN p IS NULL OR p = 0 THEN 0.0 ELSE (coalesce(r, 0) - p) / p * 100 END AS Growth_Pct,
       CAST(sum(CAST(coalesce(r, 0) AS DECIMAL(20,2))) OVER (PARTITION BY Dimension, Segment, year(m) ORDER BY m) AS DOUBLE) AS YTD_Revenue
FROM prior""")

_PAID = "FROM fact WHERE payment_status = 'successful'"
SUCCESSFUL_PAYMENT_KPIS_SQL = with_fact(
    f"SELECT 'Total' AS KPI, CAST(NULL AS VARCHAR) AS Group_Value, coalesce({_REVENUE}, 0) AS Revenue, count(*) AS Transactions {_PAID}"
    + "".join(
        f" UNION ALL SELECT '{kpi}', {value}, {_REVENUE}, count(*) {_PAID} {rest} GROUP BY {value}"
        for kpi, value, rest in (
            ("Category", "category", ""),
            ("City", "city", "AND city IS NOT NULL"),
            ("Product", "product_name", ""),
            ("Payment_Method", "payment_method", ""),
            ("Channel", "purchase_location", ""),
            ("Month", "strftime(transaction_date_parsed, '%Y-%m')", "AND transaction_date_parsed IS NOT NULL"),
        )
    )
)

_METHOD = title(strip("f.payment_method"))
FAILED_PAYMENT_ANALYSIS_SQL = with_fact(f"""
SELECT {_METHOD} AS Payment_Method, count(*) AS Attempts, count(*) FILTER (f.payment_status = 'failed') AS Failed,
       count(*) FILTER (conflict_removed) AS Recovered, Failed - Recovered AS Unrecovered, 100 * Failed / Attempts AS Failed_Pct,
       coalesce(CAST(sum(CAST(l.revenue AS DECIMAL(18,2))) FILTER (l.payment_status = 'failed') AS DOUBLE), 0) AS Unrecovered_Revenue
FROM flagged f LEFT JOIN fact_lineage l USING (data_source, first_drop_file, first_row_num)
GROUP BY {_METHOD}""")

PRICE_OUTLIER_REPORT_SQL = with_fact("""
, priced AS (SELECT * FROM fact_lineage WHERE price IS NOT NULL AND NOT isnan(price)),
q AS (SELECT category_standard AS c, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM priced GROUP BY ALL)
SELECT data_source, first_drop_file AS drop_file, first_row_num AS row_num, category_standard AS Category, price,
       q1 - 1.5 * (q3 - q1) AS Low, q3 + 1.5 * (q3 - q1) AS High
FROM priced JOIN q ON category_standard IS NOT DISTINCT FROM c WHERE price < Low OR price > High""")
