"""Reference SQL, in DuckDB's dialect, for testing the Spark jobs against a second engine.

Each constant states in plain SQL what one job returns, over views named after
the input tables (``product_details``, ``retail_data1``, ``retail_data2``,
``sheet_rows``). Tests run the job on Spark and the SQL on DuckDB and compare
the rows. The SQL is a statement of the result, written for clarity rather
than scale.
"""

from __future__ import annotations

from tillroll.functions.text import CATEGORY_ALIASES, PRODUCT_KEYWORDS

# Python's white space (str.isspace) as an RE2 character class.
_WS = r"[\t-\r\x{1c}-\x{1f} \x{85}\p{Z}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda p: CASE WHEN regexp_matches(p, '^\\p{L}') THEN upper(substr(p, 1, 1)) || lower(substr(p, 2)) "
        "ELSE p END), '')"
    )


def category(x: str) -> str:
    k = f"lower({strip(x)})"
    arms = " ".join(f"WHEN '{a}' THEN '{c}'" for a, c in CATEGORY_ALIASES.items())
    return f"coalesce(CASE {k} {arms} END, {k})"


def product(x: str) -> str:
    k = f"lower({strip(x)})"
    arms = " ".join(f"WHEN contains({k}, '{n}') THEN '{c}'" for n, c in PRODUCT_KEYWORDS)
    return f"CASE {arms} ELSE {title(strip(x))} END"


def no_nan(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


def parsed_date(x: str) -> str:
    t = strip(x)
    serial = f"TRY_CAST(regexp_extract({t}, '^([0-9]+)(\\.0+)?$', 1) AS BIGINT)"
    return (
        f"CASE WHEN regexp_matches({t}, '^([0-9]+)(\\.0+)?$') AND {serial} BETWEEN 1 AND 2958465 "
        f"THEN DATE '1899-12-30' + CAST({serial} AS INTEGER) "
        f"WHEN regexp_matches({t}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$') "
        f"THEN CAST(try_strptime({t}, '%m-%d-%Y') AS DATE) "
        f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"
    )


def money_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(18,2))) AS DOUBLE)"


_FEED_SELECT = """
  SELECT '{name}' AS data_source, drop_file, row_num, loaded_at,
         CAST(transaction_id AS VARCHAR) AS transaction_id, CAST(customer_id AS VARCHAR) AS customer_id,
         customer_name, CAST(product_id AS VARCHAR) AS product_id, product_name, category,
         purchase_location, city, transaction_date, CAST(quantity AS DOUBLE) AS quantity,
         CAST(price AS DOUBLE) AS price, CAST(discount AS DOUBLE) AS discount,
         payment_method, payment_status, email, phone
  FROM {name}"""

BUSINESS = (
    "transaction_id, customer_id, customer_name, product_id, product_name, category, purchase_location, "
    "city, transaction_date, quantity, price, discount, payment_method, payment_status, email, phone"
)

# CTEs shared by the statements below: raw rows of both feeds, the three cleaning
# steps, the cleaned product sheet, its lookup and the final fact.
FACT_CTES = f"""
raw AS ({_FEED_SELECT.format(name="retail_data1")}
  UNION ALL {_FEED_SELECT.format(name="retail_data2")}),
dedup AS (
  SELECT data_source, {BUSINESS}, min({{'f': drop_file, 'r': row_num}}).f AS first_drop_file,
         min({{'f': drop_file, 'r': row_num}}).r AS first_row_num, count(*) AS copies
  FROM raw GROUP BY ALL),
status AS (SELECT * REPLACE (lower({strip("payment_status")}) AS payment_status) FROM dedup),
successes AS (
  SELECT DISTINCT data_source, transaction_id FROM status
  WHERE payment_status = 'successful' AND transaction_id IS NOT NULL),
flagged AS (
  SELECT s.*, coalesce(s.payment_status = 'failed' AND x.transaction_id IS NOT NULL, false) AS conflict_removed
  FROM status s LEFT JOIN successes x
    ON s.data_source = x.data_source AND s.transaction_id = x.transaction_id),
cleaned AS (
  SELECT * FROM flagged
  WHERE NOT conflict_removed AND coalesce(quantity > 0 AND NOT isnan(quantity), false)),
p_ranked AS (
  SELECT product_id, product_name, category, {no_nan("price")} AS price, source_file, row_num,
         row_number() OVER (PARTITION BY product_id, product_name, category, {no_nan("price")}
                            ORDER BY source_file, row_num) AS rn
  FROM product_details),
p_dedup AS (SELECT * EXCLUDE (rn) FROM p_ranked WHERE rn = 1),
p_clean AS (
  SELECT product_id,
         coalesce({title(strip("product_name"))}, 'Unknown') AS product_name,
         coalesce({title(strip("category"))}, 'Unknown') AS category,
         abs(coalesce(price, (SELECT median(price) FROM p_dedup))) AS price,
         source_file, row_num
  FROM p_dedup),
lookup AS (
  SELECT CAST(product_id AS VARCHAR) AS pid, category AS category_standard, price AS standard_price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY source_file, row_num) AS rn
        FROM p_clean WHERE product_id IS NOT NULL) WHERE rn = 1),
fact_rows AS (
  SELECT c.*, {strip("c.product_id")} AS pid_text, {parsed_date("c.transaction_date")} AS d,
         l.category_standard, l.standard_price,
         CASE WHEN {no_nan("c.price")} IS NULL OR c.price = 0 THEN l.standard_price ELSE c.price END AS price_fixed
  FROM cleaned c LEFT JOIN lookup l ON {strip("c.product_id")} = l.pid),
fact_lineage AS (
  SELECT transaction_id, customer_id, customer_name, pid_text AS product_id,
         {product("product_name")} AS product_name, {category("category")} AS category,
         lower({strip("purchase_location")}) AS purchase_location, city, transaction_date, quantity,
         price_fixed AS price, discount, {title(strip("payment_method"))} AS payment_method, payment_status,
         d AS transaction_date_parsed, CAST(year(d) AS INTEGER) AS transaction_year,
         CAST(month(d) AS INTEGER) AS transaction_month, monthname(d) AS transaction_month_name,
         'Q' || CAST(quarter(d) AS VARCHAR) AS transaction_quarter,
         sha256(coalesce(lower({strip("email")}), '<null>')) AS email_masked,
         CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) > 4
              THEN 'XXXXXX' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 4) ELSE 'XXXXXX' END AS phone_masked,
         data_source, category_standard, standard_price,
         round_even(coalesce({no_nan("price_fixed")}, 0) * coalesce({no_nan("quantity")}, 0)
                    * (1 - coalesce({no_nan("discount")}, 0)) * 100, 0) / 100 AS revenue,
         first_drop_file, first_row_num
  FROM fact_rows),
fact AS (SELECT * EXCLUDE (first_drop_file, first_row_num) FROM fact_lineage)
"""


def with_fact(select: str) -> str:
    """A statement over the final fact and its helper CTEs."""
    return f"WITH {FACT_CTES}\n{select}"


FINAL_FACT_SQL = with_fact("SELECT * FROM fact")


def inr(x: str) -> str:
    """Indian digit grouping of an amount, sign first (``-Rs.1,23,45,678.90``)."""
    plain = f"printf('%.2f', round_even(abs({x}) * 100, 0) / 100)"
    whole = f"split_part({plain}, '.', 1)"
    cents = f"split_part({plain}, '.', 2)"
    head = f"left({whole}, length({whole}) - 3)"
    grouped_head = f"reverse(array_to_string(regexp_extract_all(reverse({head}), '..?'), ','))"
    grouped = f"CASE WHEN length({whole}) <= 3 THEN {whole} ELSE {grouped_head} || ',' || right({whole}, 3) END"
    return f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END || 'Rs.' || {grouped} || '.' || {cents})"


def commas(x: str) -> str:
    return f"format('{{:,}}', CAST({x} AS BIGINT))"


def _by(key: str, alias: str, where: str = "") -> str:
    return with_fact(
        f"SELECT {key} AS {alias}, {money_sum('revenue')} AS Revenue FROM fact {where} GROUP BY 1"
    )


TOTAL_REVENUE_SQL = with_fact(f"SELECT coalesce({money_sum('revenue')}, 0) AS Revenue FROM fact")
REVENUE_BY_CATEGORY_SQL = _by("category", "Category")
REVENUE_BY_CITY_SQL = _by("city", "City", "WHERE city IS NOT NULL")
REVENUE_BY_PRODUCT_SQL = _by("product_name", "Product")
REVENUE_BY_PAYMENT_METHOD_SQL = _by("payment_method", "Payment_Method")
REVENUE_BY_CHANNEL_SQL = _by("purchase_location", "Channel")
REVENUE_BY_STANDARD_CATEGORY_SQL = _by("category_standard", "Category")

REVENUE_BY_MONTH_SQL = with_fact(
    f"""SELECT transaction_year, transaction_month, any_value(transaction_month_name) AS transaction_month_name,
       {money_sum('revenue')} AS Revenue
FROM fact WHERE transaction_date_parsed IS NOT NULL GROUP BY 1, 2"""
)

def _half_even_ratio(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half to even, for exact integer operands."""
    q, r = f"(abs({num}) // ({den}))", f"(abs({num}) % ({den}))"
    up = f"CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return f"(sign({num}) * ({q} + {up}))"


# The mean discount is exact (sum of decimals over a count); its percentage is
# rounded half to even from that exact ratio.
AVG_DISCOUNT_BY_CATEGORY_SQL = with_fact(
    f"""SELECT Category, CAST(s AS DOUBLE) / n AS Avg_Discount,
  CASE WHEN n > 0 THEN CAST({_half_even_ratio("CAST(s * 1000000000000 AS HUGEINT)", "n * 100000000")} AS DOUBLE) / 100
  END AS Avg_Discount_Pct
FROM (SELECT category AS Category, sum(CAST({no_nan('discount')} AS DECIMAL(20,10))) AS s,
             count({no_nan('discount')}) AS n FROM fact GROUP BY 1)"""
)

ORDERS_BY_CITY_SQL = with_fact(
    "SELECT city AS City, count(transaction_id) AS Total_Orders FROM fact WHERE city IS NOT NULL GROUP BY 1"
)

KPI_COVER_SQL = with_fact(
    f"""SELECT * FROM (WITH t AS (SELECT coalesce({money_sum('revenue')}, 0) AS r, count(*) AS n,
    count(DISTINCT product_name) AS p, count(DISTINCT city) AS c FROM fact)
  SELECT 'Total Revenue' AS KPI, {inr('r')} AS Value FROM t UNION ALL
  SELECT 'Total Transactions', {commas('n')} FROM t UNION ALL
  SELECT 'Total Products', CAST(p AS VARCHAR) FROM t UNION ALL
  SELECT 'Total Cities', CAST(c AS VARCHAR) FROM t)"""
)


def _top_products(n: int) -> str:
    return with_fact(
        f"""SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, Product ASC NULLS LAST) AS INTEGER) AS rank,
       Product, Revenue
FROM (SELECT product_name AS Product, {money_sum('revenue')} AS Revenue FROM fact GROUP BY 1)
ORDER BY Revenue DESC, Product ASC NULLS LAST LIMIT {n}"""
    )


TOP_PRODUCTS_SQL = _top_products(5)
TOP10_PRODUCTS_SQL = _top_products(10)

TOP_CITY_BY_ORDERS_SQL = with_fact(
    """SELECT city AS City, count(transaction_id) AS Total_Orders FROM fact WHERE city IS NOT NULL
GROUP BY 1 ORDER BY Total_Orders DESC, City LIMIT 1"""
)

PEAK_REVENUE_MONTH_SQL = with_fact(
    f"""SELECT transaction_year, any_value(transaction_month_name) AS transaction_month_name,
       {money_sum('revenue')} AS Revenue
FROM fact WHERE transaction_date_parsed IS NOT NULL GROUP BY transaction_year, transaction_month
ORDER BY Revenue DESC, transaction_year, transaction_month LIMIT 1"""
)


def _top_of(dim: str) -> str:
    return f"""SELECT '{dim}' AS dimension, coalesce(max(v), 'N/A') AS top_value, max(r) AS Revenue FROM (
  SELECT {dim} AS v, {money_sum('revenue')} AS r FROM fact WHERE {dim} IS NOT NULL GROUP BY 1
  ORDER BY r DESC, v LIMIT 1)"""


TOP_BY_REVENUE_PER_DIMENSION_SQL = with_fact(
    " UNION ALL ".join(_top_of(d) for d in ("category_standard", "city", "product_name"))
)

FACT_TRANSACTIONS_SQL = with_fact(
    """SELECT transaction_id, customer_id, customer_name, product_id, product_name, category AS category_txn,
       category_standard AS Category, purchase_location AS Channel, city, transaction_date_parsed AS Date,
       transaction_year, transaction_month, transaction_month_name, transaction_quarter, quantity, price,
       standard_price, discount, payment_method, data_source, revenue
FROM fact ORDER BY Date NULLS LAST"""
)

DIM_PRODUCT_SQL = with_fact(
    "SELECT DISTINCT product_id, product_name, category, price AS Standard_Price FROM p_clean"
)

DIM_DATE_SQL = with_fact(
    """SELECT CAST(d AS DATE) AS Date, CAST(year(d) AS INTEGER) AS Year, CAST(month(d) AS INTEGER) AS Month,
       monthname(d) AS Month_Name, 'Q' || CAST(quarter(d) AS VARCHAR) AS Quarter,
       CAST(weekofyear(d) AS INTEGER) AS Week_of_Year, CAST(isodow(d) AS INTEGER) AS Day_of_Week,
       dayname(d) AS Day_Name, isodow(d) >= 6 AS Is_Weekend
FROM (SELECT unnest(generate_series(min(transaction_date_parsed), max(transaction_date_parsed), INTERVAL 1 DAY)) AS d
      FROM fact HAVING min(transaction_date_parsed) IS NOT NULL)"""
)

DIM_CITY_SQL = with_fact(
    """SELECT CAST(row_number() OVER (ORDER BY City) AS INTEGER) AS City_ID, City
FROM (SELECT DISTINCT city AS City FROM fact WHERE city IS NOT NULL)"""
)


def _top_value(dim: str) -> str:
    return f"""(SELECT v FROM (SELECT {dim} AS v, {money_sum('revenue')} AS r FROM fact WHERE {dim} IS NOT NULL
  GROUP BY 1 ORDER BY r DESC, v LIMIT 1))"""


KPI_SUMMARY_SQL = with_fact(
    f"""SELECT * FROM (WITH t AS (SELECT coalesce({money_sum('revenue')}, 0) AS r, count(*) AS n,
    count(DISTINCT customer_id) AS c FROM fact)
  SELECT 'Total Revenue' AS KPI_Name, {inr('r')} AS KPI_Value FROM t UNION ALL
  SELECT 'Total Transactions', {commas('n')} FROM t UNION ALL
  SELECT 'Total Unique Customers', {commas('c')} FROM t UNION ALL
  SELECT 'Avg Revenue per Transaction', {inr('CASE WHEN n > 0 THEN r / n ELSE 0 END')} FROM t UNION ALL
  SELECT 'Top Category by Revenue', coalesce({_top_value('category_standard')}, 'N/A') UNION ALL
  SELECT 'Top City by Revenue', coalesce({_top_value('city')}, 'N/A') UNION ALL
  SELECT 'Top Product by Revenue', coalesce({_top_value('product_name')}, 'N/A'))"""
)

STAR_JOINED_FACT_SQL = with_fact(
    f"""SELECT f.transaction_id, f.product_id, f.city, f.transaction_date_parsed AS Date, f.revenue,
       l.category_standard AS product_category, c.City_ID,
       CAST(weekofyear(f.transaction_date_parsed) AS INTEGER) AS Week_of_Year,
       dayname(f.transaction_date_parsed) AS Day_Name, isodow(f.transaction_date_parsed) >= 6 AS Is_Weekend
FROM fact f LEFT JOIN lookup l ON f.product_id = l.pid
LEFT JOIN (SELECT CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS City_ID, city
           FROM (SELECT DISTINCT city FROM fact WHERE city IS NOT NULL)) c ON f.city = c.city"""
)

_RAW_METRICS = f"""
  SELECT data_source, count(*) AS m0,
    count(*) - (SELECT count(*) FROM dedup x WHERE x.data_source = r.data_source) AS m1,
    count(*) FILTER (WHERE lower(payment_status) = 'failed') AS m2,
    count(*) FILTER (WHERE NOT coalesce(quantity > 0 AND NOT isnan(quantity), false)) AS m3,
    count(*) FILTER (WHERE price IS NULL OR isnan(price) OR price = 0) AS m4,
    count(*) FILTER (WHERE transaction_date IS NULL) AS m5,
    count(DISTINCT transaction_id) AS m6, count(DISTINCT customer_id) AS m7, count(DISTINCT product_id) AS m8
  FROM raw r GROUP BY data_source
  UNION ALL
  SELECT 'final', count(*), NULL, NULL, NULL, NULL, count(*) FILTER (WHERE transaction_date_parsed IS NULL),
    count(DISTINCT transaction_id), count(DISTINCT customer_id), count(DISTINCT product_id) FROM fact"""

DQ_RAW_VS_CLEAN_SQL = with_fact(
    f""", metrics AS ({_RAW_METRICS})
SELECT Metric,
  CAST(max(v) FILTER (WHERE data_source = 'retail_data1') AS BIGINT) AS Retail_Data1_Raw,
  CAST(max(v) FILTER (WHERE data_source = 'retail_data2') AS BIGINT) AS Retail_Data2_Raw,
  CAST(max(v) FILTER (WHERE data_source = 'final') AS BIGINT) AS Final_Combined
FROM metrics UNPIVOT INCLUDE NULLS (v FOR k IN (m0, m1, m2, m3, m4, m5, m6, m7, m8)) u
JOIN (VALUES ('m0', 'Total Rows'), ('m1', 'Exact Duplicate Rows Removed'),
             ('m2', 'Failed Payment Rows Removed'), ('m3', 'Invalid Quantity Rows Removed'),
             ('m4', 'Missing Prices Imputed'), ('m5', 'Rows with Null Dates'),
             ('m6', 'Unique Transaction IDs'), ('m7', 'Unique Customers'), ('m8', 'Unique Products')) n(k, Metric)
  USING (k)
GROUP BY Metric"""
)

DQ_CATEGORY_STANDARDIZATION_SQL = with_fact(
    f"""SELECT Raw_Category, {category('Raw_Category')} AS Standardized_Category
FROM (SELECT DISTINCT category AS Raw_Category FROM raw WHERE category IS NOT NULL)"""
)

_NUMERIC_TEXT = f"regexp_matches({strip('transaction_date')}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')"

DQ_DATE_PARSE_SUMMARY_SQL = with_fact(
    f"""SELECT 'Dates parsed from Excel serial format' AS Metric,
       CAST(count(*) FILTER (WHERE {_NUMERIC_TEXT}) AS VARCHAR) AS Value FROM raw WHERE transaction_date IS NOT NULL
UNION ALL SELECT 'Dates parsed from MM-DD-YYYY string format',
       CAST(count(*) FILTER (WHERE NOT {_NUMERIC_TEXT}) AS VARCHAR) FROM raw WHERE transaction_date IS NOT NULL
UNION ALL SELECT 'Failed date parses (NaT)', CAST(count(*) FILTER (WHERE transaction_date_parsed IS NULL) AS VARCHAR)
  FROM fact
UNION ALL SELECT 'Date range (min to max)',
  coalesce(CAST(min(transaction_date_parsed) AS VARCHAR), 'N/A') || ' to ' ||
  coalesce(CAST(max(transaction_date_parsed) AS VARCHAR), 'N/A') FROM fact"""
)

_FACT_NULLABLE_DOUBLES = ("quantity", "price", "discount", "standard_price", "revenue")
_FACT_COLUMN_NAMES = [
    "transaction_id", "customer_id", "customer_name", "product_id", "product_name", "category",
    "purchase_location", "city", "transaction_date", "quantity", "price", "discount", "payment_method",
    "payment_status", "transaction_date_parsed", "transaction_year", "transaction_month",
    "transaction_month_name", "transaction_quarter", "email_masked", "phone_masked", "data_source",
    "category_standard", "standard_price", "revenue",
]


def _null_test(c: str) -> str:
    return f"{c} IS NULL OR isnan({c})" if c in _FACT_NULLABLE_DOUBLES else f"{c} IS NULL"


DQ_NULL_ANALYSIS_SQL = with_fact(
    " UNION ALL ".join(
        f"""SELECT '{c}' AS Column_Name, count(*) FILTER (WHERE {_null_test(c)}) AS Null_Count,
  CASE WHEN count(*) > 0 THEN round_even(count(*) FILTER (WHERE {_null_test(c)}) / count(*) * 100 * 100, 0) / 100
  END AS Null_Percentage FROM fact"""
        for c in _FACT_COLUMN_NAMES
    )
)

DQ_CLEANING_AUDIT_SQL = with_fact(
    """SELECT source, stage, CAST(rows_before AS BIGINT) AS rows_before, CAST(removed AS BIGINT) AS removed,
       CAST(rows_before - removed AS BIGINT) AS rows_after FROM (
  SELECT data_source AS source, sum(copies) AS raw, count(*) AS groups,
         count(*) FILTER (WHERE conflict_removed) AS conflicts,
         count(*) FILTER (WHERE NOT conflict_removed AND NOT coalesce(quantity > 0 AND NOT isnan(quantity), false)) AS qty
  FROM flagged GROUP BY 1) s,
LATERAL (VALUES ('drop_exact_duplicates', raw, raw - groups),
                ('resolve_payment_conflicts', groups, conflicts),
                ('drop_invalid_quantity', groups - conflicts, qty),
                ('total', raw, raw - (groups - conflicts - qty))) v(stage, rows_before, removed)"""
)


def _date_rule(x: str) -> str:
    t = strip(x)
    serial = f"TRY_CAST(regexp_extract({t}, '^([0-9]+)(\\.0+)?$', 1) AS BIGINT)"
    return (
        f"CASE WHEN regexp_matches({t}, '^([0-9]+)(\\.0+)?$') AND {serial} BETWEEN 1 AND 2958465 THEN 'serial' "
        f"WHEN {parsed_date(x)} IS NOT NULL THEN 'string' ELSE 'failed' END"
    )


DQ_DATE_PROVENANCE_SQL = with_fact(
    f"""SELECT data_source AS source,
  count(*) FILTER (WHERE r = 'serial') AS serial, count(*) FILTER (WHERE r = 'string') AS string,
  count(*) FILTER (WHERE r = 'failed') AS failed, min(d) AS min_date, max(d) AS max_date
FROM (SELECT data_source, {_date_rule('transaction_date')} AS r, {parsed_date('transaction_date')} AS d FROM cleaned)
GROUP BY 1"""
)

DQ_REPAIR_AUDIT_SQL = with_fact(
    f"""SELECT scope, metric, CAST(count AS BIGINT) AS count FROM (
  SELECT s.data_source AS scope,
    count(*) FILTER (WHERE c.price IS NULL OR isnan(c.price) OR c.price = 0) AS prices_to_impute,
    count(*) FILTER (WHERE (c.price IS NULL OR isnan(c.price) OR c.price = 0) AND l.pid IS NOT NULL
                       AND l.standard_price IS NOT NULL) AS prices_imputed,
    count(*) FILTER (WHERE CASE WHEN {no_nan('c.price')} IS NULL OR c.price = 0 THEN l.standard_price
                                ELSE c.price END IS NULL) AS prices_still_null,
    count(*) FILTER (WHERE c.data_source IS NOT NULL AND l.pid IS NULL) AS rows_without_product
  FROM (VALUES ('retail_data1'), ('retail_data2')) s(data_source)
  LEFT JOIN cleaned c ON c.data_source = s.data_source
  LEFT JOIN lookup l ON {strip('c.product_id')} = l.pid
  GROUP BY 1)
UNPIVOT (count FOR metric IN (prices_to_impute, prices_imputed, prices_still_null, rows_without_product))
UNION ALL
SELECT 'product_details', metric, CAST(count AS BIGINT) FROM (
  SELECT count(*) FILTER (WHERE price IS NULL) AS prices_filled,
         count(*) FILTER (WHERE price < 0) AS prices_made_positive,
         count(*) FILTER (WHERE product_name IS NULL) AS names_filled,
         count(*) FILTER (WHERE category IS NULL) AS categories_filled
  FROM p_dedup)
UNPIVOT (count FOR metric IN (prices_filled, prices_made_positive, names_filled, categories_filled))"""
)

_CUSTOMERS = "count(DISTINCT customer_id) + CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END"

OVERVIEW_CARDS_SQL = with_fact(
    f"""SELECT r AS Total_Revenue, o AS Total_Orders, CASE WHEN o > 0 THEN r / o END AS Avg_Order_Value,
       CAST(cu AS BIGINT) AS Total_Customers, dt AS Distinct_Transactions, ps AS Products_Sold
FROM (SELECT coalesce({money_sum('revenue')}, 0) AS r, count(transaction_id) AS o, {_CUSTOMERS} AS cu,
             count(DISTINCT transaction_id) AS dt, count(DISTINCT product_id) AS ps FROM fact)"""
)

REVENUE_DATE_ROLLUP_SQL = with_fact(
    f"""SELECT CASE GROUPING(transaction_year, transaction_quarter, transaction_month)
         WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       transaction_year AS Year, transaction_quarter AS Quarter, transaction_month AS Month,
       {money_sum('revenue')} AS Revenue
FROM fact GROUP BY ROLLUP (transaction_year, transaction_quarter, transaction_month)"""
)

REVENUE_BY_MONTH_NAME_SQL = with_fact(
    f"""SELECT transaction_month AS Month, any_value(transaction_month_name) AS Month_Name,
       {money_sum('revenue')} AS Revenue FROM fact GROUP BY 1"""
)

PRODUCT_PERFORMANCE_SQL = with_fact(
    f"""SELECT product_name, {money_sum('revenue')} AS Revenue, count(transaction_id) AS Orders,
       avg({no_nan('discount')}) AS Avg_Discount FROM fact GROUP BY 1"""
)

CITY_SUMMARY_SQL = with_fact(
    f"""SELECT city, {money_sum('revenue')} AS Revenue, count(transaction_id) AS Orders,
  (SELECT p FROM (SELECT product_name AS p, {money_sum('revenue')} AS r FROM fact g
                  WHERE g.city IS NOT DISTINCT FROM f.city AND g.product_name IS NOT NULL
                  GROUP BY 1 ORDER BY r DESC, p LIMIT 1)) AS Top_Product
FROM fact f GROUP BY city"""
)

CATEGORY_MONTH_TREND_SQL = with_fact(
    f"""SELECT transaction_month AS Month, any_value(transaction_month_name) AS Month_Name,
       category_standard AS Category, {money_sum('revenue')} AS Revenue FROM fact GROUP BY 1, 3"""
)

FILTERED_REVENUE_BY_CITY_SQL = with_fact(
    f"""SELECT city, {money_sum('revenue')} AS Revenue, count(transaction_id) AS Orders FROM fact
WHERE transaction_year IN (2025) AND purchase_location IN ('online')
  AND category_standard IN ('Electronics', 'Furniture')
GROUP BY 1"""
)

DASHBOARD_MEASURES_BY_MONTH_SQL = with_fact(
    f"""SELECT Year, Month, r AS Total_Revenue, o AS Total_Orders, CASE WHEN o > 0 THEN r / o END AS Avg_Order_Value,
       CAST(cu AS BIGINT) AS Total_Customers
FROM (SELECT transaction_year AS Year, transaction_month AS Month, {money_sum('revenue')} AS r,
             count(transaction_id) AS o, {_CUSTOMERS} AS cu FROM fact GROUP BY 1, 2)"""
)

CHANNEL_REVENUE_SPLIT_SQL = with_fact(
    f"""SELECT Year, Month, online AS Revenue_Online, offline AS Revenue_Offline,
  CASE WHEN online IS NULL THEN NULL WHEN total = 0 THEN 0 ELSE 100 * online / total END AS Online_Revenue_Pct
FROM (SELECT transaction_year AS Year, transaction_month AS Month,
             {money_sum("CASE WHEN purchase_location = 'online' THEN revenue END")} AS online,
             {money_sum("CASE WHEN purchase_location = 'offline' THEN revenue END")} AS offline,
             coalesce({money_sum('revenue')}, 0) AS total
      FROM fact GROUP BY 1, 2)"""
)

_SPINE = """spine AS (
  SELECT i, CAST(floor(i / 12) AS INTEGER) AS Year, CAST(i % 12 + 1 AS INTEGER) AS Month
  FROM (SELECT unnest(range(min(year(transaction_date_parsed) * 12 + month(transaction_date_parsed) - 1),
                            max(year(transaction_date_parsed) * 12 + month(transaction_date_parsed) - 1) + 1)) AS i
        FROM fact HAVING count(transaction_date_parsed) > 0)),
monthly AS (
  SELECT transaction_year * 12 + transaction_month - 1 AS i, sum(CAST(revenue AS DECIMAL(18,2))) AS r
  FROM fact WHERE transaction_date_parsed IS NOT NULL GROUP BY 1)"""

MOM_REVENUE_GROWTH_SQL = with_fact(
    f""", {_SPINE}
SELECT s.Year, s.Month, CAST(m.r AS DOUBLE) AS Revenue,
  CASE WHEN p.r IS NULL OR p.r = 0 THEN 0
       ELSE (coalesce(CAST(m.r AS DOUBLE), 0) - CAST(p.r AS DOUBLE)) / CAST(p.r AS DOUBLE) * 100 END AS Growth_Pct
FROM spine s LEFT JOIN monthly m ON m.i = s.i LEFT JOIN monthly p ON p.i = s.i - 1"""
)

YTD_REVENUE_SQL = with_fact(
    f""", {_SPINE}
SELECT s.Year, s.Month,
  CAST(coalesce(sum(m.r) OVER (PARTITION BY s.Year ORDER BY s.Month ROWS UNBOUNDED PRECEDING), 0) AS DOUBLE)
    AS YTD_Revenue
FROM spine s LEFT JOIN monthly m ON m.i = s.i"""
)

TOP_CITY_BY_YEAR_SQL = with_fact(
    """SELECT Year, City, CAST(r AS DOUBLE) AS Revenue FROM (
  SELECT transaction_year AS Year, city AS City, sum(CAST(revenue AS DECIMAL(18,2))) AS r,
         max(sum(CAST(revenue AS DECIMAL(18,2)))) OVER (PARTITION BY transaction_year) AS best
  FROM fact WHERE transaction_date_parsed IS NOT NULL GROUP BY 1, 2) WHERE r = best"""
)

CROSS_FEED_PAYMENT_CONFLICTS_SQL = with_fact(
    """SELECT transaction_id,
  count(*) FILTER (WHERE data_source = 'retail_data1') AS rows_retail_data1,
  count(*) FILTER (WHERE data_source = 'retail_data2') AS rows_retail_data2,
  count(*) FILTER (WHERE payment_status = 'failed') AS failed_rows
FROM cleaned WHERE transaction_id IS NOT NULL GROUP BY 1
HAVING (bool_or(data_source = 'retail_data1' AND payment_status = 'failed')
        AND bool_or(data_source = 'retail_data2' AND payment_status = 'successful'))
    OR (bool_or(data_source = 'retail_data2' AND payment_status = 'failed')
        AND bool_or(data_source = 'retail_data1' AND payment_status = 'successful'))"""
)

REPEATED_TRANSACTION_IDS_SQL = with_fact(
    f"""SELECT transaction_id, count(*) AS rows, CAST(count(DISTINCT data_source) AS INTEGER) AS feeds,
       CAST(count(DISTINCT payment_status) AS INTEGER) AS statuses, {money_sum('revenue')} AS revenue
FROM fact WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""
)

UNMAPPED_CATEGORY_VALUES_SQL = with_fact(
    f"""SELECT category AS raw_category, lower({strip('category')}) AS normalized, count(*) AS rows
FROM raw WHERE category IS NOT NULL
  AND lower({strip('category')}) NOT IN ({", ".join(f"'{a}'" for a in CATEGORY_ALIASES)})
GROUP BY 1"""
)

PRODUCT_NAME_STANDARDIZATION_SQL = with_fact(
    f"""SELECT product_name AS raw_product_name, {product('product_name')} AS standardized_product_name,
       count(*) AS rows FROM raw WHERE product_name IS NOT NULL GROUP BY 1"""
)

LATE_ARRIVAL_REPORT_SQL = with_fact(
    f"""SELECT data_source, load_date, count(*) AS rows, count(late) AS dated_rows,
       count(*) FILTER (WHERE late > 7) AS late_rows, CAST(max(late) AS INTEGER) AS max_lateness_days
FROM (SELECT data_source, CAST(loaded_at AS DATE) AS load_date,
             CAST(loaded_at AS DATE) - {parsed_date('transaction_date')} AS late FROM raw)
GROUP BY 1, 2"""
)

DROP_FILE_RECONCILIATION_SQL = with_fact(
    f"""SELECT r.data_source, r.drop_file, r.rows_in,
  r.rows_in - coalesce(g.reps, 0) AS duplicates_removed, coalesce(g.failed, 0) AS failed_removed,
  coalesce(g.qty, 0) AS invalid_quantity_removed,
  coalesce(g.reps, 0) - coalesce(g.failed, 0) - coalesce(g.qty, 0) AS rows_kept,
  coalesce(v.revenue, 0) AS revenue
FROM (SELECT data_source, drop_file, count(*) AS rows_in FROM raw GROUP BY 1, 2) r
LEFT JOIN (SELECT data_source, first_drop_file AS drop_file, count(*) AS reps,
                  count(*) FILTER (WHERE conflict_removed) AS failed,
                  count(*) FILTER (WHERE NOT conflict_removed
                                   AND NOT coalesce(quantity > 0 AND NOT isnan(quantity), false)) AS qty
           FROM flagged GROUP BY 1, 2) g USING (data_source, drop_file)
LEFT JOIN (SELECT data_source, first_drop_file AS drop_file, {money_sum('revenue')} AS revenue
           FROM fact_lineage GROUP BY 1, 2) v USING (data_source, drop_file)"""
)

VALIDATE_FEED_ROWS_SQL = with_fact(
    f"""SELECT data_source, drop_file, row_num, rule FROM (
  SELECT r.data_source, r.drop_file, r.row_num,
    [CASE WHEN coalesce({strip('r.transaction_id')} = '', true) THEN 'missing_transaction_id' END,
     CASE WHEN NOT coalesce(r.quantity > 0 AND NOT isnan(r.quantity), false) THEN 'invalid_quantity' END,
     CASE WHEN coalesce(r.price = 0 OR isnan(r.price), true) THEN 'missing_price' END,
     CASE WHEN coalesce(r.price < 0, false) THEN 'negative_price' END,
     CASE WHEN coalesce(r.discount < 0 OR r.discount > 1, false) THEN 'discount_out_of_range' END,
     CASE WHEN {parsed_date('r.transaction_date')} IS NULL THEN 'unparsed_date' END,
     CASE WHEN l.pid IS NULL THEN 'unknown_product' END,
     CASE WHEN coalesce(lower({strip('r.payment_status')}) NOT IN ('successful', 'failed'), true)
          THEN 'unknown_status' END] AS rules
  FROM raw r LEFT JOIN lookup l ON {strip('r.product_id')} = l.pid), unnest(rules) AS t(rule)
WHERE rule IS NOT NULL"""
)

# Queries over the cleaning steps and single expressions.
DROP_EXACT_DUPLICATES_SQL = with_fact(
    f"SELECT data_source, first_drop_file, first_row_num, {BUSINESS}, copies FROM dedup"
)

RESOLVE_PAYMENT_CONFLICTS_SQL = with_fact(
    """SELECT data_source, first_drop_file AS drop_file, first_row_num AS row_num, transaction_id, payment_status
FROM flagged WHERE NOT conflict_removed"""
)

DROP_INVALID_QUANTITY_SQL = with_fact(
    "SELECT data_source, drop_file, row_num, quantity FROM raw WHERE coalesce(quantity > 0 AND NOT isnan(quantity), false)"
)

CLEAN_TRANSACTIONS_SQL = with_fact(f"SELECT {BUSINESS}, data_source FROM cleaned")

FIRST_PRODUCT_PER_ID_SQL = """SELECT product_id, product_name, category, price, source_file, row_num FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY source_file, row_num) AS rn
  FROM product_details WHERE product_id IS NOT NULL) WHERE rn = 1"""

CLEAN_PRODUCT_TABLE_SQL = with_fact("SELECT * FROM p_clean")

UNION_FEEDS_SQL = with_fact(
    f"""SELECT data_source, drop_file, row_num, transaction_id, customer_id, customer_name, product_id, product_name,
       category, purchase_location, city, transaction_date, {no_nan('quantity')} AS quantity, price, discount,
       payment_method, payment_status, email, phone, loaded_at FROM raw"""
)

PARSE_TRANSACTION_DATES_SQL = with_fact(
    f"""SELECT data_source, drop_file, row_num, transaction_date, d AS transaction_date_parsed,
       CAST(year(d) AS INTEGER) AS transaction_year, CAST(month(d) AS INTEGER) AS transaction_month,
       monthname(d) AS transaction_month_name, 'Q' || CAST(quarter(d) AS VARCHAR) AS transaction_quarter
FROM (SELECT *, {parsed_date('transaction_date')} AS d FROM raw)"""
)

MASK_CUSTOMER_CONTACTS_SQL = with_fact(
    f"""SELECT data_source, drop_file, row_num, sha256(coalesce(lower({strip('email')}), '<null>')) AS email_masked,
       CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) > 4
            THEN 'XXXXXX' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 4) ELSE 'XXXXXX' END AS phone_masked
FROM raw"""
)

IMPUTE_TRANSACTION_PRICE_SQL = with_fact(
    f"""SELECT r.data_source, r.drop_file, r.row_num, {strip('r.product_id')} AS product_id, r.price,
       CASE WHEN {no_nan('r.price')} IS NULL OR r.price = 0 THEN l.standard_price ELSE r.price END AS imputed_price
FROM raw r LEFT JOIN lookup l ON {strip('r.product_id')} = l.pid"""
)

STANDARDIZE_TRANSACTIONS_SQL = with_fact(
    f"""SELECT transaction_id, customer_id, customer_name, product_id, {product('product_name')} AS product_name,
       {category('category')} AS category, lower({strip('purchase_location')}) AS purchase_location, city,
       transaction_date, quantity, price, discount, {title(strip('payment_method'))} AS payment_method,
       payment_status, email, phone, data_source FROM cleaned"""
)

PROFILE_FIRST_ROWS_SQL = with_fact(
    f"""SELECT data_source, drop_file, row_num, {BUSINESS} FROM (
  SELECT *, row_number() OVER (PARTITION BY data_source ORDER BY drop_file, row_num) AS rn FROM raw) WHERE rn <= 3"""
)

PROFILE_DISTINCT_VALUES_SQL = with_fact(
    f"""SELECT DISTINCT column_name, value FROM (
  SELECT 'category_raw' AS column_name, category AS value FROM cleaned UNION ALL
  SELECT 'category', {category('category')} FROM cleaned UNION ALL
  SELECT 'product_name', {product('product_name')} FROM cleaned UNION ALL
  SELECT 'purchase_location', lower({strip('purchase_location')}) FROM cleaned UNION ALL
  SELECT 'payment_method', {title(strip('payment_method'))} FROM cleaned UNION ALL
  SELECT 'payment_status', payment_status FROM cleaned) WHERE value IS NOT NULL"""
)

STREAMING_DAILY_REVENUE_SQL = with_fact(
    f"""SELECT data_source, transaction_date_parsed AS Date, {money_sum('revenue')} AS Revenue, count(*) AS Rows
FROM fact WHERE transaction_date_parsed IS NOT NULL GROUP BY 1, 2"""
)

TOP_CITY_BY_REVENUE_SQL = with_fact(
    """SELECT City, CAST(r AS DOUBLE) AS Revenue FROM (
  SELECT city AS City, sum(CAST(revenue AS DECIMAL(18,2))) AS r,
         max(sum(CAST(revenue AS DECIMAL(18,2)))) OVER () AS best
  FROM fact GROUP BY 1) WHERE r = best"""
)

CHANNEL_MEASURES_BY_CATEGORY_SQL = with_fact(
    f"""SELECT Category, CAST(total AS DOUBLE) AS Total_Revenue, o AS Total_Orders,
  CASE WHEN o > 0 THEN CAST(total AS DOUBLE) / o END AS Avg_Order_Value, CAST(cu AS BIGINT) AS Total_Customers,
  CAST(online AS DOUBLE) AS Revenue_Online, CAST(offline AS DOUBLE) AS Revenue_Offline,
  CASE WHEN online IS NULL THEN NULL WHEN total = 0 THEN 0 ELSE CAST(online AS DOUBLE) * 100 / CAST(total AS DOUBLE) END
    AS Online_Revenue_Pct
FROM (SELECT category_standard AS Category, coalesce(sum(CAST(revenue AS DECIMAL(18,2))), 0) AS total,
             count(transaction_id) AS o, {_CUSTOMERS} AS cu,
             sum(CAST(CASE WHEN purchase_location = 'online' THEN revenue END AS DECIMAL(18,2))) AS online,
             sum(CAST(CASE WHEN purchase_location = 'offline' THEN revenue END AS DECIMAL(18,2))) AS offline
      FROM fact GROUP BY 1)"""
)
