"""DuckDB SQL reference implementations of the `sales` queries."""

from tillhouse.queries.common_sql import (
    TOPIC_SILVER,
    COUNT_AND_SALES,
    SILVER,
    sentence_sql,
)

DAILY_SALES = f"""
SELECT date, category, count(*) AS n_rows, sum(quantity)::BIGINT AS units,
       count(DISTINCT user_id) AS buyers, sum(price * quantity) AS total_sales
FROM {SILVER} GROUP BY ALL"""

CUSTOMER_TOTALS = f"""
SELECT user_id, count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
       round(sum(price * quantity), 2) AS total_sales,
       min(date) AS first_date, max(date) AS last_date,
       first(category ORDER BY spent DESC, category) AS top_category
FROM (SELECT *, round(sum(price * quantity) OVER (PARTITION BY user_id, category), 2) AS spent
      FROM {SILVER})
GROUP BY ALL"""

PRODUCT_SENTENCES = f"""
SELECT product_id, {sentence_sql("product", "product_id")} AS text FROM {SILVER} GROUP BY product_id"""

ROLLED_UP_SALES = f"""
SELECT ['category_month', 'category', 'month', 'total'][grouping(category, month) + 1] AS level,
       category, month, count(*) AS n_rows, coalesce(sum(price * quantity), 0) AS total_sales
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM {SILVER})
GROUP BY CUBE (category, month)"""

SALES_TREND = f"""
SELECT category, date, sum(price * quantity) AS day_sales,
       sum(day_sales) OVER (dates RANGE INTERVAL 6 DAYS PRECEDING) AS week_sales,
       sum(day_sales) OVER dates AS running_sales
FROM {SILVER} WHERE date IS NOT NULL GROUP BY category, date
WINDOW dates AS (PARTITION BY category ORDER BY date)"""

BEST_SELLERS = f"""
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, product_id)::INT AS rank,
       product_id, total_sales, units
FROM (SELECT category, product_id, round(sum(price * quantity), 2) AS total_sales,
             sum(quantity)::BIGINT AS units
      FROM {SILVER} GROUP BY ALL)
QUALIFY rank <= 10"""

LATE_ARRIVALS = f"""
SELECT date, {COUNT_AND_SALES}, count(*) FILTER (delay > 0) AS late_rows,
       coalesce(sum(price * quantity) FILTER (delay > 0), 0) AS late_sales,
       greatest(max(delay), 0)::INT AS max_days_late
FROM (SELECT *, broker_time::DATE - date AS delay FROM {TOPIC_SILVER})
WHERE date IS NOT NULL GROUP BY ALL"""

NIGHTLY_GOLD = f"""
WITH seen AS (
    SELECT category, price, quantity, NULL AS arrived_on FROM {SILVER}
    UNION ALL SELECT category, price, quantity, broker_time::DATE FROM {TOPIC_SILVER})
SELECT day, category, sum(price * quantity) AS total_sales,
       count(*) FILTER (arrived_on = day) AS new_rows
FROM (SELECT DISTINCT broker_time::DATE AS day FROM topic_messages)
JOIN seen ON arrived_on IS NULL OR arrived_on <= day
GROUP BY ALL"""

NEXT_WEEK_FORECAST = f"""
WITH history AS (
    SELECT category, date - DATE '2024-01-01' AS day, price * quantity AS revenue
    FROM {SILVER} WHERE date BETWEEN '2024-01-01' AND '2024-03-31'),
days AS (
    SELECT category, day, coalesce(sum(revenue), 0) AS sales
    FROM (SELECT category, unnest(range(91)) AS day FROM (SELECT DISTINCT category FROM history))
    LEFT JOIN history USING (category, day) GROUP BY ALL),
centred AS (
    SELECT *, avg(day) OVER weekday AS mean_day, avg(sales) OVER weekday AS mean_sales
    FROM days WINDOW weekday AS (PARTITION BY category, day % 7))
SELECT category, DATE '2024-01-01' + (day + 7)::INT AS date,
       mean_sales + (day + 7 - mean_day)
           * regr_slope(sales - mean_sales, day - mean_day) OVER (PARTITION BY category) AS forecast
FROM centred QUALIFY day >= 84"""
