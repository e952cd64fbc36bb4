"""DuckDB SQL equivalents of the `layers` queries."""

from tillhouse.queries.common_sql import (
    TOPIC_SILVER,
    CHECKSUM,
    IS_COMPLETE,
    COUNT_AND_SALES,
    COMBINED_SILVER,
    SILVER,
    category_sentences_sql,
    silver_sql,
    embedded,
)

_SILVER_WITH_SOURCE = f"""(
    SELECT *, false AS arrived FROM {SILVER}
    UNION ALL BY NAME SELECT *, true AS arrived FROM {TOPIC_SILVER})"""

COMPLETE_ROWS = f"SELECT * FROM bronze_transactions WHERE {IS_COMPLETE}"

SILVER_ROWS = f"SELECT * FROM {SILVER}"

CATEGORY_SALES = (
    f"SELECT category, sum(price * quantity) AS total_sales FROM {SILVER} GROUP BY ALL"
)

CATEGORY_SENTENCES = f"SELECT * FROM {category_sentences_sql(SILVER)}"

SENTENCE_WEIGHTS = f"""
SELECT * FROM (
    SELECT category, unnest(range(256))::INT AS position, text, unnest(embedding) AS weight
    FROM {embedded(category_sentences_sql(SILVER))})
WHERE weight <> 0"""

REFRESHED_LAYERS = f"""
SELECT category, n_rows AS silver_rows, total_sales, text, {CHECKSUM} AS checksum
FROM (SELECT category, {COUNT_AND_SALES} FROM {COMBINED_SILVER} GROUP BY ALL)
JOIN {embedded(category_sentences_sql(COMBINED_SILVER))} USING (category)"""

OVERWRITTEN_LAYERS = f"""
SELECT date, category, count(*) AS n_rows,
       sum(sum(price * quantity)) OVER (PARTITION BY category) AS category_total
FROM {TOPIC_SILVER} GROUP BY date, category"""

LOADED_DATES = f"""
SELECT date, count(*) AS n_rows, count(*) FILTER (arrived) AS added_rows,
       sum(price * quantity) AS total_sales
FROM {_SILVER_WITH_SOURCE} GROUP BY ALL"""

BACKFILLED_DATES = f"""
SELECT date, {COUNT_AND_SALES} FROM {_SILVER_WITH_SOURCE}
WHERE NOT arrived OR date BETWEEN '2024-03-25' AND '2024-03-31' GROUP BY ALL"""

MERGED_PRODUCT_SALES = f"""
SELECT product_id, {COUNT_AND_SALES},
       CASE WHEN bool_and(arrived) THEN 'inserted' WHEN bool_or(arrived) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM {_SILVER_WITH_SOURCE} GROUP BY ALL"""

LAYERS_BY_ATTEMPT = f"""
SELECT attempt, layer, category, if(layer = 'gold', 1, count(*)) AS n_rows,
       sum(price * quantity) AS total_sales
FROM {_SILVER_WITH_SOURCE}, (VALUES (1), (2), (3)) attempts(attempt),
     (VALUES ('silver', 2), ('gold', 3)) layers(layer, renewed_by)
WHERE NOT arrived OR attempt >= renewed_by GROUP BY attempt, layer, category"""

LAYERS_BY_DATE = f"""
WITH silver AS (
    SELECT * FROM {_SILVER_WITH_SOURCE}
    WHERE NOT arrived OR broker_time < '2024-04-08' OR date BETWEEN '2024-03-25' AND '2024-03-31')
SELECT 'silver' AS layer, date, category, {COUNT_AND_SALES} FROM silver GROUP BY ALL
UNION ALL SELECT 'gold', NULL, category, 1, sum(price * quantity) FROM silver GROUP BY category
UNION ALL SELECT 'streamed', date, category, {COUNT_AND_SALES} FROM {TOPIC_SILVER} GROUP BY ALL"""

_BUYER_ACTIVITY = silver_sql("""(
    SELECT user_id, '' AS product_id, '' AS category, 0.0 AS price, 0 AS quantity, timestamp
    FROM bronze_transactions)""")
_IS_RETAINED = f"""(user_id IS NULL OR user_id NOT IN (
    SELECT user_id FROM {_BUYER_ACTIVITY} GROUP BY ALL HAVING max(date) < '2024-02-01'))"""

LAYERS_AFTER_ERASURE = f"""
WITH bronze AS (SELECT lower(category) AS category, {_IS_RETAINED} AS stays FROM bronze_transactions),
silver AS (SELECT * FROM {SILVER} WHERE {_IS_RETAINED})
SELECT category, erased_rows, bronze_rows, coalesce(n_rows, 0) AS silver_rows, total_sales, text
FROM (SELECT category, count(*) FILTER (NOT stays) AS erased_rows,
             count(*) FILTER (stays) AS bronze_rows FROM bronze GROUP BY ALL)
LEFT JOIN (SELECT category, {COUNT_AND_SALES} FROM silver GROUP BY ALL) USING (category)
LEFT JOIN {category_sentences_sql("silver")} USING (category)"""
