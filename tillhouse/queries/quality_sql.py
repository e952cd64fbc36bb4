"""DuckDB SQL equivalents of the `quality` queries."""

from tillhouse.queries.common_sql import (
    TOPIC_SILVER,
    IS_COMPLETE,
    COUNT_AND_SALES,
    DECODED,
    FIELDS,
    KNOWN_CATEGORIES_SQL,
    JSON_MESSAGES,
    SILVER,
)

QUARANTINED_MESSAGES = rf"""
SELECT partition_id, msg_offset,
       CASE WHEN value IS NULL OR regexp_full_match(try(decode(value)), '\s*') THEN 'empty'
            WHEN doc IS NULL THEN 'corrupt'
            WHEN price IS NULL AND json_type(doc, '$.price') <> 'NULL'
              OR quantity IS NULL AND json_type(doc, '$.quantity') <> 'NULL' THEN 'mistyped'
            ELSE 'incomplete' END AS reason,
       octet_length(value)::INT AS n_bytes
FROM {DECODED} WHERE NOT {IS_COMPLETE}"""

REPAIRED_TRANSACTIONS = rf"""
WITH fields AS (
    SELECT partition_id, msg_offset, replace(lower(entry.key), '_', '') AS name,
           arg_max(entry.value ->> '$', entry.id) AS sent
    FROM (SELECT * FROM {DECODED} WHERE NOT {IS_COMPLETE}) message, json_each(message.doc) entry
    WHERE entry.type <> 'NULL' GROUP BY ALL),
repaired AS (
    SELECT partition_id, msg_offset, sent['userid'] AS user_id, sent['productid'] AS product_id,
           sent['category'] AS category,
           CASE WHEN regexp_full_match(sent['price'], '\s*-?\d+(\.\d+)?([eE][-+]?\d+)?\s*')
                THEN sent['price']::DOUBLE END AS price,
           CASE WHEN regexp_full_match(sent['quantity'], '\s*-?\d+(\.0+)?\s*')
                THEN try_cast(sent['quantity'] AS INT) END AS quantity,
           sent['timestamp'] AS timestamp
    FROM (SELECT partition_id, msg_offset, map(list(name), list(sent)) AS sent
          FROM fields GROUP BY ALL))
SELECT * FROM repaired WHERE {IS_COMPLETE}"""

REJECTED_SALES = f"""
SELECT concat_ws(',',
           if(user_id IS NULL, 'user_id', NULL), if(product_id IS NULL, 'product_id', NULL),
           if(category IS NULL, 'category', NULL), if(price IS NULL OR isnan(price), 'price', NULL),
           if(quantity IS NULL, 'quantity', NULL), if(timestamp IS NULL, 'timestamp', NULL)
       ) AS missing,
       count(*) AS n_rows, sum(price * quantity) FILTER (NOT isnan(price)) AS lost_sales
FROM bronze_transactions WHERE NOT {IS_COMPLETE} GROUP BY ALL"""

RULE_VIOLATIONS = f"""
SELECT * FROM (
    UNPIVOT (
        SELECT count(*) - count(user_id) AS missing_user_id,
               count(*) - count(product_id) AS missing_product_id,
               count(*) - count(category) AS missing_category,
               count(*) - count(price) AS missing_price,
               count(*) - count(quantity) AS missing_quantity,
               count(*) - count(timestamp) AS missing_timestamp,
               count(*) FILTER (category NOT IN {KNOWN_CATEGORIES_SQL}) AS unknown_category,
               count(*) FILTER (isnan(price)) AS nan_price,
               count(*) FILTER (quantity NOT BETWEEN 1 AND 5) AS quantity_range
        FROM bronze_transactions)
    ON COLUMNS(*) INTO NAME rule VALUE n_rows)"""

LAYER_TOTALS = f"""
WITH silver AS {TOPIC_SILVER}
SELECT 'topic' AS layer, count(*) AS n_rows, NULL::DOUBLE AS total_sales FROM topic_messages
UNION ALL SELECT 'bronze', count(*), coalesce(sum(price * quantity) FILTER (NOT isnan(price)), 0)
          FROM {DECODED}
UNION ALL SELECT 'silver', count(*), coalesce(sum(price * quantity), 0) FROM silver
UNION ALL SELECT 'gold', count(DISTINCT category), coalesce(sum(price * quantity), 0) FROM silver
UNION ALL SELECT 'index', count(DISTINCT category), NULL FROM silver"""

DUPLICATE_SALES = f"""
SELECT lower(category) AS category, count(*) AS n_rows, count(*) FILTER (copy > 1) AS n_repeats,
       sum(price * quantity) AS total_sales,
       sum(price * quantity) FILTER (copy = 1) AS distinct_sales
FROM (SELECT *, row_number() OVER (PARTITION BY {FIELDS}) AS copy
      FROM bronze_transactions WHERE {IS_COMPLETE})
GROUP BY ALL"""

FIELD_TYPES = f"""
WITH fields AS (
    SELECT broker_time, entry.key AS field, entry.type
    FROM {JSON_MESSAGES} message, json_each(message.doc) entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY partition_id, msg_offset, entry.key))
SELECT field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS n_messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       list_contains(string_split('{FIELDS}', ', '), field) AS declared
FROM fields GROUP BY ALL"""

OFFSET_GAPS = """
SELECT partition_id,
       lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS n_missing,
       broker_time AS resumed_at
FROM topic_messages QUALIFY n_missing > 0"""

PRICE_OUTLIERS = f"""
SELECT product_id, price, median_price, {COUNT_AND_SALES}
FROM (SELECT *, median(price) OVER (PARTITION BY product_id) AS median_price FROM {SILVER})
WHERE median_price > 0 AND NOT isnan(median_price)
  AND (price > 8 * median_price OR price < median_price / 8)
GROUP BY ALL"""
