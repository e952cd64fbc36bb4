"""DuckDB SQL equivalents of the `live` queries."""

from tillhouse.queries.common_sql import (
    TOPIC_SILVER,
    CHECKSUM,
    IS_COMPLETE,
    COUNT_AND_SALES,
    DECODED,
    COMBINED_SILVER,
    FIELDS,
    KNOWN_CATEGORIES_SQL,
    category_sentences_sql,
    embedded,
)

_TIMESTAMP_PREFIX = (
    r"regexp_extract(timestamp, '^\s*(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d)', 1)"
)
_SILVER_WITH_EVENT_TIME = f"""(
    SELECT *, try_strptime(replace({_TIMESTAMP_PREFIX}, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS time
    FROM {TOPIC_SILVER})"""

STREAMED_SILVER = f"SELECT {FIELDS}, date FROM {TOPIC_SILVER}"

DEDUPLICATED_TRANSACTIONS = (
    f"SELECT DISTINCT {FIELDS} FROM {DECODED} WHERE {IS_COMPLETE}"
)

CURRENT_GOLD = f"SELECT category, {COUNT_AND_SALES} FROM {COMBINED_SILVER} GROUP BY ALL"

HOURLY_SALES = f"""
SELECT date_trunc('hour', time) AS hour_start, category, {COUNT_AND_SALES}
FROM {_SILVER_WITH_EVENT_TIME} GROUP BY ALL"""

HOURLY_VIOLATIONS = f"""
SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS n_messages,
       count(*) FILTER (incomplete) AS n_incomplete,
       count(*) FILTER (unknown_category) AS n_unknown_category,
       count(*) FILTER (bad_quantity) AS n_bad_quantity,
       count(*) FILTER (incomplete OR unknown_category OR bad_quantity) AS n_failing
FROM (SELECT broker_time, NOT {IS_COMPLETE} AS incomplete, category NOT IN {KNOWN_CATEGORIES_SQL} AS unknown_category,
             quantity NOT BETWEEN 1 AND 5 AS bad_quantity
      FROM {DECODED})
GROUP BY ALL"""

SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(time - lag(time) OVER buyer > INTERVAL 30 MINUTES, true) AS opens
    FROM {_SILVER_WITH_EVENT_TIME} WHERE time IS NOT NULL WINDOW buyer AS (PARTITION BY user_id ORDER BY time)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM marked)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS n_rows,
       round(sum(price * quantity), 2) AS total_sales
FROM numbered GROUP BY user_id, visit"""

CURRENT_INDEX = f"""
SELECT category, text, {CHECKSUM} AS checksum FROM {embedded(category_sentences_sql(TOPIC_SILVER))}"""
