"""DuckDB reference SQL for the queries in `answers`."""

from tillhouse.functions.context import PROMPT_TEMPLATE
from tillhouse.queries.common_sql import (
    TOPIC_SILVER,
    CONTEXT,
    DECODED,
    EMBEDDED_QUESTIONS,
    NEXT_TEXT_HITS,
    QUESTION_VECTORS,
    QUESTIONS,
    REQUESTS,
    SAVED_HITS,
    SILVER,
    category_sentences_sql,
    silver_sql,
    embedded,
    union_with_bronze,
    hits,
    sentence_sql,
    words,
)
from tillhouse.queries.sales_sql import PRODUCT_SENTENCES


def _category_hits(silver: str) -> str:
    return hits(
        EMBEDDED_QUESTIONS, embedded(category_sentences_sql(silver)), "category"
    )


def _category_answers(silver: str, request_filter: str = "true") -> str:
    return f"""
SELECT request_id, if(question IS NULL, 'invalid', 'ok') AS status,
       if(question IS NULL, NULL, {CONTEXT}) AS answer
FROM {REQUESTS} LEFT JOIN {_category_hits(silver)} USING (request_id)
WHERE {request_filter} GROUP BY request_id, question"""


CHECKED_REQUESTS = f"SELECT request_id, status, question FROM {REQUESTS}"

CATEGORY_ANSWERS = _category_answers(SILVER)

_SILVER_AT_REBUILD = silver_sql(
    union_with_bronze(f"{DECODED} WHERE broker_time < '2024-04-11'")
)

ANSWERS_ACROSS_REBUILD = f"""
{_category_answers(SILVER, "received_at < '2024-04-11'")}
UNION ALL {_category_answers(_SILVER_AT_REBUILD, "received_at >= '2024-04-11'")}"""

ANSWERS_WITH_SOURCES = f"""
WITH found AS MATERIALIZED {_category_hits(TOPIC_SILVER)}
SELECT request_id, rank, category, distance, answer
FROM found
JOIN (SELECT request_id, {CONTEXT} AS answer FROM found GROUP BY ALL) USING (request_id)"""

PRODUCT_ANSWERS = f"""
SELECT request_id, arg_min(product_id, rank) AS product_id, min(distance) AS distance,
       {CONTEXT} AS answer
FROM {QUESTIONS}
LEFT JOIN {hits(EMBEDDED_QUESTIONS, embedded(f"({PRODUCT_SENTENCES})"), "product_id")}
USING (request_id) GROUP BY request_id"""

_DAILY_SENTENCES = f"""(
    SELECT day, category, {sentence_sql("category", "category")} AS text
    FROM (SELECT DISTINCT received_at::DATE AS day FROM query_requests)
    JOIN (SELECT * FROM {SILVER} UNION ALL BY NAME SELECT * FROM {TOPIC_SILVER})
    ON broker_time IS NULL OR broker_time < day
    GROUP BY day, category)"""

_DAILY_HITS = hits(
    EMBEDDED_QUESTIONS,
    embedded(_DAILY_SENTENCES),
    "category",
    on="day = received_at::DATE",
)

REPLAYED_ANSWERS = f"""
SELECT request_id, received_at::DATE AS index_day, {CONTEXT} AS answer
FROM {QUESTIONS}
LEFT JOIN {_DAILY_HITS} USING (request_id) GROUP BY request_id, received_at"""

_QUESTION_KEY = f"coalesce(array_to_string({words('question')}, ' '), '')"

CACHE_ENTRIES = f"""
WITH wordings AS (
    SELECT {_QUESTION_KEY} AS question_key,
           count(*) AS n_requests, min(request_id) AS first_request_id
    FROM {QUESTIONS} GROUP BY ALL)
SELECT question_key, n_requests, first_request_id, {CONTEXT} AS answer
FROM wordings LEFT JOIN {NEXT_TEXT_HITS} ON request_id = first_request_id GROUP BY ALL"""

ANSWERS_THROUGH_CACHE = f"""
WITH asked AS (
    SELECT request_id, received_at >= '2024-04-11' AS later,
           row_number() OVER (PARTITION BY {_QUESTION_KEY} ORDER BY later, request_id) > 1 AS reused
    FROM {QUESTIONS})
SELECT request_id, 'ok' AS status, {CONTEXT} AS answer, reused
FROM asked LEFT JOIN {NEXT_TEXT_HITS} USING (request_id) WHERE later GROUP BY request_id, reused"""

_CONTEXTS = f"""(
    SELECT request_id, question, count(rank)::INT AS n_hits, {CONTEXT} AS context
    FROM {REQUESTS} LEFT JOIN {SAVED_HITS} USING (request_id) GROUP BY request_id, question)"""

_PROMPT = PROMPT_TEMPLATE.replace("'", "''").format(
    context="' || context || '", question="' || question || '"
)

PROMPTS = f"""
SELECT request_id, n_hits, context, '{_PROMPT}' AS prompt
FROM {_CONTEXTS} WHERE question IS NOT NULL"""

ANSWERS_WITH_FALLBACK = f"""
SELECT request_id,
       CASE WHEN question IS NULL THEN 'invalid' WHEN embedding IS NULL THEN 'embed_failed'
            WHEN length(question) + length(context) > 4000 THEN 'generate_failed'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN context
            WHEN status <> 'invalid' THEN 'Sorry, I couldn''t process your query.' END AS answer
FROM {_CONTEXTS} LEFT JOIN {QUESTION_VECTORS} USING (request_id)"""

DAILY_OUTCOMES = f"""
SELECT received_at::DATE AS day, count(*) AS n_requests,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'invalid') AS n_invalid,
       count(*) FILTER (status = 'embed_failed') AS n_embed_failed,
       count(*) FILTER (status = 'generate_failed') AS n_generate_failed,
       avg(distance) FILTER (status <> 'invalid') AS mean_distance
FROM query_requests JOIN ({ANSWERS_WITH_FALLBACK}) USING (request_id)
LEFT JOIN (SELECT * FROM {SAVED_HITS} WHERE rank = 1) USING (request_id) GROUP BY ALL"""

BUDGETED_CONTEXTS = f"""
WITH RECURSIVE steps(request_id, texts, seen, context, n_kept) AS (
    SELECT request_id, coalesce(list(text ORDER BY rank) FILTER (rank > 0), []), 0, '', 0
    FROM {QUESTION_VECTORS} LEFT JOIN {SAVED_HITS} USING (request_id) GROUP BY request_id
    UNION ALL
    SELECT request_id, texts, seen + 1, if(fits, extended, context), n_kept + if(fits, 1, 0)
    FROM (SELECT *,
                 context || if(n_kept > 0, chr(10) || chr(10), '') || texts[seen + 1] AS extended,
                 length(extended) <= 2000 AS fits
          FROM steps WHERE seen < len(texts)))
SELECT request_id, context, n_kept, seen - n_kept AS n_skipped FROM steps WHERE seen = len(texts)"""
