"""DuckDB reference SQL for the queries in `indexes`."""

from tillhouse.queries.common_sql import (
    CHECKSUM,
    COMBINED_SILVER,
    SAVED_TEXTS,
    SILVER,
    IS_USABLE_EMBEDDING,
    category_sentences_sql,
    embedded,
)

TEXT_WEIGHTS = f"""
SELECT * FROM (
    SELECT doc_id, unnest(range(256))::INT AS position, unnest(embedding) AS weight
    FROM {embedded("index_texts")})
WHERE weight <> 0"""

SAVED_ENTRIES = f"""
SELECT doc_id, text, len(embedding)::INT AS dimension, {IS_USABLE_EMBEDDING} AS usable,
       CASE WHEN {IS_USABLE_EMBEDDING} THEN {CHECKSUM} END AS checksum
FROM saved_index"""

REPLACED_ENTRIES = (
    f"SELECT doc_id, text, {CHECKSUM} AS checksum FROM {embedded('index_texts')}"
)

MERGED_ENTRIES = f"""
SELECT doc_id,
       CASE WHEN before.text IS NULL THEN 'inserted' WHEN after.text IS NULL THEN 'deleted'
            WHEN before.text = after.text THEN 'unchanged' ELSE 'updated' END AS action,
       after.text, checksum
FROM {SAVED_TEXTS} AS before FULL JOIN ({REPLACED_ENTRIES}) AS after USING (doc_id)"""

STALE_SENTENCES = f"""
SELECT category, indexed.text AS indexed_text, latest.text AS current_text,
       CASE WHEN indexed.text IS NULL THEN 'missing' WHEN indexed.text = latest.text THEN 'current'
            ELSE 'stale' END AS state
FROM {category_sentences_sql(COMBINED_SILVER)} AS latest
LEFT JOIN {category_sentences_sql(SILVER)} AS indexed USING (category)"""
