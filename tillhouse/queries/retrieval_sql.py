"""DuckDB SQL equivalents of the `retrieval` queries."""

from tillhouse.queries.common_sql import (
    EMBEDDED_QUESTIONS,
    NEXT_TEXT_HITS,
    QUESTION_VECTORS,
    QUESTIONS,
    SAVED_HITS,
    SAVED_TEXTS,
    SAVED_VECTORS,
    distance,
    embedded,
    hits,
    words,
)

NEAREST_VECTORS = f"SELECT request_id, rank, doc_id, distance FROM {SAVED_HITS}"

NEAREST_TEXTS = f"SELECT * FROM {NEXT_TEXT_HITS}"

PAIRS_IN_RANGE = f"""
SELECT request_id, doc_id, {distance("q.embedding", "e.embedding")} AS distance
FROM {QUESTION_VECTORS} q, {SAVED_VECTORS} e WHERE distance <= 0.2"""


def _mmr_step_cte(step: int) -> str:
    mmr_score = f"round(min({distance('c.embedding', 'p.embedding')}) - c.distance, 9)"
    return f"""
picks{step} AS MATERIALIZED (
    SELECT * FROM picks{step - 1}
    UNION ALL (
        SELECT request_id, {step}, c.doc_id, c.distance, c.embedding
        FROM candidates c JOIN picks{step - 1} p USING (request_id)
        GROUP BY request_id, c.doc_id, c.distance, c.embedding HAVING bool_and(c.doc_id <> p.doc_id)
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {mmr_score} DESC, c.doc_id) = 1))"""


MMR_HITS = f"""
WITH candidates AS MATERIALIZED (
    SELECT request_id, rank AS pick, doc_id, distance, embedding
    FROM {hits(QUESTION_VECTORS, SAVED_VECTORS, k=20)} JOIN saved_index USING (doc_id)),
picks1 AS (SELECT * FROM candidates WHERE pick = 1),
{_mmr_step_cte(2)}, {_mmr_step_cte(3)}, {_mmr_step_cte(4)}
SELECT request_id, pick, doc_id, distance FROM picks4"""


def _weighted_hits(questions: str, texts: str, k: int = 4) -> str:
    idf_weights = f"""(
    SELECT word, 1 + ln((1 + (SELECT count(text) FROM {texts}))
                        / (1 + count(DISTINCT doc_id))) AS weight
    FROM (SELECT doc_id, unnest({words("text")}) AS word FROM {texts}) GROUP BY word)"""
    return hits(
        embedded(questions, "question", idf_weights),
        embedded(texts, "text", idf_weights),
        k=k,
    )


NEAREST_BY_WEIGHT = f"""
SELECT request_id, rank, doc_id, distance FROM {_weighted_hits(QUESTIONS, "index_texts")}"""

EMBEDDER_QUALITY = f"""
WITH corpus AS (SELECT * FROM {SAVED_VECTORS} WHERE text IS NOT NULL),
notes AS (SELECT doc_id, text FROM corpus),
cases AS (SELECT request_id, question FROM {QUESTIONS} JOIN {QUESTION_VECTORS} USING (request_id)),
sources AS (SELECT request_id, doc_id FROM {hits(QUESTION_VECTORS, "(FROM corpus)")}),
ranked AS (
    SELECT 'counts' AS embedder, *
    FROM {hits(embedded("cases", "question"), embedded("notes"), k=20)}
    UNION ALL SELECT 'weighted', * FROM {_weighted_hits("cases", "notes", k=20)}),
trials AS (
    FROM (VALUES ('counts'), ('weighted')) embedders(embedder), (VALUES (1), (4), (10), (20)) ks(k))
SELECT embedder, k, count(request_id) AS n_cases, avg(sign(share)) AS hit_rate,
       avg(share) AS recall, avg(reciprocal) AS mrr
FROM trials LEFT JOIN (
    SELECT embedder, k, request_id, count(*) FILTER (rank <= k) / count(*) AS share,
           coalesce(1 / min(rank) FILTER (rank <= k), 0) AS reciprocal
    FROM trials CROSS JOIN cases LEFT JOIN sources USING (request_id)
    LEFT JOIN ranked USING (embedder, request_id, doc_id)
    GROUP BY embedder, k, request_id) USING (embedder, k)
GROUP BY embedder, k"""

HITS_PER_ENTRY = f"""
SELECT doc_id, count(rank) AS n_hits, count(*) FILTER (rank = 1) AS n_first,
       min(distance) AS best_distance
FROM saved_index LEFT JOIN {SAVED_HITS} USING (doc_id) GROUP BY doc_id"""

CHANGED_HITS = f"""
WITH before AS (
    SELECT request_id, list(doc_id ORDER BY rank) AS old_ids
    FROM {hits(EMBEDDED_QUESTIONS, embedded(SAVED_TEXTS))} GROUP BY ALL),
after AS (
    SELECT request_id, list(doc_id ORDER BY rank) AS new_ids FROM {NEXT_TEXT_HITS} GROUP BY ALL)
SELECT request_id, old_ids[1] AS old_doc_id, new_ids[1] AS new_doc_id,
       coalesce(len(list_intersect(old_ids, new_ids)), 0)::INT AS n_shared
FROM {QUESTIONS} LEFT JOIN before USING (request_id) LEFT JOIN after USING (request_id)"""

LINKED_QUESTIONS = f"""
WITH RECURSIVE questions AS MATERIALIZED {QUESTION_VECTORS},
links AS MATERIALIZED (
    SELECT a.request_id AS one, b.request_id AS other FROM questions a, questions b
    WHERE {distance("a.embedding", "b.embedding")} <= 0.1),
reached(request_id, member) AS (
    SELECT request_id, request_id FROM questions
    UNION SELECT request_id, other FROM reached JOIN links ON member = one)
SELECT request_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""
