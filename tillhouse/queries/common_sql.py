"""Shared fragments of the DuckDB reference SQL that the queries are tested against."""

FIELDS = "user_id, product_id, category, price, quantity, timestamp"
KNOWN_CATEGORIES_SQL = "('electronics', 'clothing', 'books', 'home', 'sports')"
IS_COMPLETE = """(user_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price)
    AND quantity IS NOT NULL AND timestamp IS NOT NULL)"""
COUNT_AND_SALES = "count(*) AS n_rows, sum(price * quantity) AS total_sales"
IS_USABLE_EMBEDDING = """coalesce(len(embedding) = 64
    AND len(list_filter(embedding, lambda x: isfinite(x))) = 64, false)"""
CHECKSUM = "list_sum(list_transform(embedding, lambda x, i: x::DOUBLE * (i - 1)))"
CONTEXT = "coalesce(string_agg(text, chr(10) || chr(10) ORDER BY rank), '')"

# Messages with the payload parsed into `doc`, which is null unless it is a JSON object.
JSON_MESSAGES = """(
    SELECT *, CASE WHEN json_type(try(decode(value)::JSON)) = 'OBJECT'
                   THEN try(decode(value)::JSON) END AS doc
    FROM topic_messages)"""

# The only string values accepted as a price.
_NON_FINITE_LITERALS = "('NaN', 'Infinity', '+Infinity', '+INF', '-Infinity', '-INF')"

DECODED = f"""(
    SELECT *, doc ->> 'user_id' AS user_id, doc ->> 'product_id' AS product_id,
           doc ->> 'category' AS category,
           CASE WHEN json_type(doc, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR (doc ->> 'price') IN {_NON_FINITE_LITERALS}
                THEN (doc ->> 'price')::DOUBLE END AS price,
           CASE WHEN json_type(doc, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'quantity' AS INT) END AS quantity,
           doc ->> 'timestamp' AS timestamp
    FROM {JSON_MESSAGES})"""

REQUESTS = """(
    SELECT request_id, received_at,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN NOT json_exists(doc, '$.question') THEN 'missing'
                WHEN json_type(doc, '$.question') <> 'VARCHAR' THEN 'not_string'
                ELSE 'valid' END AS status,
           CASE WHEN status = 'valid' THEN doc ->> 'question' END AS question
    FROM (SELECT *, try(body::JSON) AS doc FROM query_requests))"""

QUESTIONS = (
    f"(SELECT request_id, received_at, question FROM {REQUESTS} WHERE status = 'valid')"
)
QUESTION_VECTORS = f"(SELECT DISTINCT request_id, embedding FROM question_vectors WHERE {IS_USABLE_EMBEDDING})"
SAVED_VECTORS = f"(SELECT * FROM saved_index WHERE {IS_USABLE_EMBEDDING})"


def silver_sql(transactions: str) -> str:
    """Return SQL that cleans a relation of transactions into silver rows."""
    return rf"""(
    SELECT * EXCLUDE (parts, found) REPLACE (lower(category) AS category),
           CASE WHEN found AND parts.y <> '0000' THEN try(make_date(
               parts.y::INT, coalesce(nullif(parts.m, ''), '1')::INT,
               coalesce(nullif(parts.d, ''), '1')::INT)) END AS date
    FROM (
        SELECT *,
               regexp_extract(timestamp, '^\s*(\d{{4}})-?(\d*)-?(\d*)', ['y', 'm', 'd']) AS parts,
               regexp_full_match(timestamp, '(?s)\s*\d{{4}}(-\d\d?(-\d\d?([T ].*)?)?)?\s*') AS found
        FROM {transactions} WHERE {IS_COMPLETE}))"""


def union_with_bronze(messages: str) -> str:
    """Return SQL that unions bronze with the decoded messages."""
    return f"(SELECT {FIELDS} FROM bronze_transactions UNION ALL SELECT {FIELDS} FROM {messages})"


SILVER = silver_sql("bronze_transactions")
TOPIC_SILVER = silver_sql(DECODED)
COMBINED_SILVER = silver_sql(union_with_bronze(DECODED))


def sentence_sql(label: str, key_col: str) -> str:
    """Return SQL that formats the total sales of a group of silver rows as a sentence."""
    total = (
        r"regexp_replace(printf('%.2f', sum(price * quantity)), '^-(0\.00|nan)$', '\1')"
    )
    return f"'Total sales for {label} ' || {key_col} || ' is ' || {total}"


def category_sentences_sql(silver: str) -> str:
    """Return SQL that aggregates silver rows into (category, text) sales sentences."""
    text = sentence_sql("category", "category")
    return f"(SELECT category, {text} AS text FROM {silver} GROUP BY category)"


def words(text: str) -> str:
    """Return SQL that tokenizes `text` into a list of lowercase words."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def embedded(relation: str, text: str = "text", weights: str | None = None) -> str:
    """Return SQL that selects rows with non-null text and adds a feature-hashed `embedding`.

    `weights` is an optional relation of (word, weight).
    """
    weight_join = (
        f"JOIN {weights} USING (word)"
        if weights
        else ", (SELECT 1.0::DOUBLE AS weight)"
    )
    return f"""(
    WITH texts AS MATERIALIZED (SELECT * FROM {relation} WHERE {text} IS NOT NULL),
    terms AS (
        SELECT {text}, ('0x' || md5(word)[1:2])::INT AS place, sum(weight) AS weight
        FROM (SELECT {text}, unnest({words(text)}) AS word
              FROM (SELECT DISTINCT {text} FROM texts)) {weight_join}
        GROUP BY ALL),
    vectors AS (
        SELECT {text}, map(list(place), list(weight)) AS terms, sqrt(sum(weight * weight)) AS length
        FROM terms GROUP BY ALL)
    SELECT texts.*,
           list_transform(range(256), lambda i: coalesce(vectors.terms[i] / length, 0)) AS embedding
    FROM texts LEFT JOIN vectors USING ({text}))"""


def distance(left: str, right: str) -> str:
    """Return SQL for the rounded squared Euclidean distance between two vectors."""
    return f"round(list_distance({left}::DOUBLE[], {right}::DOUBLE[]) ** 2, 9)"


def hits(
    questions: str, entries: str, key: str = "doc_id", k: int = 4, on: str = "true"
) -> str:
    """Return SQL for a brute-force k-NN search yielding (request_id, rank, key, distance, text)."""
    return f"""(
    WITH entries AS MATERIALIZED {entries},
    pairs AS (
        SELECT request_id, {key}, {distance("q.embedding", "e.embedding")} AS distance, e.text
        FROM {questions} q JOIN entries e ON {on})
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY distance, {key})::INT AS rank,
           {key}, distance, text
    FROM pairs QUALIFY rank <= {k})"""


EMBEDDED_QUESTIONS = embedded(QUESTIONS, "question")
SAVED_HITS = hits(QUESTION_VECTORS, SAVED_VECTORS)
NEXT_TEXT_HITS = hits(EMBEDDED_QUESTIONS, embedded("index_texts"))
SAVED_TEXTS = "(SELECT doc_id, text FROM saved_index WHERE text IS NOT NULL)"
