"""DuckDB SQL equivalents of the `ingest` queries."""

from tillhouse.queries.common_sql import COUNT_AND_SALES, DECODED, FIELDS, silver_sql

PUBLISHED_FIELDS = """
SELECT user_id, product_id, category, printf('%.2f', price)::DOUBLE AS price, quantity,
       replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp
FROM outgoing_transactions"""

PUBLISHED_SALES = f"""
SELECT category, {COUNT_AND_SALES} FROM {silver_sql(f"({PUBLISHED_FIELDS})")} GROUP BY ALL"""

BRONZE = f"SELECT {FIELDS} FROM {DECODED}"

POSITIONED_BRONZE = f"SELECT partition_id, msg_offset, {FIELDS} FROM {DECODED}"

BRONZE_WITHOUT_BACKLOG = f"{POSITIONED_BRONZE} WHERE broker_time >= '2024-04-08'"

CATCH_UP_ROWS = f"""
SELECT {FIELDS}, (sum(sent) - sum(held))::BIGINT AS n_added, sum(sent)::BIGINT AS n_rows
FROM (SELECT {FIELDS}, 0 AS sent, 1 AS held FROM bronze_transactions
      UNION ALL SELECT {FIELDS}, 1, (broker_time >= '2024-04-08')::INT FROM {DECODED})
GROUP BY {FIELDS} HAVING n_added > 0"""
