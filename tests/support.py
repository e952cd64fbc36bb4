"""Helpers for building small test inputs and comparing results."""

import contextlib
import io
import json
import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA, TRANSACTION_SCHEMA
from tillhouse.search.index import VectorIndex

Rows = DataFrame | Iterable[tuple]

RECEIVED_AT = datetime(2024, 4, 2, 12)
RECORD_SCHEMA = """user_id string, product_id string, category string, price double, quantity int,
    created_at timestamp_ntz"""


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from the given rows and schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_sale(**overrides: object) -> dict:
    """Return a valid default transaction with the given field overrides applied."""
    defaults = {
        "user_id": "ann",
        "product_id": "atlas",
        "category": "books",
        "price": 10.0,
        "quantity": 1,
        "timestamp": "2024-03-01T10:00:00",
    }
    return defaults | overrides


def make_bronze_df(spark: SparkSession, sales: Iterable[dict]) -> DataFrame:
    """Create a bronze DataFrame from transactions."""
    return table(spark, (tuple(sale.values()) for sale in sales), TRANSACTION_SCHEMA)


def encode_payload(content: dict | bytes | None) -> bytes | None:
    """Serialize a transaction as a JSON message value. Bytes and None pass through unchanged."""
    return json.dumps(content).encode() if isinstance(content, dict) else content


def make_messages_df(
    spark: SparkSession, payloads: Iterable[dict | bytes | None], first_offset: int = 0
) -> DataFrame:
    """Create a DataFrame of messages at consecutive offsets in a single topic partition."""
    messages = enumerate(map(encode_payload, payloads), first_offset)
    return table(
        spark,
        ((0, offset, RECEIVED_AT, value) for offset, value in messages),
        MESSAGE_SCHEMA,
    )


def make_requests_df(
    spark: SparkSession, questions: Iterable[object], first_id: int = 0
) -> DataFrame:
    """Create a DataFrame with one request per question."""
    bodies = (json.dumps({"question": question}) for question in questions)
    return table(
        spark,
        ((n, RECEIVED_AT, body) for n, body in enumerate(bodies, first_id)),
        REQUEST_SCHEMA,
    )


def make_texts_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Create a DataFrame from a mapping of doc_id to text."""
    return table(spark, texts.items(), "doc_id long, text string")


def make_vectors_df(
    spark: SparkSession, vectors: Iterable, id_col: str = "request_id"
) -> DataFrame:
    """Create a DataFrame of vectors with sequential IDs starting at 0."""
    return table(spark, enumerate(vectors), f"{id_col} long, embedding array<float>")


def make_vector_index(
    spark: SparkSession, vectors: Iterable, dimension: int
) -> VectorIndex:
    """Create a vector index with IDs starting at 0, using each entry's ID as its text."""
    entries = make_vectors_df(spark, vectors, "doc_id").selectExpr(
        "*", "string(doc_id) AS text"
    )
    return VectorIndex(entries, dimension, "test-model")


def load_valid_vectors(data_dir: str, table_name: str) -> tuple[list[int], np.ndarray]:
    """Return the sorted IDs and matching vectors for a sample table's finite 64-dimensional embeddings."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    vectors = dict(
        zip(arrow_table.column(0).to_pylist(), arrow_table["embedding"].to_pylist())
    )
    candidate_ids = [
        key for key, vector in vectors.items() if vector and len(vector) == 64
    ]
    ids = sorted(key for key in candidate_ids if np.isfinite(vectors[key]).all())
    return ids, np.array([vectors[key] for key in ids])


def compute_pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances by brute force, rounded to 9 decimal places."""
    right = np.asarray(right, dtype=float)
    return np.array([((right - vector) ** 2).sum(axis=1) for vector in left]).round(9)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in data_dir."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the SQL query, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual = _collect_sorted_rows(actual)
    expected = _collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _collect_sorted_rows(rows: Rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(one: object, other: object) -> bool:
    if not (isinstance(one, float) and isinstance(other, float)):
        return type(one) is type(other) and one == other
    both_nan = math.isnan(one) and math.isnan(other)
    return both_nan or math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-10)
