"""Synthetic edge-case rows missing from the sample tables. Some are intentionally malformed."""

import json
import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import encode_payload, make_sale

# This local time doesn't exist in the test session's time zone (daylight saving gap).
DST_GAP_TIMESTAMP = "2024-03-10T02:30:00"

SALES = [
    make_sale(
        category="Endless",
        product_id="endless",
        user_id="eve",
        price=math.inf,
        timestamp="?",
    ),
    make_sale(
        category="Cancels",
        product_id="cancels",
        user_id="eve",
        price=math.inf,
        timestamp="?",
    ),
    make_sale(
        category="Cancels",
        product_id="cancels",
        user_id="eve",
        price=-math.inf,
        timestamp="?",
    ),
    make_sale(category="Returned", product_id="returned", quantity=2),
    make_sale(category="returned", product_id="returned", quantity=-2),
    make_sale(category="tiny", product_id="tiny", user_id="tim", price=-0.001),
    make_sale(
        category="bulk", product_id="bulk", user_id="bo", price=0.5, quantity=2**31 - 1
    ),
    make_sale(
        category="bulk", product_id="bulk", user_id="bo", price=0.5, quantity=2**31 - 1
    ),
    make_sale(category="100% {of} a/b=c\n", user_id="", product_id=""),
    make_sale(category="～", product_id="～", user_id="tie"),
    make_sale(category="\U0001f4e6", product_id="\U0001f4e6", user_id="tie"),
    make_sale(product_id="free", price=0.0),
    *(
        make_sale(user_id="clock", timestamp=timestamp)
        for timestamp in [
            "2024-03-10T01:59:59",
            DST_GAP_TIMESTAMP,
            "2024-03-10T03:00:00",
            "2024-11-03T00:50:00",
            "2024-11-03T01:50:00",
            "2024-11-03T02:10:00",
            "2024-3-5",
            "2024-3",
            "\t2024-03-26 08:00:00+09:00\n",
            "2024-03-01Tjunk",
            "2024-03-01x",
            "2024-02-30T10:00:00",
            "2024-03-01T24:00:00",
            "+2024-03-01",
            "171234",
            "0000-01-01",
            "1969-12-31T23:45:00",
            "1970-01-01T00:10:00",
            "1500-03-01T10:00:00",
            "9999-12-31T23:59:59",
        ]
    ),
]

PAYLOADS = [
    *map(encode_payload, SALES),
    encode_payload(make_sale(category="only in messages", product_id="new")),
    encode_payload(make_sale(user_id=True, product_id=7, price=12, quantity=-(2**31))),
    encode_payload(make_sale(quantity=2**31)),
    encode_payload(make_sale(price="NaN")),
    encode_payload(SALES[0] | {"price": "+INF", "quantity": 2}),
    encode_payload(make_sale()) + b'],"x":[1',
    encode_payload(make_sale(price={"price": 1})),
    encode_payload(make_sale(price=None, quantity=[1])),
    b'{"note": 1, "note": "twice", "nested": {"a": 1, "a": 2}, "\\u006eame": -Infinity, "": "NaN"}',
    encode_payload(make_sale()) + b" and more",
    encode_payload(make_sale()) * 2,
    encode_payload(make_sale()).replace(b"ann", b"\xff"),
    b"{'user_id': 'ann'}",
    b"{}",
    b" \t\r\n",
]

QUESTIONS = ["", "?!", "%s {context}", "ENDLESS inf", "books " * 9000]
REQUEST_BODIES = [
    *(json.dumps({"question": text}) for text in QUESTIONS),
    '{"\\u0071uestion": "escaped name", "x": {"question": 1}}',
    '{"question": "sales"} and more',
    "{'question': 'sales'}",
    '{"question": "7"}',
    '{"question": 7}',
    "null",
]

_BASIS_VECTOR = [1.0] + [0.0] * 63
VECTORS = [
    _BASIS_VECTOR,
    _BASIS_VECTOR,
    [1.0] + [-0.0] * 63,
    [0.0] * 64,
    [30.0] * 64,
    _BASIS_VECTOR + [0.0],
    [None] + _BASIS_VECTOR[1:],
    [math.inf] + _BASIS_VECTOR[1:],
    [-math.inf] + _BASIS_VECTOR[1:],
    [],
]
TEXTS = [
    None,
    "",
    "\U0001f4e6" * 1998,
    "x" * 2001,
    "%s {question}",
    "",
    "Ab",
    "Ab",
    "ab",
    "--",
]

_TIMESTAMPS = [
    DST_GAP_TIMESTAMP,
    "2024-04-08",
    "2024-04-10T23:59:59.999999",
    "2024-04-11",
    "2024-06-01",
]


def _build_edge_case_rows() -> dict[str, list[tuple]]:
    def get_timestamp(index: int) -> datetime:
        return datetime.fromisoformat(_TIMESTAMPS[index % len(_TIMESTAMPS)])

    prices = [
        2.675,
        0.125,
        0.375,
        1.005,
        0.005,
        1e15 + 0.125,
        math.inf,
        -math.inf,
        math.nan,
    ]
    return {
        "bronze_transactions": [tuple(sale.values()) for sale in SALES],
        "topic_messages": [
            (99, n * 40_000 - 70_000, get_timestamp(n), payload)
            for n, payload in enumerate(PAYLOADS)
        ],
        "outgoing_transactions": [
            ("ann", '"price":"NaN"', f"odd {n}", price, 1, get_timestamp(n))
            for n, price in enumerate(prices)
        ],
        "query_requests": [
            (n, get_timestamp(n), body) for n, body in enumerate(REQUEST_BODIES)
        ],
        "question_vectors": 2 * list(enumerate(VECTORS)),
        "saved_index": [
            (-n, *entry) for n, entry in enumerate(zip(TEXTS, VECTORS, strict=True))
        ],
        "index_texts": [(-n, text) for n, text in enumerate(reversed(TEXTS))],
    }


def write_with_edge_case_rows(sample_dir: str, output_dir: Path) -> str:
    """Copy the sample tables to `output_dir` with the edge-case rows appended."""
    for table_name, rows in _build_edge_case_rows().items():
        sample = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        records = [dict(zip(sample.column_names, row)) for row in rows]
        edge_cases = pa.Table.from_pylist(records, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)
