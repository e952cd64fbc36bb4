"""Tests for encoding and decoding messages and requests. The malformed inputs are synthetic."""

import json
import math
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col

from tests.support import (
    RECEIVED_AT,
    RECORD_SCHEMA,
    assert_same_rows,
    make_messages_df,
    encode_payload,
    make_sale,
    table,
)
from tillhouse.functions.payloads import parse_top_level_fields
from tillhouse.operators.messages import (
    decode,
    encode,
    repair_messages,
    find_invalid_messages,
)
from tillhouse.operators.requests import parse_requests
from tillhouse.schemas import REQUEST_SCHEMA, TRANSACTION_COLUMNS

NULL_FIELDS = (None,) * 6
# Suffixes that try to close an enclosing JSON array, as if the object were part of a larger document.
JSON_INJECTION_SUFFIXES = [
    '],"x":[1',
    '],"whole":true} junk',
    '],"sent":[{}',
    ',{}],"whole":true}',
    ",{}",
]

texts = st.none() | st.text()
records = st.tuples(
    texts,
    texts,
    texts,
    st.none() | st.floats(),
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none() | st.datetimes(),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(records, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, rows):
    expected = [
        (*ids, price and round(price, 2), quantity, timestamp and timestamp.isoformat())
        for *ids, price, quantity, timestamp in rows
    ]
    assert_same_rows(decode(encode(table(spark, rows, RECORD_SCHEMA))), expected)


def test_encode_writes_all_fields_in_order_with_numeric_price(spark):
    rows = [
        ('"price":"NaN"', None, "家居", -math.inf, None, datetime(2024, 3, 1)),
        NULL_FIELDS,
    ]
    edge_case, all_null = (
        json.loads(row.value)
        for row in encode(table(spark, rows, RECORD_SCHEMA)).collect()
    )
    assert tuple(edge_case) == tuple(all_null) == TRANSACTION_COLUMNS
    assert tuple(edge_case.values()) == (*rows[0][:5], "2024-03-01T00:00:00")
    assert tuple(all_null.values()) == NULL_FIELDS


def test_decode_nulls_only_the_mistyped_field(spark):
    payloads = [
        make_sale(price="12.5"),
        make_sale(quantity=2.0),
        make_sale(quantity=2**31),
        make_sale(user_id=7, x=[1]),
    ]
    expected = [
        make_sale(price=None),
        make_sale(quantity=None),
        make_sale(quantity=None),
        make_sale(user_id="7"),
    ]
    assert [
        row.asDict() for row in decode(make_messages_df(spark, payloads)).collect()
    ] == expected


def test_only_nan_and_infinity_strings_decode_as_prices(spark):
    prices = dict.fromkeys(["Infinity", "+Infinity", "+INF"], math.inf) | {
        "NaN": math.nan
    }
    prices |= dict.fromkeys(["-Infinity", "-INF"], -math.inf)
    prices |= dict.fromkeys(["INF", "inf", "nan", " NaN", "1", ""])
    messages_df = make_messages_df(
        spark, [make_sale(user_id=text, price=text) for text in prices]
    )
    assert_same_rows(decode(messages_df).select("user_id", "price"), prices.items())


def test_parse_top_level_fields_returns_null_on_json_injection(spark):
    bodies_df = table(
        spark,
        [('{"a": 1}' + suffix,) for suffix in ["", *JSON_INJECTION_SUFFIXES]],
        "body string",
    )
    counts_df = bodies_df.select(array_size(parse_top_level_fields(col("body"))))
    assert_same_rows(counts_df, [(1,), *[(None,)] * len(JSON_INJECTION_SUFFIXES)])


def test_decode_returns_nulls_unless_payload_is_one_valid_json_object(spark):
    valid = encode_payload(make_sale(coupon={"price": 1}))
    malformed = [valid[:length] for length in range(len(valid))]
    malformed += [
        None,
        b"null",
        b"17",
        b"[%s]" % valid,
        valid + b"}",
        valid * 2,
        valid + b',"x":1',
    ]
    malformed += [valid.replace(b'"', b"'"), valid.replace(b"ann", b"\xff")]
    malformed += [valid.replace(b'ann"', rb"ann\1"), valid.replace(b"ann", rb"a\qn")]
    malformed += [valid.replace(b'"ann"', b'{]"a": 1}')]
    malformed += [valid + suffix.encode() for suffix in JSON_INJECTION_SUFFIXES]
    assert_same_rows(
        decode(make_messages_df(spark, malformed)), [NULL_FIELDS] * len(malformed)
    )


def test_invalid_messages_report_first_matching_reason(spark):
    expected_reasons = {
        None: "empty",
        b" \n": "empty",
        b"\xff": "corrupt",
        b"null": "corrupt",
        b'{"price": "1"': "corrupt",
        b'{"price": "1"}': "mistyped",
        encode_payload(make_sale(quantity=True, price=math.nan)): "mistyped",
        encode_payload(make_sale(price=math.nan)): "incomplete",
        encode_payload(make_sale(quantity=None)): "incomplete",
        b'{"PRICE": "1"}': "incomplete",
        encode_payload(make_sale(price="NaN")): "incomplete",
        encode_payload(make_sale(price="nan")): "mistyped",
        **{
            encode_payload(make_sale()) + suffix.encode(): "corrupt"
            for suffix in JSON_INJECTION_SUFFIXES
        },
    }
    invalid_rows = find_invalid_messages(
        make_messages_df(spark, [*expected_reasons, make_sale(extra=1)])
    ).collect()
    assert {row.value: row.reason for row in invalid_rows} == expected_reasons


def test_repair_normalizes_field_names_and_quoting_but_skips_ambiguous_values(spark):
    repairable = [
        make_sale(price=" 10", quantity="1"),
        make_sale(quantity=1.0, user_id=None, userID="ann"),
    ]
    unrepairable = [
        make_sale(quantity=1.5),
        make_sale(quantity=True),
        make_sale(price="10f"),
        make_sale(price=math.nan),
    ]
    repaired_df = repair_messages(
        find_invalid_messages(
            make_messages_df(spark, [*repairable, *unrepairable, b"{"])
        )
    )
    assert_same_rows(
        repaired_df,
        [(0, offset, *make_sale().values()) for offset in range(len(repairable))],
    )


def test_parse_requests_requires_string_question(spark):
    expected = {
        r'{"question": " Café?\n", "x": {"question": 1}}': ("valid", " Café?\n"),
        '{"question": ""}': ("valid", ""),
        '{"question": "7"}': ("valid", "7"),
        '{"question": 7}': ("not_string", None),
        '{"question": null}': ("not_string", None),
        '{"question": ["a"]}': ("not_string", None),
        '{"Question": "a", "x": {"question": "a"}}': ("missing", None),
        '[{"question": "a"}]': ("not_object", None),
        '{"question": "a"': ("not_object", None),
        '"question"': ("not_object", None),
        "": ("not_object", None),
        None: ("not_object", None),
        **{
            '{"question": "a"}' + suffix: ("not_object", None)
            for suffix in JSON_INJECTION_SUFFIXES
        },
    }
    requests_df = table(
        spark,
        [(n, RECEIVED_AT, body) for n, body in enumerate(expected)],
        REQUEST_SCHEMA,
    )
    parsed = parse_requests(requests_df).select("status", "question").collect()
    assert dict(zip(expected, map(tuple, parsed))) == expected
