"""Edge case tests for column expressions."""

import math
import random
from datetime import date, datetime

from pyspark.sql.functions import col

from tests.support import table
from tillhouse.functions import money, payloads, text, times, vectors


def evaluate_expression(spark, expression, values, column_type):
    df = table(spark, [(value,) for value in values], f"value {column_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_expression_results(spark, expression, column_type, expected):
    assert (
        dict(
            zip(expected, evaluate_expression(spark, expression, expected, column_type))
        )
        == expected
    )


def test_format_amount_matches_python_float_rounding(spark):
    rng = random.Random(1)
    amounts = [
        rng.randrange(10, 10**9) / 1000 * rng.choice([1, -1]) for _ in range(3000)
    ]
    amounts += [n / 200 for n in range(1, 2000)] + [math.inf, -math.inf, math.nan, 1e21]
    assert evaluate_expression(spark, money.format_amount, amounts, "double") == [
        f"{x:.2f}" for x in amounts
    ]


def test_format_amount_normalizes_negative_zero(spark):
    assert_expression_results(
        spark, money.format_amount, "double", {-0.0: "0.00", -0.004: "0.00", None: None}
    )


def test_exact_sum_avoids_rounding_error_and_preserves_infinities(spark):
    assert evaluate_expression(
        spark, money.exact_sum, [0.1] * 10 + [1e12, -1e12], "double"
    ) == [1.0]
    assert evaluate_expression(spark, money.exact_sum, [1.0, -math.inf], "double") == [
        -math.inf
    ]


def test_parse_purchase_date_uses_date_prefix_and_ignores_time_zone(spark):
    march_1 = date(2024, 3, 1)
    valid = [
        "2024-03-01T23:30:00-05:00",
        "2024-03-01Tjunk",
        " 2024-3-1 9:00",
        "2024-03",
    ]
    invalid = [
        "2024-02-30",
        "01/03/2024",
        "1709251",
        "1709251200000",
        "-2024-03-01",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, march_1) | dict.fromkeys(invalid)
    assert_expression_results(
        spark,
        times.parse_purchase_date,
        "string",
        expected | {"2024": date(2024, 1, 1)},
    )


def test_parse_purchase_time_requires_complete_valid_timestamp(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 5)
    valid = ["2024-03-10T02:30:05.999", " 2024-03-10 02:30:05+09:00"]
    invalid = [
        "2024-03-10",
        "2024-03-10T02:30",
        "2024-03-10T25:00:00",
        "2024-03-10T02:30:60",
    ]
    expected = dict.fromkeys(valid, dst_gap_time) | dict.fromkeys(invalid)
    assert_expression_results(spark, times.parse_purchase_time, "string", expected)


def test_format_iso_timestamp_matches_python_isoformat(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, micros) for micros in (0, 1, 120_000, 999_999)
    ]
    timestamps += [datetime(999, 1, 1), datetime(1969, 12, 31, 23, 59, 59, 500_000)]
    expected = {timestamp: timestamp.isoformat() for timestamp in timestamps} | {
        None: None
    }
    assert_expression_results(
        spark, times.format_iso_timestamp, "timestamp_ntz", expected
    )


def test_normalize_text_extracts_lowercase_alphanumeric_tokens(spark):
    expected = {"BÜCHER: 12.50_€": "bücher 12 50", "返品は3件。": "返品は3件"}
    assert_expression_results(
        spark, text.normalize_text, "string", expected | {" ?! ": "", None: None}
    )


def test_parse_top_level_fields_distinguishes_json_types(spark):
    document = r"""{"a": "7", "b": 7, "c": NaN, "d": "NaN", "e": null,
        "f": [], "g": {}, "\"": true, "b": "s"}"""
    (fields,) = evaluate_expression(
        spark, payloads.parse_top_level_fields, [document], "string"
    )
    assert {name: (json_type, string) for name, json_type, string in fields} == {
        "a": ("string", "7"),
        "b": ("string", "s"),
        "c": ("number", None),
        "d": ("string", "NaN"),
        "e": ("null", None),
        "f": ("array", None),
        "g": ("object", None),
        '"': ("boolean", None),
    }
    assert len(fields) == 8


def test_parse_top_level_fields_handles_long_escaped_strings(spark):
    document = '{"q": "' + r"a\"" * 100_000 + '"}'
    parsed, parsed_truncated = evaluate_expression(
        spark, payloads.parse_top_level_fields, [document, document[:-2]], "string"
    )
    assert parsed[0].string == 'a"' * 100_000
    assert parsed_truncated is None


def test_is_valid_vector_requires_expected_dimension_and_finite_elements(spark):
    valid = [[0.0, 0.0], [3e38, -3e38]]
    invalid = [None, [], [1.0], [1.0] * 3]
    invalid += [[1.0, None], [math.nan, 1.0], [1.0, math.inf], [-math.inf, 1.0]]
    actual = evaluate_expression(
        spark,
        lambda vector: vectors.is_valid_vector(vector, 2),
        valid + invalid,
        "array<float>",
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)
